"""Extract records from HTML pages by container tag and field CSS class.

Real pages are not well-formed XML, so Spark's XPath functions cannot parse them. Pages are sent to
Python in Arrow batches, where a single pass over their tags finds the fields without building a DOM.
The records are exploded and cleaned in the JVM.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import ColumnOrName
from earshot.functions.text import strip_text
from earshot.operators.faults import OnError, first_error, handle_errors

# HTML's void elements, which have neither content nor an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_FIELD_TEXTS = pa.list_(pa.list_(pa.string()))
_CHARS_PER_OUTPUT_BATCH = 1 << 19


def markup_pattern(*raw_text_tags: str) -> re.Pattern[str]:
    """Build a regex that splits a page into text nodes, each followed by a tag name, a helper group and attributes.

    The tag name is None for comments and declarations. The content of ``raw_text_tags`` is skipped.
    """
    return re.compile(
        rf"""
          <!-- .*? (?: --!?> | \Z )                                     # a comment
        | < ( ({"|".join(raw_text_tags)})(?=[\s/>]) | /?[a-z][^\s/>]*+ )  # or a tag: its name,
            ( (?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*')? )*+ ) >             # its attributes,
            (?(2) (?: (?<=/>) | .*? (?= </\2[\s/>] | \Z ) ) )           # and the code that it opens
        | </?[a-z] .*                                                   # or a tag that never ends
        | <[/!?] [^>]* >?                                               # or a declaration
        """,
        re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
    )


_MARKUP = markup_pattern("script", "style")


def parse_tag_attributes(text: str) -> tuple[dict[str, str], bool]:
    """Return a start tag's raw attribute values keyed by lowercase name, and whether it is self-closing."""
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(text)
    }
    return attributes, _ATTRIBUTE.sub(" ", text).endswith("/")


def _read_attributes(text: str) -> tuple[list[str], bool]:
    """Return a start tag's CSS classes and whether it is self-closing."""
    attributes, is_self_closing = parse_tag_attributes(text)
    return unescape(attributes.get("class", "")).split(), is_self_closing


def _extract_page_records(
    page: str,
    tag: str,
    css_class: str | None,
    field_classes: Sequence[str],
    read_attributes: Callable,
) -> list[list[str | None]]:
    """For each container, return the text of the first descendant matching each field class."""
    parts = _MARKUP.split(page)
    text_nodes = parts[0::4]
    tag_names = parts[1::4]
    attributes = parts[3::4]
    records = []
    open_records = []
    open_elements = []
    open_count = defaultdict(int)
    for index, name in enumerate(tag_names):
        if name is None:
            continue
        name = name.lower()
        if name[0] == "/":
            name = name[1:]
        else:
            classes, is_self_closing = read_attributes(attributes[index])
            # An element spans a range of text nodes, extending to the end of the page unless it is closed.
            span = [index + 1, None]
            for field in classes:
                # If a record already has this field, all enclosing records do too.
                for record in reversed(open_records):
                    if record.setdefault(field, span) is not span:
                        break
            open_elements.append((name, span, len(open_records)))
            open_count[name] += 1
            if name == tag and (css_class is None or css_class in classes):
                records.append({})
                open_records.append(records[-1])
            if not is_self_closing and name not in VOID_TAGS:
                continue
        closed_tag = None
        while open_count[name] and closed_tag != name:
            closed_tag, span, record_depth = open_elements.pop()
            span[1] = index + 1
            open_count[closed_tag] -= 1
            del open_records[record_depth:]
    return [
        [
            (
                "".join(map(unescape, text_nodes[slice(*record[field])]))
                if field in record
                else None
            )
            for field in field_classes
        ]
        for record in records
    ]


def _extract_batch_records(
    pages: pa.Array, tag: str, css_class: str | None, field_classes: Sequence[str]
) -> Iterator[pa.Array]:
    """Apply ``_extract_page_records`` to each page in order, yielding small output batches.

    Pages and records use several times more memory as Python objects than in Arrow, so pages are
    decoded one at a time and the output buffer is flushed frequently.
    """
    # Cache parsed attributes, since pages from one site repeat the same few tags.
    read_attributes = cache(_read_attributes)
    buffer, n_chars = [], 0
    for page_scalar in pages:
        page = page_scalar.as_py()
        buffer.append(
            None
            if page is None
            else _extract_page_records(
                page, tag, css_class, field_classes, read_attributes
            )
        )
        n_chars += len(page or "")
        if n_chars >= _CHARS_PER_OUTPUT_BATCH:
            yield pa.array(buffer, _FIELD_TEXTS)
            buffer, n_chars = [], 0
            read_attributes.cache_clear()
    if buffer:
        yield pa.array(buffer, _FIELD_TEXTS)


def records(
    html_col: ColumnOrName, tag: str, css_class: str | None, fields: Mapping[str, str]
) -> Column:
    """Return a page's records as an array of structs in document order, or null for a null page.

    A record is a ``tag`` element with the class ``css_class``, or any ``tag`` element if that is
    None. Nested records are included. ``fields`` maps each field name to a CSS class: the value is
    the stripped text of the first descendant with that class, or null if there is none.

    An end tag closes all elements opened since its start tag; unmatched end tags are ignored. The
    content of scripts, styles and comments is skipped. As in a browser, an unterminated tag consumes
    the rest of the page, which keeps the scan linear in time.
    """
    selector_args = (tag.lower(), css_class, list(fields.values()))

    @F.arrow_udf("array<array<string>>")
    def extract_field_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield from _extract_batch_records(pages, *selector_args)

    def to_struct(texts: Column) -> Column:
        return F.struct(
            *(strip_text(texts[index]).alias(name) for index, name in enumerate(fields))
        )

    return F.transform(extract_field_texts(html_col), to_struct)


def missing_field_error(record: Column, fields: Iterable[str]) -> Column:
    """Return the error ``no_<field>`` for the first missing field, or null if the record is complete."""
    return first_error(**{f"no_{name}": record[name].isNull() for name in fields})


def extract_records(
    pages: DataFrame,
    tag: str,
    css_class: str | None,
    fields: Mapping[str, str],
    html_col: str = "html",
    on_error: OnError = "fail",
) -> DataFrame:
    """Explode ``records`` into one row per record: the page's other columns, a zero-based ``pos`` and the fields.

    A record with a missing field is invalid and is handled according to ``on_error``.
    """
    other_cols = [name for name in pages.columns if name != html_col]
    exploded = pages.select(
        *other_cols,
        F.posexplode(records(html_col, tag, css_class, fields)).alias("pos", "_record"),
    )
    error = missing_field_error(F.col("_record"), fields)
    return handle_errors(
        exploded.select(*other_cols, "pos", "_record.*", error.alias("error")), on_error
    )
