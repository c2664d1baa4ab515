"""Extract the main text of web pages by scoring their DOM trees.

1. Elements marked up as menus, footers, ads, comments and similar boilerplate are excluded, as are
   trailing sections whose headings identify them as boilerplate.
2. Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
   decreasing weight. A container's score is discounted by its link density, and anything that looks
   like a comment thread is down-weighted.
3. The top-scoring container is kept along with its related siblings, minus any link lists inside them.

Pages are processed independently, so no shuffle is needed and a task holds only a few pages at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import pack_documents, unpack_documents
from earshot.llm.page_roles import (
    ARTICLE,
    CONTENT,
    FORM,
    FURNITURE,
    HEADER,
    HEADINGS,
    MAIN,
    PLAIN,
    SUSPECT,
    traits_of,
)
from earshot.llm.page_tree import TEXT_TAGS, Block, Element, Page, parse_page

# Commas in Latin, Arabic and East Asian scripts.
_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple(".!?。！？")
# Fraction of a paragraph's score propagated to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multiplier and bonus for containers marked up as content.
_ROLE_BOOSTS = {ARTICLE: (1.5, 25), MAIN: (1.25, 5), CONTENT: (1.25, 5)}
_HEADLINE_FACTOR = 1.5
_TITLE_TAGS = ("h1", "h2", "h3")
# A sibling is included if it reaches both this fraction of the best container's score and this minimum score.
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_LINK_LIST_DENSITY = 0.5
_MIN_SENTENCE_LENGTH = 25
# Patterns for the headings of comment and related-content sections, and for ad captions.
_APPENDIX_HEADING = re.compile(
    r"""(?: (?:\d+\ |reader\ |user\ )? (?:comentarios|commentaires|comments|kommentare) (?:\ \(\d+\))?
          | \d+\ (?:comment|repl(?:y|ies)|responses?) | leave\ a\ (?:comment|reply) | share\ this(?:\ \w+)?
          | (?:more|related)\ (?:articles|posts|stories) | you\ m(?:ay|ight)\ also\ like ) :?""",
    re.IGNORECASE | re.VERBOSE,
)
_ADVERT_CAPTION = re.compile(
    "advertisement|anzeige|publicidad|publicité|sponsored content", re.IGNORECASE
)


def _score_text(text: str) -> float:
    """Score text: up to 1 for reaching sentence length, 1 per comma, and 1 per 100 characters (capped at 3)."""
    return (
        min(len(text) / _MIN_SENTENCE_LENGTH, 1)
        + sum(map(text.count, _COMMAS))
        + min(len(text) // 100, 3)
    )


def _is_sentence(block: Block) -> bool:
    return len(block.text) - block.linked >= max(block.linked, _MIN_SENTENCE_LENGTH)


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


class _BlockSums:
    """Prefix sums of a per-block value, for looking up the total over any element's blocks."""

    def __init__(self, block_values: Iterable[int]):
        self._before = list(accumulate(block_values, initial=0))

    def __getitem__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.start]


def _with_descendants(page: Page, roots: Iterable[Element]) -> set[Element]:
    result = set(roots)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _find_by_role(page: Page, *roles: str) -> list[Element]:
    return [element for element in page.elements if element.traits.role in roles]


def _find_page_headers(page: Page) -> list[Element]:
    """Return headers that are neither inside an article nor siblings of its paragraphs."""
    content_elements = _with_descendants(page, _find_by_role(page, ARTICLE, MAIN))
    content_elements.update(
        element.parent
        for element in page.elements
        if element.tag == "p" and element.parent.parent
    )
    return [
        header
        for header in _find_by_role(page, HEADER)
        if header.parent not in content_elements
    ]


def _find_comment_articles(page: Page) -> Iterator[Element]:
    """Yield articles nested in another article after its title and text, which is how HTML marks up comments."""
    outer = Element("", page.elements[0].traits, None, 0)
    for article in (element for element in page.elements if element.tag == "article"):
        if article.start >= outer.end:
            outer = article
        elif article.start > outer.start + 1:
            yield article


def _find_ads_and_appendices(page: Page) -> Iterator[Element]:
    """Yield ad captions and each container's trailing sections whose headings match ``_APPENDIX_HEADING``."""
    appendices: dict[Element, list[Element]] = {}
    for element in page.elements[1:]:
        text = (
            page.blocks[element.start].text if element.end - element.start == 1 else ""
        )
        appendix = appendices.get(element.parent)
        if element.tag in HEADINGS and (not appendix or element.tag <= appendix[0].tag):
            if (
                element.tag != "h1"
                and element.start
                and _APPENDIX_HEADING.fullmatch(text)
            ):
                appendices.setdefault(element.parent, []).append(element)
            else:
                appendices.pop(element.parent, None)
        elif appendix:
            appendix.append(element)
        if element.tag in ("div", "p") and _ADVERT_CAPTION.fullmatch(text):
            yield element
    for appendix in appendices.values():
        yield from appendix


def _compute_element_weights(page: Page) -> dict[Element, float]:
    """Compute each element's text weight, so that a whole comment thread counts for no more than one post.

    Posts are detected as similar siblings that each start with a short line, such as a username.
    """
    threads = defaultdict(list)
    for element in page.elements:
        if element.end - element.start > 1 and (
            element.tag == "li" or element.tag not in TEXT_TAGS
        ):
            text, _, owner = page.blocks[element.start]
            if (
                len(text) < 2 * _MIN_SENTENCE_LENGTH
                and not text.endswith(_SENTENCE_ENDS)
                and owner.tag not in _TITLE_TAGS
            ):
                threads[
                    element.parent, element.tag, element.traits.css_class, owner.tag
                ].append(element)
    weights = {post: 1 / len(thread) for thread in threads.values() for post in thread}
    for element in page.elements:
        weights[element] = weights.get(element, 1) * weights.get(element.parent, 1)
    return weights


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the boilerplate elements to exclude.

    A form or an element with a boilerplate-like name is exempt if it wraps the page itself. It must hold
    most of the text, and either contain the page's landmarks or be a possible content wrapper with several
    sentences while the rest of the page has none.
    """
    explicit = [
        *_find_by_role(page, FURNITURE),
        *_find_page_headers(page),
        *_find_comment_articles(page),
        *_find_ads_and_appendices(page),
    ]
    confirmed = _with_descendants(page, explicit)
    candidates = _find_by_role(page, SUSPECT, FORM)
    landmarks = [
        *_find_by_role(page, MAIN),
        *(element for element in page.elements if element.tag == "h1"),
    ]
    landmark_path = set(
        _self_and_ancestors(
            next((element for element in landmarks if element not in confirmed), None)
        )
    )
    section_ancestors: set[Element | None] = set()
    for element in reversed(page.elements):
        if element.traits.role != PLAIN or element in section_ancestors:
            section_ancestors.add(element.parent)
    non_link_chars = _BlockSums(len(block.text) - block.linked for block in page.blocks)
    dominant = {
        element
        for element in candidates
        if 2 * non_link_chars[element] > non_link_chars[page.elements[0]]
    }
    exempt = {
        element
        for element in dominant
        if element in (section_ancestors if element.tag == "form" else landmark_path)
    }
    excluded = confirmed | _with_descendants(page, set(candidates) - exempt)
    wrappers = {
        element for element in dominant - exempt if element.traits.may_wrap_content
    }
    if not wrappers or any(
        non_link_chars[article]
        for article in set(_find_by_role(page, ARTICLE)) - excluded
    ):
        return excluded
    if any(
        _is_sentence(block)
        for block in page.blocks
        if block.owner not in excluded and block.owner.tag != "h1"
    ):
        return excluded
    sentence_counts = _BlockSums(map(_is_sentence, page.blocks))
    exempt |= {element for element in wrappers if sentence_counts[element] > 1}
    return confirmed | _with_descendants(page, set(candidates) - exempt)


class _ScoredPage:
    """A page with boilerplate excluded. ``points`` holds each container's score, discounted by link density."""

    def __init__(self, page: Page):
        self.page = page
        self.furniture = _find_boilerplate(page)
        content_blocks = [
            Block("", 0, block.owner) if block.owner in self.furniture else block
            for block in page.blocks
        ]
        self.length = _BlockSums(len(block.text) for block in content_blocks)
        # Ignore links in headlines, which often point to the page itself.
        self.linked = _BlockSums(
            block.linked * (block.owner.tag != "h1") for block in content_blocks
        )
        self.in_headings = _BlockSums(
            len(block.text) * (block.owner.tag in HEADINGS) for block in content_blocks
        )
        self.sentences = _BlockSums(map(_is_sentence, content_blocks))
        self.headline = next(
            (
                block.owner
                for block in content_blocks
                if block.text and block.owner.tag == "h1"
            ),
            None,
        )

        containers: dict[Element, Element] = {}
        for element in page.elements:
            containers[element] = (
                containers[element.parent] if element.tag in TEXT_TAGS else element
            )
        raw_scores: dict[Element, float] = defaultdict(float)
        element_weights = _compute_element_weights(page)
        for text, link_chars, owner in content_blocks:
            if text:
                score = (
                    _score_text(text)
                    * (1 - link_chars / len(text))
                    * element_weights[owner]
                )
                container = containers[
                    owner.parent if self._is_paragraph(owner) else owner
                ]
                for weight, ancestor in zip(
                    _ANCESTOR_WEIGHTS, _self_and_ancestors(container), strict=False
                ):
                    raw_scores[ancestor] += weight * score
        self.points = {
            element: score * (1 - self._link_density(element))
            for element, score in raw_scores.items()
        }
        # For sibling selection, a wrapper inherits the score of the single container it wraps.
        self.strongest = dict(self.points)
        for element in reversed(page.elements[1:]):
            if (
                element in self.strongest
                and self.length[element] == self.length[element.parent]
            ):
                self.strongest[element.parent] = self.strongest[element]

    def _is_paragraph(self, element: Element) -> bool:
        """Return whether an element that directly contains text acts as a paragraph, as a ``div`` often does."""
        is_minor = 2 * self.length[element] <= self.length[self.page.elements[0]]
        return (
            element.end - element.start == 1
            and is_minor
            and element.traits.role not in _ROLE_BOOSTS
        )

    def _link_density(self, element: Element) -> float:
        return self.linked[element] / max(self.length[element], 1)

    def _is_teaser(self, element: Element) -> bool:
        """Return whether an element is a teaser for another page: a linked subheading and at most one sentence."""
        text, link_chars, owner = self.page.blocks[element.start]
        return (
            owner.tag in HEADINGS - {"h1"}
            and link_chars >= len(text)
            and self.sentences[element] <= 1
        )

    def _score(self, element: Element) -> float:
        factor, bonus = (
            (1, 0)
            if self._is_teaser(element)
            else _ROLE_BOOSTS.get(element.traits.role, (1, 0))
        )
        if self.headline and element is self.headline.parent:
            factor *= _HEADLINE_FACTOR
        return factor * self.points[element] + bonus * (1 - self._link_density(element))

    def _continues(
        self, sibling: Element, best: Element, best_score: float, is_article: bool
    ) -> bool:
        is_similar = (sibling.tag, sibling.traits.css_class) == (
            best.tag,
            best.traits.css_class,
        )
        meets_threshold = self.strongest.get(sibling, 0) >= max(
            _SIBLING_SHARE * best_score, _SIBLING_POINTS
        )
        if is_article:
            return is_similar and meets_threshold and sibling.traits.role == ARTICLE
        if sibling.tag == "p":
            is_sentence = (
                self.page.blocks[sibling.end - 1].text.endswith(_SENTENCE_ENDS)
                and not self.linked[sibling]
            )
            return is_sentence or (
                self.length[sibling] > 80 and self._link_density(sibling) < 0.25
            )
        return meets_threshold or (
            is_similar and bool(best.traits.css_class or best.tag == "section")
        )

    def main_parts(self) -> list[Element]:
        """Return the top-scoring container, or its enclosing article, along with its related siblings."""
        best = max(self.points, key=self._score)
        best_score = self.points[best]
        articles = [
            element
            for element in _self_and_ancestors(best)
            if element.traits.role == ARTICLE
        ]
        best = articles[-1] if articles else best
        while best.parent and self.length[best.parent] == self.length[best]:
            best = best.parent
        siblings = [
            element
            for element in self.page.elements
            if element.parent is best.parent and self.length[element]
        ]
        selected = [
            sibling
            for sibling in siblings
            if sibling is best
            or self._continues(sibling, best, best_score, bool(articles))
        ]
        first, last = siblings.index(selected[0]), siblings.index(selected[-1])
        while first and self._is_title(siblings[first - 1]):
            first -= 1
        return selected + [
            sibling
            for sibling in siblings[first:last]
            if sibling.tag in TEXT_TAGS or self._is_title(sibling)
        ]

    def _is_title(self, element: Element) -> bool:
        return self.in_headings[element] == self.length[element]

    def _is_link_list(self, element: Element) -> bool:
        is_list = element.tag not in TEXT_TAGS or element.tag in (
            "ul",
            "ol",
            "dl",
            "table",
        )
        return (
            is_list
            and not self.sentences[element]
            and self._link_density(element) > _LINK_LIST_DENSITY
        )

    def main_blocks(self) -> Iterator[str]:
        roots = set(self.main_parts() if self.points else ())
        included = set()
        for element in self.page.elements:
            is_candidate = element in roots or element.parent in included
            if (
                is_candidate
                and element not in self.furniture
                and not self._is_link_list(element)
            ):
                included.add(element)
        for text, link_chars, owner in self.page.blocks:
            if owner in included and (
                owner.tag in TEXT_TAGS or link_chars <= _LINK_LIST_DENSITY * len(text)
            ):
                yield text


def extract_article_text(page: Page) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    return "\n\n".join(_ScoredPage(page).main_blocks())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each row's ``html`` with its article ``text`` and the text's length in code points, ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed to a single space. Pages
    are parsed in full regardless of length, depth or malformed markup. A null, empty or boilerplate-only
    page produces an empty string. Ties between containers go to the one whose text appears first. Each
    input row produces one output row, including duplicates, and empty input produces empty output. Other
    columns pass through, except that ``text`` and ``n_chars`` are overwritten.
    """

    @F.arrow_udf("string")
    def extract_text(html_pages: pa.Array) -> pa.Array:
        get_traits = cache(traits_of)
        return pa.array(
            (
                extract_article_text(parse_page(html.as_py() or "", get_traits))
                for html in html_pages
            ),
            pa.string(),
        )

    packed_df = pack_documents(pages, text=extract_text(F.col("html").cast("string")))
    return unpack_documents(
        packed_df, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    ).drop("html")
