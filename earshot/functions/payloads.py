"""Build request URLs and parse JSON response payloads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from earshot.functions.columns import ColumnOrName, as_column, bind_once
from earshot.functions.text import SPACE

_OPTIONAL_WHITESPACE = f"{SPACE}*+"
# Strict JSON: disable the extensions that Spark allows by default, and lift the string length limit.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# A regex for a JSON string literal, even a truncated one, and the marker to prepend to its contents.
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARK = "~"
# JSON type by a value's first character, once strings are marked. Any other character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_MARK: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def request_url(
    base_url: str, params: Sequence[tuple[str, Column | str | int]]
) -> Column:
    """Append a form-encoded query string to ``base_url``. ``params`` is a list of pairs because keys may repeat."""
    pairs = [
        F.concat(F.lit(f"{key}="), F.url_encode(F.lit(value).cast("string")))
        for key, value in params
    ]
    return F.concat(F.lit(f"{base_url}?"), F.concat_ws("&", *pairs))


def unwrap_jsonp(body: ColumnOrName) -> Column:
    """Strip a JSONP ``callback(...)`` wrapper, or return the body unchanged if it has none.

    Regexes run only on the prefix and suffix; the payload between them is sliced by byte offset.
    """
    body = as_column(body)
    callback = F.substring_index(body, "(", 1)
    suffix = F.substring_index(body, ")", -1)
    is_wrapped = callback.rlike(
        rf"\A{_OPTIONAL_WHITESPACE}[\w$.]+{_OPTIONAL_WHITESPACE}\z"
    ) & suffix.rlike(rf"\A{_OPTIONAL_WHITESPACE};?{_OPTIONAL_WHITESPACE}\z")
    prefix_length = F.octet_length(callback) + 1
    suffix_length = F.octet_length(suffix) + 1
    payload = body.cast("binary").substr(
        prefix_length + 1, F.octet_length(body) - prefix_length - suffix_length
    )
    return F.when(is_wrapped, payload.cast("string")).otherwise(body)


def _decode(json: Column, data_type: DataType, keys: Sequence[str] = ()) -> Column:
    for key in reversed(keys):
        data_type = StructType().add(key, data_type)
    # from_json ignores trailing content, so wrap the input in an envelope with a sentinel. The sentinel is
    # only reached if the input is not truncated, and is only the second element if the input is a single value.
    wrapped = F.concat(F.lit('{"values":['), json, F.lit(',null],"whole":true}'))
    envelope_schema = (
        StructType().add("values", ArrayType(data_type)).add("whole", "boolean")
    )
    parsed = F.from_json(wrapped, ArrayType(envelope_schema), _STRICT_JSON_OPTIONS)
    valid = F.filter(
        parsed,
        lambda x: x["whole"]
        & (F.size(x["values"]) == 2)
        & F.get(x["values"], 1).isNull(),
    )
    member = F.get(valid, 0)["values"][0]
    for key in keys:
        member = member[key]
    return member


def _is_object_list(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType | MapType
    )


def _with_text_entries(data_type: DataType) -> DataType:
    """Return ``data_type`` with its outermost object arrays replaced by string arrays."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_text_entries(field.dataType))
                for field in data_type
            ]
        )
    return ArrayType(StringType()) if _is_object_list(data_type) else data_type


def _has_object_list(data_type: DataType) -> bool:
    return _with_text_entries(data_type) != data_type


def _decode_by_entry(
    json: Column, data_type: DataType, keys: Sequence[str] = ()
) -> Column:
    """Decode like ``_decode``, but null out non-object and empty-object entries instead of their whole array.

    Read as a string, an object is indistinguishable from a string containing one. So the document is also
    parsed with escape sequences masked: then no string contains a quote, while every non-empty object does.
    """
    if not _has_object_list(data_type):
        return _decode(json, data_type, keys)

    def convert(value: Column, masked: Column, target_type: DataType) -> Column:
        if not _has_object_list(target_type):
            return value
        if isinstance(target_type, StructType):
            fields = (
                convert(value[key], masked[key], target_type[key].dataType).alias(key)
                for key in target_type.names
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        return F.zip_with(
            value,
            masked,
            lambda entry, masked_entry: F.when(
                masked_entry.contains('"'),
                _decode_by_entry(entry, target_type.elementType),
            ),
        )

    raw_and_masked = F.array(json, F.regexp_replace(json, r"\\.", "_"))
    decoded_pair = F.transform(
        raw_and_masked, lambda text: _decode(text, _with_text_entries(data_type), keys)
    )
    return bind_once(decoded_pair, lambda pair: convert(pair[0], pair[1], data_type))


def _has_null_object_list(value: Column, data_type: DataType) -> Column:
    """Return whether any object array in a decoded value is null."""
    if isinstance(data_type, StructType):
        fields = (field for field in data_type if _has_object_list(field.dataType))
        return reduce(
            or_,
            (
                _has_null_object_list(value[field.name], field.dataType)
                for field in fields
            ),
        )
    if not _has_object_list(data_type.elementType):
        return value.isNull()
    return value.isNull() | F.exists(
        value, lambda entry: _has_null_object_list(entry, data_type.elementType)
    )


def _may_contain_list(json: Column) -> Column:
    """Return false for error pages and nearly all truncated documents, which do not need reparsing."""
    after_last_bracket = F.substring_index(F.substring_index(json, "}", -1), "]", -1)
    return json.contains("[") & after_last_bracket.rlike(r"\A\s*\z")


def parse_payload(json: ColumnOrName, schema: str, *keys: str) -> Column:
    """Parse the JSON value at the path ``keys`` as the DDL type ``schema``.

    Returns null if the input is not a single complete JSON document, or if the value is missing or
    does not match the schema. Members not in ``schema`` are skipped without being materialized. As the JSON
    spec permits, documents are rejected beyond 1,000 nesting levels, 1,000 digits per number or 50,000
    characters per key.

    In an array of structs or maps, a non-object entry is treated as having no members, even if it is
    a string containing JSON. Spark nulls out the whole array in that case, so the few documents with
    a null array fall back to per-entry decoding.
    """
    data_type = DataType.fromDDL(schema)
    if not _has_object_list(data_type):
        return _decode(as_column(json), data_type, keys)

    def parse(text: Column) -> Column:
        def apply_fallback(decoded: Column) -> Column:
            needs_fallback = _has_null_object_list(
                decoded, data_type
            ) & _may_contain_list(text)
            return F.when(
                needs_fallback, _decode_by_entry(text, data_type, keys)
            ).otherwise(decoded)

        return bind_once(_decode(text, data_type, keys), apply_fallback)

    return bind_once(as_column(json), parse)


def _json_type(marked_value: Column) -> Column:
    type_expr = F.when(marked_value.isNull(), "null")
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(marked_value.startswith(first_char), type_name)
    return type_expr.otherwise("number")


def _deduplicate_members(members: Column) -> Column:
    indexed = F.transform(
        members,
        lambda member, index: F.struct(member["name"], index, member.alias("member")),
    )

    def keep_last_per_name(sorted_members: Column) -> Column:
        return F.filter(
            sorted_members,
            lambda member, index: ~member["name"].eqNullSafe(
                F.get(sorted_members, index + 1)["name"]
            ),
        )

    return bind_once(F.sort_array(indexed)["member"], keep_last_per_name)


def member_types(json: ColumnOrName, *keys: str) -> Column:
    """Return each member's ``name`` and ``json_type`` for every entry of the array at the path ``keys``.

    Parsing follows ``parse_payload``, and the last occurrence of a duplicate key is kept.
    Values are read only as strings, with a marker to distinguish ``"4"`` from ``4``, so nothing nested
    in a value, such as a duplicate key, can cause the enclosing object to be dropped.
    """

    def describe_member(member: Column) -> Column:
        name = F.substr(member["key"], F.lit(len(_STRING_MARK) + 1))
        return F.struct(
            name.alias("name"), _json_type(member["value"]).alias("json_type")
        )

    def describe_entry(entry: Column) -> Column:
        members = F.transform(F.map_entries(entry), describe_member)
        has_duplicate_keys = F.size(F.array_distinct(F.map_keys(entry))) < F.size(entry)
        return F.when(has_duplicate_keys, _deduplicate_members(members)).otherwise(
            members
        )

    marked = F.regexp_replace(json, _STRING, f'"{_STRING_MARK}$1')
    entries = parse_payload(
        marked, "array<map<string, string>>", *(_STRING_MARK + key for key in keys)
    )
    return F.transform(entries, describe_entry)
