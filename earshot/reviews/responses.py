"""Parse and clean review service responses into the Reviews table.

Apart from the device lookup, every step is a row-level transformation, so the same code supports
batch and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import evaluate_once
from earshot.functions.numbers import to_int
from earshot.functions.payloads import member_types, parse_payload, unwrap_jsonp
from earshot.functions.text import collapse_whitespace, strip_text
from earshot.functions.times import parse_date
from earshot.operators.faults import OnError, first_error, handle_errors

SUB_QUERY = "q0"
# Review fields to parse. All are strings except the rating, which may be 4, 4.7 or "4".
REVIEW_FIELDS = (
    "Id",
    "ProductId",
    "Title",
    "ReviewText",
    "SubmissionTime",
    "UserNickname",
    "Rating",
)
# The columns of the Reviews table.
REVIEW_COLUMNS = (
    "Device",
    "Title",
    "ReviewText",
    "SubmissionTime",
    "UserNickname",
    "Rating",
)


@cache
def response_page(
    members: tuple[str, ...] = REVIEW_FIELDS, key: str = SUB_QUERY
) -> Column:
    """Parse ``body`` into a struct of ``TotalResults`` and ``Results``, keeping the review fields in ``members``."""
    review_ddl = ", ".join(
        f"{field}: {'variant' if field == 'Rating' else 'string'}" for field in members
    )
    schema = f"struct<TotalResults: variant, Results: array<struct<{review_ddl}>>>"
    return parse_payload(unwrap_jsonp("body"), schema, "BatchedResults", key)


def is_parseable() -> Column:
    """Return whether the ``body`` column contains an array of reviews, even an empty one."""
    return response_page(("Id",), SUB_QUERY)["Results"].isNotNull()


def parse_responses(
    captures: DataFrame, members: Sequence[str] = REVIEW_FIELDS, key: str = SUB_QUERY
) -> DataFrame:
    """Add ``total_results`` and the ``reviews`` array, which is null if the body cannot be parsed."""
    decoded = captures.withColumn(
        "_page", evaluate_once(response_page(tuple(members), key))
    )
    return decoded.select(
        *captures.columns,
        to_int("_page.TotalResults").alias("total_results"),
        F.col("_page.Results").alias("reviews"),
    )


def listed_reviews(decoded: DataFrame) -> DataFrame:
    """Explode ``reviews`` into one row per review, with its zero-based ``pos`` and its fields as columns."""
    other_cols = [name for name in decoded.columns if name not in ("body", "reviews")]
    return decoded.select(
        *other_cols, F.posexplode("reviews").alias("pos", "_review")
    ).select(*other_cols, "pos", "_review.*")


def explode_reviews(
    captures: DataFrame, key: str = SUB_QUERY, on_error: OnError = "fail"
) -> DataFrame:
    """Explode captures into one row per review, with ``total_results``, ``pos`` and the raw fields.

    An unparseable capture is an error. With ``on_error="keep"``, it produces one row with ``pos`` -1.
    Only these rows retain their ``body``.
    """
    other_cols = [name for name in captures.columns if name != "body"]
    error = first_error(
        no_body=F.col("body").isNull(), unreadable=F.col("reviews").isNull()
    )
    error_body = F.when(error.isNotNull(), F.col("body"))
    pages = parse_responses(captures, key=key).withColumns(
        {"error": error, "body": error_body}
    )
    exploded = pages.select("*", F.posexplode_outer("reviews").alias("pos", "_review"))
    rows = exploded.filter(
        F.col("pos").isNotNull() | F.col("error").isNotNull()
    ).select(
        *other_cols,
        "total_results",
        F.coalesce("pos", F.lit(-1)).alias("pos"),
        "_review.*",
        "body",
        "error",
    )
    return handle_errors(rows if on_error == "keep" else rows.drop("body"), on_error)


def _with_error(rows: DataFrame, error: Column) -> DataFrame:
    """Set the ``error`` column, preserving any error from an earlier step."""
    return rows.withColumn(
        "error", F.coalesce("error", error) if "error" in rows.columns else error
    )


def lookup_device(
    raw: DataFrame, products: DataFrame, on_error: OnError = "fail"
) -> DataFrame:
    """Look up the ``Device`` name by ``ProductId``. Unknown products are treated as errors, not silently dropped."""
    devices = products.select(
        F.col("product_id").alias("ProductId"), F.col("device").alias("Device")
    )
    enriched = raw.join(devices, "ProductId", "left").select(*raw.columns, "Device")
    return handle_errors(
        _with_error(enriched, first_error(unknown_product=F.col("Device").isNull())),
        on_error,
    )


def parse_rating() -> Column:
    """Parse the raw ``Rating`` field as an integer, or null if it is not numeric. The range is not validated."""
    return to_int("Rating").try_cast("int")


def review_table(
    raw: DataFrame, products: DataFrame, on_error: OnError = "fail"
) -> DataFrame:
    """Clean the output of ``explode_reviews``. The ``REVIEW_COLUMNS`` of the result form the Reviews table.

    With ``on_error="keep"``, an invalid review has its first error in ``error`` and its raw fields as
    JSON in ``payload`` for later replay. For an unparseable capture, ``payload`` is the response body.
    """
    enriched = lookup_device(raw, products, "keep").withColumn(
        "_raw", F.struct(*REVIEW_FIELDS)
    )
    cleaned = enriched.withColumns(
        {
            "Title": strip_text("Title"),
            "ReviewText": collapse_whitespace("ReviewText"),
            "SubmissionTime": parse_date("SubmissionTime"),
            "Rating": parse_rating(),
        }
    )
    error = first_error(
        null_title=F.col("_raw.Title").isNull(),
        null_text=F.col("_raw.ReviewText").isNull(),
        bad_date=F.col("SubmissionTime").isNull(),
        bad_rating=F.col("Rating").isNull(),
    )
    validated = _with_error(cleaned, error)
    if on_error == "keep":
        raw_payload = F.to_json("_raw")
        if "body" in raw.columns:
            raw_payload = F.when(F.col("pos") < 0, F.col("body")).otherwise(raw_payload)
        validated = validated.withColumn(
            "payload", F.when(F.col("error").isNotNull(), raw_payload)
        )
    return handle_errors(validated.drop("_raw", "body"), on_error)


def validate_responses(captures: DataFrame, products: DataFrame) -> DataFrame:
    """Return one cleaned row per review or unparseable capture, with ``error`` set on invalid rows."""
    return review_table(
        explode_reviews(captures, on_error="keep"), products, on_error="keep"
    )


def profile_review_fields(captures: DataFrame, key: str = SUB_QUERY) -> DataFrame:
    """Count occurrences of each review field and JSON type, with first-seen and last-seen timestamps."""
    field_types = member_types(unwrap_jsonp("body"), "BatchedResults", key, "Results")
    fields = captures.select(
        "started_at",
        F.inline(F.flatten(F.array_compact(field_types))).alias("field", "json_type"),
    )
    return fields.groupBy("field", "json_type").agg(
        F.count("*").alias("n"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
