"""Individual pipeline steps, each run over a full table so that intermediate results can be inspected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.dashboard import activity, cards, sentiment
from earshot.feed import buzz, panels, search
from earshot.functions import numbers, payloads, text, times
from earshot.operators import batches, daily_table
from earshot.operators.faults import accepted
from earshot.plans import TARGET_CATEGORY, WATCHED_SEARCH
from earshot.reviews import answer, request, responses
from earshot.sinks import exports
from earshot.sources.tables import read_table
from earshot.workspace import new_scratch_path


def _read_response_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_pages", spread=True).select(
        "capture_id", "body"
    )


def _raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.explode_reviews(
        _read_response_bodies(spark, data_dir), on_error="keep"
    ).drop("body")


def _raw_review_field(spark: SparkSession, data_dir: str, member: str) -> DataFrame:
    parsed = responses.parse_responses(_read_response_bodies(spark, data_dir), [member])
    return responses.listed_reviews(parsed).select("capture_id", "pos", member)


def _rating_as_text() -> Column:
    """Cast ``Rating`` to a string. Decimals go through double because a direct cast would render 4.0 as 4."""
    rating = F.col("Rating")
    is_decimal = F.schema_of_variant(rating).startswith("DECIMAL")
    return F.when(is_decimal, rating.cast("double").cast("string")).otherwise(
        rating.cast("string")
    )


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_runs", spread=True)


def _feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.daily_counts(read_table(spark, data_dir, "mentions"))


def text_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out ratings-only reviews."""
    return request.text_reviews(read_table(spark, data_dir, "reviews"))


def for_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter reviews to products in the phone category."""
    phones = read_table(spark, data_dir, "products").filter(
        F.col("category") == TARGET_CATEGORY
    )
    return request.for_products(read_table(spark, data_dir, "reviews"), phones)


def in_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter reviews to the en_US locale."""
    return request.in_locale(read_table(spark, data_dir, "reviews"))


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each reviewed product's result count into page offsets."""
    return request.expand_page_requests(
        answer.total_results(read_table(spark, data_dir, "reviews"))
    )


def request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each captured response."""
    return read_table(spark, data_dir, "review_pages").select(
        "capture_id", request.build_page_url().alias("url")
    )


def unwrap_jsonp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the JSONP callback wrapper from each captured response."""
    return read_table(spark, data_dir, "review_pages").select(
        "capture_id", payloads.unwrap_jsonp("body").alias("json")
    )


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured response's reported total and review count, or null if it cannot be parsed."""
    parsed = responses.parse_responses(_read_response_bodies(spark, data_dir), ["Id"])
    return parsed.select(
        "capture_id", "total_results", F.array_size("reviews").alias("n_reviews")
    )


def explode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode captured responses into raw reviews, with one ``error`` row per unparseable response."""
    return _raw_reviews(spark, data_dir).withColumn("Rating", _rating_as_text())


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the reviews from each crawl's first and subsequent pages, keeping duplicates."""
    captures = read_table(spark, data_dir, "review_pages")
    is_first_page = F.col("page_offset") == 0
    parsed_dfs = (
        responses.parse_responses(captures.filter(cond), ["Id"])
        for cond in (is_first_page, ~is_first_page)
    )
    reviews = batches.concat_pages(*map(responses.listed_reviews, parsed_dfs))
    return reviews.select("product_id", "crawl_id", F.col("Id").alias("review_id"))


def lookup_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the device name for each captured review, with an ``error`` if it cannot be resolved."""
    enriched = responses.lookup_device(
        _raw_reviews(spark, data_dir), read_table(spark, data_dir, "products"), "keep"
    )
    return enriched.select("capture_id", "pos", "ProductId", "Device", "error")


def review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the captured reviews, keeping invalid rows with their first ``error``."""
    cleaned = responses.review_table(
        _raw_reviews(spark, data_dir), read_table(spark, data_dir, "products"), "keep"
    )
    return cleaned.select("capture_id", "pos", *responses.REVIEW_COLUMNS, "error")


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each stored review's title."""
    return read_table(spark, data_dir, "reviews").select(
        "review_id", text.strip_text("title").alias("title")
    )


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace, including newlines, to single spaces in each stored review's text."""
    normalized_text = text.collapse_whitespace("review_text")
    return read_table(spark, data_dir, "reviews").select(
        "review_id", normalized_text.alias("review_text")
    )


def written_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured review's submission time and the author's local date as ``day``."""
    return _raw_review_field(spark, data_dir, "SubmissionTime").withColumn(
        "day", times.parse_date("SubmissionTime")
    )


def to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured review's raw rating and its integer value as ``stars``."""
    ratings = _raw_review_field(spark, data_dir, "Rating")
    return ratings.withColumns(
        {"Rating": _rating_as_text(), "stars": numbers.to_int("Rating")}
    )


def explode_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode activity series into points, keeping invalid points and unparseable payloads with an ``error``."""
    points = activity.explode_activity(_runs(spark, data_dir), on_error="keep")
    return points.select(
        "run_id", "source_pos", "source", "pos", "epoch_ms", "mentions", "error"
    )


def epoch_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid activity point's timestamp to a date in its run's time zone."""
    points = activity.get_valid_points(_runs(spark, data_dir))
    local_date = times.epoch_day("epoch_ms", F.col("tz"))
    return points.select(
        "run_id", "source_pos", "pos", "epoch_ms", local_date.alias("days")
    )


def align_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid run's Daily mentions table in long format, before pivoting."""
    return accepted(activity.align_by_position(_runs(spark, data_dir), "keep"))


def sentiment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Sentiment table for each run with a parseable payload."""
    return accepted(
        sentiment.build_sentiment_table(
            read_table(spark, data_dir, "dashboard_runs"), on_error="keep"
        )
    )


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mention cards from captured dashboard pages, setting ``error`` if a field is missing."""
    return cards.extract_mention_cards(
        _runs(spark, data_dir).select("run_id", "page_html"), "keep"
    )


def in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter mentions by the watched search's country."""
    return search.filter_by_country(
        read_table(spark, data_dir, "mentions"), WATCHED_SEARCH.country
    )


def in_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter mentions by the watched search's language."""
    return search.filter_by_language(
        read_table(spark, data_dir, "mentions"), WATCHED_SEARCH.language
    )


def with_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter mentions by the watched search's keyword."""
    return search.filter_by_keyword(
        read_table(spark, data_dir, "mentions"), WATCHED_SEARCH.keyword
    )


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud term weights across all mentions."""
    return buzz.term_weights(
        read_table(spark, data_dir, "mentions"),
        read_table(spark, data_dir, "stop_words"),
    )


def pivot_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily mention counts into one column per main source and one for the rest. Missing counts are null."""
    return daily_table.pivot_sources(
        _feed_counts(spark, data_dir), ["days"], daily_table.MAIN_SOURCES
    )


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row total to the pivoted daily counts."""
    return daily_table.row_total(
        pivot_sources(spark, data_dir), daily_table.MAIN_SOURCES
    )


def label_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily counts and totals with their export column names."""
    return daily_table.label_sources(
        row_total(spark, data_dir), daily_table.MAIN_SOURCES
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored reviews as CSV and read them back."""
    reviews = read_table(spark, data_dir, "reviews")
    path = new_scratch_path(spark, "reviews-csv")
    exports.write_csv(reviews, path)
    return exports.read_csv(spark, path, reviews.schema.toDDL())


def write_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily counts and sentiment shares under one run tag, then read them back and join on source."""
    mentions = read_table(spark, data_dir, "mentions")
    output_dir = new_scratch_path(spark, "feed-run")
    tables = {
        "daily_counts": panels.daily_counts(mentions),
        "sentiment": panels.sentiment_shares(mentions),
    }
    run_tag = exports.write_run(tables, output_dir)
    counts, shares = (
        exports.read_csv(
            spark, f"{output_dir}/{name}/run_tag={run_tag}", df.schema.toDDL()
        ).fillna("")
        for name, df in tables.items()
    )
    return counts.join(shares.withColumnRenamed("Sentiment", "source"), "source")
