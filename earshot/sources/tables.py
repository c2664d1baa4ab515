"""Input table schemas and readers. Each table is stored in the data folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.folders import Folder

SCHEMAS = {
    "products": "product_id string, device string, brand string, model string, category string",
    "authors": "author_id bigint, author_name string, country string",
    "reviews": (
        "review_id bigint, product_id string, author_id bigint, title string, review_text string,"
        " submitted_at timestamp_ntz, nickname string, rating int, locale string, is_ratings_only boolean"
    ),
    "review_comments": (
        "comment_id bigint, review_id bigint, author_id bigint, submitted_at timestamp_ntz,"
        " comment_text string, locale string"
    ),
    "review_pages": (
        "capture_id bigint, crawl_id bigint, product_id string, page_offset bigint,"
        " started_at timestamp_ntz, fetched_at timestamp_ntz, http_status int, body string"
    ),
    "mentions": (
        "mention_id bigint, ts timestamp_ntz, source string, username string, content string, country string,"
        " lang string, authority int, sentiment string, reply_to bigint, received_at timestamp_ntz"
    ),
    "saved_searches": "search_id bigint, keyword string, country string, lang string",
    "dashboard_runs": (
        "run_id bigint, search_id bigint, started_at timestamp_ntz, tz string,"
        " activity_json string, sentiment_json string, page_html string"
    ),
    "stop_words": "word string, lang string",
    "pages": "page_id bigint, url string, html string",
}

_MIN_REPARTITION_BYTES = 512 << 10
_ROW_GROUP_BYTES = 128 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table from a single file or a folder. ``spread`` applies ``repartition_small_table``."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_table(df, path) if spread else df


def repartition_small_table(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table read from ``path`` ahead of expensive per-row processing.

    Parquet splits only at row group boundaries, so a table with a few small files would leave most
    cores idle; such a table is repartitioned across all of them. Large tables are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, size_bytes = Folder(df.sparkSession, path).files_and_bytes()
    if (
        num_files < num_cores
        and _MIN_REPARTITION_BYTES < size_bytes < num_cores * _ROW_GROUP_BYTES
    ):
        return df.repartition(num_cores)
    return df


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from Parquet files arriving in ``landing_dir`` or its subfolders."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
