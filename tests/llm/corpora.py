"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.sized import Limits

# Every input exceeds these limits, which forces operators to use their plans for a large corpus.
FORCE_DISTRIBUTED_LIMITS = Limits(broadcast_rows=-1, task_rows=-1)
# Null and duplicate ids and texts, plus whitespace, combining marks and scripts that often break text processing.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n "),
    (903, "x"),
    (None, None),
    (None, "a row without an id"),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (905, "one id, first text"),
    (905, "one id, second text"),
    (-7, "It's  they'll\n\n\nWE'VE \n 123456   x  y \x1c\x85 z\r\n\tend  "),
    (
        2**40,
        "Ünï ΟΔΟΣ İß é ́ 日本語のテキスト 🙂👩‍👩‍👧 \x00 <|endoftext|> \U0010ffff",
    ),
]
# Column names that operators use internally for temporary columns.
CLASHING_COLUMNS = [
    "doc",
    "key",
    "owner",
    "range",
    "task",
    "blob",
    "digest",
    "runs",
    "content",
    "node",
    "n",
    "block",
    "a.b",
]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame of ids and texts with three partitions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts})).repartition(
        3
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CLASHING_COLUMNS
    )


def to_multiset(rows: Iterable, *columns: str) -> Counter:
    """Return the given columns of each row as a multiset of tuples."""
    return Counter(tuple(row[column] for column in columns) for row in rows)


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_documents(
    seed: int, n_docs: int, longest: int = 80, vocabulary: int = 5000
) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [
        (doc_id, " ".join(random_words(rng, rng.randint(1, longest), vocabulary)))
        for doc_id in range(n_docs)
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
