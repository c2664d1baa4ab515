"""Predefined queries. Each takes a SparkSession and a directory of input tables, and uses the default parameters.

Queries that run a job write its output to scratch space and return the stored result; to keep the
files, call the job directly or use the CLI. Most modules have a companion ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as the reference implementation.
"""

from earshot.feed.search import Search

WATCHED_KEYWORD = "Zelvano"
WATCHED_SEARCH = Search(WATCHED_KEYWORD, country="USA", language="en")
TARGET_CATEGORY = "phone"
