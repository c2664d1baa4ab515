"""Check corpus queries against their reference SQL and verify that three of them run entirely in the JVM."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from earshot.llm import plans, plans_sql
from tests.comparing import assert_tables_equal, data_folder
from tests.llm.corpora import physical_plan


@pytest.mark.parametrize(
    "query, sql",
    [
        (plans.exact_duplicates, plans_sql.EXACT_DUPLICATES),
        (plans.near_duplicates, plans_sql.NEAR_DUPLICATES),
        (plans.benchmark_neighbours, plans_sql.BENCHMARK_NEIGHBOURS),
    ],
    ids=["exact", "near", "neighbours"],
)
def test_query_matches_reference_sql(spark, query, sql):
    data_dir = data_folder("sf0.01")
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    assert_tables_equal(
        query(spark, data_dir).toArrow(), connection.sql(sql).to_arrow_table()
    )


@pytest.mark.parametrize(
    "query",
    [plans.deduplicated_lines, plans.exact_duplicates, plans.benchmark_contamination],
)
def test_query_runs_no_python_on_executors(spark, monkeypatch, query):
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        write_plans.append(physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    result_df = query(spark, data_folder("sf0.001"))
    assert result_df.count() == 200
    for plan in [*write_plans, physical_plan(result_df)]:
        assert not any(
            keyword in plan
            for keyword in ("Python", "InArrow", "Pandas", "Cartesian", "NestedLoop")
        )
