"""Test physical plan properties that cannot be verified from results on small datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from earshot.graphs import communities
from earshot.graphs.messages import ShardedGraph
from earshot.models import aspects, keywords
from earshot.operators.joins import attach
from earshot.plans.catalog import QUERIES
from earshot.reviews.answer import include_entities
from earshot.sources.tables import read_table
from tests.building import session_with_settings
from tests.comparing import data_folder


@pytest.fixture
def plan_of(spark, capsys):
    def explain_query(query: str | DataFrame) -> str:
        (
            QUERIES[query](spark, data_folder("sf0.001"))
            if isinstance(query, str)
            else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.fixture(scope="module")
def strained(spark):
    """Return a session with automatic broadcast joins disabled and a skew threshold of a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    return session_with_settings(spark, settings)


@pytest.fixture(scope="module")
def hot_reviews(strained):
    return strained.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS review_id",
        "id AS author_id",
        "if(id % 3 = 0, 0, id % 1000) AS product_id",
    )


def test_attach_uses_skew_join_for_hot_key(hot_reviews, plan_of):
    joined = attach(
        hot_reviews, hot_reviews.groupBy("product_id").count(), ["product_id"]
    )
    assert len(joined.collect()) == 60_000
    assert "skew=true" in plan_of(joined)


def test_lookups_use_skew_join_when_too_large_to_broadcast(
    strained, hot_reviews, plan_of
):
    ids = strained.range(100)
    joined = include_entities(
        hot_reviews, ids.toDF("author_id"), ids.toDF("product_id")
    )
    assert len(joined.collect()) == 60_000
    assert "skew=true" in plan_of(joined) and "Broadcast" not in plan_of(joined)


@pytest.mark.parametrize("name", ["newest_first", "conversation_threads"])
def test_results_survive_executor_loss(spark, name):
    result = QUERIES[name](spark, data_folder("sf0.001"))
    expected = sorted(result.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert sorted(result.collect()) == expected


def test_search_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("word_cloud_terms")
    assert "EqualTo(country,USA), EqualTo(lang,en)" in plan
    assert (
        "ReadSchema: struct<mention_id:bigint,content:string,country:string,lang:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["review_page", "top_comments", "top_voices", "trending_terms"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["review_table", "align_by_position", "activity_misalignment", "stack_segments"],
)
def test_payloads_are_parsed_once_in_jvm_without_shuffle(plan_of, name):
    plan = plan_of(name)
    # Documents with a non-object array entry are parsed a second time, but within the same operator.
    (from_json_line,) = (line for line in plan.splitlines() if "from_json(" in line)
    assert (
        len(
            re.findall(
                r"from_json\([^ ]*StructField\((?:BatchedResults|query1),",
                from_json_line,
            )
        )
        == 2
    )
    assert not re.search(r"\bExchange|Python|Arrow|page_html", plan)


def shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each hash-partitioned exchange in the plan."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plan
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_text_is_shuffled_only_for_mentions_matching_a_search(plan_of):
    plan = plan_of("saved_search_word_clouds")
    assert [columns for columns in shuffled_columns(plan) if "content" in columns] == [
        {"mention_id", "content", "buf"}
    ]
    assert re.search(r"partial_collect_set\(struct\(search_id", plan)


def test_cooccurrences_are_counted_without_shuffling_tokens_by_document(spark, plan_of):
    mentions, reviews, stop_words = (
        read_table(spark, data_folder("sf0.001"), name)
        for name in ("mentions", "reviews", "stop_words")
    )
    context_plan = plan_of(keywords._context_counts(mentions, stop_words, reach=2))
    assert shuffled_columns(context_plan) == [{"content"}, {"term", "later", "count"}]
    cooccurrence_plan = plan_of(
        aspects._count_cooccurrences(
            aspects._split_sentences(reviews, stop_words), reach=8
        )
    )
    assert shuffled_columns(cooccurrence_plan) == [{"language", "col", "count"}]


def test_local_move_pass_does_not_shuffle_aggregated_messages(strained, plan_of):
    vertices = strained.range(4)
    graph = ShardedGraph.build(
        vertices, vertices.selectExpr("id AS src", "id ^ 1 AS dst", "1 AS weight")
    )
    state = graph.vertices().selectExpr(
        "id", "shards", "out_weight AS degree", "id AS community"
    )
    shuffles = shuffled_columns(
        plan_of(
            communities._run_local_move_pass(
                communities._with_target_degrees(graph), state, 4.0, 0
            )
        )
    )
    assert shuffles and not any("ties" in columns for columns in shuffles)


def test_pages_are_serialized_to_python_once(plan_of):
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan_of("extract_records"))) == 1


def test_message_passing_on_large_graph_shuffles_state_but_not_edges(strained, plan_of):
    vertices = strained.range(200)
    graph = ShardedGraph.build(
        vertices, vertices.selectExpr("id % 3 AS src", "id AS dst", "1 AS weight"), 10
    )
    messages = graph.send(graph.vertices().select("id", "shards"))
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(messages))) == 1
    assert messages.count() == graph.edges.count() == 397
    assert not [
        table for table in strained.catalog.listTables() if not table.isTemporary
    ]
