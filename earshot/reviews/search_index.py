"""A persistent inverted index of reviews with Okapi BM25 ranking (Robertson and Zaragoza, 2009).

Postings are hash-partitioned and sorted by term, so a search reads only the partitions and row
groups for its terms. Each posting includes the review's length and product, so searches never
read the reviews. The corpus statistics used for scoring are committed together with each batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.columns import evaluate_once, bind_once
from earshot.functions.text import distinct_tokens, tokens
from earshot.operators.joins import attach, semi_join, approx_semi_join
from earshot.operators.ordering import top_k
from earshot.operators.terms import stop_word_filter
from earshot.sinks.versioned import VersionedTable, partition_by_hash
from earshot.workspace import materialize, materialize_with_metrics, release

# A row with a null term marks its review as indexed. These marker rows have their own partition.
_SCHEMA = (
    "term string, review_id bigint, product_id string, occurrences int, length int"
)
_INDEXED = "indexed"
# Maximum number of terms to push down to the scan as an IN filter for row group skipping.
_TERMS_IN_FILTER = 1000


def _count_terms(sorted_terms: Column) -> Column:
    """Run-length encode a sorted array into (``term``, ``occurrences``) structs without a shuffle."""
    indices = F.sequence(F.lit(0), F.size(sorted_terms) - 1)
    run_starts = F.filter(
        indices, lambda i: ~sorted_terms[i].eqNullSafe(F.get(sorted_terms, i - 1))
    )

    def encode_runs(run_starts: Column) -> Column:
        def encode_run(start: Column, run_index: Column) -> Column:
            end = F.coalesce(F.get(run_starts, run_index + 1), F.size(sorted_terms))
            return F.struct(
                sorted_terms[start].alias("term"), (end - start).alias("occurrences")
            )

        return F.transform(run_starts, encode_run)

    return bind_once(run_starts, encode_runs)


class ReviewIndex:
    """An inverted index stored in ``folder``. ``buckets`` is fixed at creation; a hot term can still span files."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 256):
        partition_expr = f"if(term IS NULL, '{_INDEXED}', string({partition_by_hash(buckets, 'term')}))"
        self._table = VersionedTable(
            spark,
            f"{folder}/postings",
            _SCHEMA,
            partition_expr,
            sorted_by=["term", "review_id"],
        )

    def _totals(self) -> tuple[int, int]:
        return self._table.note("reviews") or 0, self._table.note("terms") or 0

    def add(self, reviews: DataFrame, stop_words: DataFrame) -> int:
        """Index the ``title`` and ``review_text`` of new reviews and return the number of reviews added.

        Reviews with an already indexed id or no terms are skipped. Rows are deduplicated by id,
        keeping the one whose sorted term array comes first.
        """
        indexed = approx_semi_join(self._table.read([_INDEXED]), reviews, "review_id")
        terms = F.sort_array(
            stop_word_filter(stop_words)(
                tokens(F.concat_ws(" ", "title", "review_text"))
            )
        )
        unindexed = reviews.join(indexed, "review_id", "left_anti")
        tokenized = unindexed.select(
            "review_id", "product_id", evaluate_once(terms).alias("terms")
        )
        deduplicated = top_k(
            tokenized.filter(F.size("terms") > 0),
            ["review_id"],
            ["terms", "product_id"],
            1,
        ).drop("rank")
        new_reviews, metrics = materialize_with_metrics(
            deduplicated.withColumn("length", F.size("terms")),
            reviews=F.count("*"),
            terms=F.sum("length"),
        )
        if metrics["reviews"]:
            # The appended null element produces the marker row.
            postings = new_reviews.select(
                "*", F.inline(F.array_append(_count_terms(F.col("terms")), None))
            )
            n_reviews, n_terms = self._totals()
            self._table.append(
                postings,
                reviews=n_reviews + metrics["reviews"],
                terms=n_terms + metrics["terms"],
            )
        release(new_reviews)
        return metrics["reviews"]

    def _postings(self, query_terms: DataFrame) -> DataFrame:
        """Read the postings for the terms in ``query_terms``."""
        candidates = self._table.read(self._table.parts_of(query_terms))
        filter_terms = [
            term
            for (term,) in query_terms.select("term")
            .distinct()
            .take(_TERMS_IN_FILTER + 1)
        ]
        if len(filter_terms) <= _TERMS_IN_FILTER:
            return candidates.filter(F.col("term").isin(filter_terms))
        return semi_join(candidates, query_terms, "term")

    def search(
        self, searches: DataFrame, k: int = 30, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return the ``k`` most relevant reviews for the ``keyword`` of each ``search_id``.

        A review matches if it contains any term of the keyword, and ``total_hits`` counts all matches.
        ``rank`` orders by ``score`` rounded to nine decimals, breaking ties by lowest ``review_id``.
        ``k1`` controls term frequency saturation and ``b`` controls document length normalization.
        Keywords with the same terms are scored once.
        """
        queries = materialize(
            searches.select(
                "search_id", F.sort_array(distinct_tokens("keyword")).alias("query")
            )
        )
        query_terms = (
            queries.select("query").distinct().withColumn("term", F.explode("query"))
        )
        postings = self._postings(query_terms)
        n_reviews, n_terms = self._totals()
        idf = F.log(1 + (n_reviews - F.col("count") + 0.5) / (F.col("count") + 0.5))
        weights = query_terms.join(postings.groupBy("term").count(), "term").select(
            "query", "term", idf.alias("rarity")
        )

        relative_length = F.col("length") / (n_terms / n_reviews if n_reviews else 1.0)
        tf_weight = (
            (k1 + 1)
            * F.col("occurrences")
            / (F.col("occurrences") + k1 * (1 - b + b * relative_length))
        )
        by_match = attach(postings, weights, ["term"]).groupBy(
            "query", "review_id", "product_id"
        )
        matches = materialize(
            by_match.agg(F.sum(F.col("rarity") * tf_weight).alias("score"))
        )
        top_matches = top_k(
            matches, ["query"], [F.round("score", 9).desc(), "review_id"], k
        )
        hit_counts = matches.groupBy("query").agg(F.count("*").alias("total_hits"))
        results = queries.join(top_matches.join(hit_counts, "query"), "query")
        return results.select(
            "search_id", "review_id", "rank", "product_id", "score", "total_hits"
        )
