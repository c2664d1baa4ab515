"""An exact set-similarity self-join of terms, based on the texts they occur in.

Two terms are linked if both their co-occurrence count and their Jaccard similarity meet a threshold.
Pairing all terms of every text would be quadratic, so three lossless filters prune the pairs
(based on Bayardo et al., 2007):

* Deduplication: terms that occur in exactly the same texts are linked directly and share one representative.
* Size filtering: terms whose frequencies differ too much to reach the similarity threshold are never joined.
* Prefix filtering: each term skips its longest texts, provided those alone could not produce a link.
  Only the pairs that can still qualify are then verified against the skipped texts.

Near-duplicates of a long text defeat all three filters. However, only connectivity is needed, not
every link, so each term in such a dense text is first compared with a few MinHash bucket leaders.
Pairs within a text's largest resulting group are then excluded from the self-join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.bits import set_fingerprint
from earshot.graphs.components import connected_components
from earshot.operators.joins import attach
from earshot.workspace import materialize, materialize_with_metrics

# The terms of a text longer than about 8 KB are salted across several join keys.
_UNSHARDED_LENGTH_CLASS = 12
# A text is dense if more than this many of its terms remain after prefix filtering.
DENSE_TEXT_THRESHOLD = 256
_LEADERS_PER_TERM = 4


def _build_vocabulary(postings: DataFrame, min_together: int, one_in: int) -> DataFrame:
    """Return one row per term that is frequent enough to be linked.

    ``n`` is its frequency, ``twin`` is the representative of all terms with the same set of texts,
    and ``skipped`` counts its texts above the ``cutoff`` length class.
    """
    by_length = postings.groupBy("term", "length_class").agg(
        F.sum("copies").alias("texts"), set_fingerprint("text_id").alias("fingerprint")
    )
    term_window = Window.partitionBy("term")
    longer_window = term_window.orderBy(F.desc("length_class")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    length_classes = by_length.withColumns(
        {
            "n": F.sum("texts").over(term_window),
            "longer": F.coalesce(F.sum("texts").over(longer_window), F.lit(0)),
        }
    )
    can_skip_longer = (F.col("longer") < min_together) | (
        F.col("longer") * one_in < F.col("n")
    )
    terms = (
        length_classes.filter(F.col("n") >= min_together)
        .groupBy("term", "n")
        .agg(
            F.min(F.when(can_skip_longer, F.col("length_class"))).alias("cutoff"),
            F.max(F.when(can_skip_longer, F.col("longer"))).alias("skipped"),
            set_fingerprint("fingerprint").alias("fingerprint"),
        )
    )
    representatives = terms.groupBy("fingerprint").agg(F.min("term").alias("twin"))
    return attach(terms, representatives, ["fingerprint"]).drop("fingerprint")


def _frequency_band(one_in: int, shift: Column | float = 0) -> Column:
    """Return the term's logarithmic frequency band.

    Bands are wider than the maximum frequency ratio, so linked terms fall in the same or adjacent bands.
    """
    return F.floor(F.log(one_in + 0.5, "n") + shift)


def _find_cooccurrences(
    pairs: DataFrame, probes: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return one row per pair and text in the ``probes`` of ``a`` that also contains ``b``.

    ``together`` holds the text's number of copies.
    """
    pair_probes = attach(
        probes.selectExpr("term AS a", "text_id", "copies AS together"), pairs, ["a"]
    )
    return pair_probes.join(
        postings.selectExpr("term AS b", "text_id"), ["b", "text_id"], "left_semi"
    ).drop("text_id")


def _filter_strong_links(
    pair_counts: DataFrame, meets_thresholds: Callable[[Column], Column]
) -> DataFrame:
    totals = pair_counts.groupBy("a", "b", "n_sum").agg(
        F.sum("together").alias("together")
    )
    return totals.filter(meets_thresholds(F.col("together"))).select("a", "b")


def _find_leader_pairs(postings: DataFrame, one_in: int) -> DataFrame:
    """Pair each term ``a`` with the leaders ``b`` of its MinHash buckets.

    A leader is the rarest term in a bucket and frequency band. Bands are shifted for each hash seed
    so that no single band boundary splits a group.
    """
    minhashes = F.array(
        *(
            F.min(F.xxhash64(F.lit(seed), "text_id"))
            for seed in range(_LEADERS_PER_TERM)
        )
    )
    signatures = postings.groupBy("term").agg(
        F.sum("copies").alias("n"), minhashes.alias("minima")
    )
    bucketed = signatures.select(
        "term", "n", F.posexplode("minima").alias("seed", "minimum")
    )
    members = bucketed.withColumn(
        "band", _frequency_band(one_in, F.col("seed") / _LEADERS_PER_TERM)
    )
    leaders = members.groupBy("band", "minimum").agg(
        F.min(F.struct("n", "term")).alias("leader")
    )
    followers = attach(members, leaders, ["band", "minimum"]).filter(
        "term <> leader.term"
    )
    return followers.selectExpr(
        "term AS a", "leader.term AS b", "n + leader.n AS n_sum"
    ).distinct()


def _with_groups(
    prefix_postings: DataFrame, dense_postings: DataFrame, groups: DataFrame
) -> DataFrame:
    """Add each term's ``group`` and, for dense texts, ``major``: the group with the most terms in that text."""
    sizes = dense_postings.join(groups, "term").groupBy("text_id", "group").count()
    largest_groups = sizes.groupBy("text_id").agg(
        F.max(F.struct("count", "group"))["group"].alias("major")
    )
    grouped = prefix_postings.join(groups, "term", "left").withColumn(
        "group", F.coalesce("group", "term")
    )
    return grouped.join(materialize(largest_groups), "text_id", "left")


def _candidates(prefix_postings: DataFrame, one_in: int) -> DataFrame:
    """Generate candidate pairs ``a``, ``b`` of similar frequency from different groups.

    ``together`` counts their co-occurrences in the texts that neither term skips.
    """
    band = _frequency_band(one_in)
    shards = F.ceil(F.pow(2, F.col("length_class") - _UNSHARDED_LENGTH_CLASS))
    more_frequent = prefix_postings.withColumns(
        {
            "band": band,
            "shard": F.pmod(F.xxhash64("term"), shards),
            "in_major": F.expr("group <=> major"),
        }
    )
    less_frequent = (
        prefix_postings.withColumn("band", F.explode(F.array(band, band + 1)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), shards - 1)))
        .withColumn(
            "in_major",
            F.expr("explode(if(group <> major, array(false, true), array(false)))"),
        )
    )
    joined = less_frequent.alias("x").join(
        more_frequent.alias("y").hint("merge"), ["text_id", "band", "shard", "in_major"]
    )
    cross_group = joined.filter("x.group <> y.group")
    size_filtered = cross_group.filter(
        f"(x.n < y.n OR x.n = y.n AND x.term < y.term) AND y.n <= x.n * {one_in}"
    )
    # Co-occurrences are missed only above the lower cutoff, so that term goes first and its skipped count bounds them.
    x_first = F.expr(
        "x.cutoff < y.cutoff OR x.cutoff = y.cutoff AND x.skipped <= y.skipped"
    )
    return size_filtered.groupBy(
        F.when(x_first, F.col("x.term")).otherwise(F.col("y.term")).alias("a"),
        F.when(x_first, F.col("y.term")).otherwise(F.col("x.term")).alias("b"),
        F.when(x_first, F.col("x.skipped"))
        .otherwise(F.col("y.skipped"))
        .alias("skipped"),
        F.expr("x.n + y.n").alias("n_sum"),
    ).agg(F.sum("x.copies").alias("together"))


def find_strong_links(
    postings: DataFrame,
    min_together: int,
    one_in: int,
    crowd: int = DENSE_TEXT_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Link terms that share at least ``min_together`` texts and have a Jaccard similarity of at least ``1 / one_in``.

    ``postings`` has one row per ``term`` and ``text_id``, with the text's number of ``copies`` and its
    ``length_class``, the integer log2 of its size in bytes. It is scanned several times.

    Returns links ``a``, ``b`` that give the same connected components as the full set of links, and
    the term frequencies ``n``. The dense-text threshold ``crowd`` affects which links are returned,
    but not the components.
    """

    def meets_thresholds(overlap: Column) -> Column:
        return (overlap >= min_together) & (overlap * (one_in + 1) >= F.col("n_sum"))

    vocabulary = materialize(_build_vocabulary(postings, min_together, one_in))
    known_links = vocabulary.filter("term <> twin").selectExpr("term AS a", "twin AS b")
    enriched = postings.join(vocabulary.filter("term = twin"), "term")
    prefix_postings = enriched.filter("length_class <= cutoff")
    suffix_postings = enriched.filter("length_class > cutoff")

    # A text has at least as many bytes as terms, so short texts cannot be dense and need not be counted.
    terms_per_text = (
        prefix_postings.filter(F.col("length_class") >= crowd.bit_length() - 1)
        .groupBy("text_id")
        .count()
    )
    dense_texts, metrics = materialize_with_metrics(
        terms_per_text.filter(F.col("count") > crowd), texts=F.count("*")
    )
    if metrics["texts"]:
        dense_postings = materialize(
            prefix_postings.join(dense_texts, "text_id", "left_semi").select(
                "text_id", "term"
            )
        )
        term_postings = materialize(
            attach(postings, dense_postings.select("term").distinct(), ["term"])
        )
        leader_links = _filter_strong_links(
            _find_cooccurrences(
                _find_leader_pairs(term_postings, one_in), term_postings, term_postings
            ),
            meets_thresholds,
        )
        groups = materialize(
            connected_components(leader_links).selectExpr(
                "id AS term", "component AS group"
            )
        )
        prefix_postings = _with_groups(prefix_postings, dense_postings, groups)
        known_links = known_links.union(groups)
    else:
        prefix_postings = prefix_postings.withColumns(
            {"group": F.col("term"), "major": F.lit(None).cast("string")}
        )

    pairs = materialize(
        _candidates(prefix_postings, one_in).filter(
            meets_thresholds(F.col("together") + F.col("skipped"))
        )
    )
    suffix_matches = _find_cooccurrences(
        pairs.drop("together"), suffix_postings, postings
    )
    return _filter_strong_links(
        pairs.unionByName(suffix_matches), meets_thresholds
    ).union(known_links), vocabulary.select("term", "n")
