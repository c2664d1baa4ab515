"""Detect benchmark contamination in documents using only DataFrame operations.

A window is a sequence of consecutive document words with the same length (``size``) as some item.
Its SimHash fingerprint is looked up in a Hamming index of the items of that size, and each candidate
is verified by the weighted Jaccard similarity of the two shingle multisets. Shingles are weighted by
inverse document frequency (IDF) over the items, which down-weights templates shared by many items.

Windows are processed in tiles: groups of same-size windows that start within one window length of
each other. Fingerprints and similarities are running sums over a tile, so the cost of a quoted
passage is linear in its length. Two exact bounds prune most windows before fingerprinting:

- A matching window can miss only a little of the item's weight, so it must contain some of the
  item's anchors (its rarest shingles). Tiles with too few anchors are skipped.
- Shingles absent from the benchmark get the maximum weight, so a window's similarity cannot exceed
  the fraction of its shingles that occur in the benchmark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import evaluate_once
from earshot.llm.corpus import (
    document_key,
    pack_documents,
    unpack_documents,
    text_or_empty,
)
from earshot.llm.simhash import (
    BitWeightAccumulator,
    entries_per_item,
    build_hamming_index,
    join_within_radius,
)
from earshot.llm.sized import Limits
from earshot.operators.joins import attach, approx_semi_join
from earshot.session import get_parallelism
from earshot.workspace import materialize, materialize_with_metrics

# Unicode blocks of scripts written without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
# Listing lowercase ASCII letters first is purely a performance optimization.
_WORD_PATTERN = (
    rf"[a-z[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]++|[\p{{L}}\p{{N}}]"
)

_TILE_KEYS = ["owner", "size", "tile"]
# Tolerance that keeps floating-point rounding from pruning borderline candidates.
_EPSILON = 1e-9


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _window_deltas(shingles: DataFrame, first_start: Column) -> DataFrame:
    """Emit two rows per shingle: ``sign`` 1 at the ``start`` of the first window counting it, and -1 after the last."""
    deltas = F.stack(F.lit(2), first_start, F.lit(1), F.col("pos") + 1, F.lit(-1))
    return shingles.select("*", deltas.alias("start", "sign"))


@dataclass(frozen=True)
class _LeakSearch:
    """Contamination search for ``n_items`` items totalling ``n_words`` words, with distinct word counts ``sizes``."""

    n_items: int
    n_words: int
    sizes: list[int]
    shingle_words: int
    threshold: float
    radius: int
    limits: Limits

    @property
    def _top_weight(self) -> int:
        return self.n_items.bit_length()

    @property
    def _tally(self) -> BitWeightAccumulator:
        return BitWeightAccumulator.up_to(max(self.sizes) * self._top_weight)

    def _width(self) -> Column:
        """Return the shingle width in words. A window or item shorter than ``shingle_words`` is a single shingle."""
        return F.least("size", F.lit(self.shingle_words))

    def _span(self) -> Column:
        """Return the number of shingles per window, which is also the number of windows per tile."""
        return F.col("size") - self._width() + 1

    def _shingles(self, df: DataFrame, width: Column) -> DataFrame:
        """Explode ``words`` into shingles of ``width`` words, each with a zero-based ``pos`` and a ``shingle`` hash."""
        words, pos = F.col("words"), F.col("pos")
        positions = F.when(
            F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)
        )
        shingle = F.xxhash64(
            *(
                F.when(width > offset, words[pos + offset])
                for offset in range(self.shingle_words)
            )
        )
        return df.withColumn("pos", F.explode(positions)).withColumn("shingle", shingle)

    def run(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``owner``, ``item``, ``first_word``, ``distance`` and ``similarity`` for every matching window."""
        counts = materialize(self._item_shingles(items))
        weighted_count = F.col("n") * F.col("weight")
        bit_weights = [
            F.sum(bit_weight)
            for bit_weight in self._tally.votes(F.col("shingle"), weighted_count)
        ]
        fingerprints = counts.groupBy("item", "size").agg(
            F.sum(weighted_count).alias("item_total"),
            self._tally.fingerprint(bit_weights, F.sum(weighted_count)).alias(
                "fingerprint"
            ),
        )
        index = self.limits.joinable(
            build_hamming_index(fingerprints, self.radius),
            self.n_items * entries_per_item(self.radius),
        )
        weights = self.limits.lookup_table(
            counts.select("shingle", "weight").distinct()
        )

        tile_shingles = self._shingles(
            self._suspect_tiles(docs, materialize(self._anchors(counts))), self._width()
        )
        weighted_shingles = materialize(
            tile_shingles.drop("words").join(weights, "shingle", "left")
        )
        candidates = materialize(
            join_within_radius(self._windows(weighted_shingles), index, self.radius)
        )
        return self._verified(
            candidates,
            weighted_shingles,
            self.limits.joinable(counts["item", "shingle", "n"], self.n_words),
        )

    def _item_shingles(self, items: DataFrame) -> DataFrame:
        """Return each item's distinct shingles with count ``n``, ``weight`` and mean log word frequency ``usual``."""
        shingles = self._shingles(items.select("item", "size", "words"), self._width())
        words_in_shingle = F.slice("words", F.col("pos") + 1, self._width())
        exploded = shingles.withColumn("word", F.explode(words_in_shingle)).drop(
            "words"
        )
        by_shingle = attach(
            exploded, exploded.groupBy("word").count(), ["word"]
        ).groupBy("item", "size", "shingle")
        counts = by_shingle.agg(
            F.count_distinct("pos").alias("n"),
            F.avg(F.floor(F.log2("count"))).alias("usual"),
        )
        idf = F.least(
            F.floor(F.log2(self.n_items / F.count("*")) + _EPSILON) + 1,
            F.lit(self._top_weight),
        )
        return attach(
            counts, counts.groupBy("shingle").agg(idf.alias("weight")), ["shingle"]
        )

    def _anchors(self, counts: DataFrame) -> DataFrame:
        """Return each anchor's ``shingle``, ``size`` and ``weight``, and the anchor weight ``needed`` for a match."""
        weighted_count = F.col("n") * F.col("weight")
        by_item = Window.partitionBy("item")
        preceding_weight = (
            F.sum(weighted_count).over(
                by_item.orderBy(F.desc("weight"), "usual", "shingle")
            )
            - weighted_count
        )
        ranked = counts.withColumns(
            {"rarer": preceding_weight, "total": F.sum(weighted_count).over(by_item)}
        )
        max_missing_weight = (1 - self.threshold) * F.col("total")
        anchors = ranked.filter(
            F.col("rarer") <= max_missing_weight + self.threshold / 3 * F.col("total")
        )
        with_min_weight = anchors.withColumn(
            "needed",
            F.sum(weighted_count).over(by_item)
            - max_missing_weight
            - _EPSILON * F.col("total"),
        )
        return with_min_weight.groupBy("shingle", "size", "weight").agg(
            F.min("needed").alias("needed")
        )

    def _suspect_tiles(self, docs: DataFrame, anchors: DataFrame) -> DataFrame:
        """Return the tiles with enough anchor weight, along with the ``words`` their windows cover."""
        keyed_docs = docs.select(evaluate_once(document_key()).alias("owner"), "text")
        words = evaluate_once(_words()).alias("words")
        widths = F.lit(sorted({min(size, self.shingle_words) for size in self.sizes}))
        shingles = self._shingles(
            keyed_docs.select("owner", words).withColumn("width", F.explode(widths)),
            F.col("width"),
        )
        hits = approx_semi_join(shingles, anchors, "shingle").join(
            self.limits.joinable(anchors, self.n_words), "shingle"
        )
        tile_index = F.floor(F.col("pos") / self._span()).cast("int")
        tile_hits = hits.withColumn(
            "tile", F.explode(F.array(tile_index, tile_index - 1))
        ).filter("tile >= 0")
        candidate_tiles = (
            tile_hits.groupBy(*_TILE_KEYS)
            .agg((F.sum("weight") >= F.min("needed")).alias("dense"))
            .filter("dense")
        )
        candidate_docs = materialize(
            candidate_tiles.groupBy("owner").agg(
                F.collect_list(F.struct("size", "tile")).alias("tiles")
            )
        )

        texts = (
            approx_semi_join(keyed_docs, candidate_docs, "owner")
            .dropDuplicates(["owner"])
            .join(candidate_docs, "owner")
        )
        tiles = texts.select("owner", "tiles", words).select(
            "owner", "words", F.inline("tiles")
        )
        tile_words = F.slice(
            "words", F.col("tile") * self._span() + 1, self._span() + F.col("size") - 1
        )
        return tiles.select(*_TILE_KEYS, tile_words.alias("words"))

    def _windows(self, shingles: DataFrame) -> DataFrame:
        """Return the ``start``, ``total`` weight and ``fingerprint`` of each tile's candidate windows."""
        repartitioned = shingles.repartition(
            get_parallelism(shingles.sparkSession), *_TILE_KEYS
        )
        deltas = _window_deltas(
            repartitioned, F.greatest(F.col("pos") - self._span() + 1, F.lit(0))
        )
        sign = F.col("sign")
        running_spec = Window.partitionBy(*_TILE_KEYS).orderBy("start")
        weight = sign * F.coalesce("weight", F.lit(self._top_weight))
        delta_cols = [sign, F.when(F.isnull("weight"), 0).otherwise(sign), weight]
        delta_cols += self._tally.votes(F.col("shingle"), weight)
        by_start = deltas.filter(F.col("start") < self._span()).groupBy(
            *_TILE_KEYS, "start"
        )
        windows = by_start.agg(
            F.array(
                *(F.sum(F.sum(delta)).over(running_spec) for delta in delta_cols)
            ).alias("sums")
        )
        n_shingles, n_in_benchmark, total, *bit_weights = (
            F.col("sums")[i] for i in range(len(delta_cols))
        )
        is_complete = (n_shingles == self._span()) | F.expr("tile = 0 AND start = 0")
        candidates = windows.filter(
            is_complete & (n_in_benchmark >= (self.threshold - _EPSILON) * n_shingles)
        )
        fingerprint = self._tally.fingerprint(bit_weights, total).alias("fingerprint")
        return candidates.select(
            *_TILE_KEYS, "start", total.alias("total"), fingerprint
        )

    def _verified(
        self, candidates: DataFrame, shingles: DataFrame, item_counts: DataFrame
    ) -> DataFrame:
        """Filter by weighted Jaccard similarity. Only a shingle's first ``n`` occurrences in a window count as overlap."""
        pair_keys = [*_TILE_KEYS, "item"]
        shared_shingles = (
            candidates.select(*pair_keys)
            .distinct()
            .join(shingles, _TILE_KEYS)
            .join(item_counts, ["item", "shingle"])
        )
        positions = shared_shingles.groupBy(*pair_keys, "shingle", "weight", "n").agg(
            F.sort_array(F.collect_list("pos")).alias("all")
        )
        occurrences = positions.select("*", F.posexplode("all").alias("number", "pos"))
        nth_previous_pos = F.get("all", (F.col("number") - F.col("n")).cast("int"))
        deltas = _window_deltas(
            occurrences,
            F.greatest(nth_previous_pos + 1, F.col("pos") - self._span() + 1, F.lit(0)),
        )
        sweep_events = candidates.unionByName(
            deltas.selectExpr(*pair_keys, "start", "sign * weight AS change"), True
        )
        overlap = F.sum("change").over(Window.partitionBy(*pair_keys).orderBy("start"))
        scored = sweep_events.withColumn(
            "similarity", overlap / (F.col("total") + F.col("item_total") - overlap)
        )
        first_word = (F.col("tile") * self._span() + F.col("start")).alias("first_word")
        matches = scored.filter(F.col("similarity") >= self.threshold)
        return matches.select("owner", "item", first_word, "distance", "similarity")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 2,
    threshold: float = 0.7,
    radius: int = 15,
    limits: Limits = Limits(),
) -> DataFrame:
    """Find the best-matching window for each ``benchmark`` item (``item_id``, ``text``) that a document contains.

    Returns ``owner`` (the document key), ``doc_id``, ``item_id``, zero-based ``first_word``, ``n_words``,
    the fingerprints' Hamming ``distance`` and ``similarity``. Every window within ``radius`` bits of an
    item and with similarity of at least ``threshold`` is detected, so verbatim copies always are. With
    the defaults, an item of 13 or more words still meets the threshold if one word is changed. Ties go
    to the earliest window, and a document shorter than an item is treated as a single window.

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a
    word. Items shorter than a shingle must match in full, and items with no words never match. Items
    with identical words are deduplicated to the smallest id, and duplicate documents count once. Other
    columns are ignored, and the result is empty if either input is. Benchmark tables are broadcast if
    they fit within ``limits``; otherwise a shuffle join is used.
    """
    distinct_items = benchmark.groupBy(_words().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    nonempty_items = distinct_items.withColumn("size", F.size("words")).filter(
        "size > 0"
    )
    items, metrics = materialize_with_metrics(
        nonempty_items.withColumn("item", F.monotonically_increasing_id()),
        n=F.count("*"),
        words=F.sum("size"),
        sizes=F.collect_set("size"),
    )
    benchmark_stats = metrics["n"], metrics["words"] or 0, metrics["sizes"] or [1]
    search = _LeakSearch(*benchmark_stats, shingle_words, threshold, radius, limits)
    best_window = F.max_by(
        F.struct("first_word", "distance", "similarity"),
        F.struct("similarity", -F.col("first_word")),
    )
    best_matches = (
        search.run(docs, items)
        .groupBy("owner", "item")
        .agg(best_window.alias("window"))
    )
    item_lookup = limits.joinable(
        items.selectExpr("item", "item_id", "size AS n_words"), metrics["n"]
    )
    return best_matches.join(item_lookup, "item").select(
        "owner", "owner.doc_id", "item_id", "n_words", "window.*"
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag and the matched item count ``n_items`` to each row from ``find_leaks`` output.

    ``item_id`` and ``similarity`` describe the most similar item, with ties broken by the smallest id.
    For clean, empty or null text they are null and ``n_items`` is 0. These four columns overwrite
    existing columns of the same name. Empty input yields an empty DataFrame.
    """
    closest_item = F.min_by(
        "item_id", F.struct(-F.col("similarity"), F.isnull("item_id"), "item_id")
    ).alias("item_id")
    leak_summary = leaks.groupBy("owner").agg(
        F.count("*").alias("n"), closest_item, F.max("similarity").alias("similarity")
    )
    return unpack_documents(
        attach(
            pack_documents(docs, owner=document_key()), leak_summary, ["owner"], "left"
        ),
        contaminated=F.col("n").isNotNull(),
        n_items=F.coalesce("n", F.lit(0)),
        item_id=F.col("item_id"),
        similarity=F.col("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, leaving the remaining rows unchanged."""
    contaminated_keys = limits.lookup_table(leaks.select("owner").distinct())
    return unpack_documents(
        pack_documents(docs, owner=document_key()).join(
            contaminated_keys, "owner", "left_anti"
        )
    )
