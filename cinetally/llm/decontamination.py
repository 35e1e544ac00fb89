"""Detect benchmark contamination in documents using only DataFrame functions.

A benchmark item has leaked if it is similar to a sliding window of a document with the same word count. A document
shorter than the item is a single window. Similarity is the weighted Jaccard index of their shingle multisets.
Shingles are IDF-weighted, so boilerplate instructions shared between items do not count as a leak.

1. Prefilter. A matching window must contain benchmark shingles worth most of an item's weight. One scan finds
   the text segments that do; this has no false negatives and prunes the rest of the corpus from later steps.
2. Fingerprint. Compute a SimHash for every window in those segments from prefix sums of its bit votes.
3. Search. Use a multi-index to find all items of the target length within a Hamming radius of each window.
4. Verify. Filter the candidate (window, item) pairs by exact similarity.

Texts are keyed by their digest throughout, so duplicate documents are checked once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm import simhash
from cinetally.llm.documents import text_or_empty, join_document_results
from cinetally.llm.simhash import HammingIndex
from cinetally.operators.joins import JoinType, lookup_join, salted_join
from cinetally.session import shuffle_partitions
from cinetally.workspace import materialize_table

# The benchmark shingle tables have only a few numeric columns, so this many rows take about 100 MB.
MAX_BROADCAST_SHINGLES = 2_000_000
# Composite key of a segment ("stretch"): a range of window start positions for one text and window length.
_STRETCH = ["key", "n_words", "stretch"]


@dataclass(frozen=True)
class LeakRule:
    """Leak detection settings.

    Words are lowercased runs of letters and digits. An item shorter than ``shingle_words`` is a single shingle.

    Exact copies of an item are always detected. A window exactly at the default ``threshold`` falls within the
    default Hamming radius with 99% probability, and recall is higher for more similar windows.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    index: HammingIndex = HammingIndex()

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle holds at least one word"
            )

    @property
    def width(self) -> Column:
        """Number of words per shingle for windows of ``n_words``."""
        return F.least("n_words", F.lit(self.shingle_words))

    @property
    def span(self) -> Column:
        """Number of shingles in a window of ``n_words``."""
        return F.col("n_words") - self.width + 1

    def shingle(self, width: Column) -> Column:
        """Hash ``width`` consecutive ``words`` starting at ``position``."""
        offsets = range(self.shingle_words)
        return F.xxhash64(
            *[
                F.when(width > offset, F.get("words", F.col("position") + offset))
                for offset in offsets
            ]
        )


def find_leaks(
    docs: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``leaks`` of items in ``benchmark_df`` (``item_id``, ``text``).

    Each leak contains the ``item_id`` and the zero-based ``start``, ``n_words``, ``similarity`` and Hamming
    ``distance`` of the most similar window, with ties broken by earliest start. Leaks are sorted by item. Items
    with identical words are deduplicated, keeping the smallest id.

    Documents with null text or no words have no leaks, and such benchmark items are skipped. Document ids are only
    passed through, so they may be duplicated or null. Other columns are ignored. An empty benchmark produces no
    leaks, and an empty ``docs`` produces no rows.
    """
    keyed_df = docs.select("doc_id", _text_key().alias("key"))
    joined_df = join_document_results(
        keyed_df, F.col("key"), _find_leaks_by_text(docs, benchmark_df, rule)
    )
    return joined_df.select("row.doc_id", F.coalesce("leaks", F.array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_leaks`` detects no leaks, with all columns unchanged."""
    contaminated_df = _find_leaks_by_text(docs, benchmark_df, rule).select(
        "key", F.lit(True).alias("leaks")
    )
    return (
        join_document_results(docs, _text_key(), contaminated_df)
        .where(F.isnull("leaks"))
        .select("row.*")
    )


def _text_key() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).substr(1, 16)


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _explode_positions(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last))).alias("position")


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Shingle index of a benchmark.

    ``terms`` holds ``repeats`` and ``weight`` per (``item``, ``shingle``); ``items`` holds the per-item aggregates.
    """

    items: DataFrame
    terms: DataFrame
    weights: DataFrame
    widths: list[int]
    top_weight: int
    is_small: bool

    @classmethod
    def of(cls, benchmark_df: DataFrame, rule: LeakRule) -> _BenchmarkIndex:
        texts_df = materialize_table(
            benchmark_df.groupBy(_tokenize().alias("words"))
            .agg(F.min("item_id").alias("item_id"))
            .select(
                "*",
                F.size("words").alias("n_words"),
                F.monotonically_increasing_id().alias("item"),
            )
            .where(F.col("n_words") > 0)
        )
        n_items, n_shingles, widths = texts_df.agg(
            F.count("*"), F.sum(rule.span), F.collect_set(rule.width)
        ).first()
        term_counts_df = (
            texts_df.select("*", _explode_positions(F.lit(0), rule.span - 1))
            .groupBy(
                "item", "item_id", "n_words", rule.shingle(rule.width).alias("shingle")
            )
            .agg(F.count("*").alias("repeats"))
        )
        # Inverse document frequency as an integer bit length, which keeps all sums exact.
        idf = F.length(F.bin(F.floor(n_items / F.count("*"))))
        weights_df = materialize_table(
            term_counts_df.groupBy("shingle").agg(idf.alias("weight"))
        )
        can_broadcast = (n_shingles or 0) <= MAX_BROADCAST_SHINGLES
        terms_df = materialize_table(
            _join_lookup_table(
                term_counts_df, weights_df, ["shingle"], "item", can_broadcast
            )
        )
        weighted_df = terms_df.withColumn("mass", F.col("weight") * F.col("repeats"))
        vote_sums = F.array(*map(F.sum, simhash.bit_votes("shingle", "mass")))
        items_df = weighted_df.groupBy("item", "item_id", "n_words").agg(
            F.sum("mass").alias("item_weight"),
            simhash.fingerprint(vote_sums).alias("fingerprint"),
        )
        return cls(
            materialize_table(items_df),
            terms_df,
            weights_df,
            sorted(widths),
            n_items.bit_length(),
            can_broadcast,
        )


def _join_lookup_table(
    df: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    spread_by: str,
    can_broadcast: bool,
    how: JoinType = "inner",
) -> DataFrame:
    return (
        df.join(F.broadcast(table), join_keys, how)
        if can_broadcast
        else salted_join(df, table, join_keys, spread_by, how)
    )


def _find_leaks_by_text(
    docs: DataFrame, benchmark_df: DataFrame, rule: LeakRule
) -> DataFrame:
    benchmark = _BenchmarkIndex.of(benchmark_df, rule)
    texts_df = docs.select(
        _text_key().alias("key"), "text", F.spark_partition_id().alias("origin")
    )
    segments_df = materialize_table(_find_candidate_segments(texts_df, benchmark, rule))
    shingles_df = materialize_table(
        _explode_segment_shingles(segments_df, texts_df, benchmark, rule)
    )
    windows_df = materialize_table(_fingerprint_windows(shingles_df, rule))
    candidates_df = rule.index.search(
        windows_df, benchmark.items, ["n_words"], spread_by="key"
    )
    leak = F.struct(
        "item_id",
        "start",
        F.col("window_words").alias("n_words"),
        "similarity",
        "distance",
    )
    return materialize_table(
        _verify_candidates(candidates_df, shingles_df, benchmark, rule)
        .groupBy("key", "item")
        .agg(F.min_by(leak, F.struct(-F.col("similarity"), "start")).alias("leak"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    )


def _find_candidate_segments(
    texts_df: DataFrame, benchmark: _BenchmarkIndex, rule: LeakRule
) -> DataFrame:
    """Return, for each text, the segments (``stretches``) in which a window could match an item.

    For windows of s shingles, segment i covers start positions i * s to i * s + s - 1, so each shingle belongs to
    two segments. Weights are summed across duplicate texts, which can only add false positives.
    """
    benchmark_shingles_df = (
        benchmark.terms.join(benchmark.items.select("item", "item_weight"), "item")
        .groupBy("shingle", "weight", "n_words")
        .agg(F.min("item_weight").alias("item_weight"))
    )
    width = F.col("width")
    shingles_df = (
        texts_df.select("key", "origin", _tokenize().alias("words"))
        .withColumn("width", F.explode(F.lit(benchmark.widths).cast("array<int>")))
        .select("*", _explode_positions(F.lit(0), F.size("words") - width))
        .select("key", "origin", "position", rule.shingle(width).alias("shingle"))
    )
    segment_id = F.floor(F.col("position") / rule.span).cast("int")
    return (
        _join_lookup_table(
            shingles_df,
            materialize_table(benchmark_shingles_df),
            ["shingle"],
            "origin",
            benchmark.is_small,
        )
        .withColumn(
            "stretch",
            F.explode(F.sequence(F.greatest(segment_id - 1, F.lit(0)), segment_id)),
        )
        .groupBy(*_STRETCH)
        .agg((F.sum("weight") / F.min("item_weight")).alias("best_possible"))
        .where(F.col("best_possible") >= rule.threshold)
        .groupBy("key")
        .agg(F.collect_list(F.struct("n_words", "stretch")).alias("stretches"))
    )


def _explode_segment_shingles(
    segments_df: DataFrame,
    texts_df: DataFrame,
    benchmark: _BenchmarkIndex,
    rule: LeakRule,
) -> DataFrame:
    """Return one row per shingle per segment. Shingles not in the benchmark are weighted as if found in one item."""
    segment_start = F.col("stretch") * rule.span
    window_words = F.least("n_words", F.size("words")).alias("window_words")
    shingles_df = (
        lookup_join(texts_df, segments_df, ["key"], spread_by="origin")
        .drop("origin")
        .distinct()
        .select("key", "stretches", _tokenize().alias("words"))
        .select("key", "words", F.inline("stretches"))
        .select(
            "*",
            _explode_positions(
                segment_start,
                F.least(
                    segment_start + 2 * rule.span - 2, F.size("words") - rule.width
                ),
            ),
        )
        .select(
            *_STRETCH,
            window_words,
            "position",
            rule.shingle(rule.width).alias("shingle"),
        )
    )
    weighted_df = _join_lookup_table(
        shingles_df, benchmark.weights, ["shingle"], "key", benchmark.is_small, "left"
    )
    return weighted_df.fillna({"weight": benchmark.top_weight})


def _repartition_by_segment(df: DataFrame) -> DataFrame:
    """Repartition explicitly: the rows are small but compute-heavy, so Spark would otherwise use too few tasks."""
    return df.repartition(shuffle_partitions(df.sparkSession), *_STRETCH)


def _fingerprint_windows(shingles_df: DataFrame, rule: LeakRule) -> DataFrame:
    """Compute the ``start``, ``window_words``, ``fingerprint`` and ``window_weight`` of every sliding window.

    A window's sums are the prefix sums at its last shingle minus those one window length earlier. The earlier row
    is fetched with ``lag`` after partitioning by position modulo the window length.
    """
    cumulative_window = (
        Window.partitionBy(*_STRETCH)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    strided_window = Window.partitionBy(
        *_STRETCH, F.col("position") % rule.span
    ).orderBy("position")
    prefix_sums = F.array(
        *[
            F.sum(vote).over(cumulative_window)
            for vote in simhash.bit_votes("shingle", "weight")
        ]
    )
    vote_sums = F.coalesce(
        F.zip_with("tallies", "earlier_tallies", lambda curr, prev: curr - prev),
        "tallies",
    )
    return (
        _repartition_by_segment(shingles_df)
        .withColumns(
            {
                "tallies": prefix_sums,
                "weight_so_far": F.sum("weight").over(cumulative_window),
            }
        )
        .select(
            *_STRETCH,
            "window_words",
            "tallies",
            F.lag("tallies").over(strided_window).alias("earlier_tallies"),
            (
                F.col("weight_so_far")
                - F.lag("weight_so_far", 1, 0).over(strided_window)
            ).alias("window_weight"),
            (F.col("position") + rule.width - F.col("window_words")).alias("start"),
        )
        .where(F.col("start") >= F.col("stretch") * rule.span)
        .select(
            *_STRETCH,
            "start",
            "window_words",
            "window_weight",
            simhash.fingerprint(vote_sums).alias("fingerprint"),
        )
    )


def _verify_candidates(
    candidates_df: DataFrame,
    shingles_df: DataFrame,
    benchmark: _BenchmarkIndex,
    rule: LeakRule,
) -> DataFrame:
    """Return the candidates whose exact ``similarity`` meets the threshold."""
    terms_df = benchmark.terms.select("item", "shingle", "repeats")
    in_window = F.col("position").between(
        F.col("start"), F.col("start") + rule.span - 1
    )
    window_shingles_df = (
        _repartition_by_segment(candidates_df)
        .join(_repartition_by_segment(shingles_df.drop("window_words")), _STRETCH)
        .where(in_window)
    )
    intersection = F.sum(F.least("count", "repeats") * F.col("weight"))
    return (
        _join_lookup_table(
            window_shingles_df, terms_df, ["item", "shingle"], "key", benchmark.is_small
        )
        .groupBy(*candidates_df.columns, "shingle", "weight", "repeats")
        .count()
        .groupBy(*candidates_df.columns)
        .agg(
            (
                intersection
                / (F.col("window_weight") + F.col("item_weight") - intersection)
            ).alias("similarity")
        )
        .where(F.col("similarity") >= rule.threshold)
    )
