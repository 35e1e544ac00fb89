"""Cluster near-duplicate documents by their word shingle sets, using a MinHash LSH forest.

Documents with identical sets are collapsed into one node, so exact duplicates add no further cost. Candidate pairs
are verified against their full sets in three passes, each skipping pairs already connected by earlier edges:

1. each node's top few neighbours in the forest;
2. the remaining forest neighbours;
3. among nodes in dense (``crowded``) subtrees, where the forest does not generate all pairs, the pairs that
   exact overlap bounds cannot prune.

A large near-duplicate group therefore costs a few comparisons per member, and dense subtrees lose no edges.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm import arrays
from cinetally.llm.documents import row_key, join_document_results
from cinetally.llm.lsh_forest import LshForest
from cinetally.llm.word_blocks import (
    PackedCorpus,
    WordBlock,
    window_fingerprints,
    window_starts,
)
from cinetally.operators.components import connected_components
from cinetally.operators.joins import (
    ROWS_PER_SALT_MANY_TO_MANY,
    lookup_join,
    salted_join,
)
from cinetally.operators.topk import best_per_key
from cinetally.workspace import materialize_table

# A node id is its block number followed by this many bits for its row index within the block.
_ROW_BITS = 24
_FIRST_WAVE_PAIRS = 2
# A set's parity bitmap is stored as separate long columns, which a join compares much faster than an array.
_PARITY = [f"parity_{i}" for i in range(16)]


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs``.

    Each document is represented by the 64-bit fingerprints of its distinct shingles of ``shingle_words`` words,
    with ASCII letters lowercased. A shorter text forms one shingle. Documents are connected if the Jaccard
    similarity of their sets is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and that document is kept. For a threshold below 0.75, use a forest with more trees or less depth.

    A null text or one without words has an empty set and matches nothing. Rows that share an id are
    evaluated independently on their own text. ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle holds at least one word"
        )
    corpus = PackedCorpus.of(docs, lower_case=True)
    sketches = materialize_table(
        corpus.map(
            partial(_sketch_block, shingle_words=shingle_words, forest=forest),
            f"doc_id {corpus.id_type}, node long, n_shingles long, digest binary, signature array<short>",
        )
    )
    nodes = materialize_table(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.first("signature").alias("signature"),
        )
    )
    components = _cluster_nodes(
        corpus,
        nodes,
        Fraction(threshold).limit_denominator(10_000),
        shingle_words,
        forest,
    )
    members = materialize_table(
        nodes.select("node", "digest", "first_id").join(components, "node")
    )
    component_ids = materialize_table(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    clustered = lookup_join(
        members, component_ids, ["component"], spread_by="node"
    ).select("digest", "component_id")
    id_by_digest = nodes.join(clustered, "digest", "left").select(
        "digest", F.coalesce("component_id", "first_id").alias("id")
    )
    doc_digests = sketches.select("doc_id", "node", "n_shingles", "digest")
    return (
        salted_join(doc_digests, id_by_digest, ["digest"], spread_by="node", how="left")
        .select(
            "doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("component_id")
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text and then
    by the values of the other columns. Rows without words are always kept.
    """
    groups = find_near_duplicate_groups(
        docs.select(row_key().alias("doc_id"), "text"), threshold, shingle_words
    )
    keep_flags = materialize_table(
        groups.where(F.col("n_shingles") > 0)
        .groupBy(F.col("doc_id").alias("key"), "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
        .drop("count")
    )
    flagged_docs = join_document_results(docs, row_key(), keep_flags)
    deduplicated_ties = best_per_key(
        flagged_docs.where("kept"), ["key"], [F.col("row").cast("string")]
    )
    return (
        flagged_docs.where(F.isnull("kept"))
        .unionByName(deduplicated_ties)
        .select("row.*")
    )


def _shingle_sets(
    block: WordBlock, rows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles of the selected documents in a block, and the count per document."""
    lengths = block.lengths[rows]
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    words = np.zeros(padded_lengths.sum(), np.uint64)
    positions = arrays.concat_ranges(
        arrays.lengths_to_offsets(block.lengths)[rows], lengths
    )
    words[
        arrays.concat_ranges(arrays.lengths_to_offsets(padded_lengths)[:-1], lengths)
    ] = block.word_fingerprints()[positions]
    shingles = window_fingerprints(words, window_starts(padded_lengths, width), width)
    counts = np.maximum(padded_lengths - width + 1, 0)
    for doc_shingles in np.split(shingles, np.cumsum(counts)):
        doc_shingles.sort()
    doc_idx = arrays.row_numbers(counts)
    distinct, _ = arrays.find_runs(shingles, doc_idx)
    return shingles[distinct], np.bincount(doc_idx[distinct], minlength=len(rows))


def _sketch_block(
    block: WordBlock, shingle_words: int, forest: LshForest
) -> pa.RecordBatch:
    rows = np.arange(len(block.lengths))
    shingles, sizes = _shingle_sets(block, rows, shingle_words)
    signatures = forest.signatures(shingles, sizes)
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "node": (block.number << _ROW_BITS) + rows,
            "n_shingles": sizes,
            "digest": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
            ],
            "signature": arrays.list_array(
                signatures.reshape(-1), np.full(len(rows), forest.hashes)
            ),
        }
    )


def _build_full_shingle_sets(
    block: WordBlock, wanted: pa.Table, shingle_words: int
) -> pa.RecordBatch:
    """Build each requested node's ``shingles`` and parity bitmap, in which every shingle toggles one bit."""
    nodes = wanted["node"].to_numpy()
    shingles, sizes = _shingle_sets(
        block, nodes - (block.number << _ROW_BITS), shingle_words
    )
    shingles = shingles.view(np.int64)
    parity = np.zeros((len(_PARITY), len(nodes)), np.int64)
    np.bitwise_xor.at(
        parity,
        ((shingles >> 6) % len(_PARITY), arrays.row_numbers(sizes)),
        1 << (shingles & 63),
    )
    columns = [
        nodes,
        wanted["crowded"].combine_chunks(),
        arrays.list_array(shingles, sizes),
        *parity,
    ]
    return pa.record_batch(columns, names=["node", "crowded", "shingles", *_PARITY])


def _cluster_nodes(
    corpus: PackedCorpus,
    nodes: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    forest: LshForest,
) -> DataFrame:
    """Return the ``component`` of every ``node`` with at least one edge."""
    signatures = nodes.select("node", "signature")
    leaves = materialize_table(forest.neighbours(signatures))
    candidates = materialize_table(
        _find_candidate_pairs(
            leaves, signatures, forest.least_agreement(float(threshold))
        )
    )
    requested_nodes = (
        candidates.select(
            F.explode(F.array("a", "b")).alias("node"), F.lit(False).alias("crowded")
        )
        .union(leaves.where("crowded").select("node", "crowded"))
        .groupBy("node")
        .agg(F.max("crowded").alias("crowded"))
        .withColumn("block", F.shiftright("node", _ROW_BITS))
    )
    schema = "node long, crowded boolean, shingles array<long>, " + ", ".join(
        f"{name} long" for name in _PARITY
    )
    sets = materialize_table(
        corpus.deliver(
            requested_nodes,
            partial(_build_full_shingle_sets, shingle_words=shingle_words),
            schema,
        )
    )

    edges = _confirm(_top_pairs_per_node(candidates), sets, threshold)
    components = _compute_components(edges)
    for generate_pairs in (
        partial(_filter_cross_component_pairs, candidates),
        partial(_prefix_filter_pairs, sets.where("crowded"), threshold),
    ):
        new_edges = _confirm(generate_pairs(components), sets, threshold)
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = _compute_components(edges)
    return components


def _canonical_pair(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _find_candidate_pairs(
    leaves: DataFrame, signatures: DataFrame, min_agreement: float
) -> DataFrame:
    """Return neighbour pairs with enough matching hashes. Neighbours per node are bounded, so there are no hot keys."""
    pairs = (
        leaves.select("node", F.explode("neighbours").alias("other"))
        .select(*_canonical_pair("node", "other"))
        .distinct()
    )
    matching_hashes = F.array_remove(
        F.zip_with("of_a", "of_b", lambda x, y: x == y), False
    )
    return (
        pairs.join(signatures.toDF("a", "of_a"), "a")
        .join(signatures.toDF("b", "of_b"), "b")
        .select("a", "b", F.size(matching_hashes).alias("agreement"))
        .where(F.col("agreement") >= min_agreement)
    )


def _top_pairs_per_node(candidates: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("agreement"), F.xxhash64("a", "b"))
    )
    ranked_pairs = candidates.withColumn(
        "node", F.explode(F.array("a", "b"))
    ).withColumn("place", rank)
    return (
        ranked_pairs.where(F.col("place") <= _FIRST_WAVE_PAIRS)
        .select("a", "b")
        .distinct()
    )


def _meets_similarity_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold in exact integer arithmetic, given two sets' overlap and the sum of their sizes."""
    return (
        overlap.cast("long") * threshold.denominator
        >= (total_size.cast("long") - overlap) * threshold.numerator
    )


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    pairs = materialize_table(pairs.select("a", "b"))
    if pairs.isEmpty():
        return pairs
    joined = pairs
    for side, other_side in ("ab", "ba"):
        side_sets = sets.select(
            F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")
        )
        degrees = pairs.groupBy(side).count()
        joined = salted_join(
            joined,
            side_sets,
            [side],
            other_side,
            rows_per_salt=ROWS_PER_SALT_MANY_TO_MANY,
            key_sizes=degrees,
        )
    is_similar = _meets_similarity_threshold(
        F.size(F.array_intersect("of_a", "of_b")),
        F.size("of_a") + F.size("of_b"),
        threshold,
    )
    return materialize_table(joined.where(is_similar).select("a", "b"))


def _compute_components(edges: DataFrame) -> DataFrame:
    groups = edges.select(F.array("a", "b").alias("members"))
    return materialize_table(connected_components(groups).toDF("node", "component"))


def _with_component(
    df: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    return df.join(components.toDF(node, name), node, "left").withColumn(
        name, F.coalesce(name, node)
    )


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    labelled_pairs = _with_component(
        _with_component(pairs, components, "a", "of_a"), components, "b", "of_b"
    )
    return labelled_pairs.where(F.col("of_a") != F.col("of_b"))


def _prefix_filter_pairs(
    sets: DataFrame, threshold: Fraction, components: DataFrame
) -> DataFrame:
    """Use prefix filtering to find all cross-component pairs of ``sets`` that could meet the threshold.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the shorter suffix starting
    at their first common shingle (Xiao, Wang, Lin and Yu, 2008). For each shingle, only nodes outside its
    largest component probe for matches, so a component is never paired with itself. A second bound prunes most
    remaining pairs: the symmetric difference of two sets is at least the Hamming distance of their parity bitmaps.
    """
    prefixes = materialize_table(
        _with_component(
            _extract_prefixes(sets, threshold), components, "node", "component"
        )
    )
    shingle_stats = materialize_table(
        prefixes.groupBy("shingle", "component")
        .agg(F.count("*").alias("nodes"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.sum("nodes").alias("nodes"),
            F.min("smallest").alias("smallest"),
            F.max(F.struct("nodes", "component"))["component"].alias("largest"),
            F.count("*").alias("components"),
        )
        .where(F.col("components") > 1)
    )
    entries = materialize_table(
        salted_join(
            prefixes,
            shingle_stats,
            ["shingle"],
            "node",
            key_sizes=shingle_stats.select("shingle", "nodes"),
        )
        .where(
            _meets_similarity_threshold(
                F.col("remaining"), F.col("size") + F.col("smallest"), threshold
            )
        )
        .select(
            "shingle",
            "node",
            "component",
            "size",
            "remaining",
            F.expr("component <> largest").alias("stray"),
        )
        .join(sets.select("node", *_PARITY), "node")
    )
    probe_aliases = {
        name: f"other_{name}" for name in entries.columns if name != "shingle"
    }
    probe_entries = entries.where("stray").withColumnsRenamed(probe_aliases)
    total_size = F.col("size") + F.col("other_size")
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(probe_aliases[name])))
        for name in _PARITY
    )
    return (
        salted_join(
            entries,
            probe_entries,
            ["shingle"],
            "node",
            rows_per_salt=ROWS_PER_SALT_MANY_TO_MANY,
        )
        .where(~F.col("stray") | (F.col("component") < F.col("other_component")))
        .where(
            _meets_similarity_threshold(
                F.least("remaining", "other_remaining"), total_size, threshold
            )
        )
        .where(
            _meets_similarity_threshold(
                F.shiftright(total_size - hamming_distance, 1), total_size, threshold
            )
        )
        .select(*_canonical_pair("node", "other_node"))
        .distinct()
    )


def _extract_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's rarest shared shingles whose ``remaining`` suffix is long enough to meet the threshold."""
    entries = sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_counts = materialize_table(
        entries.groupBy("shingle").count().where(F.col("count") > 1)
    )
    remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    return (
        salted_join(
            entries, shared_counts, ["shingle"], "node", key_sizes=shared_counts
        )
        .select("node", "shingle", "size", remaining.alias("remaining"))
        .where(
            _meets_similarity_threshold(
                F.col("remaining"), F.col("size") + F.col("remaining"), threshold
            )
        )
    )
