"""Queries that apply the corpus operators to the tables in a data directory, replacing long outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm import chat_windows, exact_search, secret_scan, sentence_pieces
from cinetally.llm.decontamination import find_leaks
from cinetally.llm.documents import read_table, text_or_empty
from cinetally.llm.interpolated_lm import CorpusModel
from cinetally.llm.near_duplicates import find_near_duplicate_groups
from cinetally.llm.repeated_passages import remove_repeated_passages
from cinetally.llm.sharding import ShardTree, assign_shards
from cinetally.llm.toxicity import ToxicityModel, score_toxicity

# Storage overhead per document, in addition to its text.
_ID_BYTES = 8


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by the CRC-32 of the id string, which any tool can reproduce. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, 3)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, holding out the labels of one third of the documents for evaluation."""
    return ToxicityModel.fit(docs, labels.where(~_is_toxicity_holdout()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for the pattern-only kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus."""
    return CorpusModel.fit(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(0, 10)
    ).scores()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = F.col("toxic").cast("int")
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, find the top five other embeddings by inner product, quantized to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", exact_search.quantize("embedding", 256).alias("vector")
    )
    return exact_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assignment among 24 shards in two regions, and its shard after a 25th is added.

    The placement policy (``law``) is ``key``: it depends only on the id and the tree. Null text counts as zero bytes.
    """
    tree = ShardTree.even(regions=2, racks_per_region=3, shards_per_rack=4)
    last_shard = tree.shards[-1]
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    grown_shard = tree.grown(last_shard.region, last_shard.rack).shard_of(
        F.col("doc_id")
    )
    return assign_shards(manifest, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` into windows, parse them back, and compute digests for each conversation.

    SHA-256 has no partial aggregation, so this audit, unlike the formatting, collects each conversation into one row.
    """
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    windows = chat_windows.parse_windows(chat_windows.format_windows(turns)).select(
        "conv_id",
        "first_turn",
        F.size("turns").alias("n_turns"),
        F.array_join(transcript, "").alias("transcript"),
        F.array_join("loss_texts", "").alias("loss"),
        F.length("text").alias("chars"),
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sort_array(
            F.collect_list(F.struct("first_turn", "transcript", "loss"))
        ).alias("windows"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sum("chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("windows.transcript", ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.array_join("windows.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").alias("n_windows"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated 35-word passages, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leak count, maximum similarity (0 if none) and leak locations."""
    doc_leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return doc_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_leaks"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        "leaks",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids with 10% BPE dropout, and whether they decode back to the original text."""
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), sentence_pieces.Vocabulary.load()
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "lossless"
    )
