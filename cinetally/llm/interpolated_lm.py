"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability at order n interpolates that order's maximum-likelihood estimate with the probability at
order n - 1, down to a uniform distribution over the vocabulary plus one unknown token. Interpolation weights
depend on the context count, bucketed by powers of two. They are learned by expectation-maximization (EM) on
held-out documents, which are excluded from the counts.

Every training n-gram is counted, keyed by a 64-bit fingerprint. The vocabulary is not pruned and no count table
is broadcast: each text block looks up the counts of its own n-grams, one order at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm import arrays
from cinetally.llm.key_exchange import ShardEntries, decode_responses, exchange_keys
from cinetally.llm.word_blocks import BLOCKS_PER_FILE, PackedCorpus, WordBlock
from cinetally.workspace import materialize_table

# Bucket 0 holds unseen contexts; bucket b holds contexts with counts from 2 ** (b - 1) to 2 ** b - 1.
BUCKETS = 64
BASE_SMOOTHING = 0.1
# Sentinel fingerprints for the end-of-text token and the start-of-text context.
_END, _START = 1, 2


@dataclass(frozen=True)
class TokenTotals:
    """Token count and vocabulary size of the training data."""

    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class CorpusModel:
    """A fitted model and its corpus. ``weights[n - 1, bucket]`` is the interpolation weight for order n."""

    corpus: PackedCorpus
    counts: DataFrame
    totals: TokenTotals
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, held_out: Column, order: int = 3, tolerance: float = 1e-4
    ) -> CorpusModel:
        """Count n-grams in the documents where ``held_out`` is false or null, and learn the weights on the rest.

        Tokens are a text's ASCII-lowercased words followed by an end token; a null or empty text has only the end
        token. Every row is a document, including duplicates and rows with a null id. Columns other than ``doc_id``
        and ``text`` are ignored. EM stops once an iteration improves the log-likelihood by less than ``tolerance``
        nats per held-out token. Buckets with no held-out tokens keep the initial weight of 0.5.
        """
        if order < 1 or tolerance <= 0:
            raise ValueError("order and tolerance must be positive")
        corpus = PackedCorpus.of(docs, lower_case=True, set_aside=held_out)
        n_tokens = F.col("n_words") + F.col("n_docs")
        max_keys = corpus.total(n_tokens)
        counts_by_order = [
            exchange_keys(
                corpus, partial(_count_block_ngrams, n=n), _sum_ngram_counts, max_keys
            ).withColumn("n", F.lit(n))
            for n in range(1, order + 1)
        ]
        counts_df = reduce(DataFrame.union, counts_by_order)
        vocab_size = counts_by_order[0].agg(F.zeroifnull(F.sum("tally"))).first()[0]
        totals = TokenTotals(
            corpus.where(~F.col("set_aside")).total(n_tokens), vocab_size
        )
        events_df = _held_out_events(
            corpus.where(F.col("set_aside")), counts_df, totals, order
        )
        return cls(
            corpus,
            counts_df,
            totals,
            _learn_weights(events_df, totals, order, tolerance),
        )

    def scores(self) -> DataFrame:
        """Return one row of scores per document, or no rows for an empty corpus.

        ``score`` is the text's log10 probability under the model. ``base_score`` is a unigram baseline with additive
        smoothing of ``BASE_SMOOTHING``. ``n_known`` is how many of the ``n_tokens`` are in the training vocabulary.
        With no training documents, every token is unknown and both scores are 0.
        """
        return self.corpus.deliver(
            self.counts,
            partial(_score_block, totals=self.totals, weights=self.weights),
            f"doc_id {self.corpus.id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )


def _ngram_keys(block: WordBlock) -> Iterator[np.ndarray]:
    """Yield the fingerprints of the n-grams ending at each token, for n = 1, 2, ..."""
    keys = tokens = np.insert(block.word_fingerprints(), np.cumsum(block.lengths), _END)
    doc_starts = arrays.lengths_to_offsets(block.lengths + 1)[:-1]
    while True:
        yield keys
        context_keys = np.roll(keys, 1)
        context_keys[doc_starts] = _START
        keys = arrays.combine_fingerprints(context_keys, tokens)


def _count_block_ngrams(block: WordBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(
        next(islice(_ngram_keys(block), n - 1, None)), return_counts=True
    )
    return keys, np.zeros_like(counts) if block.set_aside else counts


def _sum_ngram_counts(reports: ShardEntries) -> tuple[np.ndarray, int]:
    """Return the training count of each entry's n-gram, and the shard's number of distinct training n-grams."""
    counts = np.add.reduceat(reports.values, reports.starts)
    return np.repeat(counts, reports.sizes), np.count_nonzero(counts)


def _lookup_token_counts(
    block: WordBlock, received: pa.Table, totals: TokenTotals, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training counts of the n-gram ending at each token and of its context, indexed by order and token.

    Every word is followed by a token, so a context's count equals that of the (n - 1)-gram ending at the previous
    token. The start-of-text context has the same count as the end token.
    """
    counts = np.empty((order, len(block.codes) + len(block.lengths)), np.int64)
    for n, keys in enumerate(islice(_ngram_keys(block), order), start=1):
        sort_order = np.argsort(keys)
        key_counts = decode_responses(received.filter(pc.equal(received["n"], n)))
        counts[n - 1, sort_order] = np.repeat(
            key_counts, arrays.find_runs(keys[sort_order])[1]
        )
    context_counts = np.roll(counts, (1, 1), axis=(0, 1))
    context_counts[:, arrays.lengths_to_offsets(block.lengths + 1)[:-1]] = counts[0, -1]
    context_counts[0] = totals.tokens
    return counts, context_counts


def _bucket_context_counts(context_counts: np.ndarray) -> np.ndarray:
    return np.frexp(context_counts)[1]


def _mixture_components(
    counts: np.ndarray,
    context_counts: np.ndarray,
    totals: TokenTotals,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the weighted components of each token's probability: the uniform distribution, then each order."""
    components = np.empty((len(counts) + 1, counts.shape[1]))
    remaining_weight = np.ones(counts.shape[1])
    for level in reversed(range(len(counts))):
        mixture_weight = (
            remaining_weight
            * weights[level, _bucket_context_counts(context_counts[level])]
        )
        components[level + 1] = (
            mixture_weight * counts[level] / np.maximum(context_counts[level], 1)
        )
        remaining_weight -= mixture_weight
    components[0] = remaining_weight / (totals.vocabulary + 1)
    return components


def _held_out_events(
    held_out: PackedCorpus, counts_df: DataFrame, totals: TokenTotals, order: int
) -> DataFrame:
    """Materialize the n-gram and context counts of held-out tokens, one row per block. EM reads only this table."""

    def pack_events(block: WordBlock, received: pa.Table) -> pa.RecordBatch:
        packed = [
            [[arrays.pack(row) for row in matrix]]
            for matrix in _lookup_token_counts(block, received, totals, order)
        ]
        return pa.record_batch(packed, names=["counts", "contexts"])

    held_out_counts_df = counts_df.join(
        held_out.blocks.select("block"), "block", "left_semi"
    )
    events_df = held_out.deliver(
        held_out_counts_df, pack_events, "counts array<binary>, contexts array<binary>"
    )
    return materialize_table(events_df, maxRecordsPerFile=BLOCKS_PER_FILE)


def _learn_weights(
    events_df: DataFrame, totals: TokenTotals, order: int, tolerance: float
) -> np.ndarray:
    weights = np.full((order, BUCKETS), 0.5)
    weights[:, 0] = 0
    log_likelihood = -np.inf
    while True:
        expected_counts = (
            events_df.mapInArrow(
                partial(_compute_expected_counts, totals=totals, weights=weights),
                "level long, bucket long, chosen double, reached double, tokens long, log_probability double",
            )
            .groupBy("level", "bucket")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("chosen", "reached", "tokens", "log_probability")
                ]
            )
            .collect()
        )
        for row in expected_counts:
            if row.bucket:
                # A pseudocount of 0.5 per outcome keeps weights away from 0 and 1, so no text has zero probability.
                weights[row.level, row.bucket] = (row.chosen + 0.5) / (row.reached + 1)
        prev_log_likelihood = log_likelihood
        log_likelihood = sum(row.log_probability for row in expected_counts) / max(
            1, sum(row.tokens for row in expected_counts)
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            return weights


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], totals: TokenTotals, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Run the E-step, yielding expected token counts per order and bucket.

    ``chosen`` counts the tokens generated by that order; ``reached`` counts those not generated by a higher order.
    """
    chosen, reached, n_tokens, log_probability = np.zeros((4, *weights.shape))
    for row in (row for batch in batches for row in batch.to_pylist()):
        counts, context_counts = (
            np.stack([arrays.unpack(packed) for packed in matrix])
            for matrix in row.values()
        )
        components = _mixture_components(counts, context_counts, totals, weights)
        probability = components.sum(axis=0)
        components /= probability
        token_log_probs = np.log(probability)
        cumulative_posterior = components[0]
        for level, buckets in enumerate(_bucket_context_counts(context_counts)):
            cumulative_posterior += components[level + 1]
            chosen[level] += np.bincount(buckets, components[level + 1], BUCKETS)
            reached[level] += np.bincount(buckets, cumulative_posterior, BUCKETS)
            n_tokens[level] += np.bincount(buckets, minlength=BUCKETS)
            log_probability[level] += np.bincount(buckets, token_log_probs, BUCKETS)
    nonempty = np.nonzero(n_tokens)
    yield pa.record_batch(
        [
            *nonempty,
            chosen[nonempty],
            reached[nonempty],
            n_tokens[nonempty].astype(np.int64),
            log_probability[nonempty],
        ],
        names=["level", "bucket", "chosen", "reached", "tokens", "log_probability"],
    )


def _score_block(
    block: WordBlock, received: pa.Table, totals: TokenTotals, weights: np.ndarray
) -> pa.RecordBatch:
    counts, context_counts = _lookup_token_counts(block, received, totals, len(weights))
    unigram_probs = (counts[0] + BASE_SMOOTHING) / (
        totals.tokens + BASE_SMOOTHING * (totals.vocabulary + 1)
    )
    doc_starts = arrays.lengths_to_offsets(block.lengths + 1)[:-1]
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(len(doc_starts), block.set_aside),
            "n_tokens": block.lengths + 1,
            "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), totals.tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(
                np.log10(
                    _mixture_components(counts, context_counts, totals, weights).sum(
                        axis=0
                    )
                ),
                doc_starts,
            ),
        }
    )
