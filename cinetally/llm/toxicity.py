"""Score texts for toxicity after deobfuscating leetspeak, inserted spaces and repeated characters.

The classifier has two stages. First, each word is scored by its cues: words and character n-grams associated
with toxic labels in the training data. There is no built-in word list. Logistic regression on the top word scores
then predicts a probability, accounting for the number of such words and the text length.
The model is bounded in size and shipped in the task closure, so scoring needs no shuffle.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm import arrays
from cinetally.llm.deobfuscation import CharacterModel, CodePointBatch
from cinetally.llm.documents import with_small_arrow_batches, text_or_empty
from cinetally.operators.topk import best_per_key
from cinetally.workspace import materialize_table

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 40_000
MAX_CUES = 20_000

# Candidate cues are the prefixes of each space-padded word and its character n-grams of these lengths.
_NGRAM_LENGTHS = (4, 5, 6)
_MAX_PREFIX_LENGTH = 16
# Log-likelihood ratio (nats) at which cue confidence is 0.5. With so many candidates, weaker cues arise by chance.
_EVIDENCE_THRESHOLD = 8.0
# Downweight cues unless they occur almost exclusively in toxic texts.
_PRECISION_POWER = 4
_MIN_CUE_STRENGTH = 0.005
_TOP_K_WORDS = 3
_NUM_FEATURES = _TOP_K_WORDS + 3
_L2_PENALTY = 0.01
_MIN_PASSAGE_LENGTH = 1_000


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier combining a character model for deobfuscation, cue counts and logistic regression coefficients."""

    characters: CharacterModel
    cues: CueCounts
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Fit the character model on all ``docs`` and the classifier on ``labels`` (``doc_id``, ``toxic``).

        The classifier is trained on at most ``max_examples`` labelled IDs, sampled by hash. Labels with a null ID,
        a null value or no matching document are ignored, and conflicting labels resolve to toxic. Without toxic
        examples, no cues are learned and every text scores at most 0.5.
        """
        docs = with_small_arrow_batches(docs.select("doc_id", "text"))
        char_model = CharacterModel.fit(docs)
        train_df = materialize_table(
            _build_training_examples(docs, labels, char_model, max_examples),
            compression="zstd",
        )
        cues = CueCounts.fit(train_df)

        @F.arrow_udf("array<double>")
        def featurize_udf(words: pa.Array, toxic: pa.Array) -> pa.Array:
            return pa.array(
                cues.features(words.to_pylist(), toxic.to_pylist()).tolist(),
                pa.list_(pa.float64()),
            )

        features_df = train_df.select(
            "key", "toxic", featurize_udf("words", "toxic").alias("features")
        )
        sample = features_df.orderBy("key", "toxic").limit(max_examples).toArrow()
        feature_matrix = np.array(sample["features"].to_pylist()).reshape(
            -1, _NUM_FEATURES
        )
        return cls(
            char_model,
            cues,
            _fit_logistic_regression(feature_matrix, sample["toxic"].to_numpy()),
        )

    def restored(self, text: Column | str) -> Column:
        """Return the deobfuscated, lowercased text. Null is treated as an empty string."""

        @F.arrow_udf("string")
        def restore_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    doc
                    for batch in _restore_texts(texts, self.characters)
                    for doc in batch.texts()
                ],
                pa.string(),
            )

        return restore_udf(text)

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null and empty texts score the same as texts with no cues.

        Texts longer than every toxic training example are split into passages and get the maximum passage score.
        This prevents weak, spurious cue matches from accumulating in long texts.
        """
        passage_length = max(self.cues.lengths[-1], _MIN_PASSAGE_LENGTH)

        @F.arrow_udf("double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            passage_counts = []

            def iter_passages() -> Iterator[str]:
                for words in _restore_words(texts, self.characters):
                    passage_counts.append(
                        len(passages := _split_into_passages(words, passage_length))
                    )
                    yield from passages

            logits = (
                self.cues.features(iter_passages(), repeat(None)) * self.coefficients
            ).sum(axis=1)
            return pa.array(
                _sigmoid(
                    np.maximum.reduceat(
                        logits, arrays.lengths_to_offsets(passage_counts)[:-1]
                    )
                )
            )

        return predict_udf(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and a ``toxic`` flag for each row of ``docs``.

    Scores depend only on the text, so duplicate rows get the same score and null IDs are allowed. The
    ``toxic_from`` threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    scored_df = docs.select("doc_id", model.probability("text").alias("score"))
    return scored_df.withColumn("toxic", F.col("score") >= toxic_from)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score_toxicity`` would flag as toxic, preserving all columns."""
    return docs.where(model.probability("text") < toxic_from)


@dataclass(frozen=True)
class CueCounts:
    """Counts of words containing each cue in non-toxic and toxic examples, with words deduplicated per example.

    ``toxic_share`` is the fraction of all counted words that come from toxic examples. ``lengths`` holds the
    minimum, geometric mean and maximum length of the toxic examples; the model does not extrapolate beyond them.
    """

    counts: dict[str, tuple[int, int]]
    toxic_share: float
    lengths: tuple[int, int, int]

    @classmethod
    def fit(cls, train_df: DataFrame) -> CueCounts:
        """Select the top ``MAX_CUES`` cues by smoothed precision, then prune those with negligible strength."""
        words_df = materialize_table(
            train_df.select(
                "toxic",
                F.explode_outer(F.array_distinct(F.split("words", " "))).alias("word"),
            )
            .where(F.col("word") != "")
            .groupBy(F.concat(F.lit(" "), "word", F.lit(" ")).alias("word"))
            .agg(
                F.count_if(~F.col("toxic")).alias("harmless"),
                F.count_if("toxic").alias("toxic"),
            )
        )
        n_harmless = F.zeroifnull(F.sum("harmless"))
        n_toxic = F.zeroifnull(F.sum("toxic"))
        prior = words_df.agg((n_toxic + 1) / (n_toxic + n_harmless + 2)).first()[0]
        prefixes = [
            F.substring("word", 1, length)
            for length in range(max(_NGRAM_LENGTHS), _MAX_PREFIX_LENGTH + 1)
        ]
        ngrams = [
            F.regexp_extract_all("word", F.lit(f"(?=(.{{{length}}}))"))
            for length in _NGRAM_LENGTHS
        ]
        top_cues_df = (
            words_df.withColumn(
                "cue",
                F.explode_outer(
                    F.array_distinct(F.concat(F.array("word", *prefixes), *ngrams))
                ),
            )
            .groupBy("cue")
            .agg(
                n_harmless,
                n_toxic,
                (n_toxic / (n_toxic + n_harmless + _EVIDENCE_THRESHOLD)).alias(
                    "cautious_precision"
                ),
            )
            .orderBy(F.desc("cautious_precision"), "cue")
            .limit(MAX_CUES)
        )
        # Keep cues that are strong enough with one non-toxic example held out, so training sees their false positives.
        counts = {cue: (neg, pos) for cue, neg, pos, _ in top_cues_df.collect()}
        cues = (
            cue
            for cue, (neg, pos) in counts.items()
            if _cue_strength(max(neg - 1, 0), pos, prior) > _MIN_CUE_STRENGTH
        )
        length = F.length("words") + 1
        length_aggs = (
            F.min(length),
            F.round(F.exp(F.avg(F.log(length)))).cast("int"),
            F.max(length),
        )
        length_stats = train_df.where("toxic").agg(*length_aggs).first()
        return cls(
            {cue: counts[cue] for cue in cues},
            prior,
            tuple(stat or 1 for stat in length_stats),
        )

    def features(
        self, texts: Iterable[str], labels: Iterable[bool | None]
    ) -> np.ndarray:
        """Build a feature matrix with one row per text.

        The features are an intercept, the top-k distinct words' strengths, log1p of the sum of squared strengths,
        and the top strength times the log relative length. Length enters only through that interaction term, so
        length alone cannot make a text toxic.
        Labelled texts are treated as training examples and use leave-one-out counts to prevent target leakage.
        """
        automaton = ahocorasick.Automaton()
        for cue in self.counts:
            automaton.add_word(cue, cue)
        automaton.make_automaton()
        min_length, mean_length, max_length = self.lengths
        rows = []
        for text, label in zip(texts, labels):
            matches = (
                _find_cue_matches(automaton, f" {text} ") if self.counts else set()
            )
            cue_strengths = {}
            for cue, n_matches in Counter(cue for _, cue in matches).items():
                n_harmless, n_toxic = self.counts[cue]
                leave_one_out_counts = n_harmless - n_matches * (
                    label is False
                ), n_toxic - n_matches * (label is True)
                cue_strengths[cue] = _cue_strength(
                    *leave_one_out_counts, self.toxic_share
                )
            word_strengths = {
                word: s
                for s, word in sorted(
                    (cue_strengths[cue], word) for word, cue in matches
                )
            }
            top_strengths = heapq.nlargest(
                _TOP_K_WORDS, [*word_strengths.values(), *[0.0] * _TOP_K_WORDS]
            )
            log_sum_squares = np.log1p(
                sum(strength**2 for strength in word_strengths.values())
            )
            length = min(max(len(text) + 1, min_length), max_length)
            rows.append(
                [
                    1.0,
                    *top_strengths,
                    log_sum_squares,
                    top_strengths[0] * np.log(length / mean_length),
                ]
            )
        return np.array(rows).reshape(-1, _NUM_FEATURES)


def _cue_strength(n_harmless: int, n_toxic: int, prior: float) -> float:
    """Return a cue's strength in [0, 1]: a power of its precision, weighted by likelihood-ratio confidence."""
    precision = n_toxic / (n_toxic + n_harmless + 1)
    if precision <= prior:
        return 0.0
    log_likelihood_ratio = n_toxic * np.log(precision / prior) + n_harmless * np.log(
        (1 - precision) / (1 - prior)
    )
    return precision**_PRECISION_POWER * _sigmoid(
        log_likelihood_ratio - _EVIDENCE_THRESHOLD
    )


def _find_cue_matches(
    automaton: ahocorasick.Automaton, text: str
) -> set[tuple[str, str]]:
    matches, word, word_end = set(), "", 0
    for end, cue in automaton.iter(text):
        if end > word_end:
            word_end = text.find(" ", end)
            word = text[text.rfind(" ", 0, end) + 1 : word_end]
        matches.add((word, cue))
    return matches


def _split_into_passages(text: str, target_length: int) -> list[str]:
    """Split text into passages of roughly equal size, each exceeding ``target_length`` by at most one word."""
    size = len(text) // (len(text) // target_length + 1)
    passages = []
    start = 0
    while (end := text.find(" ", start + size + 1)) >= 0:
        passages.append(text[start:end])
        start = end
    return [*passages, text[start:]]


def _restore_texts(texts: pa.Array, model: CharacterModel) -> Iterator[CodePointBatch]:
    return (model.restore(texts[chunk]) for chunk in arrays.text_slices(texts))


def _restore_words(texts: pa.Array, model: CharacterModel) -> Iterator[str]:
    return (
        text
        for batch in _restore_texts(texts, model)
        for text in batch.without_signs().texts()
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, char_model: CharacterModel, max_ids: int
) -> DataFrame:
    """Sample labelled documents and deobfuscate their text into a ``words`` column.

    Texts are deduplicated by label and the MinHash of their word trigrams. Otherwise, every word in a
    toxic text with many near-duplicates would look like a cue.
    """

    @F.arrow_udf("string")
    def restore_words_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_restore_words(texts, char_model), pa.string())

    sampled_labels_df = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    trigram_hashes = F.transform(
        "split",
        lambda w, i: F.xxhash64(w, F.get("split", i + 1), F.get("split", i + 2)),
    )
    keyed_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .withColumn("split", F.split("text", " "))
        .select(F.array_min(trigram_hashes).alias("key"), "toxic", "text")
    )
    deduplicated_df = best_per_key(keyed_df, ["key", "toxic"], ["text"])
    return deduplicated_df.select(
        "key", "toxic", restore_words_udf("text").alias("words")
    )


def _sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -logit))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method with backtracking line search. L2 regularization ensures convergence on separable data."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            np.logaddexp(0, np.where(labels, -logits, logits)).sum()
            + _L2_PENALTY / 2 * coefficients @ coefficients
        )

    coefficients = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ coefficients)
        hessian = features.T * probs * (1 - probs) @ features + _L2_PENALTY * np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + _L2_PENALTY * coefficients
        )
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-6:
            return coefficients
