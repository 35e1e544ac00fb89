import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinetally.llm import queries
from cinetally.llm.interpolated_lm import CorpusModel
from tests.comparison import assert_rows
from tests.llm.corpora import documents, edge_case_rows, tokenize

START, END = object(), object()


def is_held_out(doc_id):
    return doc_id is not None and doc_id % 4 == 0


def fit(spark, rows, **options):
    return CorpusModel.fit(documents(spark, rows), F.col("doc_id") % 4 == 0, **options)


class ReferenceModel:
    def __init__(self, rows, order):
        self.rows = rows
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        for text in (text for doc_id, text in rows if not is_held_out(doc_id)):
            for ngram in (
                full_ngram[-n:]
                for full_ngram in self.grams(text)
                for n in range(1, order + 1)
            ):
                self.counts[ngram] += 1
                self.contexts[ngram[:-1]] += 1
        self.outcomes = sum(len(ngram) == 1 for ngram in self.counts) + 1

    def grams(self, text):
        tokens = [START] * (self.order - 1) + tokenize(text, lower_case=True) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram, weights):
        prob = 1 / self.outcomes
        for n in range(1, self.order + 1):
            if context_count := self.contexts[ngram[-n:-1]]:
                weight = weights[n - 1, context_count.bit_length()]
                prob = (
                    weight * self.counts[ngram[-n:]] / context_count
                    + (1 - weight) * prob
                )
        return prob

    def scores(self, weights):
        train_tokens = self.contexts[()]
        for doc_id, text in self.rows:
            counts = [self.counts[ngram[-1:]] for ngram in self.grams(text)]
            base_score = sum(
                math.log10((count + 0.1) / (train_tokens + 0.1 * self.outcomes))
                for count in counts
            )
            score = sum(
                math.log10(self.probability(ngram, weights))
                for ngram in self.grams(text)
            )
            yield doc_id, is_held_out(doc_id), len(counts), sum(
                map(bool, counts)
            ), train_tokens, base_score, score

    def held_out_score(self, weights):
        return sum(row[-1] for row in self.scores(weights) if row[1])


@pytest.fixture
def phrases(prose):
    """Generate documents from a fixed pool of phrases so that n-gram context is predictive."""
    phrase_pool = [prose.text(prose.randint(1, 4)) for _ in range(300)]
    weights = [1 / rank for rank in range(1, 301)]
    return [
        (doc_id, " ".join(prose.choices(phrase_pool, weights, k=12) + prose.words(1)))
        for doc_id in range(200)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model_on_edge_case_rows(
    spark, prose, phrases, tiny_blocks, order
):
    rows = phrases + edge_case_rows(prose) + [(-1, "the " * 5_000)]
    model = fit(spark, rows, order=order, tolerance=0.05)
    assert_rows(model.scores(), ReferenceModel(rows, order).scores(model.weights))


def test_weights_maximize_held_out_likelihood_and_probabilities_sum_to_one(
    spark, phrases
):
    weights = fit(spark, phrases, tolerance=1e-5).weights
    reference = ReferenceModel(phrases, 3)
    for level in range(3):
        for perturb in (
            lambda weight: weight * 0.9,
            lambda weight: 1 - (1 - weight) * 0.7,
        ):
            perturbed = weights.copy()
            perturbed[level] = perturb(weights[level])
            assert reference.held_out_score(perturbed) < reference.held_out_score(
                weights
            )
    vocabulary = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [
        "never seen"
    ]
    for ngram in reference.grams(phrases[0][1]):
        assert sum(
            reference.probability((*ngram[:-1], word), weights) for word in vocabulary
        ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_data):
    scores = queries.language_model_scores(spark, small_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


@pytest.mark.parametrize("rows", [[], [(4, "only held out")], [(1, "only training")]])
def test_handles_empty_training_or_held_out_split(spark, rows):
    model = fit(spark, rows)
    assert_rows(model.scores(), ReferenceModel(rows, 3).scores(model.weights))
