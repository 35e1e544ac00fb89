from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from cinetally.llm import queries, repeated_passages, sql
from cinetally.llm.repeated_passages import remove_repeated_passages
from tests.comparison import assert_rows
from tests.llm.corpora import assert_matches_sql, documents, edge_case_rows, tokenize


def brute_force(rows, window):
    tokenized = [tokenize(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized, ngrams_by_doc):
        removed = {
            pos
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for pos in range(i, i + window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), cleaned_text, [
            (span[0], span[-1] + 1) for span in spans
        ]


def test_passage_removals_query_matches_sql(spark, small_data):
    assert_matches_sql(
        queries.passage_removals(spark, small_data),
        small_data,
        "documents",
        sql.PASSAGE_REMOVALS,
    )


def test_removes_passages_repeated_within_and_across_documents(spark):
    rows = [
        (1, "a b c d\n e"),
        (2, "x b c d y B c d"),
        (3, "z z z z"),
        (4, "p q"),
        (5, "r p q"),
        (6, "r s"),
    ]
    expected = [
        (1, 3, "a e"),
        (2, 3, "x y B c d"),
        (3, 4, ""),
        (4, 0, "p q"),
        (5, 0, "r p q"),
        (6, 0, "r s"),
    ]
    result = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), window=3
    )
    assert_rows(result.select("doc_id", "n_removed", "text"), expected)


@pytest.mark.parametrize("window", [1, 2, 9, 12])
def test_two_word_vocabulary_matches_brute_force(
    spark, prose, tiny_blocks, monkeypatch, window
):
    monkeypatch.setattr(repeated_passages, "WORDS_PER_AUTOMATON", 200)
    rows = [
        (doc_id, " ".join(prose.choices("ab", k=prose.randint(0, 60))))
        for doc_id in range(120)
    ]
    assert_rows(
        remove_repeated_passages(documents(spark, rows), window),
        brute_force(rows, window),
    )


def test_edge_cases_near_duplicates_and_frequent_passage_match_brute_force(
    spark, prose, tiny_blocks
):
    passage = prose.text(50)
    original = prose.text(400)
    texts = [
        f"{prose.text(20)} {passage if i % 3 == 0 else ''} {prose.text(20)}"
        for i in range(150)
    ]
    rows = edge_case_rows(prose) + list(
        enumerate(texts + [prose.edited(original, 6) for _ in range(20)])
    )
    rows += [(-1, prose.edited(rows[7][1], 3)), (-2, " ".join(passage.split()[:34]))]
    assert_rows(remove_repeated_passages(documents(spark, rows)), brute_force(rows, 35))


def test_fingerprint_collisions_do_not_remove_text(spark, prose, monkeypatch):
    monkeypatch.setattr(
        repeated_passages,
        "window_fingerprints",
        lambda _, starts, __: np.zeros_like(starts, "u8"),
    )
    rows = [(doc_id, prose.text(80)) for doc_id in range(9)]
    for num_partitions in (1, 3):
        assert (
            remove_repeated_passages(documents(spark, rows, num_partitions))
            .where("n_removed > 0")
            .isEmpty()
        )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
