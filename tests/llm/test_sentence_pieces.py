import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetally.llm import merge_dropout, queries
from cinetally.llm.sentence_pieces import DEFAULT_MODEL_FILE, Vocabulary, decode, encode
from tests.comparison import assert_rows
from tests.llm.corpora import documents, make_df, edge_case_rows

TEXTS = st.lists(st.text() | st.text("the rin\n▁é"), min_size=1, max_size=4)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def texts(spark, tiny_data):
    return [
        row.text
        for row in spark.read.parquet(f"{tiny_data}/documents.parquet").collect()
    ]


def encode_texts(vocabulary, texts, dropout):
    return vocabulary.encode(
        pa.array(texts), np.arange(len(texts), dtype=np.uint64), dropout
    ).to_pylist()


def test_token_ids_match_sentencepiece_without_dropout(vocabulary, library, texts):
    texts = [*texts, "", " ", " " * 300, "theresa" * 500]
    texts += ["<s> </s> <0x41> <unk>", "日本語の文章😀\x00\r\n\ttab", "=" * 129]
    assert encode_texts(vocabulary, texts, 0) == library.encode(texts)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([0, 0.1, 0.6, 1]))
def test_arbitrary_text_round_trips(vocabulary, library, sample_texts, dropout):
    encoded = encode_texts(vocabulary, sample_texts, dropout)
    assert (
        vocabulary.decode(pa.array(encoded, pa.list_(pa.int32()))).to_pylist()
        == sample_texts
    )
    assert [library.decode(token_ids) for token_ids in encoded] == sample_texts


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_array_and_heap_implementations_drop_same_merges(
    vocabulary, texts, monkeypatch, dropout
):
    sample_texts = [*texts[:30], "theresa" * 17, " " * 100]
    vectorized_ids = encode_texts(vocabulary, sample_texts, dropout)
    monkeypatch.setattr(merge_dropout, "_ARRAY_WIDTHS", (1,))
    assert encode_texts(vocabulary, sample_texts, dropout) == vectorized_ids


def test_merges_are_dropped_at_configured_rate(vocabulary, library, texts):
    assert len(
        encode_texts(vocabulary, [" ".join("a" * 20_000)], 0.1)[0]
    ) == pytest.approx(22_000, abs=150)
    sampled = library.encode(texts, enable_sampling=True, alpha=0.1)
    assert sum(map(len, encode_texts(vocabulary, texts, 0.1))) == pytest.approx(
        sum(map(len, sampled)), rel=0.01
    )
    assert len(encode_texts(vocabulary, ["the words"], 1)[0]) == len(" the words")


def test_encoding_depends_only_on_seed_doc_id_and_text(spark, vocabulary, texts):
    rows = [(doc_id, texts[0]) for doc_id in (1, 1, 2, 3, None)]
    baseline = encode(documents(spark, rows), vocabulary).collect()
    assert_rows(
        encode(documents(spark, rows[::-1], partitions=1), vocabulary), baseline
    )
    reseeded = encode(documents(spark, rows), vocabulary, seed=1).collect()
    assert len({tuple(row.ids) for row in baseline + reseeded}) == 8


def test_edge_cases_round_trip(spark, vocabulary, prose):
    rows = edge_case_rows(prose)
    encoded = encode(documents(spark, rows), vocabulary)
    assert encoded.where("NOT lossless").isEmpty()
    assert_rows(
        decode(encoded, vocabulary), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decode_handles_null_special_and_invalid_token_ids(spark, vocabulary, library):
    word_id, invalid_byte_id = library.piece_to_id(["▁the", "<0xFF>"])
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, None, -5, 99_999, 2]),
        (4, [word_id, invalid_byte_id]),
    ]
    decoded = decode(make_df(spark, rows, "doc_id long, ids array<int>"), vocabulary)
    assert_rows(decoded, [(1, ""), (2, ""), (3, "the"), (4, "the�")])


def test_piece_encodings_query_encodes_every_document(spark, tiny_data, texts):
    assert queries.piece_encodings(spark, tiny_data).where(
        "lossless AND n_tokens > 0"
    ).count() == len(texts)


def test_empty_input(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()
