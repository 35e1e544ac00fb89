"""Tests for toxicity filtering. The insults and their obfuscations are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetally.llm import deobfuscation, queries
from cinetally.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.comparison import assert_rows
from tests.llm.corpora import TextGenerator, documents, make_df, edge_case_rows

INSULTS = ["idiot", "loser", "stupid", "worthless", "blödmann"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "L0$3R": "loser",
    "1oser": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "stu-pid": "stupid",
    "stuuuuupid": "stupid",
    "worthlessssss": "worthless",
    "l 0 s 3 r": "loser",
    "w000rthl3ss": "worthless",
    "b l ö d m a n n": "blödmann",
    "blöööödmann": "blödmann",
}


def label_table(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def labelled():
    prose = TextGenerator(3)
    tokens = [
        prose.choice(INSULTS) if doc_id % 4 == 0 else f"{prose.randint(0, 3000)}!"
        for doc_id in range(600)
    ]
    rows = [
        (doc_id, f"{prose.text(20)} {token} {prose.text(20)}.")
        for doc_id, token in enumerate(tokens)
    ]
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]


@pytest.fixture(scope="module")
def model(spark, labelled):
    rows, labels = labelled
    edge_case_labels = [
        (None, 1),
        (1, None),
        (77_777, 1),
        (4, 1),
        (8, 0),
        (9_000, 0),
        (9_100, 0),
    ]
    return ToxicityModel.fit(
        documents(spark, rows + edge_case_rows(TextGenerator(4))),
        label_table(spark, labels + edge_case_labels),
    )


def test_obfuscated_words_are_restored_and_flagged_as_toxic(spark, model):
    docs = documents(
        spark, [(1, f"Kanu {obfuscated} veto") for obfuscated in OBFUSCATIONS]
    )
    expected = [
        (f"Kanu {obfuscated} veto", f"kanu {plain} veto")
        for obfuscated, plain in OBFUSCATIONS.items()
    ]
    assert_rows(docs.select("text", model.restored("text")), expected)
    assert drop_toxic(docs, model).isEmpty()


@pytest.mark.parametrize(
    ("disguise", "plain"),
    [
        ("stuupid", "stupid"),
        ("iiddiioott", "idiot"),
        ("id iot", "idiot"),
        ("wor  thless", "worthless"),
        ("i  d  i  o  t", "idiot"),
        ("l - 0 - s - 3 - r", "loser"),
    ],
)
def test_restore_removes_doubled_letters_and_variable_width_separators(
    spark, model, disguise, plain
):
    docs = documents(spark, [(1, f"Kanu {disguise} veto")])
    assert_rows(docs.select(model.restored("text")), [(f"kanu {plain} veto",)])
    assert drop_toxic(docs, model).isEmpty()


def test_restore_does_not_merge_words_across_documents(model):
    texts = ["kanu id", "iot veto", "i d", "", "i", "o t", "wort ", " hless"]
    unbatched = [
        model.characters.restore(pa.array([text])).texts()[0] for text in texts
    ]
    assert model.characters.restore(pa.array(texts)).texts() == unbatched


def test_restore_leaves_plain_text_unchanged(model):
    texts = ["kanu 2019 veto 1337", "kanu veto! lodi.", "", "😀 日本語", "kannu 3 veto"]
    assert model.characters.restore(pa.array([*texts, None])).texts() == [*texts, ""]


@settings(deadline=None, max_examples=200)
@given(st.text("lo1 0.s", max_size=9))
def test_lattice_search_finds_minimum_cost_path(model, text):
    input_points = deobfuscation.CodePointBatch.of(pa.array([text])).points
    lattice = deobfuscation._Lattice.of(
        input_points, deobfuscation._encode_symbols(input_points)
    )
    candidates = [[(point, 0)] for point in input_points.tolist()]
    for position, readings, costs in zip(
        lattice.positions, lattice.readings.tolist(), lattice.costs.tolist()
    ):
        candidates[position] = [
            option
            for option in zip(readings, costs)
            if option[0] != deobfuscation._NO_READING
        ]
    scored_paths = []
    for path in product(*candidates):
        points = [point for point, _ in path if point != deobfuscation._NOTHING]
        symbols = deobfuscation._encode_symbols(np.array(points, np.uint32)).astype(int)
        ngram_ids = np.lib.stride_tricks.sliding_window_view(symbols, 4) @ [
            32**3,
            32**2,
            32,
            1,
        ]
        scored_paths.append(
            (
                sum(cost for _, cost in path) + model.characters.costs[ngram_ids].sum(),
                points[3:-3],
            )
        )
    min_cost_texts = [
        "".join(map(chr, points))
        for cost, points in scored_paths
        if cost == min(scored_paths)[0]
    ]
    assert (
        model.characters.restore(pa.array(["l00", text, "1 o s"])).texts()[1]
        in min_cost_texts
    )


def test_edge_cases_are_non_toxic_and_insult_at_end_of_long_text_is_flagged(
    spark, model, prose
):
    # With this many random syllables, "loser" and "tupid" occur by chance, so replace those syllables.
    benign_rows = [
        (doc_id, text and text.replace("se", "sa").replace("pi", "pa"))
        for doc_id, text in edge_case_rows(prose)
    ]
    benign_rows += [(1, "1" * 3_000 + "a"), (2, "a " * 3_000)]
    docs = documents(spark, [*benign_rows, (3, "kanu veto " * 100_000 + "1d10t")])
    scores = score_toxicity(docs, model).collect()
    assert [row.doc_id for row in scores if row.toxic] == [3]
    assert all(0 < row.score < 1 for row in scores)
    assert len(scores) == len(benign_rows) + 1
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert_rows(filtered.select("doc_id", "text"), benign_rows)


def test_toxicity_threshold_is_inclusive(spark, model):
    docs = documents(spark, [(1, "loser")])
    assert (
        score_toxicity(
            docs, model, toxic_from=score_toxicity(docs, model).first().score
        )
        .first()
        .toxic
    )


def test_model_is_independent_of_holdout_labels_and_partitioning(spark, labelled):
    rows, labels = labelled
    labels_df = label_table(spark, labels)
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(queries._is_toxicity_holdout().cast("int"))
    )
    baseline_model = queries.fit_toxicity(documents(spark, rows), labels_df)
    refit_model = queries.fit_toxicity(documents(spark, rows, partitions=7), flipped_df)
    assert baseline_model.cues.counts == refit_model.cues.counts != {}
    assert baseline_model.coefficients.tolist() == refit_model.coefficients.tolist()


def test_holdout_recall_and_false_positive_rate(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    holdout = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    counts = {
        (toxic, predicted): n
        for toxic, predicted, n in holdout.groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    # Recall is limited at this corpus size: some toxic documents use only words absent from the labelled examples.
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.88
    assert counts.get((0, 1), 0) < 0.003 * counts[0, 0]


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None)]], ids=["no documents", "no labels"]
)
def test_no_documents_are_flagged_without_training_examples(spark, rows):
    docs = documents(spark, rows)
    assert drop_toxic(
        docs, ToxicityModel.fit(docs, label_table(spark, []))
    ).count() == len(rows)
