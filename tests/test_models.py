"""Test the models on held-out movies, edge-case rows and very small datasets."""

import math
import random
import re
from collections import Counter
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetally.catalog.movies import load_movies
from cinetally.models.break_even import predict_break_even, roc_report
from cinetally.models.genre import predict_genre
from cinetally.models.revenue import predict_revenue
from cinetally.models.segments import segment_movies
from cinetally.workspace import materialize_table
from tests.builders import M, catalog, movie, name_structs, table


@pytest.fixture(scope="module")
def odd_movies(spark, odd_data):
    return materialize_table(load_movies(spark, odd_data))


def predictions_by_id(model_result, column):
    return dict(model_result.predictions.select("id", column).collect())


def override_in_test_split(column, replacement):
    return {column: F.when(F.col("id") % 5 == 0, replacement).otherwise(F.col(column))}


def test_revenue_model_beats_baseline_on_test_split(many_movies):
    predictions_df, report_df = predict_revenue(many_movies)
    rows = predictions_df.join(many_movies.select("id", "budget_musd"), "id").toPandas()
    train, test = (rows[rows.split == name] for name in ("train", "test"))
    estimates = (
        test.predicted_musd,
        test.budget_musd * (train.revenue_musd / train.budget_musd).median(),
    )
    model_error, baseline_error = (
        np.abs(np.log(estimate / test.revenue_musd)).median() for estimate in estimates
    )
    assert len(rows) == many_movies.where("budget_musd > 0").count()
    assert model_error <= 0.9 * baseline_error
    assert tuple(report_df.first()) == pytest.approx(
        (len(test), model_error, baseline_error), abs=0.005
    )


def test_revenue_predictions_are_finite_for_edge_cases_and_ignore_test_labels(
    odd_movies,
):
    predicted = predictions_by_id(predict_revenue(odd_movies), "predicted_musd")
    modified_df = odd_movies.withColumns(
        override_in_test_split("revenue_musd", F.lit(9_999.0))
    )
    assert all(0 < value < math.inf for value in predicted.values())
    assert predictions_by_id(
        predict_revenue(modified_df), "predicted_musd"
    ) == pytest.approx(predicted)


def test_break_even_auc_beats_chance_on_test_split(many_movies):
    predictions_df, report_df = predict_break_even(many_movies)
    test = predictions_df.where("split = 'test'").toPandas()
    pos_scores = test.probability[test.broke_even].to_numpy()
    neg_scores = test.probability[~test.broke_even].to_numpy()
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.62
    assert tuple(report_df.first()) == pytest.approx((len(test), auc), abs=0.001)


def test_break_even_has_no_leakage_from_audience_metrics_or_test_labels(odd_movies):
    predicted = predictions_by_id(predict_break_even(odd_movies), "probability")
    audience_cols = dict.fromkeys(
        ["popularity", "vote_count", "vote_average"], F.lit(1)
    )
    modified_df = odd_movies.withColumns(
        {**audience_cols, **override_in_test_split("revenue_musd", F.lit(9_999.0))}
    )
    assert all(0 <= value <= 1 for value in predicted.values())
    assert predictions_by_id(
        predict_break_even(modified_df), "probability"
    ) == pytest.approx(predicted)


def test_genre_model_beats_majority_class_baseline(many_movies):
    predictions_df, report_df = predict_genre(many_movies)
    rows = predictions_df.join(many_movies.select("id", "genre_names"), "id").collect()
    train_counts = Counter(
        genre
        for row in rows
        if row.split == "train"
        for genre in set(row.genre_names)
        if genre
    )
    test = [row for row in rows if row.split == "test"]
    model_accuracy = np.mean([row.predicted_genre in row.genre_names for row in test])
    baseline_accuracy = np.mean(
        [train_counts.most_common(1)[0][0] in row.genre_names for row in test]
    )
    assert {row.predicted_genre for row in rows} <= set(train_counts)
    assert model_accuracy >= baseline_accuracy + 0.2
    assert tuple(report_df.first()) == pytest.approx(
        (len(test), model_accuracy, baseline_accuracy)
    )


def test_genre_model_uses_full_overview_and_ignores_case(spark):
    examples = [
        ("a sheriff rides", "Western"),
        ("a family grieves", "Drama"),
        ("a family talks", "Drama"),
    ] * 20
    records = [
        movie(5 * n + 1, overview=text, genres=name_structs(genre))
        for n, (text, genre) in enumerate(examples)
    ]
    unseen = [
        movie(2, overview="a " * 30_000 + "SHERIFF"),
        movie(5, overview="?!", genres=name_structs("Noir")),
    ]
    predicted = predictions_by_id(
        predict_genre(catalog(spark, records + unseen)), "predicted_genre"
    )
    assert (predicted[2], predicted[5]) == ("Western", "Drama")


def test_genre_model_handles_many_classes_without_broadcast(spark, as_if_large):
    records = [
        movie(n, overview=f"the word{n // 10}", genres=name_structs(f"Genre {n // 10}"))
        for n in range(3_000)
    ]
    assert predict_genre(catalog(spark, records)).report.first()[:2] == (600, 1.0)


def test_models_predict_with_single_training_row(spark):
    fields = {"budget": M, "overview": "words", "popularity": 1.0, "vote_average": 5.0}
    movies_df = catalog(
        spark,
        [
            movie(1, revenue=3 * M, genres=name_structs("War"), **fields),
            movie(2, **fields),
        ],
    )
    assert predictions_by_id(
        predict_revenue(movies_df), "predicted_musd"
    ) == pytest.approx({1: 3.0, 2: 3.0})
    assert predictions_by_id(predict_break_even(movies_df), "probability") == {
        1: 1.0,
        2: 1.0,
    }
    assert predictions_by_id(predict_genre(movies_df), "predicted_genre") == {
        1: "War",
        2: "War",
    }
    assert predictions_by_id(segment_movies(movies_df), "segment") == {1: 0}


def test_segmentation_produces_six_compact_clusters(many_movies):
    predictions_df, report_df = segment_movies(many_movies)
    features = ["ln(budget_musd)", "ln(revenue_musd)", "ln(popularity)", "vote_average"]
    rows = np.array(
        predictions_df.join(many_movies, "id")
        .selectExpr("segment", *features)
        .collect()
    )
    labels = rows[:, 0].astype(int)
    scaled = (rows[:, 1:] - rows[:, 1:].mean(axis=0)) / rows[:, 1:].std(axis=0)
    sq_distances = np.stack(
        [
            ((scaled - scaled[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(6)
        ]
    )
    assert len(rows) == many_movies.selectExpr(*features).dropna().count()
    assert (sq_distances.argmin(axis=0) == labels).mean() >= 0.95
    assert sq_distances[labels, np.arange(len(rows))].sum() <= 0.45 * (scaled**2).sum()
    assert {row.segment: row.movie_count for row in report_df.collect()} == Counter(
        labels
    )


def test_auc_distinguishes_nearly_equal_probabilities(spark, as_if_large):
    # Of the six positive-negative pairs, four are concordant, one is tied and one is discordant.
    rows = [
        (0.5, False),
        (0.5 + 1e-9, True),
        (0.5 + 2e-9, False),
        (0.5 + 2e-9, True),
        (0.5 + 3e-9, True),
    ]
    assert tuple(
        roc_report(table(spark, rows, "probability double, broke_even boolean")).first()
    ) == (5, 4.5 / 6)


def reference_similarity(movies):
    """Return a pure-Python reference function that scores the similarity of two rows from ``movies``."""
    tokens_by_id = {
        row.id: set(re.findall(r"[^\W_]+", (row.overview or "").lower()))
        for row in movies
    }
    doc_freq = Counter(token for tokens in tokens_by_id.values() for token in tokens)
    squared_idf = {
        token: math.ceil(4 * math.log2((len(movies) + 1) / n)) ** 2
        for token, n in doc_freq.items()
    }

    def cosine(left, right, squared_norm=len):
        left = set(filter(None, left or []))
        right = set(filter(None, right or []))
        return (
            squared_norm(left & right)
            / math.sqrt(squared_norm(left) * squared_norm(right))
            if left & right
            else 0
        )

    def similarity(a, b):
        min_budget, max_budget = sorted(row.budget_musd or 0 for row in (a, b))
        return (
            0.3
            * cosine(
                tokens_by_id[a.id],
                tokens_by_id[b.id],
                lambda tokens: sum(map(squared_idf.get, tokens)),
            )
            + 0.25 * cosine(a.genre_names, b.genre_names)
            + 0.15 * cosine(a.cast, b.cast)
            + 0.1 * cosine([a.director], [b.director])
            + 0.2 * (min_budget / max_budget if min_budget >= 0.001 else 0.5)
        )

    return similarity


def shuffle_records_by_stage(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    return {
        stage.stageId(): stage.shuffleWriteRecords()
        for stage in map(stages.apply, range(stages.size()))
    }
