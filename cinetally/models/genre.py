"""Predict a genre from the overview alone, using naive Bayes with G-test feature selection.

The model is a table of weights, one per selected (word, genre) pair, and is applied with a join,
so neither the vocabulary nor the set of genres has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.catalog.movies import get_genres
from cinetally.models import training
from cinetally.models.training import TEST, TRAIN, Learned, in_split
from cinetally.operators.joins import lookup_join
from cinetally.operators.topk import best_per_key
from cinetally.workspace import materialize

# Critical value of the G-test at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
_SMOOTHING = 0.5
_ANY_GENRE = ""


def predict_genre(movies: DataFrame) -> Learned:
    """Compute ``predicted_genre`` for every movie with an overview; it is null only if the training set is empty.

    Select the genre with the highest log-odds among those with a matching word feature, falling back
    to the most frequent genre. The report contains the fraction of test movies whose genres include
    the prediction, for both the model and a baseline that always predicts the most frequent genre.
    """
    genres = get_genres(movies)
    examples = materialize(
        movies.dropna(subset="overview").select(
            "id",
            training.split_by(F.array_size(genres) > 0),
            genres.alias("genres"),
            F.array_distinct(training.words("overview")).alias("words"),
        )
    )
    train = examples.where(in_split(TRAIN)).withColumn(
        "genre", F.explode(F.array_append("genres", _ANY_GENRE))
    )
    genre_counts = materialize(train.groupBy("genre").agg(F.count("*").alias("movies")))
    top_counts = dict(genre_counts.orderBy(F.desc("movies"), "genre").take(2))
    train_count = top_counts.pop(_ANY_GENRE, 0)
    baseline_genre = F.lit(next(iter(top_counts), None)).cast("string")

    predictions = _predict_top_genre(
        examples, materialize(_select_word_features(train, genre_counts, train_count))
    )
    scored = materialize(
        examples.join(predictions.hint("merge"), "id", "left").select(
            "id",
            "split",
            "genres",
            F.coalesce("genre", baseline_genre).alias("predicted_genre"),
        )
    )
    report = scored.where(in_split(TEST)).agg(
        F.count("*").alias("test_movies"),
        F.avg(F.array_contains("genres", F.col("predicted_genre")).cast("int")).alias(
            "model_hit_rate"
        ),
        F.avg(F.array_contains("genres", baseline_genre).cast("int")).alias(
            "baseline_hit_rate"
        ),
    )
    return Learned(scored.drop("genres"), report)


def _log_odds(positives: Column, total: Column | int) -> Column:
    return F.log((positives + _SMOOTHING) / (total - positives + _SMOOTHING))


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.zeroifnull(2 * observed * F.log(F.try_divide(observed, expected)))


def _select_word_features(
    train: DataFrame, genre_counts: DataFrame, train_count: int
) -> DataFrame:
    """Select the words that are significantly overrepresented in each genre.

    ``weight`` is the amount that a word adds to the genre's ``prior`` log-odds.
    """
    word_counts = (
        train.select("genre", F.explode("words").alias("word"))
        .groupBy("word", "genre")
        .count()
        .withColumn("uses", F.max("count").over(Window.partitionBy("word")))
    )
    doc_freq, observed = F.col("uses"), F.col("count")
    expected = doc_freq * F.try_divide("movies", F.lit(train_count))
    g_statistic = _g_test_term(observed, expected) + _g_test_term(
        doc_freq - observed, doc_freq - expected
    )
    prior = _log_odds(F.col("movies"), train_count)
    return (
        lookup_join(word_counts, genre_counts, ["genre"], spread_by="word")
        .where((observed > expected) & (g_statistic > _CHI_SQUARE_THRESHOLD))
        .select(
            "word",
            "genre",
            prior.alias("prior"),
            (_log_odds(observed, doc_freq) - prior).alias("weight"),
        )
    )


def _predict_top_genre(examples: DataFrame, word_weights: DataFrame) -> DataFrame:
    genre_scores = (
        lookup_join(
            examples.select("id", F.explode("words").alias("word")),
            word_weights,
            ["word"],
            spread_by="id",
        )
        .repartition("id")
        .groupBy("id", "genre")
        .agg((F.max("prior") + F.sum("weight")).alias("log_odds"))
    )
    return best_per_key(genre_scores, ["id"], [F.desc("log_odds"), "genre"])
