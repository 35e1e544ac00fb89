"""Predict the probability that a movie breaks even, using logistic regression on pre-release features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.models import training
from cinetally.models.training import TEST, TRAIN, Learned, in_split
from cinetally.operators import ordered
from cinetally.workspace import materialize

_L2_PENALTY = 1e-2


def predict_break_even(movies: DataFrame) -> Learned:
    """Predict the break-even ``probability`` for every movie with a positive budget.

    Predictions are null only if the training set is empty. The report contains the ROC AUC on the test set.
    """
    broke_even = F.col("revenue_musd") >= F.col("budget_musd")
    examples = materialize(
        training.with_features(
            movies.where(F.col("budget_musd") > 0),
            training.known_before_release(),
            "id",
            training.split_by(broke_even.isNotNull()),
            broke_even.alias("broke_even"),
        )
    )
    train = examples.where(in_split(TRAIN)).withColumn(
        "label", F.col("broke_even").cast("double")
    )
    base_rate = train.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        scored = examples.withColumn("probability", F.lit(base_rate).cast("double"))
    else:
        model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-5).fit(train)
        scored = model.transform(examples).withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    predictions = scored.select("id", "split", "broke_even", "probability")
    return Learned(predictions, roc_report(predictions.where(in_split(TEST))))


def roc_report(predictions: DataFrame) -> DataFrame:
    """Report the movie count and exact ROC AUC, which is null unless both classes are present.

    AUC is the probability that a positive example scores above a negative one, with ties counting as half.
    The scores are sorted in slices rather than in a single partition.
    """
    positives = F.col("hits")
    negatives = F.col("flops")
    class_counts = predictions.groupBy("probability").agg(
        F.count_if("broke_even").alias("hits"),
        F.count_if(~F.col("broke_even")).alias("flops"),
        F.lit(0).alias("all"),
    )
    sorted_counts = ordered.OrderedGroups.of(class_counts, ["all"], ["probability"])
    u_statistic = F.sum(positives * (F.col("flops_so_far") - negatives / 2))
    return sorted_counts.with_columns(
        flops_so_far=ordered.running_sum(negatives)
    ).rows.agg(
        F.zeroifnull(F.sum(positives + negatives)).alias("test_movies"),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
    )
