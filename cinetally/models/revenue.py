"""Predict revenue, including where it is missing, using ridge regression on log revenue."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.models import training
from cinetally.models.training import TEST, TRAIN, Learned, in_split
from cinetally.operators.quantiles import approximate_quantile
from cinetally.workspace import materialize

_L2_PENALTY = 1e-3
_LOG_REVENUE_LIMIT = 50


def predict_revenue(movies: DataFrame) -> Learned:
    """Compute ``predicted_musd`` for every movie with a positive budget; it is null only if the training set is empty.

    The report contains the median ``|ln(predicted / actual)|`` on the test set, for both the model and a
    baseline that multiplies the budget by the median training ROI.
    """
    revenue = F.when(F.col("revenue_musd") > 0, F.col("revenue_musd"))
    audience_features = {
        "log_popularity": F.log1p("popularity"),
        "log_votes": F.log1p("vote_count"),
        "rating": training.bounded(F.col("vote_average"), 0, 10),
    }
    examples = materialize(
        training.with_features(
            movies.where(F.col("budget_musd") > 0),
            {
                **training.known_before_release(),
                **training.with_missing_flags(audience_features),
            },
            "id",
            training.split_by(revenue.isNotNull()),
            revenue.alias("revenue_musd"),
            "budget_musd",
        )
    )
    train = examples.where(in_split(TRAIN)).withColumn("label", F.log("revenue_musd"))
    if train.isEmpty():
        scored = examples.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=_L2_PENALTY)
            .fit(train)
            .transform(examples)
        )
    predicted = F.exp(
        training.bounded(F.col("prediction"), -_LOG_REVENUE_LIMIT, _LOG_REVENUE_LIMIT)
    )
    scored = scored.withColumn("predicted_musd", predicted)
    median_roi = train.agg(
        approximate_quantile(F.col("revenue_musd") / F.col("budget_musd"), 0.5)
    ).scalar()
    report = (
        scored.where(in_split(TEST))
        .withColumn("baseline_musd", F.col("budget_musd") * median_roi)
        .agg(
            F.count("*").alias("test_movies"),
            _median_log_error("predicted_musd").alias("model_error"),
            _median_log_error("baseline_musd").alias("baseline_error"),
        )
    )
    return Learned(
        scored.select("id", "split", "revenue_musd", "predicted_musd"), report
    )


def _median_log_error(prediction_col: str) -> Column:
    return approximate_quantile(
        F.abs(F.log(F.col(prediction_col) / F.col("revenue_musd"))), 0.5
    )
