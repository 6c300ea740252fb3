"""Predict late arrivals using only timetable features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.dates import hhmm_to_hour
from aeromart.functions.delays import is_late
from aeromart.plans.facts import ROUTE, read_loaded_flights
from aeromart.sources.scratch import materialize

LAST_TRAINING_MONTH = 8
MILES_PER_MINUTE = 8
NUM_HASHED_FEATURES = 2**15

# Light regularization keeps the coefficients of rare codes finite.
REG_PARAM = 0.01


def timetable_features() -> dict[str, Column]:
    """Return the categorical features known before departure. The model ignores null values.

    ``slack`` is the scheduled duration minus the duration estimated from distance, in five-minute buckets.
    """
    return {
        **{name: F.col(name) for name in ("airline", *ROUTE)},
        "hour": hhmm_to_hour(F.col("scheduled_departure")),
        "weekday": F.weekday("flight_date"),
        "slack": F.floor(
            (F.col("scheduled_time") - F.col("distance") / MILES_PER_MINUTE) / 5
        ),
    }


def train_late_model(flights: DataFrame) -> PipelineModel:
    """Train a logistic regression that predicts late arrival from :func:`timetable_features`.

    Flights with identical features and label are aggregated into one weighted row. This yields the same
    model, and each optimizer iteration scales with the timetable rather than the full flight history.
    """
    features = timetable_features()
    label = is_late("arrival_delay").cast("double").alias("label")
    observed = flights.withColumns(features).groupBy(*features, label).count()
    # Laplace smoothing: a pseudo-count of one per class keeps the odds finite if either class is missing.
    prior = flights.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "1 AS count"
    )
    training_data = materialize(observed.unionByName(prior, allowMissingColumns=True))
    feature_columns = list(features)
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=feature_columns,
        categoricalCols=feature_columns,
        outputCol="features",
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=REG_PARAM, tol=1e-4
    )
    return PipelineModel([hasher, estimator.fit(hasher.transform(training_data))])


def score_flights(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add ``late_probability`` to ``flights``, which must have ``flight_date`` and the timetable columns."""
    scored = model.transform(flights.withColumns(timetable_features()))
    return scored.select(
        *flights.columns,
        vector_to_array(F.col("probability"))[1].alias("late_probability")
    )


def predict_holdout(
    flights: DataFrame, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Train through ``last_training_month``, and return each later flight's label and predicted probability."""
    is_training = F.col("month") <= last_training_month
    scored = score_flights(
        train_late_model(flights.filter(is_training)), flights.filter(~is_training)
    )
    return scored.select(
        "line_no", is_late("arrival_delay").alias("is_late"), "late_probability"
    )


def compute_calibration_curve(predictions: DataFrame, num_bins: int = 20) -> DataFrame:
    """Return the mean predicted probability and the observed late rate for each probability bin."""
    bin_start = (
        F.least(F.floor(F.col("late_probability") * num_bins), F.lit(num_bins - 1))
        / num_bins
    )
    return predictions.groupBy(bin_start.alias("band_start")).agg(
        F.count("*").alias("flights"),
        F.avg("late_probability").alias("predicted_share"),
        (F.count_if("is_late") / F.count("*")).alias("late_share"),
    )


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January through August, and predict late arrivals from September onward."""
    return predict_holdout(read_loaded_flights(spark, data_dir))


def late_arrival_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve of the late arrival classifier."""
    return compute_calibration_curve(late_arrival_classifier(spark, data_dir))
