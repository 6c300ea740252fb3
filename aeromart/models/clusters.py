"""Cluster airports by delay profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.delays import is_late
from aeromart.operators.aggregates import has_multiple_values
from aeromart.operators.parallel import run_in_parallel
from aeromart.plans.facts import read_loaded_flights
from aeromart.sources.scratch import materialize

FEATURES = ("average_departure_delay", "late_share", "average_gain")

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
RESTARTS = 8


def build_delay_features(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Compute the three delay features for each origin airport with at least ``min_flights`` flights."""
    origin_stats = flights.groupBy("origin_airport").agg(
        F.count("*").alias("flights"),
        F.avg("departure_delay").alias("average_departure_delay"),
        (F.count_if(is_late("departure_delay")) / F.count("*")).alias("late_share"),
        F.avg(F.col("departure_delay") - F.col("arrival_delay")).alias("average_gain"),
    )
    return origin_stats.filter(F.col("flights") >= min_flights).drop("flights")


def cluster_airports(delay_features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_id`` using k-means on the standardized features, weighting all airports equally."""
    airports = materialize(delay_features)
    stat_exprs = [
        F.struct(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
        for name in FEATURES
    ]
    feature_stats = dict(zip(FEATURES, airports.agg(*stat_exprs).first()))
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in feature_stats.items()
        if stddev
    ]
    if not standardized:
        return airports.withColumn("cluster_id", F.lit(0))
    points = airports.withColumn("features", array_to_vector(F.array(*standardized)))
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            predictionCol="cluster_id",
        )
        for seed in range(RESTARTS)
    ]
    models = run_in_parallel(
        points.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters with similar delay profiles."""
    return cluster_airports(build_delay_features(read_loaded_flights(spark, data_dir)))
