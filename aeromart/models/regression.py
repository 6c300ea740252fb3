"""Linear regression models of arrival delay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.operators.aggregates import totals_by, has_multiple_values
from aeromart.operators.linear import solve
from aeromart.plans.facts import read_loaded_flights
from aeromart.sources.scratch import materialize

FACTORS = {
    "airline": "airline",
    "origin": "origin_airport",
    "destination": "destination_airport",
}

# Relative tolerance: a fraction of a variance below this is treated as floating-point error.
EPSILON = 1e-13


def fit_additive_effects(flights: DataFrame, l2_penalty: float = 10) -> DataFrame:
    """Estimate the minutes that each airline, origin and destination adds to the global mean arrival delay.

    Uses ridge regression, minimizing the squared error plus ``l2_penalty`` times the sum of squared effects.
    Flights with the same three codes share a prediction, so the normal equations are built from group totals.
    """
    group_totals = materialize(
        totals_by(flights, list(FACTORS.values()), "arrival_delay")
    )
    global_mean = group_totals.agg(F.sum("total") / F.sum("count")).scalar()
    levels = [
        F.struct(F.lit(name).alias("factor"), F.col(column).alias("code"))
        for name, column in FACTORS.items()
    ]
    centered_total = (F.col("total") - F.col("count") * global_mean).alias("excess")
    group_levels = group_totals.select(
        "count", centered_total, F.array(*levels).alias("levels")
    )
    exploded = group_levels.withColumn("equation", F.explode("levels"))
    level_totals = exploded.groupBy("equation").agg(
        F.sum("count").alias("flights"), F.sum("excess").alias("target")
    )
    ridge_terms = level_totals.select(
        "equation",
        F.col("equation").alias("unknown"),
        F.lit(l2_penalty).alias("coefficient"),
        "target",
    )
    effects = solve(
        ridge_terms.union(
            exploded.select("equation", F.explode("levels"), "count", F.lit(0.0))
        )
    )
    effects_with_counts = effects.join(
        level_totals.withColumnRenamed("equation", "unknown"), "unknown"
    )
    return effects_with_counts.select(
        "unknown.*", "flights", F.col("value").alias("effect")
    )


def fit_arrival_delay(flights: DataFrame) -> DataFrame:
    """Regress arrival delay on departure delay and distance per airline; the fit is null if not unique.

    Least squares is solved in closed form from covariances, for all airlines in one pass. The target is arrival
    delay minus departure delay, which has the same residuals but avoids subtracting near-equal variances.
    """
    variables = {
        "delay": F.col("departure_delay"),
        "miles": F.col("distance"),
        "lost": F.col("arrival_delay") - F.col("departure_delay"),
    }
    pairs = [
        (left, right) for left in variables for right in variables if left <= right
    ]
    moments = flights.groupBy("airline").agg(
        F.count("*").alias("flights"),
        (
            has_multiple_values("departure_delay") & has_multiple_values("distance")
        ).alias("varied"),
        *(F.avg(expr).alias(name) for name, expr in variables.items()),
        *(
            F.covar_pop(variables[left], variables[right]).alias(f"{left}_{right}")
            for left, right in pairs
        ),
    )

    def cov(*names: str) -> Column:
        return F.col("_".join(sorted(names)))

    variance_product = cov("delay", "delay") * cov("miles", "miles")
    determinant = variance_product - cov("delay", "miles") * cov("delay", "miles")
    is_full_rank = F.col("varied") & (determinant > variance_product * EPSILON)

    def slope(predictor: str, other: str) -> Column:
        numerator = cov(other, other) * cov(predictor, "lost") - cov(
            predictor, other
        ) * cov(other, "lost")
        return F.when(is_full_rank, numerator / determinant)

    fitted = moments.withColumns(
        {"per_minute": slope("delay", "miles"), "per_mile": slope("miles", "delay")}
    )
    delay_coef = F.col("per_minute")
    distance_coef = F.col("per_mile")
    explained_terms = delay_coef * cov("delay", "lost"), distance_coef * cov(
        "miles", "lost"
    )
    residual_variance = cov("lost", "lost") - sum(explained_terms)
    tolerance = (
        delay_coef**2 * cov("delay", "delay") + distance_coef**2 * cov("miles", "miles")
    ) * EPSILON
    return fitted.select(
        "airline",
        "flights",
        (
            F.col("lost") - delay_coef * F.col("delay") - distance_coef * F.col("miles")
        ).alias("intercept"),
        (delay_coef + 1).alias("departure_coefficient"),
        distance_coef.alias("distance_coefficient"),
        F.when(residual_variance <= tolerance, 0.0)
        .otherwise(F.sqrt(residual_variance))
        .alias("rmse"),
    )


def airline_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additive effects of airline, origin and destination on arrival delay."""
    return fit_additive_effects(read_loaded_flights(spark, data_dir))


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and distance for each airline."""
    return fit_arrival_delay(read_loaded_flights(spark, data_dir))
