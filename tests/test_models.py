"""Test the models against reference solutions or by their accuracy on holdout data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aeromart.models.classifier import (
    compute_calibration_curve,
    predict_holdout,
    late_arrival_classifier,
)
from aeromart.models.clusters import FEATURES, airport_delay_clusters, cluster_airports
from aeromart.models.forecast import airport_late_departure_forecast, backtest_forecast
from aeromart.models.regression import (
    FACTORS,
    airline_airport_effects,
    arrival_delay_regression,
    fit_arrival_delay,
)
from aeromart.plans.facts import read_loaded_flights
from tests.support import create_dataframe, rows


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_reference_fit(flights):
    design = np.column_stack(
        [np.ones(len(flights)), flights.departure_delay, flights.distance]
    )
    if np.linalg.matrix_rank(design) < 3:
        return [None] * 4
    coefficients = np.linalg.lstsq(design, flights.arrival_delay)[0]
    rmse = np.sqrt(np.mean((design @ coefficients - flights.arrival_delay) ** 2))
    return [pytest.approx(value, rel=1e-7, abs=1e-9) for value in (*coefficients, rmse)]


def assert_matches_reference_fit(result, flights):
    expected = [
        (airline, len(group), *compute_reference_fit(group))
        for airline, group in to_pandas(flights).groupby("airline")
    ]
    assert rows(result) == expected


@pytest.mark.parametrize("folder", ["data_dir", "edge_dir"])
def test_regression_matches_reference_fit(request, spark, folder):
    path = request.getfixturevalue(folder)
    assert_matches_reference_fit(
        arrival_delay_regression(spark, path), read_loaded_flights(spark, path)
    )


def test_regression_returns_null_for_rank_deficient_input(spark):
    flights = [("two", 1, 100, 5), ("two", 2, 300, 7)]
    flights += [("exact", 1, 107, 5), ("exact", 2, 311, -7), ("exact", 9, 53, 13)]
    flights += [("constant", delay, 107, delay % 5) for delay in range(49)]
    flights += [("collinear", delay, 100 + 7 * delay, delay % 5) for delay in range(49)]
    schema = "airline string, departure_delay int, distance int, arrival_delay int"
    flights_df = create_dataframe(spark, schema, flights).repartition(3)
    assert_matches_reference_fit(fit_arrival_delay(flights_df), flights_df)


@pytest.mark.parametrize("folder", ["data_dir", "edge_dir"])
def test_effects_match_ridge_regression_solution(request, spark, folder):
    path = request.getfixturevalue(folder)
    flights = to_pandas(read_loaded_flights(spark, path))
    design = pd.get_dummies(
        flights[list(FACTORS.values())], prefix=list(FACTORS), dtype=float
    )
    centred_delays = flights.arrival_delay - flights.arrival_delay.mean()
    expected_effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ centred_delays
    )
    result = rows(airline_airport_effects(spark, path))
    assert {
        f"{factor}_{code}": count for factor, code, count, _ in result
    } == design.sum().to_dict()
    actual_effects = {f"{factor}_{code}": effect for factor, code, _, effect in result}
    assert actual_effects == pytest.approx(
        dict(zip(design.columns, expected_effects)), rel=1e-8, abs=1e-9
    )


def test_classifier_meets_auc_and_calibration_thresholds_on_holdout(spark, data_dir):
    predictions = late_arrival_classifier(spark, data_dir)
    scored = to_pandas(predictions)
    flights = to_pandas(read_loaded_flights(spark, data_dir))
    assert sorted(scored.line_no) == sorted(flights.line_no[flights.month > 8])
    num_late = scored.is_late.sum()
    num_on_time = (~scored.is_late).sum()
    auc = (
        scored.late_probability.rank()[scored.is_late].sum()
        - num_late * (num_late + 1) / 2
    ) / (num_late * num_on_time)
    assert auc > 0.61
    training_late_rate = (flights.arrival_delay[flights.month <= 8] >= 15).mean()
    assert scored.late_probability.mean() == pytest.approx(training_late_rate, abs=0.02)
    bins = to_pandas(compute_calibration_curve(predictions))
    assert bins.flights.sum() == len(scored)
    assert (
        np.average(abs(bins.predicted_share - bins.late_share), weights=bins.flights)
        < 0.03
    )


def test_classifier_avoids_target_leakage_and_handles_nulls(spark, edge_dir):
    flights_df = read_loaded_flights(spark, edge_dir)
    perturbed_df = flights_df.withColumns(
        {
            name: F.when(F.col("month") > 8, 500).otherwise(F.col(name))
            for name in ("departure_delay", "arrival_delay")
        }
    )
    original_scores, perturbed_scores = (
        dict(rows(predict_holdout(df).drop("is_late")))
        for df in (flights_df, perturbed_df)
    )
    assert len(original_scores) == flights_df.where("month > 8").count()
    assert all(0 < probability < 1 for probability in original_scores.values())
    assert perturbed_scores == pytest.approx(original_scores, abs=1e-9)


def test_classifier_predicts_equal_probabilities_without_training_data(spark, edge_dir):
    predictions = predict_holdout(
        read_loaded_flights(spark, edge_dir), last_training_month=0
    )
    assert set(rows(predictions, "late_probability")) == {(0.5,)}


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    airports = (
        to_pandas(airport_delay_clusters(spark, data_dir))
        .set_index("origin_airport")
        .sort_index()
    )
    flights = to_pandas(read_loaded_flights(spark, data_dir))
    flights = flights.assign(
        late=flights.departure_delay >= 15,
        gain=flights.departure_delay - flights.arrival_delay,
    )
    by_origin = flights.groupby("origin_airport")
    features = (
        by_origin[["departure_delay", "late", "gain"]]
        .mean()[by_origin.size() >= 30]
        .to_numpy()
    )
    assert airports[list(FEATURES)].to_numpy() == pytest.approx(features)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(200):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(25):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, labels))
    assert set(airports.cluster_id) == {0, 1, 2, 3}
    assert compute_inertia(points, airports.cluster_id.to_numpy()) <= 1.1 * best_inertia


@pytest.mark.parametrize(
    ("delays", "clusters"),
    [([], 0), ([0.1] * 7, 1), ([1, 1, 2, 3], 3), ([1, 1.001, 2, 1e6], 4)],
)
def test_cluster_count_is_capped_by_distinct_points(spark, delays, clusters):
    features_df = create_dataframe(
        spark,
        ", ".join(f"{name} double" for name in FEATURES),
        [(delay, 0.1, 0.3) for delay in delays],
    )
    assert set(rows(cluster_airports(features_df), "cluster_id")) == {
        (cluster,) for cluster in range(clusters)
    }


def test_forecast_is_no_worse_than_airport_mean_baseline(spark, data_dir):
    result = to_pandas(airport_late_departure_forecast(spark, data_dir))
    flights = to_pandas(read_loaded_flights(spark, data_dir))
    flights["late"] = flights.departure_delay >= 15
    in_horizon = flights.flight_date > flights.flight_date.max() - timedelta(days=14)
    means = (
        flights[~in_horizon].groupby("origin_airport").late.sum()
        / flights[~in_horizon].flight_date.nunique()
    )
    actuals = flights[in_horizon].groupby(["origin_airport", "flight_date"]).late.sum()
    assert (
        len(result)
        == 14 * len(means)
        == len(result.drop_duplicates(["origin_airport", "flight_date"]))
    )
    assert list(result.late_departures) == [
        actuals.get(key, 0) for key in zip(result.origin_airport, result.flight_date)
    ]
    assert (result.forecast >= 0).all()
    baseline_error = (
        (result.origin_airport.map(means) - result.late_departures) ** 2
    ).sum()
    assert (
        (result.forecast - result.late_departures) ** 2
    ).sum() <= 1.02 * baseline_error


def test_forecast_learns_weekly_seasonality_from_training_dates_only(spark):
    days = [date(2015, 1, 5) + timedelta(days=offset) for offset in range(140)]
    history = [
        ("NOR", day, 30)
        for day in days
        for _ in range(100 if day.weekday() == 4 else 20)
    ]
    schema = "origin_airport string, flight_date date, departure_delay int"
    forecast = dict(
        rows(
            backtest_forecast(create_dataframe(spark, schema, history)),
            "flight_date",
            "forecast",
        )
    )
    assert all(
        value > 80 if day.weekday() == 4 else value < 25
        for day, value in forecast.items()
    )
    holdout_spike_df = create_dataframe(
        spark, schema, history + [("NOR", days[-1], 30), ("NEW", days[-1], 30)] * 500
    )
    assert dict(
        rows(backtest_forecast(holdout_spike_df), "flight_date", "forecast")
    ) == pytest.approx(forecast)
