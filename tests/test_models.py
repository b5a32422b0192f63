"""Models are evaluated on holdout days, which must not leak into training."""

import random
from datetime import timedelta
from math import exp, sin

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from haulbook.models import anomalies, change_points, forecast, fuel, scores, workshop
from haulbook.plans import models
from haulbook.plans.defaults import CALIBRATION_END, FORECAST_START, HOLDOUT_START
from haulbook.plans.inputs import read_history, read_readings
from haulbook.plans.models_sql import (
    FORECAST_BASELINES,
    FUEL_BASELINES,
    SCORE_ROW_KINDS,
    USAGE_FEATURES,
    WORKSHOP_OUTCOMES,
)
from haulbook.sources.tables import read_table
from tests.crafted import LOOKUP_TABLES, make_fact
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    day,
    make_df,
    query_tables,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def large(data_dir):
    """Return the path of a dataset with enough vehicles to measure accuracy reliably."""
    return f"{data_dir}/sf0.1"


def rms(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def perturb_metrics_from(history_df, start_date, *metrics):
    """Halve the given metrics from `start_date` onwards, so the values change but remain valid."""
    factor = when(col("record_date") >= start_date, 0.5).otherwise(1.0)
    return history_df.withColumns({metric: col(metric) * factor for metric in metrics})


# Per model: reference SQL for the columns that do not depend on the fit, the prediction column and its bounds.
DETERMINISTIC_CHECKS = {
    models.fuel_use_model: (FUEL_BASELINES, "predicted_fuel", 0, 1e15),
    models.missing_score_model: (SCORE_ROW_KINDS, "predicted_score", 0, 100),
    models.vehicle_usage_clusters: (USAGE_FEATURES, "cluster_id", 0, 3),
    models.distance_forecast: (FORECAST_BASELINES, "forecast_km", 0, 2000),
    models.workshop_risk_model: (WORKSHOP_OUTCOMES, "risk", 0, 1),
}
DEGENERATE_HISTORIES = {
    "nothing to train on": [
        make_fact("A", "2024-01-02"),
        make_fact("B", "2023-12-31", fuel_total=NAN),
    ],
    "every day alike": [
        make_fact(plate, day("2023-11-01") + timedelta(n))
        for plate in "AB"
        for n in range(70)
    ],
}


def check_deterministic_outputs(spark, tables_dir, plan, may_be_empty=False):
    sql, prediction_col, lower_bound, upper_bound = DETERMINISTIC_CHECKS[plan]
    actual = plan(spark, tables_dir).toArrow()
    assert_same_rows(
        actual.drop([prediction_col]), query_tables(tables_dir, sql), may_be_empty
    )
    assert all(
        lower_bound <= value <= upper_bound
        for value in actual[prediction_col].to_pylist()
    )


@pytest.mark.parametrize("plan", DETERMINISTIC_CHECKS, ids=lambda plan: plan.__name__)
def test_edge_case_rows_match_sql_with_predictions_in_range(spark, crafted, plan):
    check_deterministic_outputs(spark, crafted, plan)


@pytest.mark.parametrize("history", DEGENERATE_HISTORIES)
@pytest.mark.parametrize("plan", DETERMINISTIC_CHECKS, ids=lambda plan: plan.__name__)
def test_degenerate_history_still_produces_predictions(spark, tmp_path, plan, history):
    tables_dir = write_tables(tmp_path, telemetry_history=DEGENERATE_HISTORIES[history])
    check_deterministic_outputs(
        spark, tables_dir, plan, may_be_empty=history == "nothing to train on"
    )


def test_fuel_model_beats_group_rate_baseline_without_leakage(spark, sample):
    predictions_df = models.fuel_use_model(spark, sample)
    pdf = predictions_df.toPandas()
    mae = (
        pdf[["predicted_fuel", "baseline_fuel"]]
        .sub(pdf.fuel_total, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_fuel <= 0.85 * mae.baseline_fuel
    perturbed_df = perturb_metrics_from(
        read_history(spark, sample), HOLDOUT_START, "fuel_total", "onboard_avg"
    )
    assert_same_rows(
        fuel.predict_fuel(perturbed_df, HOLDOUT_START).drop("fuel_total"),
        predictions_df.drop("fuel_total"),
    )


def test_score_model_beats_mean_baseline_without_leakage(spark, sample):
    predictions_df = models.missing_score_model(spark, sample)
    holdout_pdf = predictions_df.where("row_kind = 'holdout'").toPandas()
    assert rms(
        holdout_pdf.predicted_score - holdout_pdf.score
    ) <= 0.85 * holdout_pdf.score.std(ddof=0)
    perturbed_df = perturb_metrics_from(
        read_history(spark, sample), HOLDOUT_START, "score"
    )
    assert_same_rows(
        scores.predict_missing_scores(perturbed_df, HOLDOUT_START).drop("score"),
        predictions_df.drop("score"),
    )


def test_forecast_beats_daily_mean_baseline_without_leakage(spark, sample):
    predictions_df = models.distance_forecast(spark, sample)
    pdf = predictions_df.toPandas()
    assert rms(pdf.forecast_km - pdf.actual_km) <= 0.97 * rms(
        pdf.baseline_km - pdf.actual_km
    )
    train_df = read_history(spark, sample).where(col("record_date") < FORECAST_START)
    assert_same_rows(
        forecast.forecast_distance(train_df, FORECAST_START).drop("actual_km"),
        predictions_df.drop("actual_km"),
    )


def test_workshop_risk_meets_auc_threshold_without_leakage(spark, large):
    predictions_df = models.workshop_risk_model(spark, large)
    pdf = predictions_df.toPandas()
    positive_risks, negative_risks = (
        pdf.risk[pdf.entered_workshop == label].to_numpy() for label in (True, False)
    )
    assert np.mean(np.sign(positive_risks[:, None] - negative_risks) / 2 + 0.5) >= 0.7
    train_only_predictions_df = workshop.predict_workshop_risk(
        read_history(spark, large).where(col("record_date") < HOLDOUT_START),
        read_table(spark, large, "status_history").where(
            f"date(status_ts) < DATE '{HOLDOUT_START}'"
        ),
        read_table(spark, large, "vehicle_status"),
        HOLDOUT_START,
    )
    assert_same_rows(
        train_only_predictions_df.select("plate", "risk"),
        predictions_df.select("plate", "risk"),
    )


def test_forecast_features_include_200_day_old_records(spark):
    recent = [
        make_fact(plate, FORECAST_START - timedelta(n))
        for plate in "AB"
        for n in range(1, 8)
    ]
    old = [
        make_fact(plate, FORECAST_START - timedelta(200), distance_km=km)
        for plate, km in (("A", 100.0), ("B", 900.0))
    ]
    features_df = forecast._build_weekly_features(
        make_df(spark, "telemetry_history", [*recent, *old]), FORECAST_START
    )
    assert values(features_df.where("week = 0"), "plate", "days", "mean_km") == [
        ("A", 8, 100.0),
        ("B", 8, 200.0),
    ]
    assert min(values(features_df, "week")) == -28


def test_workshop_risk_includes_three_year_old_visits(spark):
    plates = [f"P{n:02d}" for n in range(12)]
    facts = [
        make_fact(plate, HOLDOUT_START - timedelta(n))
        for plate in plates
        for n in range(1, 70, 3)
    ]
    visits = [(plate, "2021-01-05") for plate in plates[:6]] + [
        (plate, "2023-12-28") for plate in plates[:5]
    ]
    predictions_df = workshop.predict_workshop_risk(
        make_df(spark, "telemetry_history", facts),
        make_df(
            spark,
            "status_history",
            [(seq, plate, 6, at(ts)) for seq, (plate, ts) in enumerate(visits)],
        ),
        make_df(spark, "vehicle_status", LOOKUP_TABLES["vehicle_status"]),
        HOLDOUT_START,
    )
    risk_by_plate = dict(values(predictions_df, "plate", "risk"))
    assert risk_by_plate["P05"] > 2 * risk_by_plate["P06"]


def test_clusters_are_compact_and_converged(spark, sample):
    features_pdf = (
        models.vehicle_usage_clusters(spark, sample).toPandas().set_index("plate")
    )
    cluster_ids = features_pdf.pop("cluster_id")
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    centroids = scaled_pdf.groupby(cluster_ids).mean()
    sq_distances = np.square(scaled_pdf.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assert list(centroids.sort_values("mean_km").index) == [0, 1, 2, 3]
    assert np.mean(sq_distances.argmin(axis=1) == cluster_ids) >= 0.98
    assert (
        sq_distances[np.arange(len(scaled_pdf)), cluster_ids].sum()
        <= 0.6 * np.square(scaled_pdf.to_numpy()).sum()
    )


def test_readings_predict_holdout_scores_and_onboard_averages_without_leakage(
    spark, large
):
    predictions_df = models.driving_score_from_readings(spark, large)
    pdf = predictions_df.toPandas()
    assert pdf.predicted_score.between(0, 100).all() and pdf.fuel_total.isna().any()
    assert ((pdf.predicted_onboard_avg > 0) == (pdf.fuel_total > 0)).all()
    assert (pdf.row_kind == "missing").any()
    holdout_pdf = pdf[pdf.row_kind == "holdout"].dropna()
    assert rms(
        holdout_pdf.predicted_score - holdout_pdf.score
    ) <= 0.6 * holdout_pdf.score.std(ddof=0)
    assert (
        holdout_pdf.predicted_onboard_avg / holdout_pdf.onboard_avg - 1
    ).abs().median() <= 0.02
    perturbed_df = perturb_metrics_from(
        read_history(spark, large), CALIBRATION_END, "score", "onboard_avg"
    )
    perturbed_predictions_df = scores.scores_from_readings(
        read_readings(spark, large), perturbed_df, CALIBRATION_END
    )
    assert_same_rows(
        perturbed_predictions_df.drop("score", "onboard_avg"),
        predictions_df.drop("score", "onboard_avg"),
    )


def make_fleet_history(efficiency_factor=lambda plate, day_index: 1.0):
    """Generate 60 days of noisy facts for 40 vehicles with a shared weather effect, keyed by (plate, day index)."""
    rng, rows = random.Random(5), {}
    for plate in range(40):
        odometer = 100_000.0
        for day_index in range(60):
            driving_style = rng.gauss(0, 0.03)
            km_per_litre = (
                (2 + plate / 10)
                * exp(driving_style + 0.06 * sin(day_index / 5))
                * efficiency_factor(plate, day_index)
            )
            km = rng.uniform(150, 450)
            odometer += km
            metrics = {
                "distance_km": km,
                "fuel_total": km / km_per_litre,
                "onboard_avg": km_per_litre * rng.gauss(1.03, 0.005),
            }
            metrics |= {
                "score": 75 + 100 * driving_style + rng.gauss(0, 2),
                "avg_speed": rng.gauss(60, 4),
            }
            rows[plate, day_index] = make_fact(
                str(plate),
                day("2023-10-01") + timedelta(day_index),
                odometer=odometer,
                **metrics,
            )
    return rows


def test_injected_faults_have_highest_anomaly_scores(spark):
    rows = make_fleet_history()
    rows[1, 16]["fuel_total"] *= 1.08
    rows[1, 16]["onboard_avg"] *= 1.08
    rows[2, 20]["distance_km"] *= 1000
    rows[3, 59]["odometer"] = 5.0
    rows[4, 20]["avg_speed"] = NAN
    rows[5, 20] |= {"score": 0.0, "onboard_avg": None}
    rows[6, 20] |= dict.fromkeys(anomalies.METRIC_COLUMNS)
    scored_pdf = anomalies.score_daily_anomalies(
        make_df(spark, "telemetry_history", rows.values())
    ).toPandas()
    assert len(scored_pdf) == len(rows) and np.isfinite(scored_pdf.unusual_score).all()
    top_pdf = scored_pdf.nlargest(4, "unusual_score").set_index("plate")
    assert sorted(top_pdf.index) == ["1", "2", "3", "4"]
    assert (*top_pdf.leading_metric[["2", "3"]], top_pdf.invalid_metrics["4"]) == (
        "distance_km",
        "odometer",
        1,
    )


def test_anomaly_score_changes_gradually_as_history_grows(spark):
    rows = [row for (plate, _), row in make_fleet_history().items() if plate == 0]
    rows[10]["fuel_total"] *= 1.08
    history_dfs = (
        make_df(spark, "telemetry_history", rows[:count]) for count in (21, 22, 23, 24)
    )
    anomaly_scores = [
        values(anomalies.score_daily_anomalies(df), "record_date", "unusual_score")[10][
            1
        ]
        for df in history_dfs
    ]
    assert np.abs(np.diff(anomaly_scores)).max() < 0.5


def test_detects_sustained_efficiency_shifts_and_ignores_transient_ones(spark):
    def efficiency_factor(plate, day_index):
        return {
            1: 0.8 if day_index >= 30 else 1,
            2: 1.25 if 15 <= day_index < 40 else 1,
            3: 0.4 if day_index == 30 else 1,
        }.get(plate, 0.7 if plate == 4 and 30 <= day_index < 34 else 1)

    changes_df = change_points.detect_efficiency_changes(
        make_df(
            spark, "telemetry_history", make_fleet_history(efficiency_factor).values()
        )
    )
    assert values(changes_df, "plate", "change_date", "direction") == [
        ("1", day("2023-10-31"), "worsened"),
        ("2", day("2023-10-16"), "improved"),
        ("2", day("2023-11-10"), "worsened"),
    ]
