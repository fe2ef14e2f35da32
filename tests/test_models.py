"""Tests for model accuracy on held-out rentals, which must never leak into predictions."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from fleetledger.queries import analyses, predictions
from tests.by_hand import group_by, read_rentals, sum_revenue
from tests.compare import assert_rows
from tests.tables import EDGE_CASE_TABLES, write_archives

PREDICTION_COLUMNS = {
    predictions.daily_revenue_forecast: "forecast_revenue",
    predictions.location_demand_forecast: "forecast_rentals",
    predictions.rental_amount_model: "predicted_amount",
    predictions.user_return_model: "return_probability",
}
OTHER_MODELS = (analyses.user_segments, predictions.vehicle_type_recommendations)
DATED_RENTALS = [
    row for row in read_rentals(EDGE_CASE_TABLES["rental_transactions"]) if row.start
]
CUTOFF = date(2024, 12, 4)
HORIZON = [CUTOFF + timedelta(days) for days in range(28)]


@pytest.fixture
def run(spark, test_data):
    return lambda query: query(spark, str(test_data / "sf0.01")).toArrow().to_pandas()


def _relative_error(pdf, metric: str) -> float:
    forecast_sse, baseline_sse = (
        ((pdf[f"{prefix}_{metric}"] - pdf[f"actual_{metric}"]) ** 2).sum()
        for prefix in ("forecast", "baseline")
    )
    return forecast_sse / baseline_sse


def test_revenue_forecast_beats_trailing_mean_baseline(run):
    forecast_pdf = run(predictions.daily_revenue_forecast)
    assert sorted(forecast_pdf["forecast_date"]) == [
        date(2024, 12, day) for day in range(4, 32)
    ]
    assert _relative_error(forecast_pdf, "revenue") <= 0.8


def test_demand_forecast_beats_trailing_mean_baseline(run):
    forecast_pdf = run(predictions.location_demand_forecast)
    assert set(forecast_pdf.groupby("pickup_location").size()) == {28}
    assert forecast_pdf["forecast_rentals"].min() >= 0
    assert _relative_error(forecast_pdf, "rentals") < 1


def test_amount_model_halves_mae_of_best_constant_baseline(run):
    rentals_pdf = run(predictions.rental_amount_model)
    actual = rentals_pdf["actual_amount"]
    mae = (rentals_pdf["predicted_amount"] - actual).abs().mean()
    assert mae <= (actual - actual.median()).abs().mean() / 2


def test_return_model_ranks_returning_users_higher(run):
    users_pdf = run(predictions.user_return_model)
    labels = users_pdf["rented_again"]
    ranks = users_pdf["return_probability"].rank()
    roc_auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert users_pdf["return_probability"].between(0, 1).all()
    assert roc_auc >= 0.8


def test_recommendations_beat_popularity_baseline(run):
    pdf = run(predictions.vehicle_type_recommendations).dropna()
    hits, baseline_hits = (
        (pdf[f"{prefix}_type"] == pdf["next_type"]).sum()
        for prefix in ("recommended", "baseline")
    )
    assert hits >= 1.25 * baseline_hits


def test_user_segments_converge_to_compact_clusters(run):
    pdf = run(analyses.user_segments)
    features = np.log(pdf[["rentals", "avg_amount", "avg_hours"]].to_numpy())
    points = (features - features.mean(0)) / features.std(0)
    segments = pdf["segment"].to_numpy()
    assert set(segments) == set(range(5))

    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_holdout_rentals_do_not_leak_into_predictions(spark, tmp_path, odd_dir, query):
    cutoff = datetime(2024, 12, 4)
    perturbed = []
    for row in read_rentals(EDGE_CASE_TABLES["rental_transactions"]):
        if row.start and row.start >= cutoff:
            inflated_amount = str(row.amount * 10) if row.amount else None
            perturbed += [(*row.text[:-1], inflated_amount, row.uploaded_at)] * 2
        else:
            perturbed.append((*row.text, row.uploaded_at))
    perturbed_dir = write_archives(
        tmp_path, EDGE_CASE_TABLES | {"rental_transactions": perturbed}
    )

    before, after = (
        np.unique(
            query(spark, input_dir, cutoff.date()).toArrow()[PREDICTION_COLUMNS[query]]
        )
        for input_dir in (odd_dir, perturbed_dir)
    )
    assert len(before) > 1
    assert np.isfinite(before).all()
    assert after == pytest.approx(before, rel=1e-9)


@pytest.mark.parametrize(
    "start", ["2024-09-30", "2024-12-10"], ids=["history", "no_history"]
)
@pytest.mark.parametrize("query", [*PREDICTION_COLUMNS, *OTHER_MODELS])
def test_models_return_finite_values_for_single_rental(spark, tmp_path, query, start):
    times = f"{start} 08:00:00", f"{start} 10:00:00"
    rental = ("T1", "U1", "V1", "1", "1", *times, "20", datetime(2025, 1, 1))
    input_dir = write_archives(
        tmp_path, {"rental_transactions": [rental], "vehicles": []}
    )
    numeric_pdf = query(spark, input_dir).toArrow().to_pandas().select_dtypes("number")
    assert np.isfinite(numeric_pdf.to_numpy(float)).all()


def test_forecast_uses_full_history_and_is_robust_to_outliers(spark, tmp_path):
    def run_forecast(name: str, overrides: dict[int, int]) -> np.ndarray:
        amounts = {
            age: 100 + 40 * (age % 7 == 0) + age % 5 for age in range(1, 301)
        } | overrides
        rows = [
            (
                None,
                None,
                None,
                None,
                None,
                f"{CUTOFF - timedelta(age)} 08:00:00",
                None,
                str(amount),
            )
            for age, amount in amounts.items()
        ]
        uploads = {
            "rental_transactions": [(*row, datetime(2025, 1, 1)) for row in rows]
        }
        df = predictions.daily_revenue_forecast(
            spark, write_archives(tmp_path / name, uploads)
        )
        return np.array(df.orderBy("forecast_date").toArrow()["forecast_revenue"])

    reference = run_forecast("plain", {})
    assert reference[:2] == pytest.approx([142, 102], rel=0.03)
    assert np.abs(run_forecast("first_day", {300: 110}) - reference).max() > 1e-3
    with_outliers = run_forecast("mistyped", {3: 10**9, 4: -(10**9), 9000: 100})
    assert with_outliers == pytest.approx(reference, rel=0.05)


def _is_recent(row) -> bool:
    return CUTOFF - timedelta(28) <= row.date < CUTOFF


def test_actual_and_baseline_revenue(spark, odd_dir):
    by_date = group_by(DATED_RENTALS, lambda row: row.date)
    baseline = sum_revenue(filter(_is_recent, DATED_RENTALS)) / 28
    expected = [
        (day, sum_revenue(by_date.get(day, [])) or 0.0, baseline) for day in HORIZON
    ]
    forecast_df = predictions.daily_revenue_forecast(spark, odd_dir)
    assert_rows(forecast_df.drop("forecast_revenue"), expected)


def test_actual_and_baseline_demand(spark, odd_dir):
    expected = [
        (
            location,
            day,
            sum(row.date == day for row in rows),
            sum(map(_is_recent, rows)) / 28,
        )
        for location, rows in group_by(DATED_RENTALS, lambda row: row.pickup).items()
        if location is not None and any(row.date < CUTOFF for row in rows)
        for day in HORIZON
    ]
    forecast_df = predictions.location_demand_forecast(spark, odd_dir)
    assert_rows(forecast_df.drop("forecast_rentals"), expected)


def test_actual_amounts(spark, odd_dir):
    holdout = [
        row
        for row in DATED_RENTALS
        if row.date >= CUTOFF and row.is_timed and (row.amount or 0) > 0
    ]
    predictions_df = predictions.rental_amount_model(spark, odd_dir, CUTOFF)
    expected = [(row.transaction_id, float(row.amount)) for row in holdout]
    assert_rows(predictions_df.select("transaction_id", "actual_amount"), expected)


def test_return_model_features_and_labels(spark, odd_dir):
    expected = []
    for user_id, rows in group_by(DATED_RENTALS, lambda row: row.user_id).items():
        ages = [(CUTOFF - row.date).days for row in rows]
        if user_id and (past := [age for age in ages if age > 0]):
            expected.append(
                (user_id, len(past), min(past), any(-92 < age <= 0 for age in ages))
            )
    users_df = predictions.user_return_model(spark, odd_dir, CUTOFF)
    assert_rows(
        users_df.select("user_id", "past_rentals", "recency_days", "rented_again"),
        expected,
    )


def test_recommendation_history_counts_labels_and_baseline(spark, odd_dir):
    vehicles = sorted(
        EDGE_CASE_TABLES["vehicles"],
        key=lambda row: (row[-1], [v or "" for v in row[1:-1]]),
    )
    vehicle_types = {row[0]: row[1] for row in vehicles if row[0]}
    eligible = [
        row
        for row in DATED_RENTALS
        if row.user_id and vehicle_types.get(row.vehicle_id)
    ]
    history_counts = Counter(
        vehicle_types[row.vehicle_id] for row in eligible if row.date < CUTOFF
    )
    baseline = max(sorted(history_counts), key=history_counts.get)
    expected = []
    for user_id, rows in group_by(eligible, lambda row: row.user_id).items():
        holdout = [
            (row.start, vehicle_types[row.vehicle_id])
            for row in rows
            if row.date >= CUTOFF
        ]
        if len(rows) > len(holdout):
            _, next_type = min(holdout, default=(None, None))
            expected.append((user_id, len(rows) - len(holdout), next_type, baseline))
    users_df = predictions.vehicle_type_recommendations(spark, odd_dir, CUTOFF)
    assert_rows(users_df.drop("recommended_type"), expected)
    assert {row.recommended_type for row in users_df.collect()} <= history_counts.keys()
