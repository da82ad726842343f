"""Test models against exact solutions where available, otherwise by held-out accuracy."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from hailhouse.frames import create_local_df
from hailhouse.models import anomalies, clusters, duration, forecast, payment, tariff
from hailhouse.operators.demand import count_daily_pickups
from hailhouse.plans import inputs, predictions
from tests.builders import trip, make_trusted_trips, write_data_dir, make_zone_lookup
from tests.compare import assert_matches_sql, to_multiset, fetch_sql_rows


def test_tariffs_match_least_squares_solution(spark, data_dir):
    fitted = {
        row[0]: row[1:] for row in predictions.fare_model(spark, data_dir).collect()
    }
    assert len(fitted) == 2
    for taxi_type, design_matrix, fares in fetch_sql_rows(
        "FROM metered_fares", data_dir
    ):
        coefficients, (sum_squared_residuals,), *_ = np.linalg.lstsq(
            design_matrix, fares
        )
        expected = (
            len(fares),
            *coefficients,
            math.sqrt(sum_squared_residuals / len(fares)),
        )
        assert fitted[taxi_type] == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize(
    "rides",
    [
        [(1.0, 300)],
        [(0.1, 300), (0.1, 400), (0.1, 900)],
        [(0.1, 60), (0.2, 120), (0.7, 420), (0.3, 180)],
    ],
    ids=["one_trip", "one_distance", "one_speed"],
)
def test_tariff_is_null_when_fit_is_rank_deficient(spark, rides):
    rows = [trip(seconds=seconds, trip_distance=miles) for miles, seconds in rides]
    (fitted,) = tariff.fit_tariffs(make_trusted_trips(spark, green=rows)).collect()
    assert tuple(fitted) == ("Green", len(rides), None, None, None, None)


def test_every_measured_trip_gets_positive_finite_predicted_duration(spark, data_dir):
    predictions_df = predictions.trip_duration_model(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_seconds"), "FROM held_out_rides", data_dir
    )
    assert all(
        0 < seconds < math.inf
        for seconds in to_multiset(predictions_df, "predicted_seconds")
    )


def test_duration_model_outperforms_median_baseline(spark, sample_dir):
    sql = "SELECT median(seconds) FROM measured_rides WHERE year = 2019"
    ((median,),) = fetch_sql_rows(sql, sample_dir)
    predictions_df = predictions.trip_duration_model(spark, sample_dir)
    error_ratio_expr = (
        f"sum(abs(seconds - predicted_seconds)) / sum(abs(seconds - {median}))"
    )
    assert predictions_df.selectExpr(error_ratio_expr).first()[0] < 0.35


def test_duration_model_learns_slow_route_and_uses_baseline_for_unseen_routes(
    spark, lake
):
    train_trips = [
        trip(route=(1, 2), seconds=600),
        trip(route=(3, 4), seconds=2400),
    ] * 200
    path = f"{lake.root}/model"
    duration.train_duration_model(
        duration.measured_rides(make_trusted_trips(spark, green=train_trips)), path
    )

    unseen_trips = [
        trip(route=(None, 9)),
        trip(None, trip_distance=math.nan, route=(8, 8)),
    ]
    predictions_df = duration.predict_durations(
        make_trusted_trips(spark, green=train_trips[:2] + unseen_trips), path
    )
    seconds_by_dropoff = dict(
        predictions_df.select("dropoff_location_id", "predicted_seconds").collect()
    )
    assert seconds_by_dropoff == pytest.approx(
        {2: 600, 4: 2400, 9: 1200, 8: 1200}, rel=0.02
    )


def test_every_card_or_cash_trip_gets_a_probability(spark, odd_dir):
    predictions_df = predictions.payment_method_model(spark, odd_dir)
    assert_matches_sql(
        predictions_df.drop("card_probability"), "FROM held_out_payments", odd_dir
    )
    assert all(
        0 <= probability <= 1
        for probability in to_multiset(predictions_df, "card_probability")
    )


def test_payment_model_meets_auc_threshold(spark, sample_dir):
    predictions_pdf = (
        predictions.payment_method_model(spark, sample_dir)
        .dropna(subset="is_card")
        .toPandas()
    )
    card_ranks = predictions_pdf.card_probability.rank()[predictions_pdf.is_card]
    n_card = len(card_ranks)
    n_cash = len(predictions_pdf) - len(card_ranks)
    area_under_curve = (card_ranks.sum() - n_card * (n_card + 1) / 2) / (
        n_card * n_cash
    )
    assert area_under_curve >= 0.68


@pytest.mark.parametrize(
    "query", [predictions.trip_duration_model, predictions.payment_method_model]
)
def test_no_target_leakage_from_held_out_year(spark, tmp_path_factory, query):
    def predict(**outcome) -> float:
        rows = [
            trip(),
            trip(seconds=900, payment_type=2),
            *[trip("2020-05-05", **outcome)] * 9,
        ]
        data_dir = write_data_dir(tmp_path_factory.mktemp("outcomes"), green_trips=rows)
        return query(spark, data_dir).first()[-1]

    card_prediction = predict(seconds=100, payment_type=1, tip_amount=5.0)
    assert predict(seconds=9_000, payment_type=2, tip_amount=0.0) == pytest.approx(
        card_prediction
    )


def test_forecast_outperforms_historical_zone_mean(spark, large_sample_dir):
    sql = """
        SELECT pulocationid, count(*) / 700 FROM reported_trips
        WHERE pickup_date < '2020-12-01' GROUP BY ALL
    """
    forecast_pdf = predictions.zone_demand_forecast(spark, large_sample_dir).toPandas()
    baseline = forecast_pdf.location_id.map(
        dict(fetch_sql_rows(sql, large_sample_dir))
    ).fillna(0)
    assert len(forecast_pdf) == 31 * inputs.zones(spark, large_sample_dir).count()
    assert forecast_pdf.trips.sum() > 5_000
    assert math.dist(forecast_pdf.trips, forecast_pdf.forecast) <= 0.75 * math.dist(
        forecast_pdf.trips, baseline
    )


def test_forecast_captures_weekly_seasonality_without_lookahead(spark):
    mondays = [datetime(2020, 11, 30) - timedelta(weeks=n) for n in range(100)]
    rows = [trip(day) for day in mondays] + [trip("2020-12-01", route=(2, 2))] * 50
    zones_df = make_zone_lookup(spark, {1: None, 2: None})
    period = date(2020, 12, 1), date(2020, 12, 7)
    daily_df = count_daily_pickups(make_trusted_trips(spark, green=rows))
    daily_forecasts = forecast.forecast_pickups(daily_df, zones_df, *period).collect()

    assert len(daily_forecasts) == 14
    expected = {(1, date(2020, 12, 7)): pytest.approx(1, abs=0.2)}
    assert {
        day[:2]: day.forecast for day in daily_forecasts if day.forecast != 0
    } == expected


def test_forecast_uses_full_history(spark):
    zones_df = make_zone_lookup(spark, {1: None})
    period = (date(2021, 1, 4), date(2021, 1, 5))
    recent_rows = [(1, date(2021, 1, 3) - timedelta(days), 10) for days in range(70)]
    schema = "location_id bigint, pickup_date date, trips bigint"
    daily_df = create_local_df(
        spark, [*recent_rows, (1, date(2019, 1, 7), 10**6)], schema
    )
    monday, tuesday = sorted(
        forecast.forecast_pickups(daily_df, zones_df, *period).collect()
    )
    assert monday.forecast > 100 * tuesday.forecast > 0


def test_models_log_non_convergence_at_max_iterations(
    spark, sample_dir, tmp_path, caplog
):
    trips_df = inputs.load_uncast_trips(spark, sample_dir)
    payment.train_payment_model(
        payment.card_or_cash_trips(trips_df), f"{tmp_path}/model", 1
    )
    clusters.cluster_zones(clusters.zone_profiles(trips_df), max_iterations=1)
    assert caplog.text.count("not converged in 1 iterations") == 2


def test_each_zone_is_assigned_to_nearest_centroid(spark, sample_dir):
    zones = sorted(fetch_sql_rows("FROM zone_profiles", sample_dir))
    rows = sorted(predictions.zone_demand_clusters(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [zone[:2] for zone in zones]

    profiles = np.array([zone[2] for zone in zones])
    cluster_ids = np.array([r.cluster for r in rows])
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3]
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).all()
    assert [row.distance for row in rows] == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("hours", [[], [1, 1], [4, 1, 4], [1] * 30 + [4, 7, 10]])
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours):
    rows = [
        trip(datetime(2019, 1, 1, hour), route=(zone, 1))
        for zone, hour in enumerate(hours)
    ]
    profiles_df = clusters.zone_profiles(
        make_trusted_trips(spark, green=rows), min_trips=1
    )
    distinct_hours = list(dict.fromkeys(hours))
    expected = {
        (zone, 1, distinct_hours.index(hour), 0.0) for zone, hour in enumerate(hours)
    }
    assert set(to_multiset(clusters.cluster_zones(profiles_df))) == expected


@pytest.mark.usefixtures("any_lookup_size")
def test_scoring_flags_injected_anomalies_but_not_rush_hour(spark):
    rng = random.Random(3)

    def make_trip(
        hour: int,
        vendor: int = 0,
        route=(1, 2),
        fare_factor=1.0,
        distance_factor=1.0,
        duration_factor=1.0,
    ) -> dict:
        baseline_seconds = 1_800 if hour == 17 else 400
        return trip(
            datetime(2019, 5, 6, hour),
            baseline_seconds * duration_factor * rng.uniform(0.9, 1.1),
            route=route,
            vendorid=vendor,
            fare_amount=10 * fare_factor * rng.uniform(0.9, 1.1),
            trip_distance=2.3 * distance_factor * rng.uniform(0.95, 1.05),
        )

    rows = [make_trip(hour) for hour in (3, 17) for _ in range(300)] + [
        make_trip(3, vendor=1, fare_factor=5),
        make_trip(3, vendor=2, distance_factor=0),
        make_trip(3, vendor=3, duration_factor=4.5),
        make_trip(3, vendor=4, fare_factor=5, route=(7, None)),
        make_trip(3, vendor=5, fare_factor=-1),
        make_trip(3, vendor=6, fare_factor=math.nan),
    ]
    scored_df = anomalies.score_trips(make_trusted_trips(spark, green=rows))
    assert to_multiset(scored_df, "vendor_id", "peers", "suspect") == {
        (0, "route", None): 600,
        (1, "route", "fare"): 1,
        (2, "route", "distance"): 1,
        (3, "route", "duration"): 1,
        (4, "distance", "fare"): 1,
        (5, "route", None): 1,
        (6, "route", None): 1,
    }


def test_scoring_preserves_row_count_and_flags_few_trips(spark, sample_dir):
    ((n_trips,),) = fetch_sql_rows("SELECT count(*) FROM source_rows", sample_dir)
    scored_df = predictions.trip_anomaly_scores(spark, sample_dir)
    n_rows, n_flagged = scored_df.selectExpr("count(*)", "count(suspect)").first()
    assert n_rows == n_trips
    assert 0 < n_flagged < 0.05 * n_trips


def test_extreme_values_get_finite_scores_without_flagging_normal_trips(spark, odd_dir):
    rows = predictions.trip_anomaly_scores(spark, odd_dir).collect()
    assert [(len(rows),)] == fetch_sql_rows("SELECT count(*) FROM source_rows", odd_dir)
    assert all(math.isfinite(row.score) for row in rows)
    assert {row.suspect for row in rows if row.fare_amount in (0, 1e9, -math.inf)} == {
        "fare"
    }
    normal_rows = [
        r for r in rows if (r.fare_amount, r.trip_distance, r.seconds) == (10, 2, 600)
    ]
    assert {row.suspect for row in normal_rows} == {None}
