"""Test models and estimates against brute-force reference implementations and held-out trips."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, when

from rainfare import Lake
from rainfare.catalog import BRONZE_TRIPS, BRONZE_WEATHER
from rainfare.models import anomalies, demand, queries, surge_probability
from rainfare.plans import silver
from rainfare.reports.queries import approx_fare_percentiles
from tests import brute_force
from tests.builders import add_file, landed, make_reading, make_trip, utc
from tests.support import assert_same_rows, expected_result, collect_sorted_rows

ROUTE_KEYS = ["pickup_zone_id", "dropoff_zone_id"]
FIRST_PREDICTED_DAY = date(2026, 3, 9)
KILOMETRES_PER_MILE = 1.609344


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_expected_silver(data_dir):
    """Return the reference SQL's silver trips as a pandas DataFrame, with hour and weekday columns added."""
    trips = expected_result(data_dir, "silver_trips_backfill").to_pandas()
    return trips.assign(
        hour=trips.pickup_ts.dt.hour, weekday=trips.pickup_ts.dt.weekday
    )


def weights_to_edges(weights):
    return [
        (int(source), int(target), weight)
        for (source, target), weight in weights.items()
    ]


def test_flow_rank_matches_brute_force_page_rank(spark, data_dir):
    edges = weights_to_edges(load_expected_silver(data_dir).groupby(ROUTE_KEYS).size())
    assert_same_rows(
        queries.zone_flow_rank(spark, data_dir), brute_force.page_rank(edges)
    )


def test_travel_times_match_shortest_paths_over_median_durations(spark, data_dir):
    valid_trips = load_expected_silver(data_dir).query(
        "trip_duration_min > 0 and pickup_zone_id != dropoff_zone_id"
    )
    expected = [
        (is_bad_weather, *path)
        for is_bad_weather, trips in valid_trips.groupby("is_bad_weather")
        for path in brute_force.shortest_paths(
            weights_to_edges(trips.groupby(ROUTE_KEYS).trip_duration_min.median())
        )
    ]
    assert_same_rows(queries.zone_travel_times(spark, data_dir), expected)


def test_weather_effects_match_full_regression(spark, data_dir):
    valid_trips = load_expected_silver(data_dir).dropna(
        subset=["pickup_zone_id", "is_bad_weather"]
    )
    for measure, count, effect in collect_sorted_rows(
        queries.weather_effect_adjusted(spark, data_dir)
    ):
        trips = valid_trips[valid_trips[measure] > 0]
        dummies = [
            trips[[column]].to_numpy() == trips[column].unique()
            for column in ("pickup_zone_id", "hour", "weekday")
        ]
        design_matrix = np.column_stack([trips.is_bad_weather, *dummies]).astype(float)
        assert count == len(trips)
        assert effect == (
            pytest.approx(
                np.linalg.lstsq(design_matrix, trips[measure])[0][0], rel=1e-8
            )
            if count
            else None
        )


def test_weather_effect_is_null_when_collinear_with_weekday(spark, lake):
    rain_by_hour = {
        f"2026-03-0{day}T{hour}:00": float(day == 5)
        for day in (4, 5, 6)
        for hour in (10, 11)
    }
    add_file(
        lake.root,
        BRONZE_WEATHER,
        [
            landed(make_reading(hour, precipitation_mm=rain))
            for hour, rain in rain_by_hour.items()
        ],
    )
    trips = [
        make_trip(f"{hour}/{n}", hour, pickup_zone_id=n % 3, fare_amount=1.0 + n)
        for hour in rain_by_hour
        for n in range(7)
    ]
    add_file(lake.root, BRONZE_TRIPS, map(landed, trips))
    assert (
        collect_sorted_rows(
            queries.weather_effect_adjusted(spark, lake.root), "trips", "effect"
        )
        == [(42, None)] * 3
    )


def test_tariff_fit_matches_least_squares(spark, data_dir):
    valid_trips = load_expected_silver(data_dir).query(
        "1 <= trip_duration_min <= 240 and fare_amount <= 1000"
    )
    expected = []
    for vendor, trips in valid_trips.groupby("vendor_id"):
        if len(trips) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(trips)), trips.trip_distance, trips.trip_duration_min]
            )
            coefficients, (squared_error,), *_ = np.linalg.lstsq(
                design_matrix, trips.fare_amount
            )
            expected.append(
                (
                    int(vendor),
                    len(trips),
                    *coefficients,
                    np.sqrt(squared_error / len(trips)),
                )
            )
    assert_same_rows(queries.fare_tariff_fit(spark, data_dir), expected)


def test_tariff_fit_has_zero_error_when_exact_and_is_null_when_rank_deficient(
    spark, lake
):
    duration_fn_by_vendor = {
        1: lambda n: 1 + n * n % 211,
        2: lambda n: 3 * n,
        3: lambda n: 12,
    }
    trips = [
        make_trip(
            f"{vendor}/{n}",
            vendor_id=vendor,
            trip_distance=3.7 * n,
            trip_duration_min=duration_fn(n),
        )
        | {"fare_amount": 2.75 * 3.7 * n + 0.35 * duration_fn(n)}
        for vendor, duration_fn in duration_fn_by_vendor.items()
        for n in range(1, 81)
    ]
    add_file(lake.root, BRONZE_TRIPS, map(landed, trips))
    expected = [
        (1, 80, 0.0, 2.75, 0.35, 0.0),
        (2, 80, None, None, None, None),
        (3, 80, None, None, None, None),
    ]
    assert_same_rows(queries.fare_tariff_fit(spark, lake.root), expected)


def test_fare_percentiles_are_within_rank_error(spark, data_dir):
    facts = expected_result(data_dir, "gold_fct_trips")
    fares_by_group = {}
    for *group, fare in collect_sorted_rows(
        facts, "pickup_borough", "is_bad_weather", "fare_amount"
    ):
        fares_by_group.setdefault(tuple(group), []).append(fare)
    for borough, is_bad_weather, count, *estimates in collect_sorted_rows(
        approx_fare_percentiles(spark, data_dir)
    ):
        fares = np.array(fares_by_group.pop((borough, is_bad_weather)))
        assert count == len(fares)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (fares < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (fares <= estimate).sum() >= (quantile - 0.001) * count - 1
    assert not fares_by_group


def log_loss(surged, probability):
    return -np.log(np.where(surged, probability, 1 - probability)).mean()


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_surge_model_outperforms_base_rate_on_holdout_trips(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled = load_expected_silver(data_dir).dropna(subset="surge_multiplier")
    training = labelled[labelled.pickup_date < FIRST_PREDICTED_DAY]
    scored = queries.surge_probability_model(spark, data_dir).toArrow().to_pandas()

    assert len(scored) == len(labelled) - len(training)
    base_rate = (training.surge_multiplier > 1).mean()
    assert log_loss(scored.surged, scored.probability) <= 0.95 * log_loss(
        scored.surged, base_rate
    )


def test_surge_model_scores_holdout_trips_without_label_leakage(spark, awkward_dir):
    trips = silver.build_materialized(
        Lake(spark, awkward_dir), surge_probability.INPUT_COLUMNS
    )
    surge = col("surge_multiplier")
    relabelled = trips.withColumn(
        "surge_multiplier",
        surge + (col("pickup_date") >= FIRST_PREDICTED_DAY).cast("int"),
    )
    scored, rescored = (
        collect_sorted_rows(
            surge_probability.train_and_score_trips(df, FIRST_PREDICTED_DAY),
            "trip_id",
            "probability",
        )
        for df in (trips, relabelled)
    )
    assert scored and all(0 < probability < 1 for _, probability in scored)
    assert_same_rows(scored, rescored)


def test_surge_probability_defaults_to_half_without_training_data(spark, lake):
    add_file(
        lake.root,
        BRONZE_TRIPS,
        [landed(make_trip("a", "2026-03-10T10:00", pickup_zone_id=None))],
    )
    assert collect_sorted_rows(queries.surge_probability_model(spark, lake.root)) == [
        ("a", False, 0.5)
    ]


@pytest.mark.parametrize(
    ("tables", "most_error"), [("sample_dir", 0.95), ("large_sample_dir", 0.5)]
)
def test_forecast_outperforms_zone_hourly_mean_baseline(
    spark, request, tables, most_error
):
    data_dir = request.getfixturevalue(tables)
    trips = load_expected_silver(data_dir)
    days_ahead = (trips.pickup_ts - np.datetime64(FIRST_PREDICTED_DAY)).dt.days
    hourly_mean = (
        trips[days_ahead.between(-21, -1)].groupby("pickup_zone_id").size() / 504
    )
    forecast = queries.zone_demand_forecast(spark, data_dir).toArrow().to_pandas()

    zone_hours = list(
        zip(
            forecast.pickup_zone_id,
            forecast.pickup_hour.dt.tz_localize(None),
            strict=True,
        )
    )
    trip_counts = trips.groupby(["pickup_zone_id", "pickup_hour"]).size().to_dict()
    assert len(zone_hours) == len(set(zone_hours)) == 168 * len(hourly_mean)
    assert forecast.actual_trips.tolist() == [
        trip_counts.get(zone_hour, 0) for zone_hour in zone_hours
    ]
    mse, baseline_mse = (
        ((predicted - forecast.actual_trips) ** 2).mean()
        for predicted in (
            forecast.predicted_trips,
            forecast.pickup_zone_id.map(hourly_mean),
        )
    )
    assert mse <= most_error * baseline_mse


def test_forecast_uses_only_the_training_window(spark, awkward_dir):
    trips = silver.build_trips_without_weather(Lake(spark, awkward_dir))
    history = trips.where(
        col("pickup_date").between(date(2026, 2, 16), date(2026, 3, 8))
    )
    forecast_from_all, forecast_from_history = (
        collect_sorted_rows(
            demand.forecast_week(df, FIRST_PREDICTED_DAY).drop("actual_trips")
        )
        for df in (trips, history)
    )
    assert forecast_from_all and all(
        predicted >= 0 for *_, predicted in forecast_from_all
    )
    assert_same_rows(forecast_from_all, forecast_from_history)


def test_zone_clusters_are_a_fixed_point_of_k_means(spark, data_dir):
    hours_by_zone = {
        zone: trips.hour
        for zone, trips in load_expected_silver(data_dir).groupby("pickup_zone_id")
        if len(trips) >= 10
    }
    actual = collect_sorted_rows(queries.zone_demand_clusters(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (zone, len(hours)) for zone, hours in hours_by_zone.items()
    ]
    if not actual:
        return
    _, _, clusters, distances = map(np.array, zip(*actual, strict=True))
    profiles = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_zone.values()
        ]
    )
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[clusters], axis=1), abs=1e-9
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1), abs=1e-9
    )
    assert (distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("rhythms", [1, 3, 4])
def test_cluster_count_matches_distinct_demand_profiles(spark, lake, rhythms):
    hour_by_zone = [min(zone, rhythms - 1) for zone in range(30)]
    trips = [
        make_trip(
            f"{n}", f"2026-03-05T1{hour_by_zone[n % 30]}:00", pickup_zone_id=n % 30
        )
        for n in range(300)
    ]
    add_file(lake.root, BRONZE_TRIPS, map(landed, trips))
    actual = (
        queries.zone_demand_clusters(spark, lake.root)
        .groupBy("cluster_id")
        .max("distance")
    )
    assert_same_rows(actual, [(cluster, 0.0) for cluster in range(rhythms)])


def test_anomaly_scores_flag_outliers_per_route(spark, lake):
    rng = np.random.default_rng(5)

    def make_bronze_trip(trip_id, dropoff_zone, **overrides):
        miles = 3.0**dropoff_zone * rng.lognormal(0, 0.05)
        pickup_ts = utc("2026-03-05") + timedelta(hours=rng.uniform(0, 24))
        defaults = {
            "trip_distance": miles,
            "trip_duration_min": round(9 * miles),
            "fare_amount": 4 * miles,
        }
        return landed(
            make_trip(
                trip_id,
                pickup_ts.isoformat(),
                dropoff_zone_id=dropoff_zone,
                **defaults | overrides,
            )
        )

    # Each outlier value would be normal on one of the other routes.
    outliers = [
        make_bronze_trip("far", 1, trip_distance=9.0),
        make_bronze_trip("slow", 1, trip_duration_min=81),
    ]
    outliers.append(make_bronze_trip("cheap", 3, fare_amount=12.0))
    null_zone_trip = make_bronze_trip(
        "unplaced", 2, pickup_zone_id=None, trip_duration_min=None
    )
    add_file(
        lake.root,
        BRONZE_TRIPS,
        [make_bronze_trip(f"{n}", 1 + n % 3) for n in range(900)]
        + [*outliers, null_zone_trip],
    )
    scored = queries.trip_anomaly_scores(spark, lake.root)

    assert scored.where("anomaly_score >= 0").count() == 904
    flagged = collect_sorted_rows(
        scored.where("is_suspect"), "trip_id", "suspect_measure"
    )
    assert flagged == [("cheap", "fare"), ("far", "distance"), ("slow", "duration")]


@pytest.mark.parametrize(
    ("column", "factor"), [("fare_amount", 10), ("trip_distance", KILOMETRES_PER_MILE)]
)
@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_detects_anomalies_injected_into_sample_trips(
    spark, request, tables, column, factor
):
    trips = silver.build_materialized(
        Lake(spark, request.getfixturevalue(tables)), anomalies.INPUT_COLUMNS
    )
    is_injected = pmod(F.hash("trip_id"), lit(500)) == 0
    corrupted_trips = trips.withColumn(
        column, col(column) * when(is_injected, factor).otherwise(1)
    )
    flag_rates = (
        anomalies.score_trips(corrupted_trips)
        .groupBy(is_injected)
        .agg(avg(col("is_suspect").cast("int")))
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(flag_rates)
    assert recall > 0.9
    assert false_positive_rate < 0.05


@pytest.mark.parametrize(
    "query",
    [
        queries.surge_probability_model,
        queries.zone_demand_forecast,
        queries.trip_anomaly_scores,
    ],
)
def test_model_returns_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
