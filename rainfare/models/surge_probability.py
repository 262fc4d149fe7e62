"""Predict a trip's surge probability from its location, time and weather using logistic regression.

All features are categorical, so trips are pre-aggregated into weighted cells, one per feature combination.
Training and prediction scale with zones x hours x weather categories, and predictions are joined back to the trips.
"""

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    exp,
    from_json,
    get,
    greatest,
    least,
    lit,
    struct,
    unwrap_udt,
    when,
    zip_with,
)

from rainfare.functions.columns import sum_or_zero
from rainfare.functions.times import DateLike, hour_of_day
from rainfare.functions.trips import daypart, trip_count
from rainfare.operators.joins import broadcast_if_small
from rainfare.session import materialize_with_metrics

INPUT_COLUMNS = (
    "trip_id",
    "surge_multiplier",
    "pickup_ts",
    "pickup_date",
    "pickup_zone_id",
    "pickup_borough",
    "precipitation_mm",
    "is_bad_weather",
)

# Each term is a categorical feature or a feature cross. Crossing with weather lets its effect vary by location.
TERMS = (
    ("daypart",),
    ("hour",),
    ("weather",),
    ("weather", "rain"),
    ("weather", "daypart"),
    ("weather", "borough"),
    ("weather", "zone"),
)

_NUM_HASHED_FEATURES = 1 << 14
# Prior standard deviation of each weight, in log odds. It regularizes rare categories towards zero.
_PRIOR_STDDEV = 0.25
_MAX_LOG_ODDS = 14.0


@dataclass(frozen=True)
class SurgeModel:
    """Logistic regression parameters for surge: an intercept and a weight per hashed feature.

    Stored as plain floats because the fitted MLlib model references its session and cannot be serialized to executors.
    """

    intercept: float
    weights: list[float]

    def score(self, silver: DataFrame) -> DataFrame:
        """Add a surge `probability` to every trip, including those with null or unseen feature values."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        features = unwrap_udt("features")
        products = zip_with(
            features["indices"],
            features["values"],
            lambda index, value: value * get(weights, index),
        )
        log_odds = aggregate(
            array_compact(products), lit(self.intercept), lambda acc, x: acc + x
        )
        clipped_log_odds = greatest(
            lit(-_MAX_LOG_ODDS), least(log_odds, lit(_MAX_LOG_ODDS))
        )

        trips = silver.withColumn("cell", _feature_struct())
        cells = _with_features(trips.select("cell").distinct())
        predictions = cells.select(
            "cell", (1 / (1 + exp(-clipped_log_odds))).alias("probability")
        )
        return trips.join(broadcast_if_small(predictions), "cell").drop("cell")


def train(labelled: DataFrame) -> SurgeModel:
    """Fit the model to silver rows with a `surged` label column."""
    cells, metrics = materialize_with_metrics(
        labelled.groupBy(
            _feature_struct().alias("cell"), col("surged").cast("double").alias("label")
        ).agg(trip_count()),
        trips=sum_or_zero("trips"),
        surged=sum_or_zero(col("trips") * col("label")),
    )
    num_trips = metrics["trips"]
    num_surged = metrics["surged"]
    if num_surged in (0, num_trips):
        return SurgeModel(math.log((num_surged + 1) / (num_trips - num_surged + 1)), [])
    l2_penalty = 1 / (num_trips * _PRIOR_STDDEV**2)
    estimator = LogisticRegression(
        weightCol="trips", regParam=l2_penalty, standardization=False, tol=1e-4
    )
    model = estimator.fit(_with_features(cells))
    return SurgeModel(model.intercept, model.coefficients.toArray().tolist())


def train_and_score_trips(silver: DataFrame, cutoff_date: DateLike) -> DataFrame:
    """Train on trips before `cutoff_date` and score the rest, returning `probability` and the `surged` label."""
    labelled = silver.withColumn("surged", col("surge_multiplier") > 1).dropna(
        subset=["surged"]
    )
    is_training = col("pickup_date") < lit(str(cutoff_date)).cast("date")
    model = train(labelled.filter(is_training))
    return model.score(labelled.filter(~is_training)).select(
        "trip_id", "surged", "probability"
    )


def _feature_struct() -> Column:
    """Pack a trip's categorical features into a struct, which serves as a null-safe grouping and join key."""
    rain = col("precipitation_mm")
    features = {
        "zone": col("pickup_zone_id"),
        "borough": col("pickup_borough"),
        "hour": hour_of_day("pickup_ts"),
        "daypart": daypart("pickup_ts"),
        "weather": col("is_bad_weather"),
        "rain": when(rain >= 3, "heavy")
        .when(rain >= 1, "steady")
        .when(rain > 0, "drizzle")
        .when(rain <= 0, "dry"),
    }
    return struct(*[feature.alias(name) for name, feature in features.items()])


def _with_features(cells: DataFrame) -> DataFrame:
    terms = {
        "_".join(term): struct(*[f"cell.{name}" for name in term]).cast("string")
        for term in TERMS
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(terms), outputCol="features"
    )
    return hasher.transform(cells.withColumns(terms))
