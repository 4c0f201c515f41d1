"""Unsupervised outlier detection for rides."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from curbside.functions.geo import great_circle_km, is_valid_position
from curbside.functions.numbers import finite_or_null, log_quantiles
from curbside.functions.times import HOUR, period_index, seconds_between
from curbside.operators.ordering import (
    MAX,
    MIN,
    SUM,
    Measures,
    is_hot_key,
    step_totals,
    count_measure,
)
from curbside.sources.datasets import read_dataset
from curbside.sources.workspace import materialize

# Ride features by group. Each group gets its own score.
FEATURE_GROUPS = {
    "route": ("km", "detour", "top_speed_kmh"),
    "timing": ("minutes", "longest_silence_minutes", "mean_speed_kmh"),
    "meter": ("fare_per_km", "largest_rise", "largest_fall"),
    "passengers": ("fewest_passengers", "most_passengers", "passenger_changes"),
}

# Standard deviations from the median to the 10th and 90th percentiles of a normal distribution.
_DECILE_Z_SCORE = 1.2816

# Lower bound on the deviation, in log scale. Keeps scores finite when most rides share a value.
_MIN_DEVIATION = 0.15


def unusual_ride_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured ride's outlier `score`, its feature group scores and the main cause."""
    features = extract_ride_features(read_dataset(spark, data_dir, "ride_points"))
    return score_rides(materialize(features, "ride-features"))


def extract_ride_features(points: DataFrame) -> DataFrame:
    """Return one row per ride with its `points` count and the features in `FEATURE_GROUPS`.

    Incomplete rides are included. Features that cannot be computed from a ride's points are null.
    """
    has_valid_position = is_valid_position(col("latitude"), col("longitude"))
    cleaned = points.filter("ride_id IS NOT NULL").withColumns(
        {
            "latitude": when(has_valid_position, col("latitude")),
            "longitude": when(has_valid_position, col("longitude")),
            "meter_reading": finite_or_null("meter_reading"),
        }
    )
    sort_cols = [
        "point_idx",
        "timestamp",
        "meter_reading",
        "latitude",
        "longitude",
        "passenger_count",
    ]
    bucket = struct("point_idx", period_index("timestamp", HOUR))
    hot_key_bucket = when(is_hot_key(cleaned, "ride_id"), bucket)
    rides = step_totals(cleaned, "ride_id", sort_cols, _step_measures, hot_key_bucket)
    km = col("km")
    extent_km = great_circle_km(*map(col, ("south", "west", "north", "east")))
    return rides.withColumns(
        {
            "detour": km / (extent_km + 0.1),
            "mean_speed_kmh": try_divide(60 * km, "minutes"),
            # Add 1 km to offset the base fare, which would otherwise dominate on short rides.
            "fare_per_km": col("fare") / (km + 1),
        }
    ).select("ride_id", "points", *_feature_names())


def score_rides(features: DataFrame) -> DataFrame:
    """Score each ride using robust z-scores of its log-scaled features.

    The scale is estimated from deciles, separately on each side of the median, so neither outliers
    nor skew distort it. A group's score is its highest z-score, and `score` is the L2 norm of the
    group scores. Typical rides score below about 5. `cause` and `value` hold the name and value of
    the highest-scoring feature.
    """
    feature_cols = _feature_names()
    log_scaled = {
        name: signum(name) * log1p(F.abs(finite_or_null(name))) for name in feature_cols
    }
    deciles = features.agg(
        *(
            log_quantiles(log_scaled[name], [0.1, 0.5, 0.9]).alias(name)
            for name in feature_cols
        )
    ).first()
    scored = features.withColumns(
        {
            f"z_{name}": _robust_z_score(log_scaled[name], deciles[name])
            for name in feature_cols
        }
    )

    group_scores = {
        f"{group}_score": greatest(*(f"z_{name}" for name in group_features))
        for group, group_features in FEATURE_GROUPS.items()
    }
    top_feature = greatest(
        *(
            struct(
                col(f"z_{name}").alias("z"),
                lit(name).alias("cause"),
                col(name).cast("double").alias("value"),
            )
            for name in feature_cols
        )
    )
    return scored.withColumns({**group_scores, "worst": top_feature}).select(
        "ride_id",
        "points",
        sqrt(reduce(add, (col(name) ** 2 for name in group_scores))).alias("score"),
        *group_scores,
        "worst.cause",
        "worst.value",
    )


def _feature_names() -> list[str]:
    return [
        name for group_features in FEATURE_GROUPS.values() for name in group_features
    ]


def _step_measures(previous: Column, point: Column) -> Measures:
    # Points with a null index sort first, so they are not valid predecessors of the next point.
    previous = when(previous["point_idx"].isNotNull(), previous)
    km = great_circle_km(
        previous["latitude"],
        previous["longitude"],
        point["latitude"],
        point["longitude"],
    )
    seconds = seconds_between(previous["timestamp"], point["timestamp"])
    meter_delta = point["meter_reading"] - previous["meter_reading"]
    return {
        "points": count_measure(),
        "km": (SUM, km),
        "top_speed_kmh": (MAX, when(seconds != 0, 3600 * km / F.abs(seconds))),
        "south": (MIN, point["latitude"]),
        "north": (MAX, point["latitude"]),
        "west": (MIN, point["longitude"]),
        "east": (MAX, point["longitude"]),
        "minutes": (SUM, seconds / 60),
        "longest_silence_minutes": (MAX, F.abs(seconds) / 60),
        "fare": (MAX, point["meter_reading"]),
        "largest_rise": (MAX, meter_delta),
        "largest_fall": (MAX, greatest(-meter_delta, lit(0.0))),
        "fewest_passengers": (MIN, point["passenger_count"]),
        "most_passengers": (MAX, point["passenger_count"]),
        "passenger_changes": count_measure(
            previous["passenger_count"] != point["passenger_count"]
        ),
    }


def _robust_z_score(value: Column, deciles: list[float] | None) -> Column:
    """Return the absolute z-score of `value`, scaled for its side of the median, or 0 if null."""
    p10, median, p90 = deciles or (0.0, 0.0, 0.0)
    lower_scale = max((median - p10) / _DECILE_Z_SCORE, _MIN_DEVIATION)
    upper_scale = max((p90 - median) / _DECILE_Z_SCORE, _MIN_DEVIATION)
    return greatest(
        (median - value) / lower_scale, (value - median) / upper_scale, lit(0.0)
    )
