"""Fare and trip duration prediction at pickup time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from curbside.functions.numbers import log_quantiles
from curbside.functions.times import DEMAND_SLOTS, demand_slot, timestamp_literal
from curbside.operators.trips import assemble_geolocated_trips
from curbside.schemas import MAX_RIDE_SECONDS
from curbside.sources.datasets import read_dataset
from curbside.sources.workspace import materialize

# Width of a distance band in log(1 + km). Any distance on Earth falls within 100 bands.
_BAND_WIDTH = 0.1

# Bands with less than this fraction of the rides mostly come from bad coordinates.
_MIN_BAND_FRACTION = 0.005

_CURVE_DEGREE = 2

# At this many rides, a demand slot's own quantiles get the same weight as the overall quantiles.
_SHRINKAGE_PRIOR_RIDES = 30


@dataclass(frozen=True)
class DistanceCurve:
    """Models the median log of a target column as a polynomial in log(1 + `direct_km`)."""

    coefficients: tuple[float, ...] = (0.0,)
    shortest: float = 0.0
    longest: float = 0.0

    @classmethod
    def fit(cls, trips: DataFrame, target_col: str) -> DistanceCurve:
        """Fit the curve to the medians of each distance band, which are robust to outliers."""
        log_distance = log1p("direct_km")
        medians = [
            log_quantiles(value, [0.5])[0] for value in (log_distance, log(target_col))
        ]
        by_band = trips.groupBy(floor(log_distance / _BAND_WIDTH))
        bands = sorted(by_band.agg(*medians, count("*").alias("rides")).collect())
        if not bands:
            return cls()
        min_rides = _MIN_BAND_FRACTION * sum(band.rides for band in bands)
        valid_bands = [band for band in bands if band.rides >= min_rides]
        _, log_distances, log_targets, ride_counts = np.array(valid_bands).T
        degree = min(_CURVE_DEGREE, len(ride_counts) - 1)
        coefficients = np.polyfit(
            log_distances, log_targets, degree, w=np.sqrt(ride_counts)
        )
        return cls(
            tuple(coefficients.tolist()),
            float(log_distances.min()),
            float(log_distances.max()),
        )

    def log_figure(self) -> Column:
        """Predict the log target. Outside the fitted range, the target is linear in distance."""
        log_distance = log1p("direct_km")
        clamped = least(greatest(log_distance, lit(self.shortest)), lit(self.longest))
        value = lit(0.0)
        for coefficient in self.coefficients:
            value = value * clamped + coefficient
        return value + (log_distance - clamped)


@dataclass(frozen=True)
class TripModel:
    """Predicts quantiles of a positive target column from a trip's distance and pickup time.

    Distance sets the baseline. Residual quantiles are learned per demand slot, since traffic is
    slower at rush hour, and shrunk towards the overall quantiles for slots with few rides.
    Training takes two aggregations, and the model has at most a few hundred parameters.
    """

    curve: DistanceCurve
    overall: Mapping[str, float]
    by_slot: Mapping[str, Mapping[int, float]]

    @classmethod
    def fit(
        cls, trips: DataFrame, target_col: str, quantiles: Mapping[str, float]
    ) -> TripModel:
        """Fit the named `quantiles` of `target_col` on trips with `direct_km` and `pickup_time`."""
        curve = DistanceCurve.fit(trips, target_col)
        residual = log(target_col) - curve.log_figure()
        summaries = (
            trips.select(
                demand_slot("pickup_time").alias("slot"), residual.alias("residual")
            )
            .rollup("slot")
            .agg(count("*"), log_quantiles(col("residual"), list(quantiles.values())))
        )
        slot_stats = {
            slot: (ride_count, dict(zip(quantiles, quantile_values, strict=True)))
            for slot, ride_count, quantile_values in summaries.collect()
        }
        _, overall = slot_stats.pop(None, (0, dict.fromkeys(quantiles, 0.0)))
        by_slot = {name: {} for name in quantiles}
        for slot, (ride_count, slot_quantiles) in slot_stats.items():
            weight = ride_count / (ride_count + _SHRINKAGE_PRIOR_RIDES)
            for name in quantiles:
                by_slot[name][slot] = (
                    weight * slot_quantiles[name] + (1 - weight) * overall[name]
                )
        return cls(curve, overall, by_slot)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add a prediction column for each fitted quantile."""
        baseline = self.curve.log_figure()
        slot = demand_slot("pickup_time")
        predictions = {}
        for name, overall in self.overall.items():
            offsets = [
                self.by_slot[name].get(slot_id, overall)
                for slot_id in range(DEMAND_SLOTS)
            ]
            predictions[name] = exp(baseline + lit(offsets)[slot])
        return trips.withColumns(predictions)


def predict_fare(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 2, 17, tzinfo=UTC),
) -> DataFrame:
    """Predict the fare of each ride from `train_before` onwards, training on earlier rides."""
    trips = assemble_geolocated_trips(
        read_dataset(spark, data_dir, "ride_points")
    ).filter("fare > 0")
    return _backtest(trips, "fare", {"predicted": 0.5}, train_before)


def predict_duration_range(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 2, 17, tzinfo=UTC),
    coverage: float = 0.8,
) -> DataFrame:
    """Return a prediction interval for the duration of each ride from `train_before` onwards.

    The bounds are in seconds and are expected to hold with probability `coverage`.
    """
    seconds = col("seconds")
    trips = assemble_geolocated_trips(read_dataset(spark, data_dir, "ride_points"))
    valid_trips = trips.filter((seconds > 0) & (seconds <= MAX_RIDE_SECONDS))
    quantiles = {"low": (1 - coverage) / 2, "high": (1 + coverage) / 2}
    return _backtest(valid_trips, "seconds", quantiles, train_before)


def _backtest(
    trips: DataFrame,
    target_col: str,
    quantiles: Mapping[str, float],
    train_before: datetime,
) -> DataFrame:
    trips = materialize(
        trips.select("ride_id", "pickup_time", "direct_km", target_col), "trips"
    )
    is_training = col("pickup_time") < timestamp_literal(train_before)
    model = TripModel.fit(trips.filter(is_training), target_col, quantiles)
    return model.predict(trips.filter(~is_training)).select(
        "ride_id", target_col, *quantiles
    )
