"""Demand forecasts, ride quotes and outlier scores learned from historical data."""

from curbside.plans.models.forecast import forecast_hourly_pickups
from curbside.plans.models.outliers import unusual_ride_scores
from curbside.plans.models.quotes import predict_duration_range, predict_fare

__all__ = [
    "forecast_hourly_pickups",
    "predict_duration_range",
    "predict_fare",
    "unusual_ride_scores",
]
