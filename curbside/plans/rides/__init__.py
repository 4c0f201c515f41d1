"""Reports on the rides in an unfiltered capture of the feed."""

from curbside.plans.rides.capture import (
    approx_distinct_rides,
    approx_noisy_rides,
    sample_test_rides,
    status_profile,
)
from curbside.plans.rides.courses import (
    meter_audit,
    ride_distances,
    ride_lifecycle_audit,
)
from curbside.plans.rides.places import busy_areas, pickup_clusters, pickup_hotspots
from curbside.plans.rides.trips import (
    active_rides,
    assemble_rides,
    origin_destination_flows,
)

__all__ = [
    "active_rides",
    "approx_distinct_rides",
    "approx_noisy_rides",
    "assemble_rides",
    "busy_areas",
    "meter_audit",
    "origin_destination_flows",
    "pickup_clusters",
    "pickup_hotspots",
    "ride_distances",
    "ride_lifecycle_audit",
    "sample_test_rides",
    "status_profile",
]
