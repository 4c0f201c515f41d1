"""Batch jobs that assemble trips from ride points and aggregate them into traffic metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.functions.geo import grid_cell_index
from curbside.functions.numbers import try_narrow_to_long
from curbside.functions.times import SECOND, micros_between
from curbside.operators.intervals import active_intervals_by_minute
from curbside.operators.ranks import (
    lower_median_rank,
    compute_order_statistics,
    upper_median_rank,
)
from curbside.operators.trips import (
    TRIPS,
    assemble_trips,
    assemble_geolocated_trips,
    assemble_trip_endpoints,
)
from curbside.schemas import MAX_RIDE_SECONDS
from curbside.sources.datasets import read_dataset
from curbside.sources.workspace import materialize, get_output_table


def assemble_rides(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return one row per complete ride, with times, locations, passengers and fare."""
    trips_table = get_output_table(spark, target, TRIPS)
    trips_table.replace(assemble_trips(read_dataset(spark, data_dir, "ride_points")))
    return trips_table.read()


def active_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active rides and their passengers at each minute boundary."""
    trips = assemble_trip_endpoints(read_dataset(spark, data_dir, "ride_points"))
    valid_trips = trips.filter(col("seconds") <= MAX_RIDE_SECONDS)
    per_minute = active_intervals_by_minute(
        valid_trips, "pickup_time", "dropoff_time", col("passenger_count")
    )
    return per_minute.select(
        "at_time", col("spans").alias("rides"), col("amount").alias("passengers")
    )


def origin_destination_flows(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 20
) -> DataFrame:
    """Compute the trip count, passenger total and exact median duration per pair of grid cells."""
    route_columns = {
        "from_lat": "from_latitude",
        "from_lon": "from_longitude",
        "to_lat": "to_latitude",
        "to_lon": "to_longitude",
    }
    trips = assemble_geolocated_trips(
        read_dataset(spark, data_dir, "ride_points")
    ).select(
        *(
            grid_cell_index(col(route_columns[name]), cells_per_degree).alias(name)
            for name in route_columns
        ),
        micros_between("pickup_time", "dropoff_time").alias("micros"),
        "passenger_count",
    )
    flows = compute_order_statistics(
        materialize(trips.filter("micros > 0"), "routed-trips"),
        list(route_columns),
        "micros",
        ranks={"lower": lower_median_rank, "upper": upper_median_rank},
        sums={"passengers": col("passenger_count")},
    )
    return flows.select(
        *route_columns,
        col("size").alias("rides"),
        try_narrow_to_long("passengers").alias("passengers"),
        ((col("lower") + col("upper")) / (2 * SECOND)).alias("median_seconds"),
    )
