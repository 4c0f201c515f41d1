"""Geospatial analysis of pickup and dropoff locations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from curbside.functions.geo import grid_cell_index, is_valid_position
from curbside.functions.times import utc_date
from curbside.operators.components import connected_components
from curbside.operators.parsing import is_stop
from curbside.schemas import PICKUP
from curbside.sources.datasets import read_dataset
from curbside.sources.workspace import materialize

_CELL_KEY = ["cell_lat", "cell_lon"]

# Kilometres per degree at the city's latitude.
_KM_PER_DEGREE_NORTH = 111.2
_KM_PER_DEGREE_EAST = 84.3


def pickup_hotspots(
    spark: SparkSession, data_dir: str, top_n: int = 10, cells_per_degree: int = 100
) -> DataFrame:
    """Return the `top_n` grid cells by number of rides started, for each UTC day."""
    rank_window = Window.partitionBy("day").orderBy(desc("rides"), *_CELL_KEY)
    return (
        _read_geolocated_points(spark, data_dir, col("ride_status") == PICKUP)
        .filter("ride_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy(utc_date("timestamp").alias("day"), *_cell_columns(cells_per_degree))
        .agg(count_distinct("ride_id").alias("rides"))
        .select(
            "day", row_number().over(rank_window).alias("place"), *_CELL_KEY, "rides"
        )
        # Spark applies this limit in every task before the shuffle by day.
        .filter(col("place") <= top_n)
    )


def pickup_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 8, iterations: int = 10
) -> DataFrame:
    """Return k-means centroids of the pickups as candidate taxi stands, with their cluster sizes.

    Centroids are initialised from the densest grid cells so that results are deterministic, unlike
    with MLlib's random initialisation. Only the centroids are collected to the driver.
    """
    pickups = _read_geolocated_points(spark, data_dir, col("ride_status") == PICKUP)
    pickups = (
        pickups.select("ride_id", "latitude", "longitude").distinct().drop("ride_id")
    )
    points = materialize(pickups, "pickup-positions")
    means = [avg("latitude").alias("latitude"), avg("longitude").alias("longitude")]
    size = count("*").alias("pickups")

    densest_cells = (
        points.groupBy(*_cell_columns(100))
        .agg(*means, size)
        .orderBy(desc("pickups"), *_CELL_KEY)
    )
    centroids = {
        cluster: (cell.latitude, cell.longitude)
        for cluster, cell in enumerate(densest_cells.take(num_clusters), start=1)
    }

    def recompute_centroids() -> DataFrame:
        return points.groupBy(_nearest_centroid(centroids).alias("cluster")).agg(
            *means, size
        )

    for _ in range(iterations - 1):
        centroids.update(
            {
                row.cluster: (row.latitude, row.longitude)
                for row in recompute_centroids().collect()
            }
        )

    # An empty cluster keeps its previous centroid.
    schema = (
        "array<struct<cluster:int, latitude:double, longitude:double, pickups:long>>"
    )
    fallbacks = [
        struct(*map(lit, (cluster, *centroid, 0)))
        for cluster, centroid in centroids.items()
    ]
    return (
        recompute_centroids()
        .unionByName(spark.range(1).select(inline(array(fallbacks).cast(schema))))
        .groupBy("cluster")
        .agg(F.max(struct("pickups", "latitude", "longitude")).alias("stand"))
        .select("cluster", "stand.latitude", "stand.longitude", "stand.pickups")
    )


def busy_areas(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 1000
) -> DataFrame:
    """Return the grid cells with an above-average stop count, grouped into contiguous areas.

    Each area is identified by its minimum cell, ordered by latitude and then longitude.
    """
    stops = _read_geolocated_points(spark, data_dir, is_stop()).distinct()
    cells = stops.groupBy(*_cell_columns(cells_per_degree)).agg(
        count("*").alias("stops")
    )
    cells = materialize(cells, "cells")
    busy_cells = cells.filter(col("stops") > cells.agg(avg("stops")).scalar())
    labelled = label_connected_areas(busy_cells)
    area_key = ["area_lat", "area_lon"]
    area_stops = labelled.groupBy(area_key).agg(F.sum("stops").alias("area_stops"))
    return labelled.join(area_stops, area_key).select(
        *_CELL_KEY, "stops", *area_key, "area_stops"
    )


def label_connected_areas(cells: DataFrame) -> DataFrame:
    """Add `area_lat` and `area_lon`, the minimum cell of each cell's connected component.

    Consecutive cells from west to east are first merged into strips, which gives a much smaller
    graph. Each window partition is one grid row, bounded by the number of cells around the globe.
    """
    latitude = col("cell_lat")
    longitude = col("cell_lon")
    grid_row_window = Window.partitionBy(latitude).orderBy(longitude)
    is_strip_start = ~lag(longitude).over(grid_row_window).eqNullSafe(longitude - 1)
    strips = cells.withColumn(
        "strip", when(is_strip_start, struct(*_CELL_KEY))
    ).withColumn("strip", F.max("strip").over(grid_row_window))
    strips = materialize(strips, "strips")

    north_neighbours = strips.select(
        col("strip").alias("neighbour"),
        (latitude + 1).alias("cell_lat"),
        explode(sequence(longitude - 1, longitude + 1)).alias("cell_lon"),
    )
    edges = strips.join(north_neighbours, _CELL_KEY).select(
        col("strip").alias("node"), "neighbour"
    )
    components = connected_components(edges).withColumnRenamed("node", "strip")
    area = coalesce("root", "strip")
    return strips.join(components, "strip", "left").select(
        *cells.columns,
        area["cell_lat"].alias("area_lat"),
        area["cell_lon"].alias("area_lon"),
    )


def _read_geolocated_points(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    points = read_dataset(spark, data_dir, "ride_points")
    return points.filter(
        condition & is_valid_position(col("latitude"), col("longitude"))
    )


def _cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        grid_cell_index(col("latitude"), cells_per_degree).alias("cell_lat"),
        grid_cell_index(col("longitude"), cells_per_degree).alias("cell_lon"),
    ]


def _nearest_centroid(centroids: dict[int, tuple[float, float]]) -> Column:
    """Return the cluster ID of the centroid nearest to a point, breaking ties by lowest ID.

    The expression is rebuilt in every iteration, so it uses a SQL string, which takes one JVM call
    instead of hundreds.
    """
    distance_exprs = []
    for latitude, longitude in centroids.values():
        north_km = f"({_KM_PER_DEGREE_NORTH}D * (latitude - ({latitude!r}D)))"
        east_km = f"({_KM_PER_DEGREE_EAST}D * (longitude - ({longitude!r}D)))"
        distance_exprs.append(f"{north_km} * {north_km} + {east_km} * {east_km}")
    squared_distances = expr(
        f"CAST(array({', '.join(distance_exprs)}) AS array<double>)"
    )
    return array_position(squared_distances, array_min(squared_distances)).cast("int")
