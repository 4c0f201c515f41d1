"""Test the distributed operators against small examples and brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, create_map, format_string, lit, when

from curbside.functions.times import floor_div
from curbside.operators.components import connected_components
from curbside.operators.copies import deduplicate_within_batches
from curbside.operators.intervals import (
    gaps_between_periods,
    active_intervals_by_minute,
    totals_by_period,
)
from curbside.operators.membership import BloomFilter
from curbside.operators.ordering import (
    BLOCK,
    MAX,
    SUM,
    with_range_blocks,
    is_hot_key,
    with_running_aggregates,
    step_totals,
    count_measure,
)
from curbside.operators.ranks import (
    lower_median_rank,
    compute_order_statistics,
    percentile_rank,
    upper_median_rank,
)
from curbside.operators.windows import (
    Windows,
    aggregate_ride_totals,
    count_rows_per_hour,
    aggregate_by_window,
)
from curbside.schemas import DOUBLE, LONG, STRING, TIME, columns
from curbside.sessions import use_default_settings
from tests.builders import at, make_df
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYED = columns(key=STRING, value=LONG)
STOPS = columns(
    message_id=STRING,
    publish_time=TIME,
    ride_id=STRING,
    ride_status=STRING,
    passenger_count=LONG,
)
PERIODS = columns(series=STRING, window_start=TIME, window_end=TIME, stored=LONG)
POINTS = columns(series=STRING, time=TIME, amount=LONG)


class TestWindowTotals:
    @pytest.fixture
    def stops(self, spark):
        rows = [
            ("m2", at(seconds=1), "a", "pickup", 3),
            ("m10", at(seconds=1), "a", "pickup", 2),
            ("m3", at(seconds=3), "b", "pickup", None),
            ("m4", at(seconds=4), "b", "pickup", 1),
            ("m5", at(seconds=5), None, "pickup", 7),
            ("m6", at(hours=1, micros=-1), None, "pickup", 7),
            ("m7", at(seconds=9), "a", "dropoff", 2),
            ("m8", at(hours=1), "a", "pickup", 4),
        ]
        return make_df(spark, rows, STOPS)

    def test_deduplication_keeps_first_message_per_ride_and_window(self, stops):
        totals_df = aggregate_ride_totals(stops)
        assert collect_sorted_rows(
            totals_df, "window_start", "count", "duplicates", "sum_passengers"
        ) == [
            (at(), 1, 0, None),
            (at(), 3, 3, 2 + 0 + 7),
            (at(hours=1), 1, 0, 4),
        ]

    def test_counts_every_message_without_deduplication(self, stops):
        totals_df = aggregate_ride_totals(stops, deduplicate=False)
        assert collect_sorted_rows(
            totals_df, "count", "duplicates", "sum_passengers"
        ) == [
            (1, 0, None),
            (1, 0, 4),
            (6, 0, 20),
        ]

    def test_supports_custom_columns_alias_and_offset(self, spark):
        schema = columns(sold=TIME, shop=STRING, price=DOUBLE)
        rows = [(at(), None, 1.5), (at(seconds=9), None, 1.0), (None, "x", 9.0)]
        sales_df = make_df(spark, rows, schema)
        totals_df = aggregate_by_window(
            sales_df,
            Windows(60, -50),
            time="sold",
            group="shop",
            field="price",
            total="takings",
        )
        actual = collect_sorted_rows(
            totals_df, "window_end", "group", "count", "takings"
        )
        assert actual == [(at(seconds=10), None, 2, 2.5)]

    @pytest.mark.parametrize(
        "options", [{"seconds": 0}, {"slide_seconds": 0}, {"slide_seconds": 3601}]
    )
    def test_rejects_invalid_window_options(self, options):
        with pytest.raises(ValueError, match="window"):
            Windows(**options)

    def test_zero_fills_empty_hours_across_years(self, spark):
        times = [at(), at(minutes=5), at(hours=25_000), None]
        df = make_df(spark, [(time,) for time in times], columns(t=TIME))
        expected = [
            (at(hours=hour), {0: 2, 25_000: 1}.get(hour, 0)) for hour in range(25_001)
        ]
        assert collect_sorted_rows(count_rows_per_hour(df, "t")) == expected


class TestOrdering:
    @pytest.fixture
    def pairs(self):
        rng = random.Random(3)
        return [
            (
                rng.choice(["hot", "hot", f"k{rng.randrange(30)}"]),
                rng.randrange(-99, 99),
            )
            for _ in range(900)
        ]

    @pytest.mark.parametrize("input_tasks", [1, 32])
    def test_range_blocks_are_balanced_for_identical_rows(self, spark, input_tasks):
        skewed_df = spark.range(0, 320_000, 1, input_tasks).select(
            lit("hot").alias("key")
        )
        # Use a large sample to reduce variance in the range partition boundaries.
        sampling_conf = {
            "spark.sql.execution.rangeExchange.sampleSizePerPartition": "2000"
        }
        with use_default_settings(spark, sampling_conf):
            sizes = collect_sorted_rows(
                with_range_blocks(skewed_df, ["key"]).groupBy(BLOCK).count(), "count"
            )
        assert sum(size for size, in sizes) == 320_000
        assert max(sizes) <= (100_000,)

    @pytest.mark.parametrize(("fold", "step"), [(SUM, int.__add__), (MAX, max)])
    def test_running_aggregates_carry_across_blocks(self, spark, pairs, fold, step):
        rows = [(key, position, value) for position, (key, value) in enumerate(pairs)]
        result_df = with_running_aggregates(
            make_df(spark, rows, columns(key=STRING, place=LONG, value=LONG)),
            fold,
            {"so_far": col("value")},
            keys=["key"],
            order=["place"],
            block=floor_div(col("place"), 50),
        )
        expected = []
        for key in {key for key, _ in pairs}:
            positions, values = zip(
                *(
                    (position, value)
                    for row_key, position, value in rows
                    if row_key == key
                )
            )
            expected += zip(positions, accumulate(values, step))
        assert collect_sorted_rows(result_df, "place", "so_far") == sorted(expected)

    def test_step_totals_count_each_step_once_across_blocks(self, spark, pairs):
        pairs += [("hot", 0)] * 900

        def build_measures(previous, point):
            return {
                "points": count_measure(),
                "firsts": count_measure(previous.isNull()),
                "squares": (SUM, (point["value"] - previous["value"]) ** 2),
            }

        values_by_key = defaultdict(set)
        for key, value in pairs:
            values_by_key[key].add(value)
        expected = [
            (
                key,
                len(values),
                1,
                sum((b - a) ** 2 for a, b in pairwise(sorted(values))) or None,
            )
            for key, values in values_by_key.items()
        ]
        df = make_df(spark, pairs, KEYED)
        block = when(is_hot_key(df, "key"), floor_div(col("value"), 20))
        assert df.filter("key = 'hot'").select(block).distinct().count() == 10
        totals_df = step_totals(df, "key", ["value"], build_measures, block)
        assert collect_sorted_rows(totals_df) == sorted(expected)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_order_statistics_are_exact(spark, broadcast_limit):
    rng = random.Random(5)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(1, 18))
            for _ in range(2000)
        ],
        "narrow": [10**15 + rng.randrange(3_000_000) for _ in range(2001)],
        "equal": [7] * 100,
        "single": [-1],
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        KEYED,
    )
    ranks = {f"p{percent}": percentile_rank(percent) for percent in (0, 7, 99, 100)}
    ranks |= {"lower": lower_median_rank, "upper": upper_median_rank}
    sums = {"sum": col("value")}
    result_df = compute_order_statistics(
        df, ["key"], "value", ranks, sums, broadcast_limit
    )

    expected = []
    for key, values in groups.items():
        size, sorted_values = len(values), sorted(values)
        expected_ranks = [
            1,
            math.ceil(size * 7 / 100),
            math.ceil(size * 99 / 100),
            size,
        ]
        expected_ranks += [math.ceil(size / 2), size // 2 + 1]
        expected.append(
            (
                key,
                size,
                sum(values),
                *(sorted_values[rank - 1] for rank in expected_ranks),
            )
        )
    assert collect_sorted_rows(result_df) == sorted(expected)


class TestIntervals:
    def test_intervals_include_start_and_exclude_end(self, spark):
        intervals = [
            (at(), at(minutes=2), 1),
            (at(micros=1), at(minutes=2, micros=1), 10),
            (at(seconds=30), at(minutes=1, seconds=30), None),
            (at(minutes=5, seconds=1), at(minutes=6), 100),
            (at(minutes=9), at(minutes=7), 100),
        ]
        df = make_df(spark, intervals, columns(start=TIME, end=TIME, load=LONG))
        assert collect_sorted_rows(
            active_intervals_by_minute(df, "start", "end", col("load"))
        ) == [
            (at(), 1, 1, at()),
            (at(minutes=1), 3, 11, at()),
            (at(minutes=2), 1, 10, at(micros=1)),
        ]

    def test_counts_point_in_every_containing_period(self, spark):
        century_ago = at(hours=-876_000)
        periods = [
            ("s", at(), at(1), 5),
            ("s", at(), at(1), 5),
            ("s", century_ago, at(minutes=1), 1),
        ]
        points = [("s", at(), 1), ("s", at(minutes=1), 10), ("s", at(1), 100)]
        points += [("t", at(), 7), ("s", None, 9)]
        totals_df = totals_by_period(
            make_df(spark, periods, PERIODS), make_df(spark, points, POINTS)
        )
        assert collect_sorted_rows(totals_df) == [
            ("s", century_ago, at(minutes=1), 1, 1),
            ("s", at(), at(1), 10, 11),
            ("s", at(1), at(2), None, 100),
            ("t", at(), at(1), None, 7),
        ]

    def test_adjacent_and_nested_periods_have_no_gap(self, spark):
        periods = [
            ("s", at(start), at(end), 0)
            for start, end in [(0, 1), (1, 4), (2, 3), (6, 7)]
        ]
        points = [("s", at(hour), 1) for hour in (-1, 3.5, 4, 5.5, 6, 8)]
        gaps_df = gaps_between_periods(
            make_df(spark, periods, PERIODS), make_df(spark, points, POINTS)
        )
        assert collect_sorted_rows(gaps_df) == [("s", at(4), at(6), 2)]


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(9).sample(range(10_000), 900)
    chains = [nodes[:600], nodes[600:898], nodes[898:]]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges += [(-1, -1), (nodes[0], nodes[300])]
    roots_df = connected_components(
        make_df(spark, edges, columns(node=LONG, neighbour=LONG))
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_rows(roots_df) == sorted(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(
        "id", format_string("ride-%d", "id").alias("ride")
    )
    bloom_filter = BloomFilter.of(
        keys_df.filter("id < 50000"), ["ride"], capacity=50_000
    )
    confusion_matrix = Counter(
        collect_sorted_rows(
            bloom_filter.check(keys_df, "maybe").selectExpr("id < 50000", "maybe")
        )
    )
    assert confusion_matrix[True, True] == 50_000
    assert confusion_matrix[False, True] < 150
    assert bloom_filter.blocks.count() <= 50_000 / 30


def test_batch_deduplication_keeps_every_key_and_drops_most_duplicates(spark):
    key = when(col("id") % 3 == 0, col("id")).when(col("id") % 3 == 1, -1)
    tags = create_map(lit("k"), key)
    df = spark.range(0, 30_000, 1, 2).select(key.alias("key"), tags.alias("tags"))
    deduplicated_rows = deduplicate_within_batches(df, ["key"]).collect()
    assert {row.key for row in deduplicated_rows} == {None, -1, *range(0, 30_000, 3)}
    assert all(row.tags == {"k": row.key} for row in deduplicated_rows)
    assert len(deduplicated_rows) < 10_020


def test_batch_deduplication_can_keep_max_value_per_key(spark):
    rows = [
        ("a", 1, 5),
        (None, 2, None),
        ("a", 3, 9),
        ("b", 4, None),
        (None, 5, 7),
        ("a", 6, 0),
    ]
    df = spark.createDataFrame(rows, "key string, place long, value long").coalesce(1)
    deduplicated_rows = deduplicate_within_batches(
        df, ["key"], greatest=["value"]
    ).collect()
    assert set(map(tuple, deduplicated_rows)) == {
        ("a", 1, 9),
        (None, 2, 7),
        ("b", 4, None),
    }
