"""Tests that the shared DataFrame helpers distribute work evenly and match plain Python results."""

from collections import Counter
from itertools import accumulate

from pyspark import TaskContext
from pyspark.sql.functions import col, desc_nulls_first, lit, nullif

from curbside.llm import tasks
from curbside.llm.frames import repartition_round_robin, with_global_prefix_sums
from curbside.sessions import use_default_settings, get_shuffle_partitions
from tests.llm.corpora import collect_by_id


def test_round_robin_distributes_small_groups_evenly_across_partitions(spark):
    num_partitions = get_shuffle_partitions(spark)
    df = spark.range(1000).select((col("id") % (3 * num_partitions)).alias("group"))
    partition_ids_df = tasks.map_groups(
        repartition_round_robin(df, "group", 3 * num_partitions),
        ["group"],
        lambda group: {"task": [TaskContext.get().partitionId()]},
        "task int",
    )
    assert Counter(row.task for row in partition_ids_df.collect()) == dict.fromkeys(
        range(num_partitions), 3
    )


def test_prefix_sums_accumulate_across_range_partitions(spark):
    df = spark.range(500).withColumn("lot", nullif(col("id") % 7, lit(6)))
    values = {"rank": lit(1), "before": col("id")}
    with use_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = with_global_prefix_sums(df, values, [desc_nulls_first("lot"), "id"])
    sorted_ids = sorted(range(500), key=lambda row_id: (-(row_id % 7), row_id))
    assert totals_df.columns == ["id", "lot", *values]
    assert collect_by_id(totals_df, *values) == dict(
        zip(sorted_ids, enumerate(accumulate(sorted_ids, initial=0)))
    )
