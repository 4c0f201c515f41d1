"""Cluster similar items without materialising all pairs of a large group."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from curbside.llm import tasks
from curbside.llm.frames import materialize_lookup_table
from curbside.operators.components import connected_components

EDGE_SCHEMA = "node long, neighbour long"

_CONTRACTION_BATCH_SIZE = 500_000


def spanning_edges(
    nodes: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the minimum node of its connected component."""
    node_ids, endpoints = np.unique(np.append(nodes, neighbours), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
    is_non_root = roots != np.arange(len(node_ids))
    return node_ids[is_non_root], node_ids[roots[is_non_root]]


def find_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node of its connected component.

    Edges are first contracted within partitions, which saves most of the distributed iterations.
    """
    rebalanced_df = edges_df.select("node", "neighbour").hint("rebalance", "neighbour")
    return connected_components(
        tasks.map_partitions(rebalanced_df, _contract_edges, EDGE_SCHEMA)
    )


def compare_in_tiles(
    members_df: DataFrame,
    items_df: DataFrame,
    compare: Callable[[pa.RecordBatch], tasks.Columns],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Compare each pair of members in a group exactly once, skipping pairs of core members.

    `members_df` has `group`, `node`, `is_core` and `size`. Each group is hash-partitioned into
    blocks with a total size of about `block_size` each. A tile pairs two blocks, or one block with
    itself. No task has to load a whole group, and a group that is nearly all core takes linear work.

    `compare` receives a tile's rows of `items_df`, joined on `node`, with `is_row` and `is_column`
    flagging the two blocks. Both flags are true in diagonal tiles.
    """

    def count_blocks(condition: Column) -> Column:
        n_blocks = ceil(F.sum(when(condition, col("size"))) / block_size)
        return least(n_blocks, count_if(condition))

    is_core = col("is_core")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    groups_df = members_df.groupBy("group").agg(
        count_blocks(~is_core).alias("outer_blocks"),
        count_blocks(is_core).alias("core_blocks"),
        count_if(~is_core).alias("outsiders"),
    )
    node_hash = xxhash64("node")
    own_block = when(is_core, outer_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1
    )
    assignments_df = members_df.join(
        materialize_lookup_table(groups_df.filter("outsiders > 0"), "groups"), "group"
    )
    assignments_df = assignments_df.withColumn("own", own_block).withColumn(
        "other", explode(paired_blocks)
    )
    assignments_df = assignments_df.filter("own != other OR outsiders > 1").selectExpr(
        "group",
        "node",
        "least(own, other) AS row_block",
        "greatest(own, other) AS column_block",
        "own <= other AS is_row",
        "own >= other AS is_column",
    )
    tiles_df = items_df.join(materialize_lookup_table(assignments_df, "seats"), "node")
    return tasks.map_groups(
        tiles_df, ["group", "row_block", "column_block"], compare, schema
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    edge_arrays = (
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    )
    for edges in tasks.coalesce_arrays(edge_arrays, _CONTRACTION_BATCH_SIZE):
        nodes, neighbours = spanning_edges(*edges.T)
        yield {"node": nodes, "neighbour": neighbours}
