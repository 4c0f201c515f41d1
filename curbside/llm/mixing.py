"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size blocks.
The training order is a sequence of slots. Slot i maps to the golden-ratio point i/phi mod 1 and is
assigned to the source whose cumulative weight range contains that point; a source's k-th slot gets
its k-th block. Every contiguous range of slots therefore approximates the target proportions.

No single task processes all documents of a source, or all sources, so this scales to
high-cardinality sources such as web hosts.
"""

from dataclasses import dataclass
from itertools import count
from math import gcd, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from curbside.llm.frames import (
    documents,
    materialize_lookup_table,
    with_prefix_sums,
    with_global_prefix_sums,
)
from curbside.llm.text import WORD
from curbside.sources.workspace import materialize

# Number of bins for the range join of points to sources, in addition to one bin per source.
_POINT_CELLS = 4096

# Decimal sums are order-independent and do not lose small weights when added to large ones.
_WEIGHT_TYPE = "decimal(38, 18)"


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Sizes and positions are in words.

    `documents` has `doc_id`, `source`, `size`, and the `source_size` and `target` of its source.
    `segments` defines the training order: each row places `length` words of `doc_id`, beginning at
    word `start`, at `offset` in `slot`. It also has the `source` and the zero-based `epoch`.
    """

    documents: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled across all epochs."""
        usage_df = self.segments.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(usage_df, "doc_id", "left").fillna({"taken": 0})


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget_share` of the corpus word count across sources by weight.

    `weight` is evaluated per source from `source`, `source_size` and `source_number` (a zero-based
    index in code point order, nulls last). It is rounded to 18 decimal places, and null, negative
    or non-finite values become 0. Targets are capped at `max_epochs` times the source size, and the
    excess is redistributed to the other sources by weight. Each source contributes its target
    rounded to the nearest word, so its last block may be partial.

    Null sources are treated as one source. Null or empty text has size 0 and is never sampled. The
    result depends on `seed`, but not on row order or partitioning. See the package docstring for
    handling of null or duplicate ids, empty inputs and extra columns.
    """
    if block_size < 1 or max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "block_size and max_epochs must be positive, budget_share not negative"
        )
    word_count = regexp_count("text", lit(WORD)).cast("long")
    sizes_df = documents(docs, col("source").cast("string")).withColumn(
        "size", word_count
    )
    sizes_df = materialize(sizes_df.drop("text"), "sizes")
    sources_df = _with_targets(
        _aggregate_sources(sizes_df, weight), budget_share, max_epochs
    )
    sources_df = materialize_lookup_table(
        _with_blocks(sources_df, block_size), "sources"
    )

    same_source = col("own_source").eqNullSafe(col("source"))
    doc_sources_df = sizes_df.withColumnRenamed("source", "own_source").join(
        sources_df, same_source
    )
    segments_df = _segments(doc_sources_df, sizes_df.count(), block_size, seed)
    segments_df = segments_df.join(
        _schedule_blocks(sources_df), ["source_number", "block"]
    )
    return MixPlan(
        doc_sources_df.select("doc_id", "source", "size", "source_size", "target"),
        segments_df.select(
            "slot", "offset", "source", "doc_id", "epoch", "start", "length"
        ),
    )


def _aggregate_sources(sizes_df: DataFrame, weight: Column) -> DataFrame:
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = with_global_prefix_sums(
        sources_df, {"source_number": lit(1)}, [asc_nulls_last("source")]
    )
    return sources_df.withColumn("weight", greatest(weight.cast(_WEIGHT_TYPE), lit(0)))


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target`, redistributing excess budget by closed-form water-filling.

    Sources reach their caps in order of cap / weight. For each source, assume that it and all later
    sources are uncapped and the rest are capped. This gives a candidate rate in words per unit of
    weight for the uncapped sources. The maximum candidate rate is the solution.
    """
    total_size = sources_df.agg(F.sum("source_size")).first()[0] or 0
    cap = col("source_size") * max_epochs
    weight = col("weight")
    order_by = [
        try_divide(cap, weight.cast("double")).desc_nulls_first(),
        "source_number",
    ]
    sources_df = with_global_prefix_sums(
        sources_df, {"later_limit": cap, "later_weight": weight}, order_by
    )

    capped_words = total_size * max_epochs - cap - col("later_limit")
    rate = (total_size * float(budget_share) - capped_words) / (
        weight + col("later_weight").cast("double")
    )
    max_rate = sources_df.agg(F.max(when(weight > 0, rate))).first()[0] or 0.0
    target = least(cap, weight * max_rate).alias("target")
    return sources_df.select("source", "source_size", "source_number", target)


def _with_blocks(sources_df: DataFrame, block_size: int) -> DataFrame:
    """Add each source's `quota` in words and its cumulative block range [`first`, `end`)."""
    sources_df = sources_df.withColumn("quota", F.round("target").cast("long"))
    n_blocks = expr(f"(quota + {block_size - 1}) div {block_size}")
    sources_df = with_global_prefix_sums(
        sources_df, {"first": n_blocks}, ["source_number"]
    )
    return sources_df.withColumn("end", col("first") + n_blocks)


def _schedule_blocks(sources_df: DataFrame) -> DataFrame:
    """Assign a `source_number` and `block` to each `slot`."""
    n_sources, n_slots = sources_df.agg(
        F.count("*"), coalesce(F.max("end"), lit(0))
    ).first()
    bin_width = n_slots // (n_sources + _POINT_CELLS) + 1
    scaled_slot = col("slot").cast("decimal(19, 0)") * _golden_ratio_step(n_slots)
    slots_df = sources_df.sparkSession.range(n_slots).toDF("slot")
    slots_df = slots_df.withColumn(
        "point", (scaled_slot % max(n_slots, 1)).cast("long")
    )
    slots_df = slots_df.withColumn("cell", expr(f"point div {bin_width}"))

    bins = explode(
        expr(f"sequence(first div {bin_width}, (end - 1) div {bin_width})")
    ).alias("cell")
    ranges_df = sources_df.filter("first < end").select(
        "source_number", "first", "end", bins
    )
    slots_df = slots_df.join(ranges_df, "cell").filter("first <= point AND point < end")
    range_bucket = expr(f"slot div {isqrt(n_slots) + 1}")
    slots_df = slots_df.select("slot", "source_number")
    return with_prefix_sums(
        slots_df, {"block": lit(1)}, ["source_number"], ["slot"], range_bucket
    )


def _golden_ratio_step(n_slots: int) -> int:
    """Return a step close to `n_slots` / phi that is coprime with `n_slots`.

    A coprime step visits every point, so even the smallest source gets exactly one slot per block.
    """
    nearest = (isqrt(5 * n_slots**2) - n_slots + 1) // 2
    candidates = (nearest + sign * distance for distance in count() for sign in (1, -1))
    return next(step for step in candidates if gcd(step, n_slots) == 1)


def _segments(
    doc_sources_df: DataFrame, n_documents: int, block_size: int, seed: int
) -> DataFrame:
    """Split each source's shuffled epochs into segments at block boundaries, up to its quota."""
    epochs = explode(expr("sequence(0, (quota - 1) div source_size)"))
    doc_epochs_df = doc_sources_df.filter("size > 0 AND quota > 0").withColumn(
        "epoch", epochs
    )
    doc_epochs_df = doc_epochs_df.withColumn(
        "lot", xxhash64("doc_id", "epoch", lit(seed))
    )
    range_bucket = shiftright("lot", 63 - n_documents.bit_length() // 2)
    partition_by = ["source_number", "epoch"]
    order_by = ["lot", "doc_id"]
    doc_epochs_df = with_prefix_sums(
        doc_epochs_df, {"before": col("size")}, partition_by, order_by, range_bucket
    )

    doc_epochs_df = doc_epochs_df.withColumn(
        "head", expr("epoch * source_size + before")
    ).filter("head < quota")
    doc_epochs_df = doc_epochs_df.withColumn("tail", expr("least(head + size, quota)"))
    blocks = expr(f"sequence(head div {block_size}, (tail - 1) div {block_size})")
    block_start = col("block") * block_size
    begin = greatest("head", block_start)
    end = least("tail", block_start + block_size)
    return doc_epochs_df.withColumn("block", explode(blocks)).withColumns(
        {
            "offset": begin - block_start,
            "start": begin - col("head"),
            "length": end - begin,
        }
    )
