"""Detect near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

1. Count each shingle's document frequency, then look it up per document to compute weights.
2. Compute each document's signature and use LSH banding to bucket similar documents together.
3. Verify every member of a bucket against one pivot, using exact weighted Jaccard similarity.
   This resolves a group of duplicates of any size in linear work.
4. If a bucket still contains multiple clusters, verify its remaining pairs in bounded tiles.

The clusters are the connected components of all pairs that share a bucket and meet the threshold.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, struct
from xxhash import xxh3_128_digest

from curbside.llm import arrays, tasks
from curbside.llm.frames import documents, materialize_lookup_table
from curbside.llm.linking import EDGE_SCHEMA, find_components, compare_in_tiles
from curbside.llm.perfect_hash import CountTable
from curbside.llm.shards import ShardedTable, truncate_keys
from curbside.llm.text import Words, window_hashes
from curbside.llm.weighted_sampling import shared_sampler
from curbside.sources.workspace import materialize

# Target number of shingles per tile block. Each document counts as at least `_MIN_SIZE` shingles.
BLOCK_SHINGLES = 1_000_000
_MIN_SIZE = 1_000

# Prevents rounding error from rejecting a similarity that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9

_SKETCH_SCHEMA = """digest binary, weight double, shared_weight double, size long, buckets array<long>,
    shingles binary, weights binary"""


@dataclass(frozen=True)
class SimilarityConfig:
    """What makes documents near duplicates, and how they are searched for.

    A pair of similarity s shares a bucket with the probability 1 - (1 - s^rows)^bands. With the
    defaults that is 99.93 % at the threshold, and 99.999 % at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and all counts positive")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the minimum id in its cluster) and `kept` (true for that id).

    Shingles are lowercased word n-grams. A shingle that occurs tf times in a document, and in df of
    N documents, has weight (1 + ln tf) * (1 + ln(N / df) / ln N). The IDF factor is bounded to
    [1, 2] because duplicating a document lowers its shingles' IDF: without a floor, a few edits in
    heavily duplicated documents would outweigh all their shared content.

    Text shorter than a shingle counts as one shingle, so null, empty and blank texts form one
    cluster. The threshold is inclusive. See the package docstring for handling of null or duplicate
    ids, empty inputs and extra columns.
    """
    sketches_df = materialize(
        _compute_sketches(documents(docs), similarity), "sketches"
    )
    candidates_df = sketches_df.filter(col("digest").isNotNull())
    canonical_df = candidates_df.groupBy("digest").agg(F.min("doc_id").alias("node"))
    canonical_df = materialize_lookup_table(canonical_df, "originals")
    deduped_df = candidates_df.withColumnRenamed("doc_id", "node").join(
        canonical_df, "node", "left_semi"
    )

    roots_df = materialize_lookup_table(
        _cluster_documents(deduped_df.drop("digest"), similarity.threshold), "classes"
    )
    members_df = sketches_df.select("doc_id", "digest").join(
        canonical_df, "digest", "left"
    )
    class_id = coalesce("root", "node", "doc_id")
    return members_df.join(roots_df, "node", "left").select(
        "doc_id", class_id.alias("class_id"), (class_id == col("doc_id")).alias("kept")
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    doc_freq_table = ShardedTable.of_counts(
        docs.select("text"),
        lambda batch: _hash_shingles(batch, similarity.shingle_words)[0],
        _DocumentFrequencies,
    )
    return doc_freq_table.probe(
        docs,
        partial(_prepare_lookup, similarity, docs.count()),
        np.int64,
        _SKETCH_SCHEMA,
    )


class _DocumentFrequencies:
    """Shingle document frequencies. Nearly all are 1, so only higher counts are stored."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._repeated = CountTable(keys[counts > 1], counts[counts > 1])

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        return np.maximum(self._repeated.lookup(truncate_keys(keys)), 1)


def _hash_shingles(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's sorted distinct shingle hashes, term frequencies and offsets."""
    words = Words(batch["text"])
    pad_lengths = np.maximum(shingle_words - np.diff(words.offsets), 0)
    padded = np.insert(
        words.folded_hashes(), np.repeat(words.offsets[1:], pad_lengths), 0
    )
    hashes, _, offsets = window_hashes(
        padded, words.offsets + arrays.lengths_to_offsets(pad_lengths), shingle_words
    )
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_run_start = arrays.run_starts(hashes)
    is_run_start[offsets[:-1]] = True
    run_offsets = arrays.run_offsets(is_run_start)
    return (
        hashes[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def _prepare_lookup(
    similarity: SimilarityConfig, n_documents: int, batch: pa.RecordBatch
):
    shingles, term_freqs, offsets = _hash_shingles(batch, similarity.shingle_words)

    def build_sketches(doc_freqs: np.ndarray) -> tasks.Columns:
        idf = 2 - np.log(doc_freqs) / math.log(max(n_documents, 2))
        weights = ((1 + np.log(term_freqs)) * idf).astype(np.float32)
        total_weight = arrays.sequence_sums(weights, offsets, float)
        shared_weight = arrays.sequence_sums(weights * (doc_freqs > 1), offsets, float)
        # A document with too much weight in shingles unique to it cannot reach the threshold.
        is_candidate = (
            shared_weight >= (similarity.threshold - _ROUNDING_TOLERANCE) * total_weight
        )

        digests = [None] * len(batch)
        buckets = [None] * len(batch)
        for row in np.flatnonzero(is_candidate):
            doc_slice = slice(offsets[row], offsets[row + 1])
            digests[row] = xxh3_128_digest(
                shingles[doc_slice].tobytes() + term_freqs[doc_slice].tobytes()
            )
            buckets[row] = _compute_lsh_buckets(
                shingles[doc_slice], weights[doc_slice], similarity
            )
        keep_mask = (doc_freqs > 1) & np.repeat(is_candidate, np.diff(offsets))
        sizes = arrays.sequence_sums(keep_mask, offsets)
        return {
            "digest": digests,
            "weight": total_weight,
            "shared_weight": shared_weight,
            "size": np.maximum(sizes, _MIN_SIZE),
            "buckets": buckets,
            "shingles": arrays.pack(
                shingles[keep_mask], arrays.lengths_to_offsets(sizes)
            ),
            "weights": arrays.pack(
                weights[keep_mask], arrays.lengths_to_offsets(sizes)
            ),
        }

    return shingles, build_sketches


def _compute_lsh_buckets(
    shingles: np.ndarray, weights: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    sampler = shared_sampler(similarity.bands * similarity.rows, similarity.seed)
    buckets = np.arange(similarity.bands, dtype=np.uint64)
    for samples in sampler.sample(shingles, weights).reshape(similarity.rows, -1):
        buckets = arrays.extend_hash(buckets, samples)
    return buckets.view(np.int64)


def _cluster_documents(sketches_df: DataFrame, threshold: float) -> DataFrame:
    """Cluster distinct documents and return each non-root `node` with its `root` (minimum id)."""

    def find_verified_edges(members_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
        verify = partial(_verify_pairs, threshold)
        return compare_in_tiles(
            members_df, labelled_df.drop("size"), verify, EDGE_SCHEMA, BLOCK_SHINGLES
        )

    entries_df = _bucket_entries(sketches_df)
    pivot_groups_df = entries_df.selectExpr(
        "pivot AS group", "node", "node != pivot AS is_core", "size"
    )
    pivot_groups_df = materialize(pivot_groups_df.distinct(), "stars")
    clusters_df = find_components(
        find_verified_edges(
            pivot_groups_df, sketches_df.withColumn("label", col("node"))
        )
    )
    roots_df = materialize_lookup_table(clusters_df, "roots")

    def with_cluster_label(df: DataFrame) -> DataFrame:
        return df.join(roots_df, "node", "left").withColumn(
            "label", coalesce("root", "node")
        )

    unresolved_df = _unresolved_bucket_members(with_cluster_label(entries_df))
    if unresolved_df.isEmpty():
        return clusters_df
    extra_edges_df = find_verified_edges(
        _with_core_flag(unresolved_df), with_cluster_label(sketches_df).drop("root")
    )
    return find_components(extra_edges_df.union(clusters_df.select("node", "root")))


def _bucket_entries(sketches_df: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets. The pivot has the highest shared-weight ratio."""
    unique_ratio = 1 - col("shared_weight") / col("weight")
    entries_df = sketches_df.select(
        "node",
        "size",
        unique_ratio.alias("oddness"),
        explode("buckets").alias("bucket"),
    )
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min(struct("oddness", "node"))["node"].alias("pivot"),
        count("*").alias("members"),
    )
    pivots_df = materialize_lookup_table(
        buckets_df.filter("members > 1").drop("members"), "pivots"
    )
    return materialize(entries_df.join(pivots_df, "bucket").drop("oddness"), "buckets")


def _unresolved_bucket_members(entries_df: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, keyed by minimum label to deduplicate across bands."""
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("label").alias("group"), F.max("label").alias("last")
    )
    multi_cluster_df = materialize_lookup_table(
        buckets_df.filter("group != last").drop("last"), "mixed"
    )
    members_df = entries_df.join(multi_cluster_df, "bucket").select(
        "group", "node", "label", "size"
    )
    return materialize(members_df.distinct(), "unsettled")


def _with_core_flag(members_df: DataFrame) -> DataFrame:
    """Flag each group's largest cluster as core, so pairs within it are not compared again."""
    cluster_sizes_df = members_df.groupBy("group", "label").count()
    cores_df = cluster_sizes_df.groupBy("group").agg(
        F.max(struct("count", "label"))["label"].alias("core")
    )
    members_df = members_df.join(materialize_lookup_table(cores_df, "cores"), "group")
    return members_df.selectExpr("group", "node", "label = core AS is_core", "size")


def _verify_pairs(threshold: float, tile: pa.RecordBatch) -> tasks.Columns:
    """Return edges for a tile's near-duplicate pairs, skipping pairs that are already connected."""
    nodes = tasks.numbers(tile, "node")
    labels = tasks.numbers(tile, "label").copy()
    total_weight = tasks.numbers(tile, "weight")
    shared_weight = tasks.numbers(tile, "shared_weight")
    buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
    shingles, offsets = arrays.unpack(tile["shingles"], np.uint64)
    weights, _ = arrays.unpack(tile["weights"], np.float32)
    vectors = [
        (shingles[start:end], weights[start:end]) for start, end in pairwise(offsets)
    ]
    # overlap / (a + b - overlap) >= t is equivalent to overlap >= (a + b) * t / (1 + t).
    min_overlap_ratio = threshold / (1 + threshold) - _ROUNDING_TOLERANCE

    is_pending = tasks.numbers(tile, "is_column").copy()
    edges = {"node": [], "neighbour": []}
    for row in np.flatnonzero(tasks.numbers(tile, "is_row")):
        is_pending[row] = False
        min_overlap = min_overlap_ratio * (total_weight + total_weight[row])
        is_candidate = (
            is_pending
            & (labels != labels[row])
            & (np.minimum(shared_weight, shared_weight[row]) >= min_overlap)
        )
        columns = np.flatnonzero(is_candidate)
        for column in columns[(buckets[columns] == buckets[row]).any(axis=1)]:
            if labels[column] == labels[row]:
                continue
            if (
                _weighted_intersection(*vectors[row], *vectors[column])
                >= min_overlap[column]
            ):
                labels[labels == labels[column]] = labels[row]
                edges["node"].append(nodes[column])
                edges["neighbour"].append(nodes[row])
    return edges


def _weighted_intersection(shingles, weights, other_shingles, other_weights) -> float:
    """Sum the minimum weight of each shared shingle. Both shingle arrays must be sorted."""
    positions = np.searchsorted(shingles[:-1], other_shingles)
    min_weights = np.minimum(weights[positions], other_weights)
    return min_weights[shingles[positions] == other_shingles].sum(dtype=float)
