"""Find near-duplicate vectors with sorted random-projection passes, following Charikar (2002).

Each pass keys a vector by the signs of its projections against random hyperplanes. Similar vectors
tend to share a long key prefix, so after sorting each is compared only with a sliding window of
neighbours. A prefix group that exceeds the window or spans a range boundary is also compared in
tiles, so all vectors sharing a prefix are covered regardless of density. Verified pairs from all
passes are merged into connected components, and the links within each are then counted exactly.

The passes shuffle int8-quantized vectors with a bound on their angular quantization error. This is
enough to accept or reject nearly every pair. Only the rest are joined to their exact vectors.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from curbside.llm import arrays, tasks
from curbside.llm.frames import (
    materialize_lookup_table,
    deduplicate_by_id,
    materialize_and_free_shuffle,
)
from curbside.llm.linking import (
    EDGE_SCHEMA,
    find_components,
    compare_in_tiles,
    spanning_edges,
)
from curbside.sources.workspace import materialize

BLOCK_VECTORS = 1024

# Each pass is split into ranges of about this many vectors, using sampled keys as boundaries. The
# sample only balances the tasks; beyond `_MAX_RANGES` the ranges grow, but are still streamed.
RANGE_VECTORS = 8192
_SAMPLES_PER_RANGE = 8
_MAX_RANGES = 20_000

# The low bits of a key are salted with a hash of the id, to spread vectors with identical signs.
_SIGN_BITS = 40
_TIE_BITS = 23

_PASSES_PER_SHUFFLE = 6

_PAIR_SCHEMA = f"{EDGE_SCHEMA}, is_proven boolean"

_MAX_QUANTIZED_VALUE = 127

# Added to the quantization error, in radians, to allow for floating-point error at small angles.
_ANGLE_MARGIN = 1e-6

# Prevents rounding error from rejecting a cosine that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-15


@dataclass(frozen=True)
class ProjectionSearch:
    """Search settings: cosine threshold, neighbours compared on each side, and target recall."""

    threshold: float = 0.95
    window: int = 512
    recall: float = 0.999
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and window positive"
            )

    def prefix_bits(self, n_vectors: int) -> int:
        """Return the length of shared key prefix that guarantees two vectors are compared.

        It is chosen so that the average prefix group fits in half a window.
        """
        if n_vectors <= self.window:
            return 0
        return min(math.ceil(math.log2(2 * n_vectors / self.window)), _SIGN_BITS)

    def passes(self, n_vectors: int) -> int:
        """Return the number of passes needed to reach `recall` for pairs at the threshold."""
        recall_per_pass = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            n_vectors
        )
        if recall_per_pass >= self.recall:
            return 1
        return math.ceil(math.log1p(-self.recall) / math.log1p(-recall_per_pass))


def find_duplicate_vectors(
    embeddings: DataFrame, search: ProjectionSearch = ProjectionSearch()
) -> DataFrame:
    """Link near-duplicate rows (`vec_id`, `embedding`) by double-precision cosine similarity.

    Returns `vec_id`, `n_links` (the number of directly linked vectors), `component_id` (the minimum
    id in the connected component) and `kept` (true for that id). The threshold is inclusive.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked;
    nor are vectors of different dimensions. See the package docs for the handling of null or
    duplicate ids, empty tables and extra columns.
    """
    rows = deduplicate_by_id(embeddings.select(col("vec_id").cast("long"), "embedding"))
    digest = struct(
        *(xxhash64(lit(salt), "embedding").alias(salt) for salt in ("a", "b"))
    )
    rows = rows.withColumn("digest", digest)
    distinct = rows.filter(_is_finite_nonzero(col("embedding"))).groupBy(
        "digest", "embedding"
    )
    distinct = distinct.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    distinct = materialize(distinct, "vectors")

    components = _cluster_vectors(distinct.select("node", "embedding"), search)
    linked = distinct.join(
        _count_links(distinct, components, search.threshold), "node", "left"
    )
    linked = linked.filter("copies > 1 OR root IS NOT NULL").select(
        "digest",
        (coalesce("others", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    component_id = coalesce("root", "vec_id")
    return rows.join(
        materialize_lookup_table(linked, "linked"), "digest", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension into matrix rows, scaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_dimension(batches):
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        yield from (batch.filter(dims == dim) for dim in np.unique(dims))


def _sort_keys(batch: pa.RecordBatch, number: int, seed: int) -> np.ndarray:
    """Compute the integer keys for pass `number`, which sort lexicographically by sign bits."""
    unit_vectors = _normalize_vectors(batch["embedding"])
    planes = np.random.default_rng([seed, number]).normal(
        size=(unit_vectors.shape[1], _SIGN_BITS)
    )
    signs = (unit_vectors @ planes > 0) @ (1 << np.arange(_SIGN_BITS))
    salts = arrays.hash_range_index(
        arrays.hash_integers(tasks.numbers(batch, "node"), number), 1 << _TIE_BITS
    )
    return signs << _TIE_BITS | salts


def _encoded(vectors: pa.Array) -> tasks.Columns:
    """Quantize each vector to an int8 `code`, with an upper bound on its angular `error`."""
    unit_vectors = _normalize_vectors(vectors)
    scaled = unit_vectors * (
        _MAX_QUANTIZED_VALUE / np.abs(unit_vectors).max(axis=1, keepdims=True)
    )
    offsets = np.arange(len(scaled) + 1) * scaled.shape[1]
    codes = arrays.pack(np.rint(scaled).astype(np.int8).ravel(), offsets)
    errors = _angles((unit_vectors * _dequantize(codes)).sum(axis=1)) + _ANGLE_MARGIN
    return {"code": codes, "error": errors.astype(np.float32)}


def _dequantize(codes: pa.Array) -> np.ndarray:
    matrix = arrays.unpack(codes, np.int8)[0].astype(float).reshape(len(codes), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _cluster_vectors(vectors: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Build components from sliding-window pairs, then add pairs from uncovered prefix groups."""
    n_vectors = vectors.count()
    boundaries = _compute_range_boundaries(vectors, n_vectors, search)
    components = _merge_components(
        _window_pairs(vectors, boundaries, search), vectors, search.threshold
    )
    members = _uncovered_prefixes(
        vectors, boundaries, search.prefix_bits(n_vectors), search
    )
    if members.isEmpty():
        return components
    members = _with_core_flag(members, components)
    if members.isEmpty():
        return components
    missed_pairs = _tile_pairs(
        members, vectors, components, len(boundaries), search.threshold
    )
    if missed_pairs.isEmpty():
        return components
    known_pairs = components.withColumn("is_proven", lit(True))
    return _merge_components(missed_pairs.union(known_pairs), vectors, search.threshold)


def _merge_components(
    pairs: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Build components from proven pairs, then verify the candidates that would merge two."""
    components = find_components(pairs.filter("is_proven"))
    candidates = pairs.filter("NOT is_proven").distinct()
    for endpoint in ("node", "neighbour"):
        candidates = candidates.join(
            components.toDF(endpoint, f"{endpoint}_root"), endpoint, "left"
        )
    candidates = candidates.filter(
        "coalesce(node_root, node) != coalesce(neighbour_root, neighbour)"
    )
    candidates = materialize(candidates.select("node", "neighbour"), "doubtful")
    if candidates.isEmpty():
        return components
    vector_pairs = candidates.join(vectors, "node").join(
        vectors.toDF("neighbour", "other"), "neighbour"
    )
    verified = tasks.map_partitions(
        vector_pairs, partial(_verify_pairs, threshold), EDGE_SCHEMA
    )
    return find_components(verified.union(components))


def _verify_pairs(threshold: float, batches):
    for batch in _split_by_dimension(batches):
        cosines = (
            _normalize_vectors(batch["embedding"]) * _normalize_vectors(batch["other"])
        ).sum(axis=1)
        yield tasks.batch_to_columns(
            batch.filter(cosines >= threshold - _ROUNDING_TOLERANCE)
        )


def _window_pairs(
    vectors: DataFrame, boundaries: np.ndarray, search: ProjectionSearch
) -> DataFrame:
    """Find sliding-window pairs, running a few passes at a time to limit shuffle disk usage."""

    def encode_with_keys(pass_numbers: range, batches):
        for batch in _split_by_dimension(batches):
            encoded = _encoded(batch["embedding"])
            for pass_number in pass_numbers:
                keys = _sort_keys(batch, pass_number, search.seed)
                range_ids = pass_number * _MAX_RANGES + np.searchsorted(
                    boundaries[pass_number], keys
                )
                run_ids = len(batch["embedding"][0]) << 32 | range_ids
                yield encoded | {"run": run_ids, "key": keys, "node": batch["node"]}

    schema = "run long, key long, node long, code binary, error float"
    compare = partial(_slide_window, search)
    pair_dfs = []
    for first_pass in range(0, len(boundaries), _PASSES_PER_SHUFFLE):
        pass_numbers = range(len(boundaries))[
            first_pass : first_pass + _PASSES_PER_SHUFFLE
        ]
        keyed = tasks.map_partitions(
            vectors, partial(encode_with_keys, pass_numbers), schema
        )
        keyed = keyed.repartition("run").sortWithinPartitions("run", "key", "node")
        pairs = tasks.map_partitions(keyed, compare, _PAIR_SCHEMA)
        pair_dfs.append(materialize_and_free_shuffle(pairs, "pairs"))
    return reduce(lambda acc, df: acc.union(df), pair_dfs)


def _compute_range_boundaries(
    vectors: DataFrame, n_vectors: int, search: ProjectionSearch
) -> np.ndarray:
    """Compute the range boundary keys for each pass, independently of the input partitioning."""
    n_passes = search.passes(n_vectors)
    n_ranges = min(n_vectors // RANGE_VECTORS, _MAX_RANGES)
    if n_ranges < 2:
        return np.empty((n_passes, 0), np.int64)

    def compute_keys(batches):
        for batch in _split_by_dimension(batches):
            keys = np.column_stack(
                [_sort_keys(batch, n, search.seed) for n in range(n_passes)]
            )
            yield {
                "keys": arrays.pack(keys.ravel(), np.arange(len(batch) + 1) * n_passes)
            }

    sample_modulus = max(n_vectors // (n_ranges * _SAMPLES_PER_RANGE), 1)
    sample = vectors.filter(pmod(xxhash64("node"), lit(sample_modulus)) == 0)
    sample = tasks.map_partitions(sample, compute_keys, "keys binary").toArrow()
    keys = np.sort(
        arrays.unpack(sample["keys"], np.int64)[0].reshape(-1, n_passes), axis=0
    )
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE][: _MAX_RANGES - 1].T


def _slide_window(search: ProjectionSearch, batches):
    """Compare each vector in a sorted run with the preceding `window` vectors."""
    current_run = buffer = None
    for batch in batches:
        run_ids = tasks.numbers(batch, "run")
        is_chunk_start = arrays.run_starts(run_ids)
        is_chunk_start[:: search.window] = True
        offsets = arrays.run_offsets(is_chunk_start)
        for start, size in zip(offsets, np.diff(offsets)):
            overlap = (
                [buffer[-search.window :]] if run_ids[start] == current_run else []
            )
            current_run = run_ids[start]
            buffer = pa.concat_batches([*overlap, batch.slice(start, size)])
            yield _compare_codes(buffer, len(buffer) - size, search)


def _compare_codes(
    batch: pa.RecordBatch, first_new_row: int, search: ProjectionSearch
) -> tasks.Columns:
    """Find matching pairs between each new row and the preceding rows in its window."""
    unit_vectors = _dequantize(batch["code"])
    cosines = unit_vectors[first_new_row:] @ unit_vectors.T
    rows, columns = np.nonzero(
        cosines >= _min_quantized_cosine(batch, search.threshold)
    )
    distances = rows + first_new_row - columns
    in_window = (distances > 0) & (distances <= search.window)
    rows = rows[in_window]
    columns = columns[in_window]
    return _classify_pairs(
        batch, rows + first_new_row, columns, cosines[rows, columns], search.threshold
    )


def _min_quantized_cosine(batch: pa.RecordBatch, threshold: float) -> float:
    error_bound = 2 * float(tasks.numbers(batch, "error").max())
    return math.cos(min(math.acos(threshold) + error_bound, math.pi))


def _classify_pairs(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    columns: np.ndarray,
    cosines: np.ndarray,
    threshold: float,
) -> tasks.Columns:
    """Return spanning edges for the proven pairs, plus the pairs that still need verification.

    By the triangle inequality, the angle between two vectors differs from the angle between their
    quantized codes by at most the sum of their errors.
    """
    nodes = tasks.numbers(batch, "node")
    errors = tasks.numbers(batch, "error").astype(float)
    angles = _angles(cosines)
    max_angle = math.acos(threshold)
    error_bounds = errors[rows] + errors[columns]

    is_proven = angles + error_bounds <= max_angle
    linked_nodes, roots = spanning_edges(
        nodes[rows[is_proven]], nodes[columns[is_proven]]
    )
    labels, order = nodes.copy(), np.argsort(nodes)
    labels[order[np.searchsorted(nodes, linked_nodes, sorter=order)]] = roots
    is_candidate = (angles - error_bounds <= max_angle) & (
        labels[rows] != labels[columns]
    )
    endpoints = nodes[rows[is_candidate]], nodes[columns[is_candidate]]
    return {
        "node": np.append(linked_nodes, np.maximum(*endpoints)),
        "neighbour": np.append(roots, np.minimum(*endpoints)),
        "is_proven": np.repeat([True, False], [len(linked_nodes), is_candidate.sum()]),
    }


def _uncovered_prefixes(
    vectors: DataFrame,
    boundaries: np.ndarray,
    prefix_bits: int,
    search: ProjectionSearch,
) -> DataFrame:
    """Return `group` and `node` for prefix groups that exceed a window or span multiple ranges.

    `group` is a struct of the pass `number`, the vector `length` and the key `prefix`.
    """

    def assign_groups(batches):
        for batch in _split_by_dimension(batches):
            dims = pc.list_value_length(batch["embedding"])
            for pass_number, pass_boundaries in enumerate(boundaries):
                keys = _sort_keys(batch, pass_number, search.seed)
                yield {
                    "number": np.full(len(batch), pass_number),
                    "length": dims,
                    "prefix": keys >> (_SIGN_BITS + _TIE_BITS - prefix_bits),
                    "range": np.searchsorted(pass_boundaries, keys),
                    "node": batch["node"],
                }

    schema = "number int, length int, prefix long, range int, node long"
    assignments = tasks.map_partitions(vectors, assign_groups, schema)
    assignments = assignments.withColumn("group", struct("number", "length", "prefix"))
    is_covered = (count("*") <= search.window + 1) & (F.min("range") == F.max("range"))
    groups = (
        assignments.groupBy("group")
        .agg(is_covered.alias("is_covered"))
        .filter("NOT is_covered")
    )
    members = assignments.join(
        materialize_lookup_table(groups.select("group"), "prefixes"), "group"
    )
    return materialize_and_free_shuffle(members.select("group", "node"), "uncovered")


def _with_core_flag(members: DataFrame, components: DataFrame) -> DataFrame:
    """Keep groups with multiple components, flagging members of the largest one with `is_core`."""
    members = _with_roots(members, components)
    sizes = members.groupBy("group", "root").agg(count("*").alias("size"))
    cores = sizes.groupBy("group").agg(
        F.max(struct("size", "root"))["root"].alias("core"), count("*").alias("classes")
    )
    members = members.join(
        materialize_lookup_table(cores.filter("classes > 1"), "cores"), "group"
    )
    members = members.selectExpr("group", "node", "root = core AS is_core", "1 AS size")
    return materialize_and_free_shuffle(members, "members")


def _with_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _tile_pairs(
    members: DataFrame,
    vectors: DataFrame,
    components: DataFrame,
    n_passes: int,
    threshold: float,
) -> DataFrame:
    """Compare all cross-component pairs within each group, a few passes at a time."""

    def encode(batches):
        for batch in _split_by_dimension(batches):
            yield _encoded(batch["embedding"]) | {"node": batch["node"]}

    codes = tasks.map_partitions(vectors, encode, "node long, code binary, error float")
    codes = materialize_and_free_shuffle(_with_roots(codes, components), "codes")
    compare = partial(_link_in_tile, threshold)
    pair_dfs = []
    for first_pass in range(0, n_passes, _PASSES_PER_SHUFFLE):
        in_pass_range = col("group.number").between(
            first_pass, first_pass + _PASSES_PER_SHUFFLE - 1
        )
        pairs = compare_in_tiles(
            members.filter(in_pass_range), codes, compare, _PAIR_SCHEMA, BLOCK_VECTORS
        )
        pair_dfs.append(materialize_and_free_shuffle(pairs, "pairs"))
    return reduce(lambda acc, df: acc.union(df), pair_dfs)


def _link_in_tile(threshold: float, tile: pa.RecordBatch) -> tasks.Columns:
    unit_vectors = _dequantize(tile["code"])
    roots = tasks.numbers(tile, "root")
    is_row = tasks.numbers(tile, "is_row")
    is_column = tasks.numbers(tile, "is_column")
    cosines = unit_vectors[is_row] @ unit_vectors[is_column].T
    is_candidate = cosines >= _min_quantized_cosine(tile, threshold)
    is_candidate &= roots[is_row, None] != roots[is_column]
    if (is_row & is_column).any():
        is_candidate = np.triu(is_candidate, 1)
    rows, columns = np.nonzero(is_candidate)
    endpoints = np.flatnonzero(is_row)[rows], np.flatnonzero(is_column)[columns]
    return _classify_pairs(tile, *endpoints, cosines[rows, columns], threshold)


def _count_links(
    distinct: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return `node`, `root` and `others`, the number of linked rows with a different vector.

    A component's core is the vectors within half the threshold angle of its centre. By the triangle
    inequality they are all linked to each other, so only pairs with a non-core vector are computed.
    """
    nodes = components.union(components.select("root", "root").distinct())
    members = distinct.drop("digest").join(nodes, "node")
    members = members.join(
        materialize(_estimate_centres(members, threshold), "centres"), "root"
    )
    core_cosine = math.cos(math.acos(threshold) / 2) + 1e-12

    def mark_core(batches):
        for batch in _split_by_dimension(batches):
            cosines = (
                _normalize_vectors(batch["embedding"])
                * _normalize_vectors(batch["centre"])
            ).sum(axis=1)
            yield tasks.batch_to_columns(batch) | {"is_core": cosines >= core_cosine}

    schema = "node long, root long, copies long, is_core boolean"
    members = materialize(tasks.map_partitions(members, mark_core, schema), "members")
    tile_counts = compare_in_tiles(
        members.selectExpr("root AS group", "node", "is_core", "1 AS size"),
        distinct.drop("digest"),
        partial(_count_in_tile, threshold),
        "node long, root long, others long",
        BLOCK_VECTORS,
    )
    core = members.filter("is_core")
    sizes = materialize_lookup_table(
        core.groupBy("root").agg(F.sum("copies").alias("core_size")), "cores"
    )
    core_counts = core.join(sizes, "root").selectExpr(
        "node", "root", "core_size - copies AS others"
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("node", "root")
        .agg(F.sum("others").alias("others"))
    )


def _estimate_centres(
    members: DataFrame, threshold: float, sample_size: int = 64
) -> DataFrame:
    """Estimate a `centre` for each `root`. The choice affects performance, but not the results.

    A random member serves as the anchor, as it most likely lies in the component's densest region.
    The centre is the mean of the sampled members linked to the anchor, because noisy copies are
    closer to their mean than to each other.
    """
    node_hash = xxhash64("node")
    buckets = members.groupBy("root", pmod(node_hash, lit(sample_size)))
    bucket_samples = buckets.agg(F.min(struct(node_hash, "embedding")).alias("drawn"))
    sample = sort_array(collect_list("drawn"))["embedding"]
    samples = bucket_samples.groupBy("root").agg(
        sample.alias("sample"), sample[0].alias("embedding")
    )

    def compute_centres(batches):
        for batch in _split_by_dimension(batches):
            sizes = pc.list_value_length(batch["sample"]).to_numpy()
            unit_vectors = _normalize_vectors(batch["sample"].flatten())
            anchors = np.repeat(_normalize_vectors(batch["embedding"]), sizes, axis=0)
            angles = _angles((unit_vectors * anchors).sum(axis=1))
            unit_vectors[angles > math.acos(threshold) + _ANGLE_MARGIN] = 0
            centres = np.add.reduceat(
                unit_vectors, arrays.lengths_to_offsets(sizes)[:-1]
            )
            yield {"root": batch["root"], "centre": list(centres.astype(np.float32))}

    return tasks.map_partitions(
        samples, compute_centres, "root long, centre array<float>"
    )


def _count_in_tile(threshold: float, tile: pa.RecordBatch) -> tasks.Columns:
    unit_vectors = _normalize_vectors(tile["embedding"])
    copies = tasks.numbers(tile, "copies")
    is_row = tasks.numbers(tile, "is_row")
    is_column = tasks.numbers(tile, "is_column")
    is_linked = (
        unit_vectors[is_row] @ unit_vectors[is_column].T
        >= threshold - _ROUNDING_TOLERANCE
    )
    if (is_row & is_column).any():
        is_linked = np.triu(is_linked, 1)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[is_row] += is_linked @ copies[is_column]
    link_counts[is_column] += copies[is_row] @ is_linked
    return {"node": tile["node"], "root": tile["group"], "others": link_counts}
