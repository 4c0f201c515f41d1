"""Tests for embedding deduplication against all-pairs cosine similarity. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa

from curbside.llm import embedding_dedup
from curbside.llm.embedding_dedup import ProjectionSearch, find_duplicate_vectors
from curbside.llm.linking import compare_in_tiles
from curbside.llm.queries import duplicate_vectors
from tests.llm.corpora import collect_by_id, reference_components

SCHEMA = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])


def search(spark, rows, **options) -> dict:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    vectors_df = (
        spark.createDataFrame(table)
        .coalesce(2)
        .selectExpr("*", "1 AS node", "2 AS digest")
    )
    result_df = find_duplicate_vectors(vectors_df, ProjectionSearch(**options))
    return collect_by_id(result_df, "n_links", "component_id", "kept")


def brute_force_dedup(vectors: np.ndarray) -> dict:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = reference_components(
        range(len(vectors)), zip(*np.nonzero(np.triu(adjacency, 1)))
    )
    return {
        node: (adjacency[node].sum() - 1, root, root == node)
        for node, root in roots.items()
    }


def rotate_vector(vector: np.ndarray, cosine: float, rng) -> np.ndarray:
    vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_link_counts_are_exact_for_clusters_larger_than_window(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(embedding_dedup, "RANGE_VECTORS", 200)
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(200, 24)))
    vectors += [rotate_vector(vectors[0], 0.999, rng) for _ in range(150)] + [
        vectors[0]
    ] * 20
    vectors += [
        rotate_vector(vectors[1], rng.uniform(0.965, 0.999), rng) for _ in range(150)
    ]
    vectors += (
        [vectors[-1]] * 3 + [vectors[2]] * 5 + [rotate_vector(vectors[3], 0.949, rng)]
    )
    for _ in range(30):
        vectors.append(3 * rotate_vector(vectors[-1], 0.98, rng))
    vectors = rng.permutation(np.array(vectors))
    assert search(spark, enumerate(vectors.tolist()), window=40) == brute_force_dedup(
        vectors
    )


def test_meets_target_recall_for_pairs_at_threshold(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(2000, 64))
    vectors = np.vstack(
        [originals, [rotate_vector(vector, 0.9501, rng) for vector in originals]]
    )
    actual = search(spark, enumerate(vectors.tolist()), window=16, recall=0.95)
    assert all(root in (node, node - 2000) for node, (_, root, _) in actual.items())
    assert 0.95 <= np.mean([num_links for num_links, _, _ in actual.values()]) < 1


def test_finds_pairs_within_large_cluster_of_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 200)
    rng = np.random.default_rng(5)
    centroid = rng.normal(size=64)
    originals = [rotate_vector(centroid, math.sqrt(0.85), rng) for _ in range(500)]
    duplicates = [rotate_vector(vector, 0.951, rng) for vector in originals]
    vectors = np.vstack([originals, duplicates, rng.normal(size=(2000, 64))])
    actual = search(spark, enumerate(vectors.tolist()), window=4)
    expected = brute_force_dedup(vectors)
    assert sum(actual[node][1] == actual[node + 500][1] for node in range(500)) == 500
    assert actual == expected


def test_finds_pairs_across_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "RANGE_VECTORS", 8)
    rng = np.random.default_rng(6)
    originals = rng.normal(size=(200, 64))
    vectors = np.vstack(
        [originals, [rotate_vector(vector, 0.951, rng) for vector in originals]]
    )
    actual = search(spark, enumerate(vectors.tolist()))
    assert sum(actual[node][1] == actual[node + 200][1] for node in range(200)) == 200
    assert actual == brute_force_dedup(vectors)


def test_pairs_within_quantization_error_of_threshold_are_compared_exactly(spark):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(200, 64))
    # One outlier dimension leaves few quantization levels for the others.
    originals[np.arange(60), np.arange(60)] = 300
    margins = np.resize(
        [1e-10, -1e-10, 1e-5, -1e-5, 3e-3, -3e-3, 2e-2, -2e-2], len(originals)
    )
    rotated = [
        rotate_vector(vector, 0.95 + margin, rng)
        for vector, margin in zip(originals, margins)
    ]
    vectors = np.vstack([originals, rotated])
    actual = search(spark, enumerate(vectors.tolist()))
    assert actual == brute_force_dedup(vectors)
    assert [actual[node][0] for node in range(len(originals))] == list(margins > 0)


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
    ]
    rows += [
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
        (23, [3.0, 4.0, 0.0]),
        (24, [4.0, 3.0]),
    ]
    expected = {node: (0, node, True) for node in (*range(len(invalid_vectors)), 23)}
    expected |= {node: (3, 20, node == 20) for node in (20, 21, 22, 24)}
    assert search(spark, rows, threshold=0.96) == expected


def test_counts_noisy_duplicates_without_pairwise_comparison(spark, monkeypatch):
    non_core_counts = []

    def spy(members_df, *args):
        non_core_counts.append(members_df.filter("NOT is_core").count())
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", spy)
    rng = np.random.default_rng(4)
    original = rng.normal(size=64)
    actual = search(
        spark, [(node, rotate_vector(original, 0.99, rng)) for node in range(1500)]
    )
    assert actual == {node: (1499, 0, node == 0) for node in range(1500)}
    assert non_core_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert search(spark, []) == {}


def test_matches_brute_force_on_sample_embeddings(spark, data_root):
    dataset_dir = data_root / "sf0.01"
    rows = (
        spark.read.parquet(str(dataset_dir / "embeddings.parquet"))
        .orderBy("vec_id")
        .collect()
    )
    actual = collect_by_id(
        duplicate_vectors(spark, dataset_dir), "n_links", "component_id", "kept"
    )
    assert actual == brute_force_dedup(np.array([row.embedding for row in rows]))
