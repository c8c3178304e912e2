"""Tests for embedding deduplication with an inverted multi-index against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from quayline.llm import embedding_dedup, queries
from quayline.llm.embedding_dedup import IndexSettings, find_embedding_components
from quayline.llm.multi_index import MultiIndex, normalize_vectors
from quayline.llm.support.tasks import map_groups
from tests.llm.corpora import components, table

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_components(vectors: np.ndarray) -> dict[int, tuple[int, int]]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return components(
        range(len(vectors)),
        np.argwhere(np.triu(normalized @ normalized.T >= 0.9, 1)).tolist(),
    )


def collect_components(result) -> dict[int, tuple[int, int]]:
    rows = result.collect()
    assert len({row.vec_id for row in rows}) == len(rows)
    return {row.vec_id: (row.component_id, row.n_links) for row in rows}


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_nearest_cells_returns_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    sample = normalize_vectors(rng.normal(size=(5, 7)))
    query = normalize_vectors(rng.normal(size=(1, 7)))
    index = MultiIndex(sample, codewords=5)
    centroids = np.array(
        [[*first[:4], *second[4:]] for first in sample for second in sample]
    )
    by_distance = index.nearest_cells(centroids, 1)[
        np.argsort(np.linalg.norm(centroids - query, axis=1)), 0
    ]
    assert index.nearest_cells(query, 99)[0].tolist() == by_distance.tolist()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(rng, originals[:1500], 0.901),
            rotate_vectors(rng, originals[1500:], 0.899),
        ]
    )
    actual = collect_components(
        find_embedding_components(table(spark, enumerate(vectors.tolist()), SCHEMA))
    )
    expected = brute_force_components(vectors)
    assert all(actual[vec_id] in (expected[vec_id], (vec_id, 0)) for vec_id in expected)
    assert sum(n_links for _, n_links in actual.values()) >= 0.94 * 3000


def link_recalls(spark, *groups: np.ndarray) -> list[float]:
    vectors = normalize_vectors(np.vstack(groups))
    expected = np.concatenate(
        [
            (chunk @ vectors.T >= 0.9).sum(axis=1) - 1
            for chunk in np.array_split(vectors, 20)
        ]
    )
    actual = collect_components(
        find_embedding_components(table(spark, enumerate(vectors.tolist()), SCHEMA))
    )
    link_counts = np.array([actual[vec_id][1] for vec_id in range(len(vectors))])
    assert (link_counts <= expected).all()
    group_ids = np.repeat(range(len(groups)), list(map(len, groups)))
    return (
        np.bincount(group_ids, link_counts) / np.bincount(group_ids, expected)
    ).tolist()


def test_recall_for_large_diffuse_cluster_and_background_pairs(spark):
    rng = np.random.default_rng(4)
    cluster = rotate_vectors(
        rng, np.repeat(normalize_vectors(rng.normal(size=(1, 64))), 4000, axis=0), 0.96
    )
    originals = normalize_vectors(rng.normal(size=(7000, 64)))
    background = np.vstack([originals, rotate_vectors(rng, originals[:1000], 0.92)])
    assert min(link_recalls(spark, cluster, background)) >= IndexSettings().recall


def test_recall_for_large_diffuse_cluster_spanning_many_cells(spark):
    rng = np.random.default_rng(4)
    cluster = rotate_vectors(
        rng, np.repeat(normalize_vectors(rng.normal(size=(1, 64))), 4000, axis=0), 0.96
    )
    assert min(link_recalls(spark, cluster)) >= IndexSettings().recall


def test_recall_for_low_rank_embeddings(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(8000, 8)) @ rng.normal(size=(8, 64))
    assert min(link_recalls(spark, vectors)) >= IndexSettings().recall


@pytest.mark.parametrize(
    ("block_values", "crowd_vectors"), [(2**18, 200), (8 * 12, 200), (8 * 12, 3)]
)
def test_cluster_and_duplicate_links_are_counted_once_for_any_tiling(
    shuffling_spark, block_values, crowd_vectors
):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=8) + 0.2 * rng.normal(size=(150, 8))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:20], cluster[:5] * 3, rng.normal(size=(200, 8))])
    )
    settings = IndexSettings(
        recall=1, block_values=block_values, crowd_vectors=crowd_vectors
    )
    embeddings = table(shuffling_spark, enumerate(vectors.tolist()), SCHEMA)
    assert collect_components(
        find_embedding_components(embeddings, settings=settings)
    ) == brute_force_components(vectors)


def test_dense_cluster_links_are_counted_without_tile_rows(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tile_row_counts = []
    vectors = rng.normal(size=16) + 0.02 * rng.normal(size=(5000, 16))

    def map_groups_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return map_groups(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", map_groups_spy)
    actual = collect_components(
        find_embedding_components(table(spark, enumerate(vectors.tolist()), SCHEMA))
    )
    assert (set(actual.values()), tile_row_counts) == ({(0, 4999)}, [0])


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [-1.0, -1.0]),
    ]
    rows += [
        (21, [1e-300, 1e-300]),
        (21, None),
        (None, [1.0, 1.0]),
        (23, [1.0, 1.0, 0.0]),
        (24, [2.0]),
        (25, [5.0]),
    ]
    expected = components([*range(12), *range(20, 26)], [(20, 21), (24, 25)])
    assert (
        collect_components(find_embedding_components(table(spark, rows, SCHEMA)))
        == expected
    )


def test_handles_empty_table(spark):
    assert find_embedding_components(table(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    embeddings = queries.read(spark, sample_dir, "embeddings").sort("vec_id")
    vectors = np.array([row.embedding for row in embeddings.collect()])
    assert collect_components(
        queries.embedding_duplicates(spark, sample_dir)
    ) == brute_force_components(vectors)
