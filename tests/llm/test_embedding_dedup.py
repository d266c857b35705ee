"""Test the pivot-permutation index against brute-force all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from hashmark.llm import embedding_dedup, jobs
from hashmark.llm.embedding_dedup import (
    IndexConfig,
    find_near_duplicate_vectors,
    build_permutation_index,
)
from hashmark.llm.pivots import Pivots, normalize_rows
from hashmark.session import overridden
from tests.llm.brute_force import cosine_groups
from tests.llm.samples import INVALID_VECTORS, make_embeddings, with_clashing_columns
from tests.support import assert_same_rows, collect_rows


def random_unit_vectors(seed, n, dimension=64):
    return normalize_rows(np.random.default_rng(seed).standard_normal((n, dimension)))


def vectors_at_cosine(vectors, cosine, seed):
    """For each unit vector, generate a random vector with exactly the given cosine similarity to it."""
    noise = random_unit_vectors(seed, *vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_links_and_components(spark, vectors, **kwargs):
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, vectors.tolist()), **kwargs
    ).orderBy("vec_id")
    return np.array(collect_rows(result_df.select("n_links", "component_id"))).T


def test_high_recall_at_threshold_with_no_false_positives(spark):
    originals = random_unit_vectors(1, 1500)
    vectors = np.vstack(
        [
            originals,
            vectors_at_cosine(originals[:1000], 0.950001, 2),
            vectors_at_cosine(originals[1000:], 0.949999, 3),
        ]
    )
    (n_links, _), (n_true_links, _) = collect_links_and_components(
        spark, vectors
    ), cosine_groups(vectors)
    assert n_true_links.sum() == 2000 and (n_links <= n_true_links).all()
    assert n_links.sum() >= 0.97 * n_true_links.sum()
    n_strict_links, _ = collect_links_and_components(
        spark, vectors, shape=IndexConfig(min_shared=22)
    )
    assert n_strict_links.sum() < 0.3 * n_true_links.sum()


@pytest.mark.usefixtures("like_a_large_table")
@pytest.mark.parametrize("tile_side", [embedding_dedup.TILE_SIDE, 40])
def test_counts_each_link_once_in_cluster_with_core_and_border_points(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", tile_side)
    similarities = np.linspace(0.965, 0.9999, 300)[:, None]
    cluster = vectors_at_cosine(
        np.repeat(random_unit_vectors(4, 1), 300, axis=0), similarities, 5
    )
    vectors = np.vstack(
        [random_unit_vectors(6, 5), cluster, cluster[::7], 3 * cluster[:9]]
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert (
            collect_links_and_components(spark, vectors) == cosine_groups(vectors)
        ).all()


def test_links_large_dense_cluster_without_pairwise_comparisons(spark, tmp_path):
    vectors = np.vstack(
        [
            random_unit_vectors(7, 2000),
            vectors_at_cosine(
                np.repeat(random_unit_vectors(8, 1), 1000, axis=0), 0.992, 9
            ),
        ]
    )
    embeddings_df = make_embeddings(spark, vectors.tolist())
    index = build_permutation_index(embeddings_df)
    assert embedding_dedup._find_verified_edges(index, 0.95, IndexConfig()).count() == 0
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [
        (i, n, min_id, i == min_id)
        for i, (n, min_id) in enumerate(np.array(cosine_groups(vectors)).T.tolist())
    ]
    assert (
        sorted(collect_rows(jobs.near_duplicate_embeddings(spark, str(tmp_path))))
        == expected
    )


def test_transitive_links_form_components_in_low_dimensions(spark):
    angles = np.random.default_rng(10).permutation(
        np.append(np.arange(0, 3, 0.11), [4, 4.3, 5])
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert (
        collect_links_and_components(spark, vectors) == cosine_groups(vectors)
    ).all()


def test_pivots_are_well_separated_and_sorted_by_distance():
    sample = random_unit_vectors(11, 600, 4)
    pivots = Pivots.from_sample(sample, 0.95)
    assert np.triu(pivots.points @ pivots.points.T, 1).max() < math.cos(
        2 * math.acos(0.95)
    )
    permutations, _ = pivots.describe(sample, 10)
    assert (permutations == np.argsort(-sample @ pivots.points.T, axis=1)[:, :10]).all()


def test_handles_edge_case_rows(spark):
    near_duplicates = [
        [1.0, 2.0],
        [1.0, 2.0],
        [1e200, 2e200, 0.0],
        [1e-200, 2e-200],
        [1.0, 2.1],
    ]
    singletons = [[-1.0, -2.0], [0.0, 0.0], [0.0, -0.0], [], *INVALID_VECTORS]
    df = with_clashing_columns(
        make_embeddings(
            spark, near_duplicates + singletons, [3, 3, None, 2, 9, *range(10, 18)]
        )
    )
    result_df = find_near_duplicate_vectors(df)
    assert sorted(result_df.columns) == sorted(df.columns)
    expected = [(i, 4, 2, i == 2) for i in (3, 3, None, 2, 9)] + [
        (i, 0, i, True) for i in range(10, 18)
    ]
    assert_same_rows(
        collect_rows(result_df.select("vec_id", "n_links", "component_id", "kept")),
        expected,
    )
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []
