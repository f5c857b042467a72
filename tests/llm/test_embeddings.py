import math

import numpy as np
import pytest

from linebook.llm import queries
from linebook.llm.collisions import (
    PROJECTIONS,
    SearchPlan,
    _random_projection_matrix,
    l2_normalize,
)
from linebook.llm.embeddings import group_similar_embeddings
from tests.llm.corpus import min_node_per_component, with_clashing_columns
from tests.support.frames import assert_rows_equal, read_dataset_rows, make_dataframe

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = l2_normalize(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = min_node_per_component(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in roots.items()
    ]


def vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Generate random vectors with exactly the given cosine similarity to `unit_vectors`."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_collision_counts_match_projections_within_half_width():
    unit_vectors = l2_normalize(np.random.default_rng(0).standard_normal((90, 8)))
    plan = SearchPlan.calibrated(90, 0.95, 0.99, 256)
    projected = unit_vectors @ _random_projection_matrix(8, PROJECTIONS, seed=2)
    expected = (
        np.abs(projected[:30, None] - projected[None, 20:]) < plan.half_width
    ).sum(axis=2)
    assert np.array_equal(
        plan.collision_counts(unit_vectors[:30], unit_vectors[20:]), expected
    )


@pytest.mark.parametrize("vectors", [100, 10**5, 10**10])
def test_plan_meets_recall_at_threshold_with_few_false_positives(vectors):
    rng = np.random.default_rng(1)
    plan = SearchPlan.calibrated(vectors, 0.95, 0.95, 256)
    unit_vectors = l2_normalize(rng.standard_normal((1_500, 64)))
    neighbours = vectors_at_cosine(unit_vectors, 0.95, rng)
    is_candidate = (
        plan.collision_counts(unit_vectors, neighbours) >= plan.min_collisions
    )
    assert (
        np.mean(
            is_candidate.diagonal()
            & (plan.cells(unit_vectors) == plan.cells(neighbours)).any(axis=1)
        )
        > 0.93
    )
    assert is_candidate.mean() < 0.002


def test_plan_uses_finer_cells_for_anisotropic_vectors():
    unit_vectors = l2_normalize(
        np.random.default_rng(4).standard_normal((20_000, 64)) + 1
    )
    default_plan = SearchPlan.calibrated(len(unit_vectors), 0.95, 0.99, 256)
    fitted_plan = SearchPlan.calibrated(
        len(unit_vectors),
        0.95,
        0.99,
        256,
        (unit_vectors[:300] @ unit_vectors[:300].T).ravel(),
    )

    def count_pairs_in_cells(plan: SearchPlan) -> int:
        return sum(
            (np.unique(cells, return_counts=True)[1] ** 2).sum()
            for cells in plan.cells(unit_vectors).T
        )

    assert count_pairs_in_cells(fitted_plan) < count_pairs_in_cells(default_plan) / 2


def test_groups_match_brute_force_with_many_near_duplicates(spark, tiny_tasks):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((400, 32)))
    near_duplicates = vectors_at_cosine(
        base[[0] * 300], rng.uniform(0.96, 0.9999, (300, 1)), rng
    )
    chain = [base[[1]]]
    for _ in range(30):
        chain.append(vectors_at_cosine(chain[-1], 0.96, rng))
    vectors = np.concatenate(
        [
            base,
            near_duplicates,
            *chain,
            base[[2] * 100],
            3 * base[3:9],
            vectors_at_cosine(base[10:60], 0.9499, rng),
        ]
    )
    vectors = rng.permutation(vectors)
    df = make_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert_rows_equal(
        group_similar_embeddings(df, recall=1 - 1e-7, cell_size=100, block_size=64),
        brute_force_groups(vectors),
    )


def test_recall_just_above_threshold_with_default_settings(spark):
    rng = np.random.default_rng(3)
    unit_vectors = l2_normalize(rng.standard_normal((2_000, 64)))
    df = make_dataframe(
        spark,
        enumerate(
            np.concatenate(
                [unit_vectors, vectors_at_cosine(unit_vectors, 0.9501, rng)]
            ).tolist()
        ),
        VECTORS_SCHEMA,
    )
    linked_rows = group_similar_embeddings(df).filter("n_links > 0").collect()
    assert len(linked_rows) > 0.98 * 4_000 and all(
        row[1:3] == (1, row.vec_id % 2_000) for row in linked_rows
    )


def test_edge_case_vectors_and_empty_table(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    expected_invalid = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    rows += [(22, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    rows += [(30, [-1.0, 0.0]), (31, [-1.0, 0.0]), (31, [0.0, -1.0]), (32, [0.0, -2.0])]
    expected_valid = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (None, 0, None, True),
    ]
    expected_valid += [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (31, 1, 30, False),
        (32, 1, 30, False),
    ]
    assert_rows_equal(
        group_similar_embeddings(
            with_clashing_columns(make_dataframe(spark, rows, VECTORS_SCHEMA))
        ),
        expected_invalid + expected_valid,
    )
    assert_rows_equal(
        group_similar_embeddings(make_dataframe(spark, [], VECTORS_SCHEMA)), []
    )


def test_query_matches_brute_force_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    vectors = [
        row["embedding"]
        for row in sorted(
            read_dataset_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
        )
    ]
    assert_rows_equal(
        queries.embedding_components(spark, data_dir),
        brute_force_groups(np.array(vectors)),
    )
