"""Test routing of anisotropic vectors: leaf balance, recall across pair types and agreement with brute force."""

import numpy as np
import pytest

from modelmill.llm.embedding_dedup import cluster_similar_vectors
from modelmill.llm.projection_forest import NUM_RINGS, Forest, Router, assign_rings
from modelmill.workspace import create_local_df
from tests.llm.support import collect_by_key, brute_force_components


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_cone_vectors(
    count: int, mean_cosine: float, dim: int = 64, seed: int = 0
) -> np.ndarray:
    """Sample unit vectors around the first axis with pairwise cosine similarity of about `mean_cosine`."""
    noise = (
        np.random.default_rng(seed).normal(size=(count, dim))
        * ((1 - mean_cosine) / dim) ** 0.5
    )
    return l2_normalise(noise + mean_cosine**0.5 * np.eye(dim)[0])


def fitted(unit_vectors: np.ndarray, recall: float = 0.999) -> Router:
    mean = unit_vectors.mean(axis=0)
    return Router.fitted(
        mean,
        np.bincount(assign_rings(unit_vectors, mean), minlength=NUM_RINGS),
        0.95,
        recall,
        256,
    )


def make_similar_vectors(
    unit_vectors: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Return a neighbour for each vector with a cosine similarity of exactly 0.95."""
    return 0.95 * unit_vectors + (1 - 0.95**2) ** 0.5 * l2_normalise(
        directions
        - unit_vectors * (unit_vectors * directions).sum(axis=1, keepdims=True)
    )


def candidate_recall(
    router: Router, unit_vectors: np.ndarray, neighbours: np.ndarray
) -> float:
    left_routes, right_routes = (
        set(zip(*(array.tolist() for array in router.route(vectors))))
        for vectors in (unit_vectors, neighbours)
    )
    return len({row for row, _ in left_routes & right_routes}) / len(unit_vectors)


@pytest.mark.parametrize("cosine", [0, 0.5, 0.95])
def test_expected_shared_leaves_match_observed_count(cosine):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(2000, 64, 2))).Q
    forest = Forest(10, 3)
    left_routes, right_routes = (
        set(zip(*forest.route(axes @ direction)))
        for direction in ([1, 0], [cosine, (1 - cosine**2) ** 0.5])
    )
    assert len(left_routes & right_routes) / 20_000 == pytest.approx(
        forest.shared_leaves(cosine), rel=0.05
    )


@pytest.mark.parametrize("mean_cosine", [0.5, 0.75])
def test_cone_vectors_yield_balanced_leaves_and_few_candidate_pairs(mean_cosine):
    unit_vectors = sample_cone_vectors(80_000, mean_cosine)
    router = fitted(unit_vectors, recall=0.95)
    rows, leaves = router.route(unit_vectors)
    leaf_sizes = np.unique(leaves, return_counts=True)[1]
    assert leaf_sizes @ (leaf_sizes - 1) < 0.1 * len(unit_vectors) * (
        len(unit_vectors) - 1
    )
    assert len(rows) / len(unit_vectors) == pytest.approx(
        router.leaves_per_vector, rel=0.1
    )
    assert (
        candidate_recall(
            router,
            unit_vectors[:2000],
            make_similar_vectors(unit_vectors[:2000], unit_vectors[2000:4000]),
        )
        >= 0.95
    )


@pytest.mark.parametrize("closeness", [0, 0.6, 0.75, 0.8, 0.85, 0.9, 0.975, 0.9999])
def test_recall_holds_at_every_distance_from_mean(closeness):
    router = fitted(sample_cone_vectors(80_000, 0.75), recall=0.99)
    unit_vectors = sample_cone_vectors(1000, closeness, seed=1)
    assert router.centring is not None
    for direction_cosine in (0, closeness, 0.9, 0.9999):
        assert (
            candidate_recall(
                router,
                unit_vectors,
                make_similar_vectors(
                    unit_vectors, sample_cone_vectors(1000, direction_cosine, seed=2)
                ),
            )
            >= 0.98
        )


def test_skips_centring_for_isotropic_vectors_and_large_near_duplicate_cluster():
    isotropic = sample_cone_vectors(40_000, 0)
    near_duplicates = sample_cone_vectors(20_000, 0.99, seed=1)
    for unit_vectors in (
        isotropic,
        near_duplicates,
        np.concatenate([isotropic, near_duplicates]),
        np.concatenate([isotropic, -isotropic]),
    ):
        assert fitted(unit_vectors).centring is None


def test_cone_vector_clusters_match_brute_force(spark, monkeypatch):
    routers, original_fit = [], Router.fitted

    def fit_for_large_table(mean, counts, *_) -> Router:
        routers.append(original_fit(mean, counts * 200, 0.95, 0.999999, 4096))
        return routers[-1]

    monkeypatch.setattr(Router, "fitted", fit_for_large_table)
    unit_vectors = np.concatenate(
        [sample_cone_vectors(700, 0.6), sample_cone_vectors(20, 0.96, seed=1)]
    )
    noise = (
        np.random.default_rng(2).normal(size=(200, 64))
        * np.linspace(0, 0.06, 200)[:, None]
    )
    vectors = (np.concatenate([unit_vectors, unit_vectors[-200:] + noise]) * 3).astype(
        np.float32
    )
    is_similar = (
        l2_normalise(vectors.astype(float)) @ l2_normalise(vectors.astype(float)).T
        >= 0.95
    )
    rows = [
        *enumerate(vectors.tolist()),
        (-1, [1.0, 2.0]),
        (-2, [1.0, 2.1]),
        (-3, None),
    ]
    df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    actual = collect_by_key(cluster_similar_vectors(df, leaves_at_once=20), "vec_id")
    expected = brute_force_components(
        range(len(vectors)), lambda a, b: is_similar[a, b]
    ) | {-1: (1, -2), -2: (1, -2), -3: (0, -3)}
    assert {
        vec_id: (row["n_links"], row["component_id"]) for vec_id, row in actual.items()
    } == expected
    assert routers[0].centring.mean == pytest.approx(
        l2_normalise(np.unique(vectors, axis=0)).mean(axis=0), abs=1e-5
    )
