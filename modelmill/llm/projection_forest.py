"""Random-projection spill trees, with a cost-based choice between origin-centred and mean-centred hyperplanes."""

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

from modelmill.llm.batches import mix_hashes

# Number of equal-angle rings that partition the unit sphere around a table's mean direction.
NUM_RINGS = 256
# Cost estimates are approximate, so only use centring if it is expected to save at least this fraction.
_MIN_COST_SAVING = 0.1


@dataclass(frozen=True)
class Forest:
    """Random-hyperplane trees that route the ``spill`` fraction of vectors nearest each split to both children.

    Splits are determined by the seed alone, so the probability that two vectors share a leaf depends only on their
    angle, and a large cluster of near-duplicates cannot bias the splits.
    """

    trees: int
    depth: int
    spill: float = 0.06
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        min_cosine: float,
        recall: float,
        leaf_size: int,
        spill: float = 0.06,
    ) -> "Forest":
        """Build a forest deep enough for ``leaf_size``, with enough trees to reach ``recall`` at ``min_cosine``."""
        tree = cls(
            1,
            max(
                1, math.ceil(math.log(max(1, num_vectors / leaf_size), 2 / (1 + spill)))
            ),
            spill,
        )
        return replace(tree, trees=int(tree.trees_needed(min_cosine, recall)))

    @property
    def leaves_per_tree(self) -> float:
        """Expected number of leaves a vector is routed to per tree."""
        return (1 + self.spill) ** self.depth

    def trees_needed(self, cosines: np.ndarray | float, recall: float) -> np.ndarray:
        """Return the tree count needed for a pair with a given cosine to share a leaf with probability ``recall``."""
        miss_probability = 1 - (1 - self._moved_over_margin(cosines, -1)) ** self.depth
        return np.ceil(
            math.log(1 - recall) / np.log(np.clip(miss_probability, 1e-12, 1 - 1e-12))
        ).astype(int)

    def shared_leaves(self, cosines: np.ndarray) -> np.ndarray:
        """Return the expected number of shared leaves per tree for a pair with a given cosine similarity."""
        return (1 + self.spill - self._moved_over_margin(cosines, 1)) ** self.depth

    def route(
        self, unit_vectors: np.ndarray, tree_counts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each unit vector through its first ``tree_counts`` trees and return (row indices, leaf ids)."""
        (num_vectors, dim), margin = unit_vectors.shape, self._margin
        assignments = []
        for tree in range(self.trees):
            rng = np.random.default_rng([self.seed, dim, tree])
            rows = (
                np.arange(num_vectors)
                if tree_counts is None
                else np.flatnonzero(tree_counts > tree)
            )
            nodes = np.full(len(rows), rng.integers(1 << 63), np.uint64)
            for _ in range(self.depth):
                # Each node picks from a per-level pool of directions, so the tree never has to be stored.
                directions = rng.standard_normal((64, dim))
                projections = np.einsum(
                    "ij,ij->i", unit_vectors[rows], directions[nodes % len(directions)]
                )
                below = projections <= margin
                above = projections > -margin
                rows = np.concatenate([rows[below], rows[above]])
                nodes = mix_hashes(np.concatenate([nodes[below], ~nodes[above]]))
            assignments.append((rows, nodes.view(np.int64)))
        return tuple(map(np.concatenate, zip(*assignments)))

    @property
    def _margin(self) -> float:
        return NormalDist().inv_cdf((1 + self.spill) / 2)

    def _moved_over_margin(self, cosines: np.ndarray | float, side: int) -> np.ndarray:
        """Evaluate Plackett's integral for two Gaussian projections.

        With margins on the same side (``side=1``), this is the drop in expected shared child nodes due to the angle
        between two vectors. On opposite sides (``side=-1``), it is the probability that a split separates them.
        """
        angles, step = np.linspace(0, np.pi, 4097, retstep=True)
        density = (
            np.exp(-(self._margin**2) / (1 + side * np.cos(angles[1:] - step / 2)))
            / np.pi
        )
        return np.interp(
            np.arccos(np.clip(cosines, -1, 1)),
            angles,
            np.r_[0, np.cumsum(density) * step],
        )


@dataclass(frozen=True, eq=False)
class CentredForest:
    """A forest whose hyperplanes pass through the mean of the unit vectors, to balance splits even in a narrow cone.

    After centring, the angle between similar vectors grows the closer they are to the mean, so each ring has its own
    tree count. No count guarantees recall within the innermost ``core_rings``, which also need a forest at the origin.
    """

    mean: np.ndarray
    forest: Forest
    trees_by_ring: np.ndarray
    core_rings: int


@dataclass(frozen=True)
class Router:
    """Routes unit vectors to leaves so that every similar pair shares a leaf with the target probability."""

    at_origin: Forest
    leaves_per_vector: float
    centring: CentredForest | None = None

    @classmethod
    def plain(cls, forest: Forest) -> "Router":
        """Build a router that sends all vectors through a single forest at the origin."""
        return cls(forest, forest.trees * forest.leaves_per_tree)

    @classmethod
    def fitted(
        cls,
        mean: np.ndarray,
        ring_counts: np.ndarray,
        min_cosine: float,
        recall: float,
        leaf_size: int,
    ) -> "Router":
        """Build the lowest-cost router for unit vectors with this mean and ``ring_counts`` (see ``assign_rings``).

        The cost model assumes vectors are uniformly distributed within each ring, and charges ``leaf_size`` comparisons
        per leaf assignment. It only affects which router is chosen; the recall guarantee holds for any distribution.
        """
        mean_norm = np.linalg.norm(mean)
        radius = math.sqrt(2 - 2 * min_cosine)
        base_forest = Forest.sized_for(ring_counts.sum(), min_cosine, recall, leaf_size)
        nonempty_rings = np.flatnonzero(ring_counts)
        sizes = ring_counts[nonempty_rings].astype(float)
        ring_cosines = np.cos((nonempty_rings + 0.5) * np.pi / NUM_RINGS)
        min_distances = _distances_to_point(
            np.cos(np.arange(NUM_RINGS) * np.pi / NUM_RINGS), mean_norm
        )
        centred_cosines = (ring_cosines - mean_norm) / _distances_to_point(
            ring_cosines, mean_norm
        )

        def estimate_cost(
            forest: Forest, tree_counts: np.ndarray, cosines: np.ndarray
        ) -> np.ndarray:
            collisions = np.minimum.outer(
                tree_counts, tree_counts
            ) * forest.shared_leaves(np.outer(cosines, cosines))
            num_assignments = sizes @ tree_counts * forest.leaves_per_tree
            return np.array(
                [
                    sizes @ collisions @ sizes / 2 + leaf_size * num_assignments,
                    num_assignments,
                ]
            )

        cost, _ = estimate_cost(
            base_forest, np.full(len(nonempty_rings), base_forest.trees), ring_cosines
        )
        candidates = [((1 - _MIN_COST_SAVING) * cost, cls.plain(base_forest))]
        for core_rings in nonempty_rings[
            min_distances[nonempty_rings] > radius
        ].tolist():
            # A vector's neighbours all lie within ``radius``, which gives a lower bound on their cosine after centring.
            tree_counts = base_forest.trees_needed(
                np.sqrt(
                    1
                    - (radius / np.maximum(min_distances, min_distances[core_rings]))
                    ** 2
                ),
                recall,
            )
            centred_forest = replace(
                base_forest, trees=int(tree_counts.max()), seed=base_forest.seed + 1
            )
            core_forest = Forest.sized_for(
                ring_counts[:core_rings].sum(), min_cosine, recall, leaf_size
            )
            core_estimate = estimate_cost(
                core_forest,
                core_forest.trees * (nonempty_rings < core_rings),
                ring_cosines,
            )
            cost, num_assignments = core_estimate + estimate_cost(
                centred_forest, tree_counts[nonempty_rings], centred_cosines
            )
            candidates.append(
                (
                    cost,
                    cls(
                        core_forest,
                        num_assignments / sizes.sum(),
                        CentredForest(mean, centred_forest, tree_counts, core_rings),
                    ),
                )
            )
        return min(candidates, key=lambda candidate: candidate[0])[1]

    def route(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route each unit vector to its leaves and return (row indices, leaf ids)."""
        if (centring := self.centring) is None:
            return self.at_origin.route(unit_vectors)
        rings = assign_rings(unit_vectors, centring.mean)
        centred_vectors = unit_vectors - centring.mean
        centred_vectors /= np.maximum(
            np.linalg.norm(centred_vectors, axis=1, keepdims=True), np.finfo(float).tiny
        )
        centred_assignments = centring.forest.route(
            centred_vectors, centring.trees_by_ring[rings]
        )
        core_assignments = self.at_origin.route(
            unit_vectors, self.at_origin.trees * (rings < centring.core_rings)
        )
        return tuple(map(np.concatenate, zip(centred_assignments, core_assignments)))


def assign_rings(unit_vectors: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Return the ring index of each unit vector, based on its angle to ``mean``."""
    cosines = np.clip(unit_vectors @ mean / (np.linalg.norm(mean) or 1), -1, 1)
    return np.minimum(
        (np.arccos(cosines) * NUM_RINGS / np.pi).astype(int), NUM_RINGS - 1
    )


def _distances_to_point(cosines: np.ndarray, point_norm: float) -> np.ndarray:
    """Return Euclidean distances from unit vectors to a point, given its norm and their cosine similarities to it."""
    return np.sqrt((cosines - point_norm) ** 2 + 1 - cosines**2)
