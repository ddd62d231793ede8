"""Shared near-duplicate detection helpers: pairwise comparison in bounded-size tiles, and connected components.

Exact duplicates are compared once, as a group with a ``digest``, a ``leader`` (minimum id) and a count of ``copies``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from modelmill.functions.sql import aggregate, with_columns
from modelmill.operators.joins import Lookup
from modelmill.workspace import checkpoint, run_in_parallel

TILE_KEYS = ("bucket", "low", "high")

# Takes a tile and the row indices of its two blocks; returns the matching pairs as two arrays of row indices.
TileComparator = Callable[
    [pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def compute_block_counts(members: DataFrame, block_fraction: str) -> Lookup:
    """Compute the number of ``blocks`` per oversized ``bucket``, given the fraction of a block each member occupies."""
    counts = aggregate(
        members, ["bucket"], f"int(ceil(sum({block_fraction}))) AS blocks"
    )
    return Lookup.of(counts.filter("blocks > 1"), likely_small=True)


def replicate_to_tiles(members: DataFrame, block_counts: Lookup) -> DataFrame:
    """Hash-partition each ``bucket`` into blocks and replicate rows to all tiles (``low``, ``high``) of their block."""
    with_counts = with_columns(
        block_counts.attach(members, ["bucket"], "left"), blocks="coalesce(blocks, 1)"
    )
    replicated = with_columns(
        with_counts,
        block="int(pmod(xxhash64(digest), blocks))",
        other="explode(sequence(0, blocks - 1))",
    )
    return with_columns(
        replicated, low="least(block, other)", high="greatest(block, other)"
    )


def split_tile(key: tuple, tile: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the tile sorted by block, along with the row indices of its low and high blocks."""
    tile = tile.sort_by("block").combine_chunks()
    return tile, *(
        np.flatnonzero(tile["block"].to_numpy() == block_id.as_py())
        for block_id in key[1:]
    )


def link_in_tiles(tiles: DataFrame, compare: TileComparator) -> DataFrame:
    """Compare groups within each tile from ``replicate_to_tiles``, so a task holds only two blocks of a large bucket.

    ``compare`` must return each pair with the lower row index first. Pairs are reduced within the task. The result
    has one row per matched group and tile: its digest, leader, tile-local component ``root`` and matching row count
    (``links``).
    """

    def process_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile, left, right = split_tile(key, tile)
        src, dst = compare(tile, left, right)
        leaders = tile["leader"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        roots = _find_local_roots(leaders, src, dst)
        columns = {
            "digest": tile["digest"],
            "leader": leaders,
            "root": roots,
            "links": link_counts.astype(np.int64),
        }
        return pa.table(columns).filter(link_counts > 0)

    schema = (
        f"digest {dict(tiles.dtypes)['digest']}, leader long, root long, links long"
    )
    return checkpoint(tiles.groupBy(*TILE_KEYS).applyInArrow(process_tile, schema))


def assign_components(
    rows: DataFrame, digest_groups: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows (id, digest), given the result of ``link_in_tiles``.

    Rows with a null digest never match. Rows that share an id form a single node and so belong to the same component.
    """
    spark = rows.sparkSession
    duplicate_groups = digest_groups.filter("copies > 1")
    duplicate_edges = rows.join(duplicate_groups, "digest").select("id", "leader")
    partial_counts = tile_links.select("digest", "links").union(
        duplicate_groups.selectExpr("digest", "copies - 1")
    )
    components, link_counts = run_in_parallel(
        spark,
        lambda: connected_components(
            tile_links.select("leader", "root").union(duplicate_edges)
        ).toDF("id", "component_id"),
        lambda: checkpoint(
            aggregate(partial_counts, ["digest"], "sum(links) AS n_links")
        ),
    )
    joined = rows.join(link_counts, "digest", "left").join(components, "id", "left")
    labelled = with_columns(
        joined,
        n_links="coalesce(n_links, 0)",
        component_id="coalesce(component_id, id)",
    )
    return with_columns(labelled, kept="id <=> component_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column integer edge list to its ``root``, the minimum id in its component.

    Each iteration reconnects a node's smaller neighbours to its minimum neighbour, then applies pointer jumping.
    This halves path lengths, so the iteration count is logarithmic in the component diameter. Minima are aggregated
    map-side, and both join inputs are materialised, which lets Spark split a high-degree node's edges across tasks.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    pairs = pairs.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent", "true AS moved"
    )
    while True:
        # One aggregation yields both the distinct edges (non-null parent) and each node's minimum parent (null parent).
        groups = pairs.groupingSets([["node", "parent"], ["node"]], "node", "parent")
        aggregated = groups.agg(
            F.expr("min(parent) AS lowest"), F.expr("bool_or(moved) AS moved")
        )
        observation = Observation()
        extra_edge_count = "count(parent) - count_if(parent IS NULL)"
        state = checkpoint(
            aggregated.observe(
                observation,
                F.expr(f"count_if(moved) + {extra_edge_count} AS unsettled"),
            )
        )
        min_parents = state.filter("parent IS NULL").select("node", "lowest")
        if not observation.get["unsettled"]:
            return min_parents.toDF("node", "root")
        with_min_parent = (
            state.filter("parent IS NOT NULL")
            .select("node", "parent")
            .join(min_parents, "node")
        )
        pairs = with_min_parent.join(
            min_parents.toDF("lowest", "further"), "lowest", "left"
        ).selectExpr(
            "IF(parent = lowest, node, parent) AS node",
            "coalesce(further, lowest) AS parent",
            "parent != lowest OR further IS NOT NULL AS moved",
        )


def _find_local_roots(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Find each id's root within a tile, using a vectorised union-find over all edges at once."""
    order = np.argsort(ids)
    rank = np.argsort(order)
    parent = np.arange(len(ids))
    src, dst = rank[src], rank[dst]
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return ids[order[parent[rank]]]
