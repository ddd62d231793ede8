"""Detect near-duplicate vectors using a forest of random-projection trees with overlapping splits."""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.sql import aggregate, quoted, with_columns
from modelmill.llm.linking import (
    compute_block_counts,
    replicate_to_tiles,
    assign_components,
    link_in_tiles,
)
from modelmill.llm.projection_forest import NUM_RINGS, Forest, Router, assign_rings
from modelmill.workspace import (
    SHUFFLE_CLEANUP_CONF,
    Scratch,
    using_settings,
    checkpoint_to_parquet,
)

_ROUTING_BATCH_VALUES = 1 << 20
# Unit vectors are summed as fixed-point integers at this scale, so their mean does not depend on the partitioning.
_FIXED_POINT_SCALE = 1 << 20


def cluster_similar_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    leaf_size: int = 256,
    block_size: int = 1024,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    leaves_at_once: float = 3,
) -> DataFrame:
    """Cluster vectors into connected components, linking pairs with a cosine similarity of at least ``min_cosine``.

    Similarity is computed in double precision. Pairs below the threshold are never linked, and each qualifying pair
    is found with probability at least ``recall`` at any input size. The result has one row per input row: the key,
    ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest key in the component) and
    ``kept`` (whether the row's key equals ``component_id``).

    Vectors with a directional bias are mean-centred for routing to keep the leaves balanced; similarity always uses
    the original vectors. Leaves that are still oversized are compared exhaustively, ``block_size`` vectors at a time.

    Leaves are searched in passes, each of which shuffles about ``leaves_at_once`` copies of the input and then frees
    them. This bounds disk usage regardless of forest size and does not affect the result.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value, or has a null key.
    Vectors of different dimensions are not linked. Duplicate rows link to each other, and rows with the same key share
    a component. Empty input gives an empty result, and other columns are ignored.
    """
    input_df = vectors_df.selectExpr(
        f"bigint({quoted(key_col)}) AS id", f"{quoted(vector_col)} AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    is_valid = f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    hashed_df = with_columns(
        input_df,
        digest=f"IF({is_valid}, array(xxhash64(vector), xxhash64(1, vector)), NULL)",
    )
    agg_exprs = ("min(id) AS leader", "count(*) AS copies", "first(vector) AS vector")

    spark = vectors_df.sparkSession
    with Scratch(spark) as scratch, using_settings(spark, SHUFFLE_CLEANUP_CONF):
        deduped_df = checkpoint_to_parquet(
            aggregate(hashed_df.filter("digest IS NOT NULL"), ["digest"], *agg_exprs)
        )
        router_dim, router = _fit_router(deduped_df, min_cosine, recall, leaf_size)
        fallback_router = Router.plain(
            Forest.sized_for(deduped_df.count(), min_cosine, recall, leaf_size)
        )
        routed_df = checkpoint_to_parquet(
            _assign_leaves(
                deduped_df, lambda dim: router if dim == router_dim else fallback_router
            )
        )
        num_passes = math.ceil(router.leaves_per_vector / leaves_at_once)
        block_counts = compute_block_counts(
            routed_df.selectExpr("explode(leaves) AS bucket"), f"1 / {block_size}"
        )
        pass_dfs = (
            _explode_leaf_buckets(routed_df, pass_idx, num_passes)
            for pass_idx in range(num_passes)
        )
        edge_dfs = (
            link_in_tiles(
                replicate_to_tiles(pass_df, block_counts),
                lambda *tile: _find_new_edges(*tile, min_cosine),
            )
            for pass_df in pass_dfs
        )
        edges_df = reduce(lambda acc, df: acc.union(df), edge_dfs)
        components_df = assign_components(
            hashed_df.drop("vector"), deduped_df.drop("vector"), edges_df
        )
        return scratch.keep(
            components_df.selectExpr(
                f"id AS {quoted(key_col)}", "n_links", "component_id", "kept"
            )
        )


def _explode_leaf_buckets(
    routed_df: DataFrame, pass_idx: int, num_passes: int
) -> DataFrame:
    """Return one row per vector and leaf in this pass, with the leaf as ``bucket`` and the vector's ``earlier`` leaves."""
    exploded_df = with_columns(
        routed_df,
        bucket=f"explode(filter(leaves, leaf -> pmod(leaf, {num_passes}) = {pass_idx}))",
    )
    return with_columns(
        exploded_df, earlier="slice(leaves, 1, int(array_position(leaves, bucket)) - 1)"
    ).drop("leaves")


def _fit_router(
    deduped_df: DataFrame, min_cosine: float, recall: float, leaf_size: int
) -> tuple[int, Router]:
    """Return the most common vector dimension and a router fitted to the mean and ring counts of those vectors."""
    dim_counts_df = deduped_df.groupBy(F.size("vector").alias("width")).count()
    dim, count = dim_counts_df.orderBy(F.desc("count"), "width").first() or (0, 0)
    if count <= leaf_size:
        return dim, Router.plain(Forest.sized_for(count, min_cosine, recall, leaf_size))
    same_dim_df = deduped_df.select("vector").filter(f"size(vector) = {dim}")
    mean = (
        _sum_vector_stats(
            same_dim_df,
            lambda unit_vectors: np.rint(unit_vectors * _FIXED_POINT_SCALE).sum(axis=0),
        )
        / _FIXED_POINT_SCALE
        / count
    )
    ring_counts = _sum_vector_stats(
        same_dim_df,
        lambda unit_vectors: np.bincount(
            assign_rings(unit_vectors, mean), minlength=NUM_RINGS
        ),
    )
    return dim, Router.fitted(mean, ring_counts, min_cosine, recall, leaf_size)


def _sum_vector_stats(
    vectors_df: DataFrame, compute_stats: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length integer arrays that ``compute_stats`` returns for every batch of unit vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.atleast_1d(
            sum(
                compute_stats(unit_vectors).astype(np.int64)
                for _, unit_vectors in _iter_unit_vectors(batches)
            )
        )
        yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    totals_df = aggregate(
        vectors_df.mapInArrow(sum_partition, "place long, value long"),
        ["place"],
        "sum(value) AS value",
    )
    return totals_df.toArrow().sort_by("place")["value"].to_numpy()


def _assign_leaves(
    deduped_df: DataFrame, get_router: Callable[[int], Router]
) -> DataFrame:
    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_unit_vectors(batches):
            row_idx, leaves = get_router(unit_vectors.shape[1]).route(unit_vectors)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row_idx))])
            yield batch.append_column(
                "leaves",
                pa.ListArray.from_arrays(
                    offsets, leaves[np.lexsort((leaves, row_idx))]
                ),
            )

    return deduped_df.mapInArrow(
        route_partition, f"{deduped_df.schema.toDDL()}, leaves array<long>"
    )


def _iter_unit_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-bounded batches of rows with the same vector dimension, each with its L2-normalised vectors."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims).tolist():
            same_dim_table = pa.Table.from_batches([batch.filter(dims == dim)])
            for chunk in same_dim_table.to_batches(
                max(1, _ROUTING_BATCH_VALUES // dim)
            ):
                matrix = _to_scaled_matrix(chunk["vector"])
                yield chunk, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as float64 rows, scaling each by a power of two, which is exact and keeps squares in range."""
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_new_edges(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similar pairs in a tile that share no leaf with a lower id, so each pair is emitted only once."""
    matrix = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    is_similar = (
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    src, dst = np.nonzero(is_similar & (left[:, None] < right))
    src, dst = left[src], right[dst]
    if not len(src):
        return src, dst

    row_idx = pc.list_parent_indices(tile["earlier"]).to_numpy()
    leaves = pc.list_flatten(tile["earlier"]).to_numpy()
    shared_leaves = np.intersect1d(
        leaves[np.isin(row_idx, src)], leaves[np.isin(row_idx, dst)]
    )
    for start in range(0, len(shared_leaves), 64):
        # Build a membership bitmask for each vector, with one bit per leaf in this chunk.
        leaf_chunk = shared_leaves[start : start + 64]
        bitmasks = np.zeros(len(tile), np.uint64)
        in_chunk = np.isin(leaves, leaf_chunk)
        np.bitwise_or.at(
            bitmasks,
            row_idx[in_chunk],
            1 << np.searchsorted(leaf_chunk, leaves[in_chunk]).astype(np.uint64),
        )
        is_new = (bitmasks[src] & bitmasks[dst]) == 0
        src, dst = src[is_new], dst[is_new]
    return src, dst
