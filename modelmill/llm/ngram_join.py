"""Exact Jaccard self-join of documents on word shingles, using size-banded tiles and bitmap signatures.

Tiling an entire size band would require an all-pairs comparison, so each band is first partitioned into buckets such
that similar sets always share a bucket. This relies on the pigeonhole principle: two sets that differ in at most d
elements agree on at least one of any d + 1 parts (Arasu, Ganti and Kaushik 2006). Multi-block buckets are first tiled
using only sizes and bitmaps, and each text is then shuffled only to the tiles where it still has a candidate match.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from modelmill.functions.sql import aggregate, quoted, with_columns
from modelmill.llm.batches import iter_slices
from modelmill.llm.expressions import unique_column_name
from modelmill.llm.linking import (
    TILE_KEYS,
    compute_block_counts,
    connected_components,
    replicate_to_tiles,
    assign_components,
    link_in_tiles,
    split_tile,
)
from modelmill.llm.shingle_sets import SizeBands, build_shingle_sets
from modelmill.operators.joins import Lookup
from modelmill.workspace import (
    Scratch,
    checkpoint,
    run_in_parallel,
    checkpoint_to_parquet,
)

# Approximate maximum number of shingles per block. A single large document can exceed it.
SHINGLES_PER_BLOCK = 1 << 20

_SKETCH_FIELDS = {
    "n_shingles": pa.int64(),
    "digest": pa.binary(),
    "band": pa.int64(),
    "is_own_band": pa.bool_(),
    "tolerance": pa.int64(),
    "parts": pa.list_(pa.int64()),
}


def join_similar_documents(
    documents: DataFrame,
    width: int = 5,
    min_jaccard: float = 0.8,
    block_size: int = 512,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``min_jaccard``.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Shingles are compared by 64-bit hash and the
    threshold is applied as an exact fraction, with no false negatives. The result has one row per input row: the key,
    ``n_shingles``, ``component_id`` (the minimum key in the connected component), ``n_links`` (the number of other rows
    matched directly) and ``kept`` (whether the key equals ``component_id``). Each task compares two blocks of
    ``block_size`` texts at a time.

    A text with fewer than ``width`` words forms a single shingle. Texts are compared in full, regardless of length.
    Rows with a null key, a null text or no words never match. Duplicate rows match each other, and rows that share a
    key belong to the same component. Empty input produces empty output. Other columns are ignored.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard lies above 0 and up to 1")
    spark = documents.sparkSession
    bands = SizeBands(Fraction(str(min_jaccard)))
    texts = documents.selectExpr(
        f"bigint({quoted(key)}) AS id", f"{quoted(text)} AS text"
    )
    texts = with_columns(texts, text_hash="xxhash64(text)")

    def find_similar_pairs(
        tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tile_texts = tile["text"].chunk(0)
        shingle_sets = [
            shingles
            for row_slice in iter_slices(tile_texts)
            for shingles in build_shingle_sets(tile_texts[row_slice], width)
        ]
        return bands.similar_pairs(shingle_sets, tile["band"][0].as_py(), left, right)

    with Scratch(spark) as scratch:
        sketches = checkpoint_to_parquet(_build_sketches(texts, width, bands))
        doc_digests = sketches.where("is_own_band").select("id", "digest", "n_shingles")
        aggregated = aggregate(
            doc_digests.where("digest IS NOT NULL"),
            ["digest"],
            "min(id) AS leader",
            "count(*) AS copies",
        )
        digest_groups, buckets = run_in_parallel(
            spark,
            lambda: checkpoint(aggregated),
            lambda: _assign_candidate_buckets(sketches),
        )
        members = Lookup.of(
            sketches.drop("parts")
            .join(buckets, "sketch_no")
            .join(digest_groups, "digest")
        )
        blocks = compute_block_counts(
            members.table,
            f"least(1, greatest(1 / {block_size}, n_shingles / {SHINGLES_PER_BLOCK}))",
        )
        tiles = _join_texts_to_tiles(texts, members, blocks, width, bands)
        labelled = assign_components(
            doc_digests, digest_groups, link_in_tiles(tiles, find_similar_pairs)
        )
        result = labelled.selectExpr(
            f"id AS {quoted(key)}", "n_shingles", "component_id", "n_links", "kept"
        )
        return scratch.keep(result)


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    min_jaccard: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the documents with the minimum key in each ``join_similar_documents`` cluster, preserving all columns.

    Rows with the same key and text are deduplicated. Rows with a null key or no words are always retained.
    """
    clusters = join_similar_documents(documents, width, min_jaccard, key=key, text=text)
    action_col = unique_column_name(documents, "fate")
    key_flags = aggregate(
        clusters.where("n_links > 0"),
        [key],
        "bool_and(kept) AS kept",
        "count(*) > 1 AS repeated",
    )
    actions = key_flags.where("NOT kept OR repeated").selectExpr(
        quoted(key), f"IF(kept, 'once', 'drop') AS {action_col}"
    )
    lookup = Lookup.of(actions)
    flagged = lookup.attach(documents, [key], "left")
    retained = flagged.where(f"{action_col} IS NULL")
    if not lookup.table.where(f"{action_col} = 'once'").isEmpty():
        retained = retained.union(
            flagged.where(f"{action_col} = 'once'").dropDuplicates([key, text])
        )
    return retained.drop(action_col)


def _join_texts_to_tiles(
    texts: DataFrame, members: Lookup, blocks: Lookup, width: int, bands: SizeBands
) -> DataFrame:
    """Join bucket members to their texts, returning one row for each tile in which a member must be compared."""

    def join_texts(lookup: Lookup) -> DataFrame:
        return lookup.attach(texts, ["id", "text_hash"]).dropDuplicates(["sketch_no"])

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            bitmaps = map(
                bands.bitmap,
                build_shingle_sets(sub_batch["text"], width),
                sub_batch["band"].to_pylist(),
            )
            yield sub_batch.drop_columns("text").append_column(
                "bitmap", pa.array([bitmap.tobytes() for bitmap in bitmaps])
            )

    def filter_candidates(key: tuple, tile: pa.Table) -> pa.Table:
        tile, left, right = split_tile(key, tile)
        bitmaps = np.frombuffer(
            b"".join(tile["bitmap"].to_pylist()), np.uint64
        ).reshape(len(tile), -1)
        sizes = tile["n_shingles"].to_numpy()
        is_candidate = np.zeros(len(tile), bool)
        for row_index, candidate_indices in bands.possible_partners(
            sizes, bitmaps, tile["band"][0].as_py(), left, right
        ):
            is_candidate[row_index] = is_candidate[candidate_indices] = True
        return tile.select(["sketch_no", "block", "low", "high"]).filter(is_candidate)

    if not blocks.row_count:
        return with_columns(join_texts(members), block="0", low="0", high="0")
    large_bucket_members = join_texts(
        members.narrowed(blocks.attach(members.table, ["bucket"]))
    )
    bitmap_inputs = large_bucket_members.select(
        "sketch_no", "bucket", "digest", "band", "n_shingles", "text"
    )
    with_bitmaps = bitmap_inputs.mapInArrow(
        compute_bitmaps, f"{bitmap_inputs.drop('text').schema.toDDL()}, bitmap binary"
    )
    by_tile = replicate_to_tiles(with_bitmaps, blocks).groupBy(*TILE_KEYS)
    candidates = by_tile.applyInArrow(
        filter_candidates, "sketch_no long, block int, low int, high int"
    )
    candidate_tiles = checkpoint(
        aggregate(
            candidates, ["sketch_no"], "collect_list(struct(block, low, high)) AS tiles"
        )
    )
    with_tiles = blocks.attach(members.table, ["bucket"], "left").join(
        candidate_tiles, "sketch_no", "left"
    )
    tile_assignments = with_columns(
        with_tiles,
        tiles="IF(blocks IS NULL, array(struct(0 AS block, 0 AS low, 0 AS high)), tiles)",
    )
    return join_texts(
        Lookup.of(tile_assignments.where("tiles IS NOT NULL"))
    ).selectExpr("* EXCEPT (tiles)", "inline(tiles)")


def _build_sketches(texts: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Build one row per text and size band in which it could have a match, with its part hashes for that band."""

    def iter_sketch_rows(shingles: np.ndarray, has_key: bool) -> Iterator[tuple]:
        size = len(shingles)
        if not size or not has_key:
            yield size, None, None, True, None, None
            return
        digest = xxhash.xxh3_128_digest(shingles)
        candidate_bands = bands.bands_of(size)
        for band in candidate_bands:
            yield size, digest, band, band == candidate_bands[-1], bands.tolerance(
                size, band
            ), bands.parts(shingles, band)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            inputs = zip(
                build_shingle_sets(sub_batch["text"], width),
                sub_batch["id"].is_valid().to_pylist(),
            )
            source_indices, *columns = zip(
                *(
                    (index, *sketch)
                    for index, args in enumerate(inputs)
                    for sketch in iter_sketch_rows(*args)
                )
            )
            keys = sub_batch.select(["id", "text_hash"]).take(list(source_indices))
            yield pa.record_batch(
                [*keys, *map(pa.array, columns, _SKETCH_FIELDS.values())],
                [*keys.schema.names, *_SKETCH_FIELDS],
            )

    schema = from_arrow_schema(
        pa.schema({"id": pa.int64(), "text_hash": pa.int64(), **_SKETCH_FIELDS})
    )
    return with_columns(
        texts.mapInArrow(process_partition, schema),
        sketch_no="monotonically_increasing_id()",
    )


def _assign_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Assign a ``bucket`` to one sketch per distinct set and band that could match. Similar sets share a bucket."""
    parts = sketches.selectExpr("sketch_no", "explode(parts) AS part")
    unique_parts = aggregate(
        parts, ["part"], "count(*) AS holders", "min(sketch_no) AS sketch_no"
    ).where("holders = 1")
    unique_part_counts = aggregate(unique_parts, ["sketch_no"], "count(*) AS own_parts")
    # Most sets have more unique parts than the tolerance allows, so they cannot match and are pruned here.
    candidates = sketches.join(unique_part_counts, "sketch_no", "left").where(
        "coalesce(own_parts, 0) <= tolerance"
    )
    representatives = aggregate(
        candidates, ["digest", "band"], "min(sketch_no) AS sketch_no"
    ).select("sketch_no")
    postings = Lookup.of(representatives).attach(sketches, ["sketch_no"])
    postings = postings.selectExpr("sketch_no", "tolerance", "explode(parts) AS part")

    # Prefix filter: two similar sets share at least one of their tolerance + 1 rarest parts.
    part_counts = checkpoint(
        aggregate(postings, ["part"], "count(*) AS holders").where("holders > 1")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY sketch_no ORDER BY holders NULLS FIRST, part)"
    )
    ranked = with_columns(postings.join(part_counts, "part", "left"), rarity=rank_expr)
    prefix_postings = checkpoint(
        ranked.where("rarity <= tolerance + 1 AND holders > 1").select(
            "sketch_no", "part"
        )
    )
    part_representatives = checkpoint(
        aggregate(prefix_postings, ["part"], "min(sketch_no) AS hub")
    )
    roots = connected_components(
        prefix_postings.join(part_representatives, "part").select("sketch_no", "hub")
    )
    return roots.union(roots.select("root", "root").distinct()).toDF(
        "sketch_no", "bucket"
    )
