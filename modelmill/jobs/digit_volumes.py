"""Compact labelled digit images from small files and flat rows into large IDX volumes, and load them back."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import digits
from modelmill.functions.matrices import map_rows
from modelmill.functions.pixels import pixels_to_bytes
from modelmill.functions.sql import aggregate, with_columns
from modelmill.jobs.digits import validate_idx_files, read_flat_images
from modelmill.operators.joins import Lookup
from modelmill.operators.ranking import rank_rows
from modelmill.sources.idx import TEST_SHARD_ENDING, IdxFiles, with_names, write_shards
from modelmill.sources.large_files import file_digests, read_files
from modelmill.sources.results import Results, whole_run
from modelmill.workspace import run_in_parallel, checkpoint_to_parquet

IMAGES_PER_VOLUME = 60_000


@whole_run
def pack_volumes(
    files: DataFrame,
    results: Results,
    rows: DataFrame,
    volume_size: int = IMAGES_PER_VOLUME,
) -> DataFrame:
    """Write each split as shards of ``volume_size`` images under ``volumes``, then read them back and summarise them.

    Images from the binary ``files`` come first, ordered by shard and ordinal. The flat ``rows`` follow as training
    images, ordered by id. The output bytes are therefore independent of the input's physical layout. Excluded inputs
    are listed in the ``rejected_`` tables.
    """
    if not 0 < volume_size < 1 << 32:
        raise ValueError(
            f"a volume holds at least one image and fewer than 2^32, not {volume_size}"
        )
    spark = results.spark
    volumes_dir = results.path("volumes")
    idx_files, flat_df = run_in_parallel(
        spark,
        lambda: validate_idx_files(files, results),
        lambda: _read_labelled_flat_images(rows, results),
    )

    # Sort only the keys. A shard's images stay contiguous, so each position is the shard's offset plus the ordinal.
    keys_df = with_columns(
        idx_files.image_keys(digits.IMAGE_SIZE, digits.NUM_CLASSES), is_flat="false"
    )
    keys_df = keys_df.unionByName(
        flat_df.selectExpr("ordinal", "split_name", "true AS is_flat"),
        allowMissingColumns=True,
    )
    ranked_df = rank_rows(
        keys_df,
        ["split_name"],
        ["is_flat", "shard", "ordinal"],
        ["is_flat", "shard", "ordinal"],
    )
    shard_offsets = Lookup.of(
        ranked_df.filter("NOT is_flat AND ordinal = 0").selectExpr(
            "shard", "rank_no - 1 AS first"
        )
    )
    row_positions = Lookup.of(
        ranked_df.filter("is_flat").selectExpr("ordinal", "rank_no - 1 AS place")
    )
    indexed_df = with_columns(
        shard_offsets.attach(digits.join_images_with_labels(idx_files), ["shard"]),
        place="first + ordinal",
    )
    indexed_df = indexed_df.drop("shard", "first").unionByName(
        row_positions.attach(flat_df, ["ordinal"], even=True)
    )

    suffix_expr = f"IF(split_name = 'test', '{TEST_SHARD_ENDING}', 'train')"
    shard_expr = f"format_string('volume-%06d/%s', place DIV {volume_size}, {suffix_expr}) AS shard"
    images_df = checkpoint_to_parquet(
        indexed_df.selectExpr(
            shard_expr, f"place % {volume_size} AS ordinal", "digit AS label", "pixels"
        )
    )
    write_shards(images_df, digits.IMAGE_SIZE, volumes_dir)
    return results.write("volume_summary", describe_volumes(spark, volumes_dir))


def _read_labelled_flat_images(rows: DataFrame, results: Results) -> DataFrame:
    """Return labelled flat images with their id as ``ordinal``. Writes ``rejected_rows`` and ``rejected_labels``."""
    images_df = read_flat_images(rows, results).withColumn(
        "pixels", pixels_to_bytes("pixels")
    )
    images_df = checkpoint_to_parquet(
        images_df.select("image_id", "digit_text", "digit", "pixels")
    )
    unlabelled_df = images_df.filter("digit IS NULL").selectExpr(
        "image_id", "digit_text", "'no_digit' AS reason"
    )
    results.write("rejected_labels", unlabelled_df)
    labelled_df = images_df.filter("digit IS NOT NULL")
    return labelled_df.selectExpr(
        "image_id AS ordinal", "'train' AS split_name", "digit", "pixels"
    )


def load_volumes(spark: SparkSession, results_dir: str) -> DataFrame:
    """Load the labelled raw images that the latest ``pack_volumes`` run wrote to ``results_dir``."""
    return digits.join_images_with_labels(
        _load_validated_files(
            spark, Results(spark, results_dir).latest().path("volumes")
        )
    )


def describe_volumes(spark: SparkSession, volumes_dir: str) -> DataFrame:
    """Compute image and digit counts, pixel sum and both file checksums per split and volume, using only its files."""
    files = replace(_load_validated_files(spark, volumes_dir), in_place=True)
    pixel_sum = map_rows(
        lambda images: images.sum(1, float, keepdims=True), "pixels", digits.NUM_PIXELS
    )
    stats_df = aggregate(
        digits.join_images_with_labels(files).withColumn(
            "brightness", pixel_sum[0].cast("bigint")
        ),
        ["shard", "split_name"],
        "count(*) AS image_count",
        f"array({', '.join(f'count_if(digit = {digit})' for digit in range(digits.NUM_CLASSES))}) AS digit_counts",
        "sum(brightness) AS pixel_sum",
    )
    checksum_exprs = (
        f"max(IF(file_kind = '{kind}', sha256, NULL)) AS {kind}_sha256"
        for kind in ("images", "labels")
    )
    checksums_df = aggregate(
        with_names(file_digests(files.files)), ["shard"], *checksum_exprs
    )
    volume_no_expr = "int(regexp_extract(shard, 'volume-([0-9]+)/[^/]+$')) AS volume_no"
    return stats_df.join(checksums_df, "shard").selectExpr(
        "split_name", volume_no_expr, "* EXCEPT (shard, split_name)"
    )


def _load_validated_files(spark: SparkSession, volumes_dir: str) -> IdxFiles:
    files = IdxFiles.scan(read_files(spark, volumes_dir))
    if rejected_shard := files.rejected_shards(
        digits.IMAGE_SIZE, digits.NUM_CLASSES
    ).first():
        raise ValueError(
            f"the volume {rejected_shard.shard} is damaged: {rejected_shard.reason}"
        )
    return files
