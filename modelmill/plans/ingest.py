"""Queries that ingest raw text and binary files into tables."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import credit, digits
from modelmill.functions.pixels import bytes_to_pixels
from modelmill.jobs import credit as credit_jobs
from modelmill.jobs import digits as digit_jobs
from modelmill.jobs import wine as wine_jobs
from modelmill.jobs.wine_deliveries import MergedWineTable
from modelmill.operators.cleaning import union_sources
from modelmill.operators.images import normalise_images
from modelmill.sources.delimited import (
    DelimitedFiles,
    get_accepted_rows,
    get_rejected_rows,
)
from modelmill.sources.idx import IdxFiles, audit_files
from modelmill.sources.inference import infer_table, parse_with_common_types
from modelmill.sources.results import Results
from modelmill.sources.tables import read_table
from modelmill.workspace import CONCURRENT_WRITERS_CONF, using_settings


def wine_files_read(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Parse each line of the wine files into a typed row, tagged with the color from the file name."""
    results = Results.at(spark, results_dir, "wine_files_read")
    return wine_jobs.read_files(read_table(spark, data_dir, "wine_lines"), results)


def wine_sources_merge(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Merge and deduplicate the red and white wine files, with each wine's first source line and quality class."""
    results = Results.at(spark, results_dir, "wine_sources_merge")
    return wine_jobs.merge_files(read_table(spark, data_dir, "wine_lines"), results)


def wine_merge_incremental(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new wine files into a stored, deduplicated table, one month at a time."""
    merged_table = MergedWineTable(
        Results.at(spark, results_dir, "wine_merge_incremental")
    )
    merged_table.merge_new_files(read_table(spark, data_dir, "wine_lines"))
    return merged_table.read()


def discovered_files_read(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Union the wine and credit files into one wide table with all header columns and inferred types."""
    sources = {}
    for table, separator in (("wine_lines", ";"), ("credit_lines", ",")):
        sources[table] = infer_table(
            read_table(spark, data_dir, table), separator
        ).files
    results = Results.at(spark, results_dir, "discovered_files_read")
    parsed_df = results.write(
        "parsed_lines", union_sources(parse_with_common_types(sources), "source_table")
    )
    results.write("rejected_lines", get_rejected_rows(parsed_df))
    return get_accepted_rows(parsed_df)


def credit_files_read(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Parse each data line of the credit exports into named numeric columns, regardless of header format."""
    results = Results.at(spark, results_dir, "credit_files_read")
    return credit_jobs.read_exports(
        read_table(spark, data_dir, "credit_lines"), results
    )


def credit_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each credit export header field to its output column, or null if the column is dropped."""
    return DelimitedFiles.scan(
        read_table(spark, data_dir, "credit_lines"), credit.LAYOUT
    ).header_cells()


def credit_export_clean(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Drop duplicate and incomplete rows from the credit exports and replace invalid category codes."""
    results = Results.at(spark, results_dir, "credit_export_clean")
    return credit_jobs.clean_exports(
        read_table(spark, data_dir, "credit_lines"), results
    )


def credit_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule removes or changes, per export file."""
    return credit_jobs.audit_cleaning(read_table(spark, data_dir, "credit_lines"))


def idx_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each IDX file's type and dimensions, or its first validation error."""
    audit = audit_files(read_table(spark, data_dir, "idx_files"))
    return audit.select(
        "file_path", "file_kind", "status", "item_count", "height", "width"
    )


def idx_images_read(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Read valid IDX image files into one row of raw pixel values per image. Supports any image size."""
    files = IdxFiles.scan(read_table(spark, data_dir, "idx_files"), kind="images")
    Results.at(spark, results_dir, "idx_images_read").write(
        "rejected_files", files.rejected_files()
    )
    return files.images().withColumn("pixels", bytes_to_pixels("pixels"))


def idx_labels_read(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Read valid IDX label files into one row per label, with the shard and index as join keys to its image."""
    files = IdxFiles.scan(read_table(spark, data_dir, "idx_files"), kind="labels")
    Results.at(spark, results_dir, "idx_labels_read").write(
        "rejected_files", files.rejected_files()
    )
    return files.labels().withColumnRenamed("label", "label_value")


def idx_dataset_load(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Join IDX images to their labels, normalise them and write them partitioned by split."""
    results = Results.at(spark, results_dir, "idx_dataset_load")
    images = digit_jobs.read_paired_images(
        read_table(spark, data_dir, "idx_files"), results
    )
    with using_settings(spark, CONCURRENT_WRITERS_CONF):
        return results.write(
            "images", normalise_images(images), partition_by=["split_name"]
        )


def flat_images_load(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Load the valid rows of the flat pixel table as normalised images with their shape and digit label."""
    results = Results.at(spark, results_dir, "flat_images_load")
    images = normalise_images(
        digit_jobs.read_flat_images(read_table(spark, data_dir, "digit_rows"), results)
    )
    height, width = digits.IMAGE_SIZE
    shape_exprs = ["1 AS channels", f"{height} AS height", f"{width} AS width"]
    return results.write(
        "images", images.selectExpr("image_id", *shape_exprs, "pixels", "digit")
    )
