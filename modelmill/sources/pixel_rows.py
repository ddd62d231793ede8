"""Read images from CSV files with one image per line: pixel values followed by the label."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.sql import with_columns
from modelmill.functions.text import split_fields
from modelmill.sources.delimited import read_lines


def read_pixel_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read ``image_id``, ``pixels`` and ``digit_text``, skipping blank lines and headers that start with 'pixel'.

    Pixels that cannot be cast to SMALLINT become null, so the image is later rejected by validation.
    """
    lines = read_lines(spark, path).filter(
        """trim(line_text) <> '' AND NOT line_text RLIKE '^"?pixel'"""
    )
    return with_columns(lines, cells=split_fields("line_text", ",")).selectExpr(
        "line_id AS image_id",
        "transform(slice(cells, 1, greatest(0, size(cells) - 1)), cell -> try_cast(cell AS SMALLINT)) AS pixels",
        "try_element_at(cells, -1) AS digit_text",
    )
