"""Pair image and label files that may arrive late or out of order.

Unmatched files are stored in tables because streaming state is unsuitable for large files that may never be
matched. Each micro-batch revalidates only the shards that received a file. A shard's current images are those written
with its latest validation result, so a late uncompressed file can replace or invalidate those from its gzipped version.

Stored files and their audits are partitioned by a hash of the shard, so a late file scans only its own ``bucket``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from modelmill.functions.matrices import map_rows
from modelmill.functions.sql import with_columns
from modelmill.operators.joins import Lookup
from modelmill.sources.idx import (
    AUDIT_SCHEMA,
    IdxFiles,
    audit_files,
    mark_superseded,
    with_names,
)
from modelmill.sources.results import Results
from modelmill.sources.versions import VersionedTable
from modelmill.streaming.sinks import for_each_batch
from modelmill.workspace import Scratch, run_in_parallel

# Part of the storage layout: an existing output folder can only be resumed with its original bucket count.
NUM_BUCKETS = 16

_SCHEMAS = {
    "arrivals": "file_path string, file_bytes binary, bucket int",
    "audits": f"{AUDIT_SCHEMA}, arrived_in bigint, bucket int",
    "images": "shard string, ordinal bigint, split_name string, label int, pixels binary, pixel_sum bigint",
    "verdicts": "shard string, reason string, judged_in bigint",
}


@dataclass(frozen=True)
class PairedImages:
    """Labelled images of a given ``size`` and number of ``classes``, ingested incrementally from a file stream."""

    results: Results
    size: tuple[int, int]
    classes: int

    def take_in(self, files: DataFrame) -> None:
        """Ingest all available files from a stream."""
        for_each_batch(
            files.select("file_path", "file_bytes"), self._pair, self.results, "images"
        )

    def images(self) -> DataFrame:
        """Return each image's ``shard``, ``ordinal``, ``split_name``, ``label``, raw ``pixels`` and ``pixel_sum``."""
        valid_shards = (
            self._verdicts()
            .filter("reason IS NULL")
            .selectExpr("shard", "judged_in AS version")
        )
        return (
            Lookup.of(valid_shards)
            .attach(self._table("images").read(), ["shard", "version"])
            .drop("version")
        )

    def unloaded_shards(self) -> DataFrame:
        """Return the shards that were rejected or are still missing a file, with a ``reason``."""
        return self._verdicts().filter("reason IS NOT NULL").select("shard", "reason")

    def files_touched_by(self, batch_id: int) -> IdxFiles:
        """Return all files received so far for the shards affected by a micro-batch."""
        audit_table = self._table("audits")
        batch_audits = audit_table.read([batch_id])
        buckets = [
            bucket for (bucket,) in batch_audits.select("bucket").distinct().collect()
        ]
        history = audit_table.recent(range(batch_id + 1))
        shards = batch_audits.filter(f"arrived_in = {batch_id}").select("shard")
        audit = Lookup.of(
            mark_superseded(
                history.filter(history.bucket.isin(buckets)).join(
                    shards, "shard", "left_semi"
                )
            )
        )
        image_files = audit.table.filter("file_kind = 'images' AND NOT superseded")
        versions, buckets = image_files.selectExpr(
            "collect_set(arrived_in)", "collect_set(bucket)"
        ).first()
        stored_files = self._table("arrivals").read(versions)
        return IdxFiles(stored_files.filter(stored_files.bucket.isin(buckets)), audit)

    def _table(self, name: str) -> VersionedTable:
        partition_by = ["bucket"] if name in ("arrivals", "audits") else []
        return VersionedTable(
            self.results.spark, self.results.path(name), _SCHEMAS[name], partition_by
        )

    def _verdicts(self) -> DataFrame:
        return self._table("verdicts").current(["shard"])

    def _pair(self, files: DataFrame, batch_id: int) -> None:
        bucket_expr = f"int(pmod(xxhash64(shard), {NUM_BUCKETS}))"
        new_files = with_names(files).selectExpr(
            "file_path", "file_bytes", f"{bucket_expr} AS bucket"
        )
        audit = with_columns(
            audit_files(files, with_labels=True),
            arrived_in=f"{batch_id}L",
            bucket=bucket_expr,
        )
        run_in_parallel(
            self.results.spark,
            lambda: self._table("arrivals").write(batch_id, new_files),
            lambda: self._table("audits").upsert(batch_id, audit, ["file_path"]),
        )
        with Scratch(self.results.spark):
            self._judge(self.files_touched_by(batch_id), batch_id)

    def _judge(self, idx_files: IdxFiles, batch_id: int) -> None:
        pixel_sum = map_rows(
            lambda rows: rows.sum(1, float, keepdims=True),
            "pixels",
            math.prod(self.size),
        )
        images = idx_files.labelled_images(self.size, self.classes).withColumn(
            "pixel_sum", pixel_sum[0].cast("bigint")
        )
        self._table("images").write(batch_id, images)
        shard_statuses = idx_files.shards(self.size, self.classes).select(
            "shard", "reason"
        )
        self._table("verdicts").upsert(
            batch_id, with_columns(shard_statuses, judged_in=f"{batch_id}L"), ["shard"]
        )
