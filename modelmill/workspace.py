"""Utilities for intermediate storage, caching and parallelism in a Spark session.

Every operation that truncates lineage writes to the shared checkpoint directory, so jobs survive executor loss.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelmill.functions.sql import quoted

# Pass to ``using_settings`` around steps that each materialize their result, to delete shuffle files immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Pass to ``using_settings`` when writing a table with few partitions, so tasks can write them without sorting.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Maximum number of concurrent actions in ``run_in_parallel``.
MAX_PARALLEL_ACTIONS = 16

_lock = threading.Lock()
_cache_ref_counts: Counter[int] = Counter()
_current_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


class Scratch:
    """Context manager that tracks the output of ``checkpoint`` and ``checkpoint_to_parquet`` and deletes it on exit.

    Any data needed afterwards must be saved or collected inside the block, or passed through ``keep``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "Scratch":
        self._outer = _current_scratch.get()
        _current_scratch.set(self)
        return self

    def __exit__(self, *_) -> None:
        _current_scratch.set(self._outer)
        for folder in self._folders:
            fs, path = resolve_hadoop_path(self._spark, folder)
            fs.delete(path, True)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame so that it outlives this context. The enclosing context, if any, takes ownership."""
        _current_scratch.set(self._outer)
        try:
            return checkpoint_to_parquet(frame)
        finally:
            _current_scratch.set(self)


def _register_scratch_folder(folder: str) -> None:
    """Register a folder created by this module for cleanup by the active ``Scratch`` context, if any."""
    if (scratch := _current_scratch.get()) is not None:
        scratch._folders.append(folder)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at a location."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="modelmill-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed = frame.checkpoint()
    _register_scratch_folder(
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a Parquet table. A local DataFrame is small by construction, so it is coalesced to a single file."""
    output_df = frame.coalesce(1) if frame.isLocal() else frame
    output_df.write.parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )


def checkpoint_to_parquet(
    frame: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint a DataFrame as Parquet, for large tables whose readers benefit from column or partition pruning."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "intermediate")
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    _register_scratch_folder(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override a session's SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed.

    Equivalent plans share one reference-counted cache, released by its last user. Caller-created caches are left alone.
    """
    plan_hash = frame.semanticHash()
    with _lock:
        owns_cache = (
            _cache_ref_counts[plan_hash] > 0 or frame.storageLevel == StorageLevel.NONE
        )
        if owns_cache and not _cache_ref_counts[plan_hash]:
            frame.persist()
        _cache_ref_counts[plan_hash] += owns_cache
    try:
        yield frame
    finally:
        with _lock:
            _cache_ref_counts[plan_hash] -= owns_cache
            if not _cache_ref_counts[plan_hash]:
                del _cache_ref_counts[plan_hash]
                if owns_cache:
                    frame.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_to_local_df(frame: DataFrame) -> DataFrame:
    """Collect a DataFrame into a local relation on the driver. Its size must be bounded by construction."""
    return frame.sparkSession.createDataFrame(
        frame.toArrow().combine_chunks(), frame.schema
    )


def partition_count(frame: DataFrame) -> int:
    """Return the number of partitions in a DataFrame. This triggers any upstream shuffles."""
    return frame.rdd.getNumPartitions()


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame to the default parallelism if it has too few partitions to use every core.

    Intended for scans that feed expensive per-row work. Input with enough splits is not shuffled.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism, *map(quoted, keys))
        if partition_count(frame) < parallelism
        else frame
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
