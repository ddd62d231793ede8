"""Tests that intermediate data goes to the shared checkpoint directory and cache eviction does not affect results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from modelmill.models.network import Network
from modelmill.models.recipes import TrainingState, TrainingConfig
from modelmill.models.shards import to_training_examples, sharded
from modelmill.models.training import iter_epochs, train
from modelmill.sources.tables import stream_table
from modelmill.workspace import (
    Scratch,
    cached,
    checkpoint,
    run_in_parallel,
    get_checkpoint_dir,
    checkpoint_to_parquet,
)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in checkpoint_to_parquet(spark.range(9)).inputFiles()
    )


def test_scratch_context_deletes_only_its_own_tables(spark):
    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    existing_df = checkpoint_to_parquet(spark.range(3))
    files_before = list_checkpoint_files()
    with Scratch(spark):
        with Scratch(spark) as inner_scratch:
            checkpoint_df, parquet_df = run_in_parallel(
                spark,
                lambda: checkpoint(existing_df),
                lambda: checkpoint_to_parquet(existing_df),
            )
            temp_files = list_checkpoint_files() - files_before
            retained_df = inner_scratch.keep(checkpoint_df.union(parquet_df))
        assert (
            temp_files
            and not temp_files & list_checkpoint_files()
            and retained_df.count() == 6
        )
    assert list_checkpoint_files() == files_before and existing_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cached_unpersists_only_after_last_reference_is_released(spark):
    with cached(spark.range(123)) as outer_df:
        with cached(spark.range(123)):
            pass
        assert outer_df.storageLevel != StorageLevel.NONE
    assert outer_df.storageLevel == StorageLevel.NONE

    persisted_df = spark.range(123).persist()
    with cached(persisted_df):
        pass
    assert persisted_df.storageLevel != StorageLevel.NONE
    persisted_df.unpersist()


def test_parallel_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_in_parallel(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(2).count, lambda: 1 / 0)


def test_training_is_unaffected_by_shard_cache_eviction(spark):
    network = Network.dense(1, [3], "tanh", "squared")
    recipe = TrainingConfig("adam", 0.01, 10, epochs=3)
    examples = to_training_examples(
        spark.range(400).repartition(5), ["id"], "array(sin(id))", "cos(id)"
    )
    with sharded(examples, network, recipe.replicas) as shards:
        baseline = train(shards, recipe.new_model(network), recipe)
        for state in iter_epochs(
            shards, TrainingState(recipe.new_model(network)), recipe
        ):
            spark.catalog.clearCache()
    assert state.history == baseline.history


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "eval_log")
