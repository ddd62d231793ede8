"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

from pathlib import Path

import numpy as np
import pytest

from modelmill.plans import networks, streams
from modelmill.plans.sql import load_statement
from modelmill.sources import versions
from modelmill.streaming.idx_pairing import NUM_BUCKETS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_file_rows,
    make_idx_image_file,
    to_sorted_pandas,
    make_idx_label_file,
    load,
    run_sql,
    write_rows,
)


def delete_last_commits(results):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(results.folder).glob("_progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def in_instalments(spark, data_dir, tmp_path, results, monkeypatch):
    """Return a function that runs a query after appending each quarter of a shuffled table, replaying one batch."""
    monkeypatch.setattr(versions, "FULL_EVERY", 2)

    def run_incrementally(query, source_dir, table_name):
        for name in ("net_weights", "model_scalers"):
            write_rows(tmp_path, name, load(data_dir, name))
        rows = load(source_dir, table_name)
        for part_no, indices in enumerate(
            np.array_split(np.random.default_rng(6).permutation(len(rows)), 4)
        ):
            write_rows(tmp_path, table_name, rows.take(indices), f"part-{part_no}")
            if part_no == 3:
                delete_last_commits(results)
            result_df = query(spark, str(tmp_path), results.folder)
        return result_df

    return run_incrementally


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_wine_dedup, "wine_samples"),
        (streams.stream_scaler_state, "credit_accounts"),
        (streams.stream_confusion_matrix, "eval_log"),
        (streams.stream_daily_regression_error, "eval_log"),
    ],
)
def test_streaming_aggregates_match_batch_sql(
    in_instalments, awkward_dir, session_setting, query, table
):
    session_setting("spark.sql.session.timeZone", "Asia/Tokyo")
    expected = run_sql(load_statement(query.__name__), awkward_dir)
    assert_same_rows(in_instalments(query, awkward_dir, table).toArrow(), expected)


def test_every_account_is_scored_or_quarantined_exactly_once(
    in_instalments, awkward_dir, results
):
    scores = in_instalments(
        streams.stream_credit_scoring, awkward_dir, "credit_accounts"
    ).toArrow()
    assert_same_rows(
        scores, run_sql(load_statement("stream_credit_scoring"), awkward_dir)
    )
    quarantined = results.read("incomplete").toArrow()
    processed_ids = (
        scores["account_id"].to_pylist() + quarantined["account_id"].to_pylist()
    )
    assert sorted(processed_ids) == sorted(
        load(awkward_dir, "credit_accounts")["account_id"].to_pylist()
    )


def test_warm_start_trains_on_every_account_exactly_once(
    spark, in_instalments, data_dir
):
    result = in_instalments(
        streams.stream_warm_start, data_dir, "credit_accounts"
    ).first()
    baseline = networks.credit_warm_start(spark, data_dir).where("step_no = 0").first()
    assert (result.rows_trained, result.loss_before) == (
        baseline.row_count,
        pytest.approx(baseline.loss, 1e-12),
    )
    assert result.loss_after < 0.985 * result.loss_before


def test_files_are_paired_regardless_of_arrival_order(in_instalments, data_dir):
    actual = to_sorted_pandas(
        in_instalments(streams.stream_idx_pairing, data_dir, "idx_files"),
        "shard",
        "ordinal",
    )
    expected = brute_force.read_paired_images(data_dir)
    expected["pixels"] = [int(image.sum()) for image in expected.pixels]
    assert actual.values.tolist() == expected.values.tolist()


def test_late_uncompressed_file_supersedes_gzip_file_even_if_invalid(
    spark, tmp_path, results
):
    def ingest(files):
        write_rows(tmp_path, "idx_files", make_file_rows(files), next(iter(files)))
        images_df = streams.stream_idx_pairing(spark, str(tmp_path), results.folder)
        return (
            images_df.select("digit", "pixel_sum").collect(),
            results.read("unloaded_shards").collect(),
        )

    ones = np.ones((1, 28, 28))
    assert ingest(
        {"train-images-idx3-ubyte.gz": make_idx_image_file(ones, packed=True)}
    ) == ([], [("train", "no_label_file")])
    assert ingest(
        {"train-labels-idx1-ubyte.gz": make_idx_label_file([3], packed=True)}
    ) == ([(3, 784)], [])
    assert ingest({"train-images-idx3-ubyte": make_idx_image_file(255 * ones)}) == (
        [(3, 255 * 784)],
        [],
    )
    assert ingest({"train-labels-idx1-ubyte": make_idx_label_file([255])}) == (
        [],
        [("train", "bad_label")],
    )


def test_late_label_file_scans_only_its_shard_partition(spark, tmp_path, results):
    image_files = {
        f"{shard}/train-images-idx3-ubyte": make_idx_image_file(np.ones((1, 28, 28)))
        for shard in range(40)
    }
    write_rows(tmp_path, "idx_files", make_file_rows(image_files), "images")
    streams.stream_idx_pairing(spark, str(tmp_path), results.folder)
    partition = spark.sql(
        f"SELECT 'bucket=' || pmod(xxhash64('7/train'), {NUM_BUCKETS})"
    ).first()[0]
    other_files = [
        path
        for path in Path(results.folder).glob("*/version=0/bucket=*/*.parquet")
        if path.parent.name != partition
    ]
    # Corrupt the other partitions so that the query fails unless they are pruned.
    for path in other_files:
        path.write_bytes(b"not Parquet")
    write_rows(
        tmp_path,
        "idx_files",
        make_file_rows({"7/train-labels-idx1-ubyte": make_idx_label_file([3])}),
        "label",
    )
    paired_df = streams.stream_idx_pairing(spark, str(tmp_path), results.folder)
    assert other_files and paired_df.select("shard", "digit").collect() == [
        ("7/train", 3)
    ]
