"""Tests for reading binary IDX image and label files. The malformed files are synthetic."""

import gzip
import struct

import numpy as np
import pytest
from modelmill.plans import ingest, profiles
from modelmill.sources.tables import read_table
from tests import brute_force
from tests.support import (
    make_file_rows,
    make_idx_image_file,
    to_sorted_pandas,
    make_idx_label_file,
    load,
    write_rows,
)

IMAGES = "-images-idx3-ubyte"
LABELS = "-labels-idx1-ubyte"


def random_pixels(*shape):
    return np.random.default_rng(shape).integers(0, 256, shape)


TWO_IMAGE_FILE = make_idx_image_file(random_pixels(2, 28, 28))
FILES = {
    f"large/train{IMAGES}.gz": make_idx_image_file(
        random_pixels(3000, 28, 28), packed=True
    ),
    f"large/train{LABELS}.gz": make_idx_label_file(
        [i % 10 for i in range(3000)], packed=True
    ),
    f"twins/t10k{IMAGES}": TWO_IMAGE_FILE,
    f"twins/t10k{IMAGES}.gz": make_idx_image_file(
        random_pixels(3, 28, 28), packed=True
    ),
    f"twins/t10k{LABELS}": make_idx_label_file([0, 9]),
    f"two_members/train{IMAGES}.gz": gzip.compress(TWO_IMAGE_FILE[:10])
    + gzip.compress(TWO_IMAGE_FILE[10:]),
    f"bad_twin/train{IMAGES}": TWO_IMAGE_FILE[:-1],
    f"bad_twin/train{IMAGES}.gz": gzip.compress(TWO_IMAGE_FILE),
    f"bad_twin/train{LABELS}": make_idx_label_file([1, 2]),
    f"high_label/train{IMAGES}": make_idx_image_file(random_pixels(3, 28, 28)),
    f"high_label/train{LABELS}": make_idx_label_file([1, 255, 2]),
    f"unequal/train{IMAGES}": TWO_IMAGE_FILE,
    f"unequal/train{LABELS}": make_idx_label_file([1]),
    f"odd_size/train{IMAGES}": make_idx_image_file(random_pixels(2, 5, 7)),
    f"odd_size/train{LABELS}": make_idx_label_file([1, 2]),
    f"one_row/train{IMAGES}": make_idx_image_file(random_pixels(2, 1, 4)),
    f"no_pixels/train{IMAGES}": make_idx_image_file(random_pixels(2, 0, 4)),
    f"no_items/train{IMAGES}": make_idx_image_file(random_pixels(0, 28, 28)),
    f"no_items/train{LABELS}": make_idx_label_file([]),
    f"cut_gzip/train{IMAGES}": TWO_IMAGE_FILE,
    f"cut_gzip/train{LABELS}.gz": make_idx_label_file([1, 2], packed=True)[:-4],
    f"not_gzip/train{LABELS}.gz": make_idx_label_file([1, 2]),
    f"short/train{IMAGES}": TWO_IMAGE_FILE[:15],
    f"empty/train{LABELS}": b"",
    f"magic/train{LABELS}": TWO_IMAGE_FILE,
    f"long/train{IMAGES}": TWO_IMAGE_FILE + b"\0",
    f"huge/train{IMAGES}": struct.pack(">4I", 2051, *[2**32 - 1] * 3),
    f"name/train{IMAGES.upper()}": TWO_IMAGE_FILE,
    f"name/train{IMAGES}.gz.gz": TWO_IMAGE_FILE,
}


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("idx")
    write_rows(folder, "idx_files", make_file_rows(FILES))
    return str(folder)


@pytest.fixture(params=["data_dir", "broken_dir"])
def folder(request, spark):
    return request.getfixturevalue(request.param)


def test_file_audit_matches_reference(spark, folder):
    expected = []
    for row in load(folder, "idx_files").to_pylist():
        kind, status, items = brute_force.audit_file(
            row["file_path"], row["file_bytes"]
        )
        dims = [] if items is None else items.shape
        expected.append(
            (row["file_path"], kind, status, *dims, *[None] * (3 - len(dims)))
        )
    assert sorted(ingest.idx_file_audit(spark, folder).collect()) == sorted(expected)


@pytest.mark.parametrize(("query", "change"), [(ingest.idx_images_read, np.array)])
def test_reads_images_of_any_size(spark, folder, query, change):
    expected = [
        (shard, ordinal, *image.shape, image.ravel().tolist())
        for shard, images in sorted(
            brute_force.read_valid_files(folder, "images").items()
        )
        for ordinal, image in enumerate(change(images))
    ]
    assert (
        sorted(
            tuple(row.values()) for row in query(spark, folder).toArrow().to_pylist()
        )
        == expected
    )


def test_reads_labels_and_computes_class_balance(spark, folder):
    labels = to_sorted_pandas(ingest.idx_labels_read(spark, folder), "shard", "ordinal")
    assert labels.values.tolist() == [
        [shard, ordinal, "test" if shard.endswith("t10k") else "train", label]
        for shard, shard_labels in sorted(
            brute_force.read_valid_files(folder, "labels").items()
        )
        for ordinal, label in enumerate(shard_labels.tolist())
    ]
    balance = to_sorted_pandas(
        profiles.idx_label_balance(spark, folder), "split_name", "label_value"
    )
    by_split = labels.groupby("split_name").label_value
    assert balance.label_count.tolist() == by_split.value_counts().sort_index().tolist()
    np.testing.assert_allclose(
        balance.share, by_split.value_counts(normalize=True).sort_index()
    )


@pytest.fixture
def many_files(spark, tmp_path, session_setting):
    """Return a table of small files, a malformed file and a 300-image file, with an input split for every core."""
    session_setting("spark.sql.files.maxPartitionBytes", "1m")
    for part in range(2 * spark.sparkContext.defaultParallelism):
        write_rows(
            tmp_path,
            "idx_files",
            make_file_rows({f"small/{part}{IMAGES}": TWO_IMAGE_FILE}),
            f"part-{part}",
        )
    edge_cases = {
        f"large{IMAGES}": make_idx_image_file(random_pixels(300, 28, 28)),
        f"cut{IMAGES}": b"",
    }
    write_rows(tmp_path, "idx_files", make_file_rows(edge_cases))
    return read_table(spark, str(tmp_path), "idx_files")


def test_writes_both_splits_concurrently_without_sorting(
    spark, tiny_dir, results, session_setting, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    max_writers = {}
    original_write = type(results).write
    session_setting(conf_key, "0")

    def spy_write(self, name, *args, **kwargs):
        max_writers[name] = int(spark.conf.get(conf_key))
        return original_write(self, name, *args, **kwargs)

    monkeypatch.setattr(type(results), "write", spy_write)
    num_splits = (
        ingest.idx_dataset_load(spark, tiny_dir, results.folder)
        .select("split_name")
        .distinct()
        .count()
    )
    # Spark falls back to a sort-based write as soon as it reaches the concurrent writer limit.
    assert max_writers["images"] > num_splits and spark.conf.get(conf_key) == "0"
