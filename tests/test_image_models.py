"""Tests for the stored image networks, including validation of input rows, weights and scalers."""

import numpy as np
import pyarrow.compute as pc
import pytest

from modelmill.datasets import digits
from modelmill.models.storage import load_model
from modelmill.plans import ingest, networks
from modelmill.sources.tables import read_table
from tests import brute_force
from tests.support import to_sorted_pandas, load, write_rows


@pytest.fixture
def flat(tables):
    return brute_force.read_flat_images(tables)


@pytest.fixture(scope="module")
def small_cnn(data_dir):
    return brute_force.read_stored_tensors(load(data_dir, "net_weights"), "small_cnn")


@pytest.fixture(scope="module")
def lenet5(data_dir):
    return brute_force.read_stored_tensors(load(data_dir, "net_weights"), "lenet5")


def assert_close(column, expected):
    np.testing.assert_allclose(np.stack(column), expected, rtol=1e-9, atol=1e-12)


def test_every_flat_row_is_loaded_or_rejected(spark, tmp_path, results):
    zeros = [0] * 783
    pixels = [[*zeros, 255], None, zeros, [*zeros, None], [*zeros, 256], [*zeros, -1]]
    write_rows(
        tmp_path,
        "digit_rows",
        [
            {"image_id": i, "pixels": p, "digit_text": "７"}
            for i, p in enumerate(pixels)
        ],
    )
    loaded_df = ingest.flat_images_load(spark, str(tmp_path), results.folder)
    assert loaded_df.select("image_id", "digit").collect() == [(0, None)]
    reasons = to_sorted_pandas(
        results.read("rejected_rows"), "image_id"
    ).reason.tolist()
    assert reasons == [
        "no_pixels",
        "wrong_size",
        "null_pixel",
        "pixel_out_of_range",
        "pixel_out_of_range",
    ]


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.where("tensor_name <> 'b2'"), r"lacks the tensors \['b2'\]"),
        (lambda df: df.union(df), "two tensors named"),
        (
            lambda df: df.selectExpr("* EXCEPT (shape)", "reverse(shape) AS shape"),
            "'w1' .* has shape",
        ),
        (
            lambda df: df.selectExpr(
                "* EXCEPT (weights)", "slice(weights, 1, 3) AS weights"
            ),
            "do not fill",
        ),
    ],
)
def test_load_model_rejects_invalid_weights(spark, data_dir, damage, message):
    with pytest.raises(ValueError, match=message):
        load_model(
            damage(read_table(spark, data_dir, "net_weights")),
            "small_cnn",
            digits.SMALL_CNN.network,
        )


def test_rejects_scaler_with_mismatched_input_count(spark, data_dir, tmp_path):
    for name in ("net_weights", "credit_accounts"):
        write_rows(tmp_path, name, load(data_dir, name))
    scalers = load(data_dir, "model_scalers")
    write_rows(tmp_path, "model_scalers", scalers.filter(pc.field("feature") != "age"))
    with pytest.raises(
        ValueError, match="takes 15 inputs, but its scaler gives an input_no to 14"
    ):
        networks.credit_score(spark, str(tmp_path))
