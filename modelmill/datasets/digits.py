"""Handwritten digit image dataset."""

import math
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import ClassVar

from pyspark.sql import DataFrame

from modelmill.functions.pixels import is_valid_image
from modelmill.functions.sql import with_columns
from modelmill.functions.text import parse_single_digit
from modelmill.models.network import Convolution, Dense, Network
from modelmill.models.recipes import TrainingConfig
from modelmill.sources.idx import IdxFiles

IMAGE_SIZE = (28, 28)
NUM_PIXELS = math.prod(IMAGE_SIZE)
NUM_CLASSES = 10

# Test fraction for the flat table, and per-split sample sizes for the small CNN.
FLAT_TEST_FRACTION = Fraction(1, 7)
SMALL_CNN_SAMPLE_SIZES = {"train": 15_000, "test": 2_500}


@dataclass(frozen=True)
class ClassifierSpec:
    """A network architecture, its training config, and the name its weights are saved under."""

    name: str
    network: Network
    recipe: TrainingConfig


SMALL_CNN = ClassifierSpec(
    "small_cnn",
    Network(
        (1, *IMAGE_SIZE),
        (Convolution(4, 3, "relu"), Dense(32, "relu"), Dense(NUM_CLASSES)),
        "softmax",
    ),
    TrainingConfig(
        "sgd",
        learning_rate=0.001,
        batch_size=32,
        epochs=5,
        start="small",
        replicas=4,
        stretches=(1, 2, 4),
    ),
)
# LeCun, Bottou, Bengio and Haffner (1998).
LENET5 = ClassifierSpec(
    "lenet5",
    Network(
        (1, *IMAGE_SIZE),
        (
            Convolution(6, 5, "tanh", padding=2),
            Convolution(16, 5, "tanh"),
            Dense(120, "tanh"),
            Dense(84, "tanh"),
            Dense(NUM_CLASSES),
        ),
        "softmax",
    ),
    TrainingConfig(
        "adam",
        learning_rate=0.001,
        batch_size=64,
        epochs=5,
        start="lecun_uniform",
        averagings_per_epoch=2,
        stretches=(1.3, 4, 8),
        retry_stretches=False,
    ),
)


@dataclass(frozen=True)
class CnnTemplate:
    """The small CNN's architecture and training config, parameterised by image size."""

    name: str
    filters: int
    hidden_units: int
    recipe: TrainingConfig

    # With a shorter side, a 3x3 convolution followed by pooling produces an empty feature map.
    smallest_side: ClassVar[int] = 4

    def network(self, height: int, width: int) -> Network:
        """Build the network for the given image size."""
        layers = (
            Convolution(self.filters, 3, "relu"),
            Dense(self.hidden_units, "relu"),
            Dense(NUM_CLASSES),
        )
        return Network((1, height, width), layers, "softmax")


ANY_SIZE_CNN = CnnTemplate(
    "any_size_cnn", 6, 64, replace(SMALL_CNN.recipe, learning_rate=0.1, stretches=(1,))
)


def with_digit(df: DataFrame) -> DataFrame:
    """Add a ``digit`` column parsed from ``digit_text``; null unless the text is a single digit."""
    return with_columns(df, digit=parse_single_digit("digit_text"))


def filter_valid_images(df: DataFrame) -> DataFrame:
    """Return the flat-table rows that contain a valid image, with a ``digit`` column added."""
    return with_digit(df.filter(is_valid_image("pixels", NUM_PIXELS)))


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the flat-table rows that fail image validation, with a ``reason`` column added."""
    reason = f"""CASE WHEN pixels IS NULL THEN 'no_pixels'
                      WHEN size(pixels) <> {NUM_PIXELS} THEN 'wrong_size'
                      WHEN exists(pixels, pixel -> pixel IS NULL) THEN 'null_pixel'
                      ELSE 'pixel_out_of_range' END"""
    return with_columns(
        df.filter(f"NOT {is_valid_image('pixels', NUM_PIXELS)}"), reason=reason
    )


def join_images_with_labels(files: IdxFiles) -> DataFrame:
    """Return ``shard``, ``ordinal``, ``split_name``, ``digit`` and raw ``pixels`` for images with a valid label."""
    return files.labelled_images(IMAGE_SIZE, NUM_CLASSES).withColumnRenamed(
        "label", "digit"
    )
