"""Wine quality dataset: physicochemical measurements labelled with a quality score."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from modelmill.functions.numeric import bucketize_score
from modelmill.functions.sql import with_columns
from modelmill.models.network import Network
from modelmill.models.recipes import TrainingState, TrainingConfig
from modelmill.models.table_model import TableModel
from modelmill.operators.sampling import Rounding, random_split
from modelmill.operators.selection import SelectionConfig
from modelmill.sources.delimited import FileLayout

MEASUREMENT_COLUMNS = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]
FEATURES = [*MEASUREMENT_COLUMNS, "color"]
COLUMNS = [*MEASUREMENT_COLUMNS, "quality", "color"]

# Inclusive upper bounds: scores up to 4 are poor (class 0), up to 6 average (class 1), and above 6 good (class 2).
CLASS_BOUNDS = (4, 6)
NUM_CLASSES = len(CLASS_BOUNDS) + 1

LAYOUT = FileLayout(
    separator=";",
    columns={
        name: ["pH" if name == "ph" else name.replace("_", " ")]
        for name in [*MEASUREMENT_COLUMNS, "quality"]
    },
    skip_header_copies=True,
    tag_column="color",
    tags={"-red.csv": 0, "-white.csv": 1},
)

# Ties are broken by input order, with all red wines before white wines.
RATING_RULE = SelectionConfig(
    COLUMNS,
    "quality_class",
    keys=["color", "line_id"],
    max_correlation=0.85,
    bins=4,
    top=5,
    protect=["quality"],
)
REGRESSION_RULE = replace(RATING_RULE, top=7)


@dataclass(frozen=True)
class RegressorSpec:
    """Specification of a quality regressor, saved under ``name``. ``rounding`` applies to the test set size."""

    name: str
    network: Network
    recipe: TrainingConfig
    scales_target: bool
    rounding: Rounding

    def hold_out(self, wines_df: DataFrame, test_fraction: float) -> DataFrame:
        """Randomly assign a fraction of the merged wine rows to the 'test' split."""
        return random_split(
            wines_df, ["line_id"], test_fraction, self.recipe.seed, self.rounding
        )

    def fit(
        self, split_df: DataFrame, features: Sequence[str]
    ) -> tuple[TableModel, TrainingState]:
        """Fit the regressor on the training split."""
        return TableModel.fit(
            split_df,
            ["line_id"],
            features,
            "quality",
            self.network,
            self.recipe,
            self.scales_target,
        )


SGD_REGRESSOR = RegressorSpec(
    "wine_mlp",
    Network.dense(REGRESSION_RULE.top, [32, 16], "tanh", "squared"),
    TrainingConfig(
        "sgd",
        learning_rate=0.01,
        batch_size=64,
        epochs=500,
        start="glorot",
        local_epochs=50,
    ),
    scales_target=True,
    rounding="down",
)
ADAM_REGRESSOR = RegressorSpec(
    "wine_relu_mlp",
    Network.dense(REGRESSION_RULE.top, [16, 8], "relu", "squared"),
    TrainingConfig(
        "adam",
        learning_rate=0.001,
        batch_size=200,
        epochs=500,
        l2=0.0001,
        local_epochs=50,
    ),
    scales_target=False,
    rounding="up",
)


def with_quality_class(wines_df: DataFrame) -> DataFrame:
    """Add a ``quality_class`` column, which is null where ``quality`` is missing."""
    return with_columns(
        wines_df, quality_class=bucketize_score("quality", CLASS_BOUNDS)
    )
