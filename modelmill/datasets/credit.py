"""Credit card accounts dataset, labelled by whether each account defaults in the following month."""

from dataclasses import dataclass, replace
from fractions import Fraction

from modelmill.models.network import Network
from modelmill.models.recipes import TrainingConfig
from modelmill.operators.cleaning import CodeDomain
from modelmill.operators.selection import SelectionConfig
from modelmill.sources.delimited import FileLayout

# The exports number the monthly payment status columns 0, 2, 3, 4, 5, 6; there is no pay_1.
PAYMENT_STATUS_COLUMNS = [f"pay_{month}" for month in (0, 2, 3, 4, 5, 6)]
CODE_FEATURES = ["sex", "education", "marriage", "age", *PAYMENT_STATUS_COLUMNS]
AMOUNT_COLUMNS = [
    f"{prefix}_amt{month}" for prefix in ("bill", "pay") for month in range(1, 7)
]
FEATURES = ["limit_bal", *CODE_FEATURES, *AMOUNT_COLUMNS]
TARGET = "default_next_month"
COLUMNS = [*FEATURES, TARGET]

HAS_BINARY_TARGET = f"{TARGET} IN (0, 1)"

# Export headers use either codes (X1 to X23, Y) or upper-case names, and a second header row is common.
LAYOUT = FileLayout(
    separator=",",
    columns={
        **{
            name: [f"X{position}", name.upper()]
            for position, name in enumerate(FEATURES, start=1)
        },
        TARGET: ["Y", "DEFAULT_NEXT_MONTH", "default payment next month"],
    },
    header_cells=["limit_bal", "default payment next month"],
)

# Unknown education and marriage codes map to "other". Sex has no such code, so it is imputed with the mode.
FIXED_REPAIR_RULES = [
    CodeDomain("education", [1, 2, 3, 4], fallback=4),
    CodeDomain("marriage", [1, 2, 3], fallback=3),
]
REPAIR_RULES = [CodeDomain("sex", [1, 2]), *FIXED_REPAIR_RULES]

SELECTION_RULE = SelectionConfig(
    FEATURES,
    TARGET,
    keys=["line_id"],
    max_correlation=0.90,
    bins=5,
    top=15,
    keep_codes=True,
)

CLASSIFIER = Network.dense(SELECTION_RULE.top, [32, 16], "relu", "binary")
SGD_TRAINING_CONFIG = TrainingConfig(
    "sgd",
    learning_rate=0.01,
    batch_size=128,
    epochs=50,
    start="he",
    local_epochs=10,
    stretches=(1, 3, 8),
)
ADAM_TRAINING_CONFIG = TrainingConfig(
    "adam", learning_rate=0.001, batch_size=200, epochs=50, l2=0.0001, local_epochs=10
)


@dataclass(frozen=True)
class Settings:
    """Commonly tuned hyperparameters of the credit default classifier workflow."""

    max_correlation: float = SELECTION_RULE.max_correlation
    top: int = SELECTION_RULE.top
    test_share: float | Fraction = Fraction(1, 5)
    epochs: int = SGD_TRAINING_CONFIG.epochs
    batch_size: int = SGD_TRAINING_CONFIG.batch_size
    learning_rate: float = SGD_TRAINING_CONFIG.learning_rate

    def __post_init__(self) -> None:
        if self.top < 1 or not (
            0 <= self.max_correlation <= 1 and 0 <= self.test_share <= 1
        ):
            raise ValueError(
                f"at least one feature is needed, and threshold and share lie from 0 to 1, in {self}"
            )

    @classmethod
    def parse(cls, text: str) -> "Settings":
        """The six settings in order, such as '0.7,7,1/7,20,64,0.05'."""
        field_types = (float, int, Fraction, int, int, float)
        return cls(
            *(
                field_type(value)
                for field_type, value in zip(field_types, text.split(","), strict=True)
            )
        )

    @property
    def rule(self) -> SelectionConfig:
        """The feature selection config for these settings."""
        return replace(
            SELECTION_RULE, max_correlation=self.max_correlation, top=self.top
        )

    def applied_to(self, recipe: TrainingConfig) -> TrainingConfig:
        """Return a copy of the training config with the epochs, batch size and learning rate overridden."""
        return replace(
            recipe,
            epochs=self.epochs,
            batch_size=self.batch_size,
            learning_rate=self.learning_rate,
        )

    def as_row(self) -> tuple:
        """Return the settings as a tuple of ints and floats, in field order."""
        return (
            self.max_correlation,
            self.top,
            float(self.test_share),
            self.epochs,
            self.batch_size,
            self.learning_rate,
        )


# Alternatives to the defaults, with fewer and with more features. Both use fewer epochs and a higher learning rate.
TRIAL_SETTINGS = (
    Settings(0.70, 7, Fraction(1, 7), 20, 64, 0.05),
    Settings(0.95, 20, Fraction(1, 4), 10, 32, 0.05),
)
