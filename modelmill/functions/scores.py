"""SQL expressions that convert model outputs to probabilities, predicted classes and losses."""

from modelmill.functions.numeric import EPSILON, clamp, is_finite
from modelmill.functions.sql import literal

# Logits are clamped to this magnitude before the sigmoid to prevent overflow in exp().
LOGIT_LIMIT = 500.0


def sigmoid(logit: str) -> str:
    """Convert a logit to the probability of the positive class."""
    return f"1D / (1D + exp(-({clamp(logit, -LOGIT_LIMIT, LOGIT_LIMIT)})))"


def predict_binary_class(probability: str, threshold: float = 0.5) -> str:
    """Return 1 if the probability is at or above the threshold, otherwise 0."""
    return f"int({probability} >= {literal(float(threshold))})"


def binary_cross_entropy(probability: str, label: str) -> str:
    """Compute per-example binary cross-entropy. Clamping keeps it finite for wrong predictions of exactly 0 or 1."""
    clamped = clamp(probability, EPSILON, 1 - EPSILON)
    return f"-ln(IF({label} = 1, {clamped}, 1D - {clamped}))"


def is_valid_logits(logits: str, num_classes: int) -> str:
    """Check that an array contains exactly one finite logit per class."""
    return f"size({logits}) = {num_classes} AND forall({logits}, logit -> {is_finite('logit')})"


def argmax(values: str) -> str:
    """Return the zero-based index of an array's maximum, taking the first on ties."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def _softmax_probability(logits: str, class_logit: str) -> str:
    """Compute one class's probability. Subtracting its logit from all logits makes overflow yield 0 instead of NaN."""
    return f"1D / aggregate({logits}, 0D, (mass, other) -> mass + exp(double(other) - double({class_logit})))"


def softmax(logits: str) -> str:
    """Convert logits to class probabilities."""
    return f"transform({logits}, own -> {_softmax_probability(logits, 'own')})"


def categorical_cross_entropy(true_class_probability: str) -> str:
    """Compute per-example multiclass cross-entropy."""
    return f"-ln({true_class_probability} + {literal(EPSILON)})"


def softmax_cross_entropy(logits: str, label: str) -> str:
    """Compute ``categorical_cross_entropy`` directly from logits."""
    return categorical_cross_entropy(
        _softmax_probability(logits, f"get({logits}, {label})")
    )
