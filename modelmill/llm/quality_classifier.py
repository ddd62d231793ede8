"""NBSVM text-quality classifier: an SVM on binary n-gram features scaled by naive Bayes log-count ratios.

The model follows Wang and Manning (2012), and the solver follows Hsieh et al. (2008).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modelmill.functions.sql import aggregate, quoted, with_columns
from modelmill.llm.batches import (
    flatten_bytes,
    hash_strings,
    cache_per_worker,
    mix_hashes,
    iter_slices,
    sorted_unique,
    split_words,
    rolling_hashes,
    with_computed_columns,
)
from modelmill.operators.joins import Lookup
from modelmill.operators.partials import aggregate_arrays
from modelmill.workspace import Scratch, checkpoint_to_parquet

FEATURE_BITS = 20
_NUM_FEATURES = 1 << FEATURE_BITS
# Prior (slope, intercept) for Platt scaling: a margin of 1 maps to a probability of 0.98.
_CALIBRATION_PRIOR = (4.0, 0.0)
# Hold out one in N labelled documents from training for calibration.
_CALIBRATION_STRIDE = 10


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per hashed n-gram, plus the bias and calibration curve (slope, intercept)."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    curve: tuple[float, float] = _CALIBRATION_PRIOR

    def margins(self, rows: pa.ListArray) -> np.ndarray:
        """Return each row's decision value, after scaling its features by log-count ratio and L2-normalising."""
        row_ids = pc.list_parent_indices(rows).to_numpy()
        features = rows.flatten().to_numpy()
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(row_ids, values * values, len(rows)))
        return (
            np.bincount(row_ids, values * self.weights[features], len(rows))
            / np.maximum(norms, 1e-12)
            + self.bias
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    cost: float = 10.0,
    max_examples: int = 20_000,
    max_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train the classifier on documents labelled 0 or 1 in ``labels``, using only text features.

    Log-count ratios are computed over the full training set. The weights and calibration are fitted in a single task,
    on a hash-based sample of untruncated texts capped by ``max_examples`` and ``max_bytes``.

    Null ids and other label values are ignored. Duplicate labels for an id are resolved by majority vote, and ties
    are dropped. Null text is treated as empty. With no labels, every score is 0.5.
    """
    votes = labels.selectExpr(
        f"{quoted(id_col)} AS id", f"int({quoted(label_col)}) AS label"
    )
    positive_rates = aggregate(
        votes.filter("id IS NOT NULL AND label IN (0, 1)"),
        ["id"],
        "avg(label) AS share",
    )
    texts = documents.selectExpr(
        f"{quoted(id_col)} AS id", f"coalesce({quoted(text_col)}, '') AS text"
    )
    with Scratch(documents.sparkSession):
        label_lookup = Lookup.of(
            positive_rates.filter("share != 0.5").selectExpr(
                "id", "share > 0.5 AS good"
            )
        )
        is_calibration = f"pmod(xxhash64(text), {_CALIBRATION_STRIDE}) = 0"
        examples = with_columns(
            label_lookup.attach(texts, ["id"]),
            calibrates=is_calibration,
            size="octet_length(text)",
        )
        examples = checkpoint_to_parquet(
            with_columns(examples, lot="xxhash64(id, text)")
        )
        ratios = _log_count_ratios(examples.filter("NOT calibrates"))
        sample = _sample_examples(examples, max_examples, max_bytes)
        fit_svm = partial(_fit_calibrated_svm, ratios=ratios, cost=cost)
        weights, (bias, *calibration_delta) = np.split(
            aggregate_arrays(sample, fit_svm, (_NUM_FEATURES + 3,), tasks=1),
            [_NUM_FEATURES],
        )
    return QualityModel(
        ratios,
        weights.astype(np.float32),
        float(bias),
        tuple(np.add(calibration_delta, _CALIBRATION_PRIOR).tolist()),
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Texts are scored without truncation or a shuffle; null or empty text is scored from the bias alone. Duplicate rows
    get identical scores, and empty input yields empty output. Existing columns are preserved, unless an output column
    has the same name.
    """
    get_model = cache_per_worker(documents.sparkSession, lambda: model)

    def score_batch(texts: pa.Array) -> dict:
        slope, intercept = get_model().curve
        scores = _sigmoid(
            slope * get_model().margins(extract_ngram_features(texts)) + intercept
        )
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_computed_columns(
        documents, text_col, score_batch, "score double, predicted int"
    )


def extract_ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed word n-grams (n = 1 to 2) and word-shape n-grams (n = 1 to 3) of each text.

    A shape encodes a word's character classes and whether it repeats the previous word, so it generalises to unseen words.
    """
    words, offsets = split_words(texts)
    word_ids = words.indices.to_numpy()
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    char_classes = np.ones(256, np.uint64)
    for bit, characters in enumerate(
        [ascii_lowercase, ascii_uppercase, digits, *punctuation], start=1
    ):
        char_classes[list(characters.encode())] = 1 << bit
    vocab_bytes, byte_offsets = flatten_bytes(words.dictionary)
    shapes = np.bitwise_or.reduceat(
        np.append(char_classes[vocab_bytes], np.uint64(0)), byte_offsets[:-1]
    )[word_ids]
    shapes[1:][
        (word_ids[1:] == word_ids[:-1]) & (row_ids[1:] == row_ids[:-1])
    ] |= np.uint64(1 << 63)

    keys = []
    for tokens, max_n in ((hash_strings(words.dictionary)[word_ids], 2), (shapes, 3)):
        for n in range(1, max_n + 1):
            features = mix_hashes(rolling_hashes(tokens, n)) >> (64 - FEATURE_BITS)
            start_row_ids = row_ids[: len(features)]
            keys.append(
                (start_row_ids << FEATURE_BITS | features)[
                    start_row_ids == row_ids[n - 1 :]
                ]
            )
    keys = sorted_unique(np.concatenate(keys))
    row_offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint64) << FEATURE_BITS
    )
    return pa.ListArray.from_arrays(
        row_offsets, (keys & np.uint64(_NUM_FEATURES - 1)).astype(np.int32)
    )


def _log_count_ratios(examples: DataFrame, min_doc_freq: int = 2) -> np.ndarray:
    """Compute each n-gram's smoothed positive-to-negative log-count ratio, or 0 if it is below ``min_doc_freq``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2 * _NUM_FEATURES)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            ngrams = extract_ngram_features(chunk["text"])
            labels = chunk["good"].to_numpy(zero_copy_only=False)
            flat_indices = (
                labels[pc.list_parent_indices(ngrams).to_numpy()] * _NUM_FEATURES
                + ngrams.flatten().to_numpy()
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
        return counts.reshape(2, _NUM_FEATURES)

    neg_counts, pos_counts = aggregate_arrays(
        examples.select("text", "good"), count_ngrams, (2, _NUM_FEATURES)
    )
    is_frequent = neg_counts + pos_counts >= min_doc_freq
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    neg_counts = neg_counts[is_frequent] + 1
    pos_counts = pos_counts[is_frequent] + 1
    ratios[is_frequent] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def _sample_examples(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample examples by lowest hash (``lot``) within both limits, and return their features in a single partition."""
    eligible = examples.filter(f"size <= {max_bytes}")
    candidates = (
        eligible.select("lot", "size")
        .distinct()
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
    )
    sampled_hashes = candidates["lot"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    sample = eligible.filter(
        f"lot <= {sampled_hashes[-1]}" if len(sampled_hashes) else "false"
    ).dropDuplicates(["lot"])
    features = with_computed_columns(
        sample,
        "text",
        lambda texts: {"ngrams": extract_ngram_features(texts)},
        "ngrams array<int>",
    )
    return (
        features.select("lot", "good", "calibrates", "ngrams")
        .repartition(1)
        .sortWithinPartitions("lot")
    )


def _fit_calibrated_svm(
    sample: Iterator[pa.RecordBatch], ratios: np.ndarray, cost: float
) -> np.ndarray:
    """Fit the SVM and return its weights, bias and calibration offset from ``_CALIBRATION_PRIOR`` as one array."""
    feature_indices = []
    labels = []
    calibration_batches = []
    for batch in sample:
        train_batch = batch.filter(pc.invert(batch["calibrates"]))
        feature_indices += [row.values.to_numpy() for row in train_batch["ngrams"]]
        labels += [
            1.0 if is_positive else -1.0
            for is_positive in train_batch["good"].to_pylist()
        ]
        calibration_batches.append(batch.filter(batch["calibrates"]))
    model = QualityModel(
        ratios,
        *dual_coordinate_descent(feature_indices, np.array(labels), ratios, cost),
    )
    calibration_set = pa.concat_batches(calibration_batches)
    platt_params = _fit_platt_scaling(
        model.margins(calibration_set["ngrams"]),
        np.where(calibration_set["good"], 1.0, -1.0),
    )
    return np.concatenate(
        [model.weights, [model.bias], np.subtract(platt_params, _CALIBRATION_PRIOR)]
    )


def dual_coordinate_descent(
    feature_indices: Sequence[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Minimise ``||w||^2 / 2 + cost * sum(hinge losses)``, one dual variable at a time. Labels must be -1 or 1."""
    scaled = [
        ratios[features] / max(np.linalg.norm(ratios[features]), 1e-12)
        for features in feature_indices
    ]
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for row in rng.permutation(len(labels)).tolist():
            features, values = feature_indices[row], scaled[row]
            gradient = labels[row] * (weights.take(features) @ values + bias) - 1
            # The bias is treated as the weight of an extra constant feature with value 1.
            step = (
                min(max(duals[row] - gradient / (values @ values + 1), 0), cost)
                - duals[row]
            )
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[row] += step
                weights[features] += step * labels[row] * values
                bias += step * labels[row]
        if max_violation < tolerance:
            break
    return weights, float(bias)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with a Gaussian prior at ``_CALIBRATION_PRIOR``, using a fixed upper bound on the Hessian."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.array(_CALIBRATION_PRIOR)
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    for _ in range(2000):
        params -= inv_hessian_bound @ (
            inputs.T @ (_sigmoid(inputs @ params) - (labels > 0))
            + params
            - _CALIBRATION_PRIOR
        )
    return float(params[0]), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
