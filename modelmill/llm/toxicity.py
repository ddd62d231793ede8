"""Toxicity classification using a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so an insult combined with a group name can score
higher than the two do separately. Term statistics use all labelled documents, weights are fitted on a bounded
sample, and the driver holds only the model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.matrices import flatten_column
from modelmill.functions.sql import aggregate, quoted, with_columns
from modelmill.llm import factorization
from modelmill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    hash_strings,
    cache_per_worker,
    split_words,
    with_computed_columns,
)
from modelmill.llm.factorization import SparseRows
from modelmill.operators.joins import Lookup
from modelmill.operators.partials import aggregate_arrays
from modelmill.workspace import (
    SHUFFLE_CLEANUP_CONF,
    Scratch,
    cached,
    using_settings,
    checkpoint_to_parquet,
)

# Words at least this long also emit a prefix of this length, a stem shared with their inflections.
STEM_LENGTH = 5
# Minimum G statistic against the label for a term to be informative. About one in a million reaches it by chance.
INFORMATIVE_TERM_THRESHOLD = 24.0
MIN_DOCUMENT_FREQUENCY = 3

# Maps non-alphanumeric ASCII characters to spaces.
_SEPARATOR_TO_SPACE_TABLE = np.array(
    [
        code if code > 127 or chr(code) in ascii_letters + digits else 32
        for code in range(256)
    ],
    "u1",
)
_SLICE_ROWS = 1024
_TERMS_SCHEMA = "terms array<int>, counts array<int>"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Model size and training hyperparameters.

    The vocabulary holds up to ``max_terms`` terms, informative ones first and then the most frequent, each with
    ``factors`` latent factors. ``replicas`` model copies run Adagrad in parallel, one per task, and are merged after
    each of the ``epochs``. Above ``max_examples`` labelled texts, they share a sample of about that size, selected by
    text hash; raise ``replicas`` and ``max_examples`` together to train on more data. ``factor_penalty`` is the L2
    penalty on the factors used by each batch.
    """

    max_terms: int = 1 << 14
    max_examples: int = 250_000
    factors: int = 8
    replicas: int = 4
    epochs: int = 5
    batch_size: int = 16
    weight_rate: float = 1.0
    factor_rate: float = 0.2
    factor_penalty: float = 0.01
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Term hashes in ascending order, with a ``telling`` mask that marks the informative terms."""

    hashes: np.ndarray
    telling: np.ndarray

    def encode(self, terms: pa.ListArray, counts: pa.ListArray) -> SparseRows:
        """Build sparse feature rows from a constant bias feature and the in-vocabulary terms.

        Informative terms are weighted by the square root of their count, so a few insults are not diluted in a long
        text. The remaining terms are scaled to unit L2 norm, so their interactions do not grow with text length.
        """
        hashes = terms.flatten().to_numpy()
        row_ids = pc.list_parent_indices(terms).to_numpy()
        term_ids = pc.index_in(hashes, pa.array(self.hashes)).fill_null(-1).to_numpy()
        in_vocab = term_ids >= 0
        term_ids = term_ids[in_vocab]
        row_ids = row_ids[in_vocab]
        term_counts = counts.flatten().to_numpy()[in_vocab]
        is_informative = self.telling[term_ids]
        num_uninformative = np.bincount(row_ids[~is_informative], minlength=len(terms))
        values = np.sqrt(
            np.where(
                is_informative,
                term_counts,
                1 / np.maximum(1, num_uninformative[row_ids]),
            )
        ).astype(np.float32)
        term_offsets = np.searchsorted(row_ids, np.arange(len(terms)))
        row_offsets = term_offsets + np.arange(len(terms))
        return SparseRows(
            row_offsets,
            np.insert(term_ids + 1, term_offsets, 0),
            np.insert(values, term_offsets, 1),
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A vocabulary and the factorization machine parameters for its features."""

    vocabulary: Vocabulary
    parameters: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return factorization.probabilities(
            self.parameters, self.vocabulary.encode(**hashed_terms(texts))
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full text of the documents labelled 0 or 1 in ``labels`` (key, label).

    Null keys, other label values and other columns are ignored. Null text is treated as empty. Identical texts are
    deduplicated into one example with the majority label; ties are dropped. With no labels, every score is 0.5.
    Eager shuffle file cleanup is enabled on the session during the call.
    """
    spark = documents.sparkSession
    votes_df = labels.selectExpr(
        f"{quoted(key)} AS id", f"int({quoted(label)}) AS label"
    )
    votes_df = aggregate(
        votes_df.filter("id IS NOT NULL AND label IN (0, 1)"),
        ["id"],
        "sum(2 * label - 1) AS votes",
    )
    texts_df = documents.selectExpr(
        f"{quoted(key)} AS id", f"coalesce({quoted(text)}, '') AS text"
    )
    with Scratch(spark):
        with using_settings(spark, SHUFFLE_CLEANUP_CONF):
            examples_df = _deduplicate_examples(
                Lookup.of(votes_df).attach(texts_df, ["id"])
            )
            total, num_toxic = examples_df.selectExpr(
                "count(*)", "count_if(toxic = 1)"
            ).first()
            vocabulary = _build_vocabulary(
                examples_df, total, num_toxic, training.max_terms
            )
        sampled_df = examples_df.filter(
            f"pmod(xxhash64({training.seed}, lot), {max(1, total)}) < {training.max_examples}"
        )
        return ToxicityModel(vocabulary, _trained(sampled_df, vocabulary, training))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``, else 0) columns.

    Texts are scored in full, without a shuffle; null or empty texts use only the bias. Duplicate rows get identical
    scores and empty input gives empty output. Other columns pass through unless overwritten by an output column.
    """
    get_model = cache_per_worker(documents.sparkSession, lambda: model)

    def score_batch(texts: pa.Array) -> dict:
        scores = get_model().scores(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_computed_columns(
        documents, text, score_batch, "score double, predicted int"
    )


def hashed_terms(texts: pa.Array) -> dict[str, pa.ListArray]:
    """Return each text's distinct ``terms`` as 32-bit hashes, along with their ``counts``.

    Terms are lowercased runs of Unicode letters and digits, plus the stems of longer words.
    """
    data, offsets = flatten_bytes(texts)
    cleaned = unflatten_bytes(_SEPARATOR_TO_SPACE_TABLE[data], offsets).view(
        pa.large_string()
    )
    words, word_offsets = split_words(
        pc.replace_substring_regex(cleaned, r"[^\pL\pM\pN ]", " ")
    )
    lowercased = pc.utf8_lower(words.dictionary)
    word_ids = words.indices.to_numpy()
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << 32, np.diff(word_offsets)
    )
    stems = pc.utf8_slice_codeunits(lowercased, 0, STEM_LENGTH).dictionary_encode()
    stem_hashes = (~hash_strings(stems.dictionary) >> 32)[stems.indices.to_numpy()]
    has_stem = (pc.utf8_length(lowercased).to_numpy() >= STEM_LENGTH)[word_ids]
    keys = np.concatenate(
        [
            row_prefixes | (hash_strings(lowercased) >> 32)[word_ids],
            (row_prefixes | stem_hashes[word_ids])[has_stem],
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    row_offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint64) << 32
    )
    columns = {"terms": keys, "counts": counts}
    return {
        name: pa.ListArray.from_arrays(row_offsets, values.astype(np.int32))
        for name, values in columns.items()
    }


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Return one row per distinct text with its hash (``lot``), terms, counts and majority ``toxic`` label."""
    terms_df = with_computed_columns(labelled, "text", hashed_terms, _TERMS_SCHEMA)
    id_exprs = "xxhash64(text) AS lot", "monotonically_increasing_id() AS row_no"
    terms_df = checkpoint_to_parquet(
        terms_df.selectExpr(*id_exprs, "votes", "terms", "counts")
    )
    grouped_df = aggregate(
        terms_df,
        ["lot"],
        "min(row_no) AS first",
        "sum(votes) AS all_votes",
        "count(*) > 1 AS copied",
    )
    deduped_df = (
        Lookup.of(grouped_df.filter("copied"))
        .attach(terms_df, ["lot"], "left")
        .filter("first IS NULL OR first = row_no")
    )
    majority_df = with_columns(deduped_df, votes="coalesce(all_votes, votes)").filter(
        "votes != 0"
    )
    return majority_df.selectExpr("lot", "terms", "counts", "int(votes > 0) AS toxic")


def _build_vocabulary(
    examples: DataFrame, total: int, num_toxic: int, size: int
) -> Vocabulary:
    """Compute per-class document frequencies and select informative terms first, then the most frequent ones."""
    occurrences_df = examples.selectExpr("explode(terms) AS term", "toxic")
    doc_freq_df = aggregate(
        occurrences_df, ["term"], "count(*) AS n", "sum(toxic) AS k"
    ).filter(f"n >= {MIN_DOCUMENT_FREQUENCY}")

    def sum_xlogx(*counts: object) -> str:
        return " + ".join(f"({count}) * ln(greatest(1, {count}))" for count in counts)

    cells_expr = sum_xlogx(
        "k", "n - k", f"{num_toxic} - k", f"{total - num_toxic} - n + k", total
    )
    g_statistic = f"2 * ({cells_expr} - ({sum_xlogx('n', f'{total} - n', num_toxic, total - num_toxic)}))"
    scored_df = with_columns(
        doc_freq_df,
        evidence=f"IF({g_statistic} >= {INFORMATIVE_TERM_THRESHOLD}, {g_statistic}, 0)",
    )
    top_terms = (
        scored_df.orderBy(scored_df.evidence.desc(), scored_df.n.desc(), "term")
        .limit(size)
        .toArrow()
        .sort_by("term")
    )
    return Vocabulary(
        top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy() > 0
    )


def _trained(
    examples: DataFrame, vocabulary: Vocabulary, training: ToxicityTrainingConfig
) -> np.ndarray:
    """Partition the encoded examples across replicas once, sorted by text hash, and train for all epochs."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + _SLICE_ROWS]
            for batch in batches
            for i in range(0, len(batch), _SLICE_ROWS)
        ):
            row_offsets, *flat_arrays = vocabulary.encode(
                chunk["terms"], chunk["counts"]
            )
            list_arrays = (
                pa.ListArray.from_arrays(np.append(row_offsets, len(values)), values)
                for values in flat_arrays
            )
            yield pa.record_batch(
                [chunk["lot"], chunk["toxic"], *list_arrays],
                ["lot", "toxic", "inputs", "values"],
            )

    encoded_df = examples.mapInArrow(
        encode_partition, "lot long, toxic int, inputs array<int>, values array<float>"
    )
    partitioned_df = encoded_df.repartitionById(
        training.replicas, F.expr(f"int(pmod(lot, {training.replicas}))")
    )
    parameters = factorization.init_parameters(
        1 + len(vocabulary.hashes), training.factors, training.seed
    )
    accumulator = np.ones_like(parameters)
    with cached(partitioned_df.sortWithinPartitions("lot")) as shards_df:
        for epoch_no in range(training.epochs):
            train_epoch = partial(
                _train_replica_epoch,
                start=parameters,
                squares=accumulator,
                epoch_no=epoch_no,
                training=training,
            )
            weighted_deltas, squared_grads = aggregate_arrays(
                shards_df, train_epoch, (2, *parameters.shape), tasks=training.replicas
            )
            # Weight each replica by its squared gradients, so updates to a rare term seen by only one are not diluted
            # (Agarwal, Chapelle, Dudik and Langford 2014).
            parameters = (
                parameters
                + weighted_deltas / np.where(squared_grads > 0, squared_grads, 1)
            ).astype(np.float32)
            accumulator = (accumulator + squared_grads / training.replicas).astype(
                np.float32
            )
    return parameters


def _train_replica_epoch(
    batches: Iterator[pa.RecordBatch],
    start: np.ndarray,
    squares: np.ndarray,
    epoch_no: int,
    training: ToxicityTrainingConfig,
) -> np.ndarray:
    """Run one Adagrad epoch on a shard. Return the weighted parameter delta and its weights (new squared gradients)."""
    parameters = start.copy()
    squared_grads = np.zeros_like(start)
    batch_size = training.batch_size
    is_factor = np.arange(start.shape[1]) > 0
    learning_rates = np.where(
        is_factor, training.factor_rate, training.weight_rate
    ).astype(np.float32)
    penalties = np.float32(training.factor_penalty) * is_factor
    rng = np.random.default_rng([training.seed, epoch_no])
    for batch in batches:
        (feature_ids, offsets), (values, _) = flatten_column(
            batch["inputs"]
        ), flatten_column(batch["values"])
        minibatches = SparseRows(offsets[:-1], feature_ids, values).batches(batch_size)
        targets = batch["toxic"].to_numpy()
        for idx in rng.permutation(len(minibatches)):
            active_ids, grads = factorization.compute_gradient(
                parameters,
                minibatches[idx],
                targets[idx * batch_size : (idx + 1) * batch_size],
            )
            active_params = parameters.take(active_ids, axis=0)
            grads += penalties * active_params
            squared_grads[active_ids] = running_sum = (
                squared_grads.take(active_ids, axis=0) + grads * grads
            )
            parameters[active_ids] = active_params - learning_rates * grads / np.sqrt(
                squares.take(active_ids, axis=0) + running_sum
            )
    return np.stack([squared_grads * (parameters - start).astype(float), squared_grads])
