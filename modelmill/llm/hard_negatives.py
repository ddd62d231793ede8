"""Mine hard negatives for contrastive training: rows with a different label that score just below an anchor's positives.

Both positives and negatives are the top-k rows within a score range (a *window*). Each range is first searched with a
high threshold, which keeps the index small and leaves few candidate pairs to verify. Only ranges with fewer than k
hits are searched again, with progressively lower thresholds down to their lower bound.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from modelmill.functions.sql import quoted, with_columns
from modelmill.llm.integer_vectors import is_valid_vector, quantise
from modelmill.llm.threshold_join import find_top_k_hits
from modelmill.workspace import Scratch, checkpoint, checkpoint_to_parquet

# Successive search thresholds, interpolated between a range's lower bound (0) and its initial threshold (1).
THRESHOLD_STEPS = (1, 0.4, 0)

_UNBOUNDED = (1 << 63) - 1
_MAX_SQUARED_NORM = 1 << 62
_SQUARED_NORM_SQL = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
# Unique, and stable once the DataFrame is materialised.
_UNIQUE_ID_SQL = "monotonically_increasing_id()"


def mine_hard_negatives(
    vectors_df: DataFrame,
    is_anchor: str,
    num_positives: int = 5,
    num_negatives: int = 3,
    score_ratios: tuple[float, float] = (0.5, 0.95),
    scale: float = 256,
    key_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find exact (anchor, positive, hard negative) triplets for rows matching the SQL predicate ``is_anchor``.

    Each component x is quantised to floor(scale * x), and a row's score is its inner product with the anchor. Rows are
    ranked by descending score, then by key. An anchor's positives are the top ``num_positives`` rows with the same
    label and a different key. Each positive is paired with the top ``num_negatives`` rows that have a different label
    and score between the two ``score_ratios`` times the positive's score, inclusive. A positive that scores below zero
    therefore has no negatives. The result has anchor_id, positive_id, a one-based ``rank``, negative_id,
    positive_score and negative_score.

    Rows with a null key, label or vector, or with a null or non-finite component, are excluded. Shorter and empty
    vectors are zero-padded. Duplicate rows count once, while rows that share only a key count separately. A vector
    whose scores could overflow 64 bits raises an error. Empty input gives an empty result. Other columns are ignored.
    """
    min_ratio, max_ratio = (Fraction(str(ratio)) for ratio in score_ratios)
    if not 0 <= min_ratio < max_ratio <= 1 or min(num_positives, num_negatives) < 1:
        raise ValueError(
            "the shares must rise within 0 to 1, and at least one positive and one negative be wanted"
        )
    is_valid = f"{quoted(key_col)} IS NOT NULL AND {quoted(label_col)} IS NOT NULL AND {is_valid_vector(quoted(vector_col))}"
    quantised_df = vectors_df.filter(is_valid).selectExpr(
        f"bigint({quoted(key_col)}) AS id",
        f"{quoted(label_col)} AS label",
        f"{quantise(quoted(vector_col), scale)} AS vector",
        f"{is_anchor} AS is_anchor",
    )
    with Scratch(vectors_df.sparkSession) as scratch:
        corpus_df = checkpoint_to_parquet(
            _prune_candidates(
                quantised_df.drop("is_anchor"), max(num_positives + 1, num_negatives)
            )
        )
        anchors_df = with_columns(
            quantised_df.filter("is_anchor").drop("is_anchor").distinct(),
            probe_no=_UNIQUE_ID_SQL,
        )
        # Half the anchor's squared norm corresponds to a cosine similarity of 0.5 for vectors with the same norm.
        positive_ranges_df = with_columns(
            anchors_df,
            low="0L",
            start=f"bigint({_SQUARED_NORM_SQL} / 2)",
            high=f"{_UNBOUNDED}L",
        )
        pairs_df = _search_score_ranges(
            corpus_df, positive_ranges_df, num_positives, same_label=True
        )
        pairs_df = pairs_df.withColumnsRenamed(
            {"hit_id": "positive_id", "score": "positive_score"}
        ).drop("rank")
        negative_ranges_df = with_columns(
            pairs_df,
            low=_scale_positive_score(min_ratio, up=True),
            high=_scale_positive_score(max_ratio, up=False),
        )
        triplets_df = _search_score_ranges(
            corpus_df,
            with_columns(negative_ranges_df, start="high - (high - low) DIV 4"),
            num_negatives,
            False,
        )
        id_exprs = "id AS anchor_id", "positive_id", "rank", "hit_id AS negative_id"
        return scratch.keep(
            triplets_df.selectExpr(
                *id_exprs, "positive_score", "score AS negative_score"
            )
        )


def _prune_candidates(df: DataFrame, k: int) -> DataFrame:
    """Keep only rows that could rank in the top ``k`` for some anchor, sorted by label within each partition.

    Rows with the same label and vector always tie, so only their smallest ids can qualify. Spark applies the limit
    map-side before the shuffle, so a heavily duplicated vector does not cause partition skew.
    """
    overflow_check = f"assert_true({_SQUARED_NORM_SQL} < {_MAX_SQUARED_NORM}, 'scores could overflow; choose a smaller scale')"
    ranked_df = with_columns(
        df, place="dense_rank() OVER (PARTITION BY label, vector ORDER BY id)"
    )
    return (
        ranked_df.filter(f"place <= {k} AND {overflow_check} IS NULL")
        .drop("place")
        .distinct()
        .sortWithinPartitions("label")
    )


def _scale_positive_score(ratio: Fraction, up: bool) -> str:
    """Return SQL that multiplies ``positive_score`` by ``ratio`` in integer arithmetic, rounding up or down."""
    numerator, denominator = ratio.as_integer_ratio()
    return f"(CAST(positive_score AS DECIMAL(19)) * {numerator} + {denominator - 1 if up else 0}) DIV {denominator}"


def _search_score_ranges(
    corpus_df: DataFrame, ranges_df: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Join each score range [``low``, ``high``] to its top ``k`` hits, lowering the threshold from ``start``."""
    numbered_df = pending_df = checkpoint(
        with_columns(ranges_df, window_no=_UNIQUE_ID_SQL)
    )
    result_dfs = [
        numbered_df.limit(0).selectExpr(
            "window_no", "0L AS hit_id", "0L AS score", "0 AS rank"
        )
    ]
    for step in THRESHOLD_STEPS:
        probes_df = with_columns(
            pending_df, threshold=f"low + bigint((start - low) * {step}D)"
        )
        if (hits_df := find_top_k_hits(corpus_df, probes_df, k, same_label)) is None:
            break
        if step:
            completed_df = hits_df.filter(f"rank = {k}").select("window_no")
            hits_df = hits_df.join(completed_df, "window_no", "semi")
            pending_df = checkpoint(pending_df.join(completed_df, "window_no", "anti"))
        result_dfs.append(hits_df)
    return numbered_df.join(
        reduce(DataFrame.unionByName, result_dfs), "window_no"
    ).drop("window_no")
