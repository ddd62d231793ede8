"""Rule-based URL filtering with a fallback to the likelihood ratio of two character-level language models.

Only built-in DataFrame and SQL functions are used.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.sql import aggregate, literal, quoted, with_columns
from modelmill.llm.expressions import ascii_lower, unique_column_name, expand_struct
from modelmill.operators.joins import Lookup
from modelmill.workspace import Scratch, spread, checkpoint_to_parquet

VERDICTS = ("allow", "block")
# Uniform character probability that the lowest-order model backs off to.
_BASE_PROBABILITY = 1 / 256
# Sentinel characters marking the start and end of a URL.
_START, _END = "\x02", "\x03"
# Variance floor that keeps the calibration finite when scores are constant within each class.
_MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def match_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict`` (null if no match).

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty if the URL is null or has no
    ``://``. Ties between rules of equal length are broken by list order.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(
            f"a verdict is one of {VERDICTS}, not {sorted(invalid_verdicts)}"
        )
    host, path = (
        f"coalesce(regexp_extract({quoted(url_col)}, '://([^/?#]*)([^?#]*)', {group}), '')"
        for group in (1, 2)
    )
    parsed_df = with_columns(pages_df, host=ascii_lower(host), path=path)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))

    def build_first_match_expr(values: list[str]) -> str:
        conditions = (
            f"endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)})"
            for rule in sorted_rules
        )
        branches = (
            f"IF({condition}, {literal(value)}, NULL), "
            for condition, value in zip(conditions, values)
        )
        return f"coalesce({''.join(branches)}string(NULL))"

    return with_columns(
        parsed_df,
        rule=build_first_match_expr([rule.host + rule.path for rule in sorted_rules]),
        verdict=build_first_match_expr([rule.verdict for rule in sorted_rules]),
    )


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    examples_df: DataFrame | None = None,
    order: int = 4,
    block_threshold: float = 0.9,
    url_col: str = "url",
) -> DataFrame:
    """Assign each URL the verdict of its matching rule, falling back to models trained on the labelled URLs.

    Labels come from rule matches and the optional ``examples_df`` (url, verdict). Adds the ``match_rules`` columns,
    plus ``log_ratio`` and ``block_probability`` from ``score_urls``. The models block a URL when its probability is at
    least ``block_threshold``.

    Null URLs are scored as empty strings, and long URLs are never truncated. URLs are deduplicated before training, so
    duplicate rows get the same verdict and do not bias the models. Rows of a heavily skewed URL are distributed across
    tasks. Empty input gives empty output. Existing columns are preserved unless an added column has the same name, in
    which case they are overwritten.
    """
    join_key = unique_column_name(pages_df, "url")
    scores_col = unique_column_name(pages_df, "scores")
    with_rules_df = match_rules(
        with_columns(pages_df, **{join_key: f"coalesce({quoted(url_col)}, '')"}),
        rules,
        join_key,
    )
    urls_df = with_rules_df.selectExpr(f"{join_key} AS url", "verdict")
    if examples_df is not None:
        urls_df = urls_df.union(examples_df.selectExpr("coalesce(url, '')", "verdict"))
    scores_df = score_urls(urls_df, order).selectExpr(
        f"url AS {join_key}", f"struct(log_ratio, block_probability) AS {scores_col}"
    )
    scored_df = expand_struct(
        Lookup.of_stored(scores_df).attach(with_rules_df, [join_key], "left"),
        F.col(scores_col),
    ).drop(join_key, scores_col)
    model_verdict = (
        f"IF(block_probability >= {literal(block_threshold)}, 'block', 'allow')"
    )
    return with_columns(scored_df, verdict=f"coalesce(verdict, {model_verdict})")


def score_urls(
    urls_df: DataFrame, order: int = 4, calibration_share: float = 0.2
) -> DataFrame:
    """Score each distinct URL in ``urls_df`` (url, nullable verdict) using one Markov model per verdict.

    ``log_ratio`` is the per-character log-likelihood under the block model minus that under the allow model. A
    fraction of the labelled URLs is held out from training to calibrate this ratio into ``block_probability``, which
    is null unless the holdout set contains both verdicts. A URL labelled with both verdicts is treated as blocked.
    """
    is_held_out = f"pmod(xxhash64(url), 1000) < {1000 * calibration_share}"
    with Scratch(urls_df.sparkSession) as scratch:
        deduped_df = checkpoint_to_parquet(
            with_columns(
                aggregate(urls_df, ["url"], "max(verdict) AS verdict"),
                held_out=is_held_out,
            )
        )
        scored_df = checkpoint_to_parquet(_with_log_ratio(deduped_df, order))
        probability_expr = _calibration_expr(scored_df.filter("held_out"))
        return scratch.keep(
            scored_df.selectExpr(
                "url", "log_ratio", f"{probability_expr} AS block_probability"
            )
        )


def _with_log_ratio(deduped_df: DataFrame, order: int) -> DataFrame:
    """Train both models on the checkpointed URLs that are labelled and not ``held_out``, then score every URL."""
    # Use a digest as the join key to avoid copying the full URL once per character.
    keyed_df = with_columns(deduped_df, digest="unhex(md5(url))")
    chars_expr = f"split({literal(_START * order)} || url || {literal(_END)}, '')"
    ngrams_expr = f"transform(sequence(1, size(chars) - {order}), at -> array_join(slice(chars, at, {order + 1}), ''))"
    ngrams_df = with_columns(
        with_columns(spread(keyed_df, "digest"), chars=chars_expr),
        gram=f"explode({ngrams_expr})",
    )
    count_exprs = (
        f"count_if(verdict = '{verdict}' AND NOT held_out) AS n_{verdict}"
        for verdict in VERDICTS
    )
    ratio_lookup = Lookup.of(
        _compute_ngram_log_ratios(
            checkpoint_to_parquet(aggregate(ngrams_df, ["gram"], *count_exprs)), order
        )
    )
    ngram_scores_df = ratio_lookup.attach(ngrams_df.select("digest", "gram"), ["gram"])
    return keyed_df.join(
        aggregate(ngram_scores_df, ["digest"], "round(avg(log_ratio), 9) AS log_ratio"),
        "digest",
    ).drop("digest")


def _compute_ngram_log_ratios(ngram_counts_df: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character given its context.

    Witten-Bell smoothing interpolates all context lengths, weighting each by how predictive it is. Unseen contexts
    get zero weight, so the effective model order varies per character.
    """
    suffixes_df = with_columns(
        ngram_counts_df,
        ending=f"explode(transform(sequence(1, {order + 1}), n -> right(gram, n)))",
    )
    suffix_counts_df = aggregate(
        suffixes_df,
        ["ending"],
        *(f"sum(n_{verdict}) AS n_{verdict}" for verdict in VERDICTS),
    )
    # Each window partition has at most one row per character of the alphabet.
    context_window = "OVER (PARTITION BY left(ending, length(ending) - 1))"
    stats_fields = ", ".join(
        f"struct(n_{verdict} AS seen, sum(n_{verdict}) {context_window} AS total, "
        f"count_if(n_{verdict} > 0) {context_window} AS kinds) AS {verdict}"
        for verdict in VERDICTS
    )
    level_lookup = Lookup.of(
        suffix_counts_df.selectExpr(
            "ending", f"struct(length(ending) AS length, {stats_fields}) AS level"
        )
    )
    joined_df = level_lookup.attach(suffixes_df.select("gram", "ending"), ["ending"])
    levels_df = aggregate(
        joined_df, ["gram"], "sort_array(collect_list(level)) AS levels"
    )
    smoothing_lambda = "(shorter, e) -> IF(e.total = 0, shorter, (e.seen + e.kinds * shorter) / (e.total + e.kinds))"
    allow_prob, block_prob = (
        f"aggregate(levels.{verdict}, {literal(_BASE_PROBABILITY)}, {smoothing_lambda})"
        for verdict in VERDICTS
    )
    return levels_df.selectExpr(
        "gram", f"ln({block_prob}) - ln({allow_prob}) AS log_ratio"
    )


def _calibration_expr(holdout_df: DataFrame) -> str:
    """Build a logistic SQL expression over ``log_ratio``: the posterior for two Gaussians with pooled variance."""
    moment_exprs = (
        "count(*) AS n",
        "avg(log_ratio) AS mean",
        "var_pop(log_ratio) AS variance",
    )
    class_stats = aggregate(
        holdout_df.filter(F.col("verdict").isin(*VERDICTS)), ["verdict"], *moment_exprs
    ).collect()
    if len(class_stats) < len(VERDICTS):
        return "double(NULL)"
    allowed, blocked = sorted(class_stats)
    pooled_variance = (allowed.n * allowed.variance + blocked.n * blocked.variance) / (
        allowed.n + blocked.n
    )
    slope = max(0.0, blocked.mean - allowed.mean) / max(pooled_variance, _MIN_VARIANCE)
    intercept = (
        math.log(blocked.n / allowed.n) - slope * (allowed.mean + blocked.mean) / 2
    )
    return f"round(1 / (1 + exp(-({literal(slope)} * log_ratio + {literal(intercept)}))), 9)"
