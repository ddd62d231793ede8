"""Feature selection: prune correlated features, rank the rest by gain ratio and keep the top k."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from modelmill.operators.correlation import Pruning, compute_correlations
from modelmill.operators.rating import rank_features
from modelmill.workspace import create_local_df

_RANKING_SCHEMA = "feature string, dropped boolean, gain_ratio double, rating_no int, selected boolean"


@dataclass(frozen=True)
class SelectionConfig:
    """Feature selection settings for a dataset.

    ``columns`` are correlated in the given order. Those in ``protect`` are included in the correlations but are
    not candidate features. ``keys`` identify a row and break ties between equal values.
    """

    columns: Sequence[str]
    label: str
    keys: Sequence[str]
    max_correlation: float
    bins: int
    top: int
    keep_codes: bool = False
    protect: Sequence[str] = ()

    @property
    def features(self) -> list[str]:
        """The candidate feature columns."""
        return [name for name in self.columns if name not in self.protect]


@dataclass(frozen=True)
class SelectionResult:
    """The ``selected`` features, best first, with the full feature ranking and the pruning result."""

    selected: list[str]
    rating: DataFrame
    pruning: Pruning


def prune_features(df: DataFrame, config: SelectionConfig) -> Pruning:
    """Run only the correlation pruning step of feature selection."""
    return compute_correlations(df, config.columns).prune(
        config.max_correlation, config.protect
    )


def select_features(df: DataFrame, config: SelectionConfig) -> SelectionResult:
    """Run feature selection. ``df`` is scanned several times, so it should be cached or materialised."""
    return select_features_for_configs(df, [config])[0]


def select_features_for_configs(
    df: DataFrame, configs: Sequence[SelectionConfig]
) -> list[SelectionResult]:
    """Run ``select_features`` with shared scans for configs that differ only in ``max_correlation`` and ``top``.

    Feature scores are independent of each other, so the features retained at the highest threshold are scored once.
    """
    loosest_config = max(configs, key=lambda config: config.max_correlation)
    if any(
        replace(
            config,
            max_correlation=loosest_config.max_correlation,
            top=loosest_config.top,
        )
        != loosest_config
        for config in configs
    ):
        raise ValueError(
            "rules that are applied together may differ only in max_correlation and top"
        )
    base_pruning = prune_features(df, loosest_config)
    retained_features = base_pruning.kept(loosest_config.features)
    scores = rank_features(
        df,
        retained_features,
        loosest_config.label,
        loosest_config.keys,
        loosest_config.bins,
        loosest_config.keep_codes,
    )
    sorted_scores = sorted(
        scores.select("rating_no", "feature", "gain_ratio").collect()
    )

    def build_result(config: SelectionConfig) -> SelectionResult:
        pruning = base_pruning.before.prune(config.max_correlation, config.protect)
        remaining = [
            (feature, score)
            for _, feature, score in sorted_scores
            if feature not in pruning.dropped
        ]
        ranked_rows = [
            (feature, False, score, rank, rank <= config.top)
            for rank, (feature, score) in enumerate(remaining, start=1)
        ]
        dropped_rows = [(name, True, None, None, False) for name in pruning.dropped]
        ranking_df = create_local_df(
            df.sparkSession, ranked_rows + dropped_rows, _RANKING_SCHEMA
        )
        return SelectionResult(
            [feature for feature, _ in remaining[: config.top]], ranking_df, pruning
        )

    return list(map(build_result, configs))
