"""Fine-tune saved networks with exact full-batch gradient steps, and compare or resume training runs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from modelmill.datasets import credit
from modelmill.functions.sql import literal, with_columns
from modelmill.models.network import Model
from modelmill.models.recipes import Optimizer, TrainingState, TrainingConfig
from modelmill.models.resuming import TrainingStates, train_resumably
from modelmill.models.shards import to_training_examples, sharded
from modelmill.models.storage import model_to_weights_df
from modelmill.models.training import train_full_batch, train_models
from modelmill.operators.cleaning import drop_incomplete
from modelmill.operators.sampling import stratified_split
from modelmill.operators.scaling import Scaler
from modelmill.sources.results import Results
from modelmill.workspace import run_in_parallel, create_local_df

_RESTART_SCHEMA = "epoch_no int, row_count bigint, after_restart boolean, straight_loss double, resumed_loss double"


def refine(
    examples_df: DataFrame,
    model: Model,
    model_name: str,
    optimizer: Optimizer,
    rate: float,
    steps: int,
    results: Results,
) -> DataFrame:
    """Run full-batch gradient steps, save the weights, and return the metrics per ``step_no``, starting at 0."""
    state = train_full_batch(examples_df, model, optimizer, rate, steps)
    results.write(
        "net_weights", model_to_weights_df(results.spark, state.model, model_name)
    )
    return state.history_table(results.spark).selectExpr(
        "epoch_no AS step_no", "row_count", "loss", "accuracy"
    )


def _filter_trainable_rows(accounts_df: DataFrame) -> DataFrame:
    return drop_incomplete(accounts_df, credit.FEATURES).filter(
        credit.HAS_BINARY_TARGET
    )


def compare_training_configs(
    accounts_df: DataFrame, configs: Sequence[TrainingConfig]
) -> DataFrame:
    """Train one credit default classifier per config on the same shards and return learning curves by ``optimizer``.

    The configs must share a schedule. All epochs since the last model averaging are evaluated together on all cores.
    """
    spark = accounts_df.sparkSession
    network = credit.CLASSIFIER.with_inputs(len(credit.FEATURES))
    split_df = stratified_split(
        _filter_trainable_rows(accounts_df), ["account_id"], credit.TARGET
    )
    scaler = Scaler.fit(split_df.filter("split_name = 'train'"), credit.FEATURES)
    examples_df = to_training_examples(
        split_df,
        ["account_id"],
        scaler.scaled_inputs(),
        credit.TARGET,
        "split_name = 'train'",
    )
    with sharded(examples_df, network, configs[0].replicas, resident=True) as shards:
        runs = train_models(
            shards, [config.new_model(network) for config in configs], configs
        )
    if None in runs:
        raise FloatingPointError(
            f"training diverged with {configs[runs.index(None)]}; lower the learning rate"
        )
    curve_dfs = [
        with_columns(run.history_table(spark), optimizer=literal(config.optimizer))
        for config, run in zip(configs, runs)
    ]
    return reduce(DataFrame.unionByName, curve_dfs)


def verify_training_resume(
    accounts_df: DataFrame, recipe: TrainingConfig, stop_after: int, results: Results
) -> DataFrame:
    """Train a credit default classifier with and without a restart, and return both losses for each epoch."""
    spark = results.spark
    network = credit.CLASSIFIER.with_inputs(len(credit.FEATURES))
    train_df = _filter_trainable_rows(accounts_df)
    run = partial(
        train_resumably,
        train_df,
        ["account_id"],
        credit.FEATURES,
        credit.TARGET,
        network,
    )
    # Share one scaler: separate fits could differ by floating-point error, which training would amplify.
    scaler = Scaler.fit(train_df, credit.FEATURES)

    def train_with_restart() -> TrainingState:
        run(
            recipe,
            TrainingStates.at(spark, results.path("states")),
            scaler=scaler,
            stop_after=stop_after,
        )
        return run(recipe, TrainingStates.at(spark, results.path("states")))[0]

    baseline, resumed = run_in_parallel(
        spark, lambda: run(recipe, None, scaler=scaler)[0], train_with_restart
    )
    losses = [
        (
            expected.epoch_no,
            expected.row_count,
            expected.epoch_no > stop_after,
            expected.loss,
            actual.loss,
        )
        for expected, actual in zip(baseline.history, resumed.history, strict=True)
    ]
    return create_local_df(spark, losses, _RESTART_SCHEMA)
