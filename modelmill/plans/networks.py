"""Queries for batch inference with the stored dense networks, and for training and fine-tuning networks."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.datasets import credit, digits
from modelmill.functions.sql import literal
from modelmill.jobs import retraining
from modelmill.jobs.digits import fine_tune, sweep_rates
from modelmill.models.shards import to_training_examples
from modelmill.operators.metrics import binary_metrics, regression_metrics
from modelmill.plans.inputs import (
    load_wines_with_quality_class,
    load_labelled_flat_images,
    load_stored_credit_model,
    load_stored_image_model,
    load_stored_wine_model,
)
from modelmill.sources.results import Results
from modelmill.sources.tables import read_table


def credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's probability of default and its class; null where an input is missing."""
    predictions = load_stored_credit_model(spark, data_dir).classify(
        read_table(spark, data_dir, "credit_accounts")
    )
    return predictions.select("account_id", "probability", "prediction")


def wine_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each wine sample's quality in points; null where an input is missing."""
    predictions = load_stored_wine_model(spark, data_dir).estimate(
        read_table(spark, data_dir, "wine_samples")
    )
    return predictions.select("sample_id", "estimate")


def branch_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored credit default classifier's accuracy, F1 and log loss per branch."""
    model = load_stored_credit_model(spark, data_dir)
    accounts = (
        read_table(spark, data_dir, "credit_accounts")
        .filter(credit.HAS_BINARY_TARGET)
        .filter(model.can_score())
    )
    scores = binary_metrics(model.classify(accounts), ["branch_id"], credit.TARGET)
    return scores.select("branch_id", "row_count", "accuracy", "f1_score", "log_loss")


def winery_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored regressor's MSE, RMSE, MAE and R2 per winery."""
    model = load_stored_wine_model(spark, data_dir)
    predictions = model.estimate(
        load_wines_with_quality_class(spark, data_dir, model.scaler.inputs)
    )
    return regression_metrics(predictions, ["winery_id"], actual="quality")


def credit_warm_start(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Run ten full-batch gradient descent steps from the stored classifier, reporting loss and accuracy after each."""
    pretrained = load_stored_credit_model(spark, data_dir)
    accounts = read_table(spark, data_dir, "credit_accounts").filter(
        credit.HAS_BINARY_TARGET
    )
    examples = pretrained.examples(accounts, ["account_id"], credit.TARGET)
    results = Results.at(spark, results_dir, "credit_warm_start")
    return retraining.refine(
        examples,
        pretrained.model,
        "credit_mlp",
        "sgd",
        rate=0.01,
        steps=10,
        results=results,
    )


def wine_warm_start_adam(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Run ten full-batch Adam steps from the stored regressor, reporting loss and RMSE after each."""
    pretrained = load_stored_wine_model(spark, data_dir)
    examples = pretrained.examples(
        read_table(spark, data_dir, "wine_samples"), ["sample_id"], "quality"
    )
    results = Results.at(spark, results_dir, "wine_warm_start_adam")
    history = retraining.refine(
        examples,
        pretrained.model,
        "wine_mlp",
        "adam",
        rate=0.001,
        steps=10,
        results=results,
    )
    _, std = pretrained.scaler.moments["quality"]
    return history.selectExpr(
        "step_no", "row_count", "loss", f"sqrt(loss) * {literal(std)} AS rmse"
    )


def small_cnn_warm_start(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Run five full-batch gradient descent steps from the stored small CNN, reporting loss after each."""
    model = load_stored_image_model(spark, data_dir, digits.SMALL_CNN)
    examples = to_training_examples(
        load_labelled_flat_images(spark, data_dir), ["image_id"], "pixels", "digit"
    )
    results = Results.at(spark, results_dir, "small_cnn_warm_start")
    history = retraining.refine(
        examples,
        model,
        digits.SMALL_CNN.name,
        "sgd",
        rate=0.001,
        steps=5,
        results=results,
    )
    return history.selectExpr("step_no", "row_count AS image_count", "loss")


def lenet5_fine_tune(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Fine-tune the stored LeNet-5 on the IDX files for five epochs, with baseline and per-epoch train/test metrics."""
    results = Results.at(spark, results_dir, "lenet5_fine_tune")
    model = load_stored_image_model(spark, data_dir, digits.LENET5)
    history = fine_tune(
        read_table(spark, data_dir, "idx_files"), results, digits.LENET5, model
    )
    return history.withColumnRenamed("row_count", "image_count")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the learning curves of the SGD and Adam credit default classifiers on the same train/test split."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    curves = retraining.compare_training_configs(
        accounts, [credit.SGD_TRAINING_CONFIG, credit.ADAM_TRAINING_CONFIG]
    )
    return curves.select(
        "optimizer", "epoch_no", "split_name", "row_count", "loss", "accuracy"
    )


def training_resume(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compare the losses of an uninterrupted training run with one that is stopped after epoch 20 and resumed."""
    results = Results.at(spark, results_dir, "training_resume")
    accounts = read_table(spark, data_dir, "credit_accounts")
    return retraining.verify_training_resume(
        accounts, credit.ADAM_TRAINING_CONFIG, stop_after=20, results=results
    )


def small_cnn_rate_sweep(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train the small CNN on all IDX files at three learning rates, then flag and save the best model."""
    results = Results.at(spark, results_dir, "small_cnn_rate_sweep")
    return sweep_rates(
        read_table(spark, data_dir, "idx_files"),
        results,
        digits.SMALL_CNN,
        [0.001, 0.01, 0.1],
    )
