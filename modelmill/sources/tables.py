"""Input table schemas and readers. A table ``name`` is stored as the file or directory ``name.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = (
    "line_id bigint, file_name string, received_at timestamp, line_text string"
)

SCHEMAS = {
    "wine_lines": _LINES_SCHEMA,
    "wine_samples": """
        sample_id bigint, winery_id bigint, measured_at timestamp, fixed_acidity double, volatile_acidity double,
        citric_acid double, residual_sugar double, chlorides double, free_sulfur_dioxide double,
        total_sulfur_dioxide double, density double, ph double, sulphates double, alcohol double, quality int,
        color int""",
    "credit_lines": _LINES_SCHEMA,
    "credit_accounts": """
        account_id bigint, branch_id bigint, exported_at timestamp, limit_bal double, sex int, education int,
        marriage int, age int, pay_0 int, pay_2 int, pay_3 int, pay_4 int, pay_5 int, pay_6 int,
        bill_amt1 double, bill_amt2 double, bill_amt3 double, bill_amt4 double, bill_amt5 double, bill_amt6 double,
        pay_amt1 double, pay_amt2 double, pay_amt3 double, pay_amt4 double, pay_amt5 double, pay_amt6 double,
        default_next_month int""",
    "idx_files": "file_path string, scanner_id bigint, received_at timestamp, file_bytes binary",
    "digit_rows": "image_id bigint, writer_id bigint, pixels array<smallint>, digit_text string",
    "eval_log": """
        entry_id bigint, run_id bigint, epoch_no int, split_name string, logged_at timestamp, actual int,
        probability double, logits array<float>, estimate double""",
    "eval_runs": "run_id bigint, task_kind string, optimizer string, batch_size int, epochs int, learning_rate double",
    "net_weights": """
        model_name string, tensor_name string, shape array<int>, weights array<double>, architecture string""",
    "model_scalers": "model_name string, feature string, input_no int, mean_value double, std_value double",
    "tree_nodes": "node_id bigint, feature string, threshold double, left_id bigint, right_id bigint, leaf_class int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read a table's existing and new files as a stream. Fails if the table does not exist."""
    schema = read_table(spark, data_dir, name).schema
    # The streaming file source rejects a path to a single file, but accepts a glob matching a file or a directory.
    path_glob = f"{data_dir}/{name}[.]parquet"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path_glob)
    )
