"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the table directory. All but the last return only
the columns of ``documents``. Texts are never truncated, and deduplication keeps the smallest ``doc_id`` among exact
or near duplicates. Handling of null, empty and duplicate rows is documented on the underlying operators; every stage
accepts an empty table.

Every stage first releases driver and executor memory held by earlier stages. It also lowers the session's Arrow batch
size and leaves it lowered, because its result is evaluated lazily; ``run`` restores that setting.
"""

from pyspark.sql import DataFrame, SparkSession

from modelmill.llm.line_dedup import dedup_lines
from modelmill.llm.memory import release_driver_memory, release_executor_memory
from modelmill.llm.ngram_join import drop_near_duplicates
from modelmill.llm.packing import pack_documents
from modelmill.llm.queries import (
    read_corpus_table,
    get_tokenizer_path,
    with_quality_scores,
)
from modelmill.llm.secret_scan import redact_secrets
from modelmill.workspace import Scratch, using_settings

# Jaccard similarity at or above which lines and documents are near duplicates.
MIN_JACCARD = 0.8
# Keep Arrow batches small: each is copied several times off-heap, while joins in other stages fill the heap.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    _configure_stage(spark)
    return _to_document_schema(
        with_quality_scores(spark, sf_dir, docs).filter("predicted = 1")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line.

    A document that loses all its words, or more than 80% of its characters, is a near duplicate of earlier text.
    It is dropped entirely, because later stages could not identify the remaining fragments as duplicates.
    """
    _configure_stage(spark)
    deduped_df = dedup_lines(
        _to_document_schema(docs).selectExpr("*", "length(text) AS chars_before"),
        MIN_JACCARD,
    )
    has_enough_text = rf"text RLIKE '\\S' AND chars_before - length(text) <= {MIN_JACCARD} * chars_before"
    return _to_document_schema(
        deduped_df.filter(f"n_removed_lines = 0 OR {has_enough_text}"),
        edited="n_removed_lines > 0",
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each near-duplicate cluster."""
    _configure_stage(spark)
    return _to_document_schema(
        drop_near_duplicates(docs, width=5, min_jaccard=MIN_JACCARD)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials."""
    _configure_stage(spark)
    return _to_document_schema(redact_secrets(docs), edited="n_secrets > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return their chunks, each with its token IDs and position in a packed sequence."""
    _configure_stage(spark)
    return pack_documents(docs, get_tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as run_scratch, using_settings(spark, _SMALL_ARROW_BATCH_CONF):
        for stage in upstream_stages:
            with Scratch(spark) as stage_scratch:
                docs = stage_scratch.keep(stage(spark, docs, sf_dir))
        return run_scratch.keep(final_stage(spark, docs, sf_dir))


def _configure_stage(spark: SparkSession) -> None:
    release_driver_memory(spark)
    release_executor_memory(spark)
    for key, value in _SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(key, value)


def _to_document_schema(rows: DataFrame, edited: str = "false") -> DataFrame:
    """Select the ``documents`` columns, recomputing ``n_chars`` for rows matching the ``edited`` predicate."""
    return rows.selectExpr(
        "doc_id",
        "text",
        "lang",
        "source",
        f"IF({edited}, length(text), n_chars) AS n_chars",
    )
