"""Test that each pipeline stage is applied to the output. The documents and the credential are synthetic."""

import re
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from modelmill.llm.queries import SCHEMAS, get_tokenizer_path
from modelmill.workspace import create_local_df, checkpoint_to_parquet
from tests.llm.support import collect_multiset, generate_text

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(60)}
JUNK_DOCS = {
    doc_id: generate_text(doc_id, 80).upper().replace(" ", "!! ")
    for doc_id in range(60, 90)
}
PLANTED_DOCS = {
    100: CLEAN_DOCS[1],
    101: f"{generate_text(101, 80)}\n{CLEAN_DOCS[2]} indeed",
    # Same words with different line breaks, which only document-level dedup can detect.
    102: CLEAN_DOCS[3].replace(" the ", "\nthe ").replace(" of ", "\nof "),
    103: f"{generate_text(103, 80)} token=madeUp12345",
    104: generate_text(104, 80).upper().replace(" ", "!! "),
    105: generate_text(105, 60_000),
    # Line dedup would leave a fragment of this near-duplicate.
    106: f"{CLEAN_DOCS[4]}\nthe end",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", None, len(text))
        for doc_id, text in (CLEAN_DOCS | JUNK_DOCS | PLANTED_DOCS).items()
    ]
    create_local_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), None) for doc_id in CLEAN_DOCS | JUNK_DOCS
    ]
    create_local_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_packed_sequences_decode_to_cleaned_texts(spark, folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    token_ids_by_doc = {}
    batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    pieces_df = corpus_pipeline.run(spark, folder)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == batch_bytes
    for piece in pieces_df.orderBy("piece").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    expected = CLEAN_DOCS | {
        101: generate_text(101, 80),
        103: f"{generate_text(103, 80)} [REDACTED]",
        105: PLANTED_DOCS[105],
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in token_ids_by_doc.items()
    } == expected


def test_stages_handle_edge_case_rows_and_column_collisions(spark, folder):
    rows = [
        (None, "no id", None, None, None),
        (200, None, None, None, None),
        (201, "", "en", "s", 0),
    ]
    rows += [(202, "said twice", "en", "s", 10)] * 2 + [
        (203, "no id\ntoken=madeUp12345", "en", "s", 23)
    ]
    docs_df = create_local_df(spark, rows, SCHEMAS["documents"])
    colliding_columns = [
        f"'x' AS {name}"
        for name in (
            "score",
            "predicted",
            "n_removed_lines",
            "kept",
            "n_secrets",
            "piece",
        )
    ]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = checkpoint_to_parquet(
            stage(spark, docs_df.selectExpr("*", *colliding_columns), folder)
        )
        assert docs_df.columns == COLUMNS
    assert collect_multiset(docs_df, *COLUMNS) == dict.fromkeys(
        [*rows[:4], (203, "[REDACTED]", "en", "s", 10)], 1
    )
    assert (
        pack_stage(spark, docs_df.selectExpr("*", *colliding_columns), folder).count()
        == 5
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, folder, stage):
    assert (
        stage(
            spark,
            checkpoint_to_parquet(create_local_df(spark, [], SCHEMAS["documents"])),
            folder,
        ).count()
        == 0
    )


def test_stage_releases_executor_memory_on_start(spark, folder, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "release_driver_memory", lambda _: None)
    docs_df = create_local_df(spark, [], SCHEMAS["documents"])
    weak_ref = spark._jvm.java.lang.ref.WeakReference(
        "made up and held by nothing else"
    )
    corpus_pipeline.mask_secrets(spark, docs_df, folder)
    assert weak_ref.get() is None


def test_readme_example_runs(spark, folder):
    readme = (
        Path(corpus_pipeline.__file__)
        .with_name("README.md")
        .read_text(encoding="utf-8")
    )
    (code,) = (
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if "modelmill.llm" in code
    )
    namespace = {"spark": spark}
    exec(code.replace("hdfs:///data/tables", folder), namespace)
    assert {row.doc_id for row in namespace["clean"].collect()} == {
        *CLEAN_DOCS,
        101,
        103,
        105,
    }
