"""Queries that run the corpus operators with production settings, given a Spark session and a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.sql import literal
from modelmill.llm.byte_bpe import ByteBpe, encode_documents
from modelmill.llm.chat_format import (
    to_reply_chains,
    format_reply_trees,
    parse_conversations,
)
from modelmill.llm.embedding_dedup import cluster_similar_vectors
from modelmill.llm.hard_negatives import mine_hard_negatives
from modelmill.llm.line_dedup import dedup_lines
from modelmill.llm.ngram_join import join_similar_documents
from modelmill.llm.packing import compute_packing_layout
from modelmill.llm.quality_classifier import fit_quality_model, score_quality
from modelmill.llm.quality_rules import BASE_RULES, apply_quality_rules
from modelmill.llm.secret_scan import DETECTORS, scan_secrets
from modelmill.llm.toxicity import fit_toxicity_model, score_toxicity
from modelmill.llm.url_filter import UrlRule, filter_urls
from modelmill.llm.whitening import fit_whitening, covariance_identity_error, whiten
from modelmill.workspace import spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Selects the 20% test split, whose labels are excluded from classifier training.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
MIN_QUALITY_SCORE = 0.3
WHITENED_COMPONENTS = 8

# DuckDB SQL equivalent of ``training_triples``, reading from a table or view named ``vectors``.
TRAINING_TRIPLES_SQL = """
WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS whole
    FROM vectors
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id AS other_id, anchor.label = other.label AS same_label,
           list_dot_product(anchor.whole, other.whole)::BIGINT AS score
    FROM usable AS anchor JOIN usable AS other ON anchor.vec_id % 50 = 0 AND anchor.vec_id <> other.vec_id
), positives AS (
    SELECT anchor_id, other_id AS positive_id, score AS positive_score FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, other_id) <= 5
)
SELECT anchor_id, positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, other_id))::INT AS rank,
       other_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT same_label AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` using its predefined schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    verdicts = filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and failed rules for each document."""
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    base_failed = f"arrays_overlap(failed_rules, {literal([rule.measure for rule in BASE_RULES])}) AS base_failed"
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.selectExpr(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    deduplicated = dedup_lines(
        read_corpus_table(spark, data_dir, "documents"), min_jaccard=0.8
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed_lines")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and decoded text."""
    bpe = ByteBpe.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), bpe, round_trip=True
    )
    digests = (
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr("doc_id", "n_tokens", *digests)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk when packed into 2,048-token sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return compute_packing_layout(
        documents, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plaintext secrets per document, and list the spans of both plaintext and encoded secrets."""

    def format_spans(findings_col: str) -> str:
        span = "concat_ws(':', concat_ws('_', s.encodings, s.kind), s.start, s.end)"
        return f"array_join(transform({findings_col}, s -> {span}), ',')"

    scanned = scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id", "secrets", "filter(secrets, s -> size(s.encodings) = 0) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in DETECTORS
        ),
        f"sha2({format_spans('plain')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return cluster_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return join_similar_documents(
        read_corpus_table(spark, data_dir, "documents"), width=3, min_jaccard=0.9
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse linear conversations, returning digests of the turns and the text the loss mask selects."""
    turns_expr = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    return parse_conversations(format_reply_trees(to_reply_chains(turns))).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_expr}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def with_quality_scores(
    spark: SparkSession, data_dir: str, documents: DataFrame
) -> DataFrame:
    """Fit the quality classifier on the training split and score ``documents``."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {IS_HELD_OUT}"
    )
    return score_quality(
        documents, fit_quality_model(documents, train_labels), MIN_QUALITY_SCORE
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    scored = with_quality_scores(
        spark, data_dir, read_corpus_table(spark, data_dir, "documents")
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the training split and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        documents,
        read_corpus_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}"),
    )
    scored = score_toxicity(spread(documents, "doc_id"), model)
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine the top five positives and three hard negatives per positive, using every 50th ``vec_id`` as an anchor."""
    return mine_hard_negatives(embeddings, is_anchor="vec_id % 50 = 0")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid embedding and top principal component, with metrics for validating the whitening.

    ``deviation`` is null once it overflows 64 bits, at a few million rows; use ``exact_deviation`` beyond that.
    ``whitened`` is null for zero-variance components.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, scale=1024, zero_point=100_000)
    whitened = whiten(embeddings, model, WHITENED_COMPONENTS)
    variance_ratios = model.explained[:WHITENED_COMPONENTS].tolist()
    identity_error = covariance_identity_error(
        whitened, sum(ratio > 0 for ratio in variance_ratios)
    )
    components = f"posexplode(CAST({literal(variance_ratios)} AS ARRAY<DOUBLE>)) AS (place, explained)"
    exploded = whitened.filter("whitened IS NOT NULL").selectExpr(
        "vec_id", "whitened", "deviation", components
    )
    return exploded.selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.count}L AS n",
        "try_cast(deviation AS BIGINT) AS deviation",
        "get(whitened, place) AS whitened",
        "explained",
        f"{literal(identity_error)} AS identity_error",
        "deviation AS exact_deviation",
    )
