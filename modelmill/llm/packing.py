"""Pack tokenised documents into as few fixed-size training sequences as possible."""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelmill.functions.sql import aggregate, quoted, with_columns
from modelmill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    cache_per_worker,
    iter_slices,
)
from modelmill.llm.packing_plan import PackingPattern, plan_packing
from modelmill.llm.token_cache import CACHED_SLICE_BYTES, ID_TYPE, CachedEncoder
from modelmill.workspace import create_local_df, checkpoint_to_parquet

_MIN_LANE_SIZE = 128
_LANE_COUNTS_SCHEMA = "length long, lanes long"
_SLOTS_SCHEMA = "length long, first_piece long, each long, sequences long, first_sequence long, first_offset long"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents with a ``tokenizers`` file, append ``eos_token_id`` to each, and assign them to sequences.

    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and the rest are full-size.
    The result has one row per chunk: doc_id, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length``, ``token_ids`` (little-endian uint32), ``ids_crc32``, ``sequence_id`` and ``offset``.

    A null or empty text yields only the EOS token. Every row is packed, including those with null or duplicate keys.
    Chunks of equal length are distributed by a hash of key and content. Empty input produces empty output. Other
    columns are ignored.
    """
    return assign_chunks_to_sequences(
        chunk_documents(documents, tokenizer_path, capacity, eos_token_id, key, text),
        capacity,
    )


def compute_packing_layout(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    **columns: str,
) -> DataFrame:
    """Return the result of ``pack_documents`` without ``token_ids``, which avoids storing or shuffling them."""
    chunks = chunk_documents(
        documents, tokenizer_path, capacity, eos_token_id, **columns
    )
    return assign_chunks_to_sequences(chunks.drop("token_ids"), capacity)


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise and chunk documents as in ``pack_documents``. Executors do not need access to the tokenizer file."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: _make_batch_encoder(tokenizer_json)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], CACHED_SLICE_BYTES):
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    get_encoder()(batch["text"][row_slice]),
                    capacity,
                    eos_token_id,
                )

    texts = documents.selectExpr(
        f"{quoted(key)} AS doc_id", f"coalesce({quoted(text)}, '') AS text"
    )
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, token_ids binary"
    return with_columns(
        texts.mapInArrow(process_partition, schema), ids_crc32="crc32(token_ids)"
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int, num_buckets: int = 1 << 16
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks, using a packing plan built from their length histogram.

    The plan assigns a slot to the n-th chunk of each length. To avoid skew when numbering chunks, each length gets a
    share of the ``num_buckets`` salt buckets (``lane``) proportional to its row count, so a very common length is
    spread across many tasks. Broadcast size is bounded by ``capacity`` and ``num_buckets``.
    """
    spark = chunks.sparkSession
    chunks = checkpoint_to_parquet(chunks)
    histogram = dict(chunks.groupBy("length").count().collect())
    rows_per_bucket = max(_MIN_LANE_SIZE, sum(histogram.values()) // num_buckets + 1)
    bucket_counts = create_local_df(
        spark,
        ((length, count // rows_per_bucket + 1) for length, count in histogram.items()),
        _LANE_COUNTS_SCHEMA,
    )
    salt_expr = "pmod(xxhash64(doc_id, piece, ids_crc32), lanes)"
    salted = with_columns(
        chunks.join(F.broadcast(bucket_counts), "length"), lane=salt_expr
    )
    bucket_sizes = aggregate(salted, ["length", "lane"], "count(*) AS n")
    bucket_offsets = bucket_sizes.selectExpr(
        "length", "lane", "sum(n) OVER (PARTITION BY length ORDER BY lane) - n AS ahead"
    )
    index_in_bucket = "row_number() OVER (PARTITION BY length, lane ORDER BY doc_id, piece, ids_crc32) - 1"
    numbered = with_columns(salted, number=index_in_bucket).join(
        F.broadcast(bucket_offsets), ["length", "lane"]
    )

    slots = create_local_df(
        spark, _iter_slots(plan_packing(histogram, capacity)), _SLOTS_SCHEMA
    )
    with_slots = with_columns(
        numbered.join(F.broadcast(slots), "length"), nth="ahead + number - first_piece"
    )
    return with_slots.filter("nth >= 0 AND nth < sequences * each").selectExpr(
        *map(quoted, chunks.columns),
        "first_sequence + nth DIV each AS sequence_id",
        "first_offset + nth % each * length AS offset",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with ``token_ids`` and ``segments`` for attention masks."""
    parts_expr = (
        "sort_array(collect_list(struct(offset, length, doc_id, token_ids))) AS parts"
    )
    return aggregate(chunks, ["sequence_id"], parts_expr).selectExpr(
        "sequence_id",
        "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "transform(parts, part -> struct(part.doc_id, part.offset, part.length)) AS segments",
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield one row per pattern and chunk length, describing the range of chunks assigned to it."""
    assigned_counts, first_sequence = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, chunks_per_sequence in Counter(lengths).items():
            yield length, assigned_counts[
                length
            ], chunks_per_sequence, num_sequences, first_sequence, offset
            assigned_counts[length] += chunks_per_sequence * num_sequences
            offset += chunks_per_sequence * length
        first_sequence += num_sequences


def _build_chunk_batch(
    keys: pa.Array, encoded_docs: pa.Array, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(encoded_docs)
    offsets = offsets // ID_TYPE.itemsize
    ids = np.insert(data.view(ID_TYPE), offsets[1:], eos_token_id)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = (
        np.arange(len(doc_index)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    length = np.minimum(end, capacity)
    token_ids = unflatten_bytes(
        ids, np.concatenate([[0], np.cumsum(length)]) * ID_TYPE.itemsize
    ).cast(pa.binary())
    columns = [
        keys.take(doc_index),
        chunk_index.astype(np.int32),
        end - length,
        length,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def _make_batch_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder from texts to binary token ids. Words are cached if known to be tokenised independently."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def encode_uncached(texts: pa.Array) -> pa.Array:
        return pa.array(encode(texts.to_pylist()), pa.large_binary())

    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        return encode_uncached
    cached_encoder = CachedEncoder(encode)
    added_tokens = [token["content"] for token in config["added_tokens"]]

    def encode_with_cache(texts: pa.Array) -> pa.Array:
        # An added token can span multiple fragments, so texts containing one are encoded whole, bypassing the cache.
        has_added_token = np.zeros(len(texts), bool)
        for token in added_tokens:
            has_added_token |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        ids = cached_encoder(texts)
        return (
            pc.replace_with_mask(
                ids, has_added_token, encode_uncached(texts.filter(has_added_token))
            )
            if has_added_token.any()
            else ids
        )

    return encode_with_cache
