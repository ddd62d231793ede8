"""Detect and redact credentials, including those hidden by nested encodings."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from modelmill.functions.sql import quoted, with_columns
from modelmill.llm.batches import with_computed_columns
from modelmill.llm.expressions import unique_column_name
from modelmill.llm.secret_layers import (
    BASE64_RUN_PATTERN,
    UNICODE_ESCAPE_PATTERN,
    URL_ESCAPE_PATTERN,
    Span,
    DecodedLayer,
    unwrap,
)


class Detector(NamedTuple):
    """A regex rule that reports a match as a secret if capture ``group`` has at least ``min_length`` characters."""

    pattern: str
    group: int = 0
    min_length: int = 0


DETECTORS = {
    "assign": Detector(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    "access": Detector(r"AKIA[A-Z0-9]{12,}"),
    "hex": Detector(r"[0-9a-f]{32,}"),
}

_SECRET_KINDS = list(DETECTORS)
_COMPILED_PATTERNS = {
    kind: re.compile(detector.pattern, re.ASCII) for kind, detector in DETECTORS.items()
}
_PREFILTER_PATTERN = "|".join(
    [
        *(detector.pattern for detector in DETECTORS.values()),
        URL_ESCAPE_PATTERN,
        UNICODE_ESCAPE_PATTERN,
        BASE64_RUN_PATTERN,
    ]
)
_FINDINGS_DDL = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A secret's span in the original text and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column with each text's findings (kind, start, end, encodings), without a shuffle.

    Offsets are zero-based code point positions, end exclusive. Findings are sorted by start, then by kind in
    ``DETECTORS`` order; different kinds may overlap. Null or empty texts have no findings. Texts and their decoded
    content are scanned in full regardless of length (see ``find_secrets``). Duplicate rows are preserved and empty
    input gives empty output. Other columns pass through, but an existing ``secrets`` column is overwritten.
    """

    def compute_findings(texts: pa.Array) -> dict:
        findings_by_row = [[]] * len(texts)
        for row_idx, _, findings in _scan_batch(texts):
            findings_by_row[row_idx] = findings
        return {"secrets": pa.array(findings_by_row, _FINDINGS_ARROW_TYPE)}

    return with_computed_columns(
        documents, text, compute_findings, f"secrets {_FINDINGS_DDL}"
    )


def redact_secrets(
    documents: DataFrame, mask: str = "[REDACTED]", text: str = "text"
) -> DataFrame:
    """Replace the secrets detected by ``scan_secrets`` with ``mask`` and add an ``n_secrets`` column.

    Overlapping findings share a single mask. A base64 or compressed block containing a secret is redacted entirely.
    Texts without findings, including nulls, are unchanged.
    """
    masked_col = unique_column_name(documents, "masked")

    def redact_batch(texts: pa.Array) -> dict:
        redacted = [None] * len(texts)
        counts = np.zeros(len(texts), np.int64)
        for row_idx, original, findings in _scan_batch(texts):
            redacted[row_idx], counts[row_idx] = _redact_text(
                original, findings, mask
            ), len(findings)
        return {masked_col: pa.array(redacted, pa.string()), "n_secrets": counts}

    scanned_df = with_computed_columns(
        documents, text, redact_batch, f"{masked_col} string, n_secrets long"
    )
    return with_columns(
        scanned_df, **{text: f"coalesce({masked_col}, {quoted(text)})"}
    ).drop(masked_col)


def find_secrets(text: str) -> list[Finding]:
    """Return the secrets in a text and in every layer that can be recursively decoded from it.

    Content already visited at the same span is skipped to break cycles. Depth and size are unlimited, so runtime
    scales with the decoded size. Traversal is depth-first, so memory is bounded by one chunk per layer, or by a
    nested compressed stream if that is larger.
    """
    findings: dict[tuple[str, Span], tuple[str, ...]] = {}
    stack = [((), set(), iter([DecodedLayer("plain", text, lambda span: span)]))]
    while stack:
        outer_layers, seen, pending_layers = stack[-1]
        if (layer := next(pending_layers, None)) is None:
            stack.pop()
            continue
        layers = (*outer_layers, layer)
        original_span = _map_to_original_span(
            (0, len(layer.text)), layers, note=layer.cut_off
        )
        if (
            layer_key := (
                xxhash.xxh3_128_digest(layer.text.encode("utf-8", "surrogatepass")),
                original_span,
            )
        ) in seen:
            continue
        # Copy the set for non-final chunks, so their entries are released once the chunk is processed.
        seen = seen if layer.unfinished is None else set(seen)
        seen.add(layer_key)
        encodings = tuple(inner.encoding for inner in layers[1:])
        for kind, span in _iter_matches(layer.text):
            finding_key = kind, _map_to_original_span(span, layers)
            findings[finding_key] = min(
                findings.get(finding_key, encodings), encodings, key=len
            )
        stack.append(
            (layers, seen, iter(unwrap(layer.text, is_binary=bool(outer_layers))))
        )
    results = (
        Finding(kind, *span, encodings) for (kind, span), encodings in findings.items()
    )
    return sorted(
        results,
        key=lambda finding: (
            finding.start,
            _SECRET_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def _iter_matches(text: str) -> Iterator[tuple[str, Span]]:
    for kind, (_, group, min_length) in DETECTORS.items():
        for match in _COMPILED_PATTERNS[kind].finditer(text):
            if len(match[group]) >= min_length:
                yield kind, match.span()


def _map_to_original_span(
    span: Span, layers: tuple[DecodedLayer, ...], note: bool = False
) -> Span:
    """Map an innermost span to the original text. If ``note`` is set, record it as truncated in enclosing chunks."""
    for layer in reversed(layers):
        if note and layer.unfinished is not None and layer is not layers[-1]:
            layer.unfinished.append(span)
        span = layer.locate(span)
    return span


def _scan_batch(texts: pa.Array) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield the rows with findings. A vectorised prefilter skips texts that match no secret or encoding pattern."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_idx].as_py()
        if findings := find_secrets(text):
            yield row_idx, text, findings


def _redact_text(text: str, findings: list[Finding], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            unmasked_parts.append(text[cursor : finding.start])
        cursor = max(cursor, finding.end)
    return mask.join([*unmasked_parts, text[cursor:]])
