"""Test detection and redaction of plaintext and encoded secrets. All credentials are synthetic."""

import base64
import bz2
import gzip
import hashlib
import itertools
import lzma
import random
import re
import tracemalloc
import zlib

import pytest

from modelmill.llm import queries, secret_layers, secret_scan
from modelmill.llm.secret_layers import DecodedLayer
from modelmill.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from modelmill.workspace import create_local_df
from tests.llm.support import (
    collect_multiset,
    collect_by_key,
    make_documents_df,
    generate_text,
)
from tests.support import load

SECRET = "password=madeUp12345"
ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "references": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "base64": lambda text: base64.urlsafe_b64encode(text.encode()).decode(),
    "gzip": lambda text: base64.b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "zlib": lambda text: base64.b64encode(zlib.compress(text.encode())).decode(),
    "bzip2": lambda text: base64.encodebytes(bz2.compress(text.encode()))
    .decode()
    .strip(),
    "xz": lambda text: "".join(f"%{byte:02x}" for byte in lzma.compress(text.encode())),
}


def test_finds_plaintext_secrets():
    text = (
        "\U0001f600 API_Key' : \""
        + "a1" * 16
        + '" token=short AKIA'
        + "B" * 11
        + " xAKIA"
        + "B" * 12
        + " toKen=x"
    )
    assert [finding[:3] for finding in find_secrets(text)] == [
        ("assign", 2, 46),
        ("hex", 14, 46),
        ("access", 77, 93),
    ]
    assert find_secrets("to\u212aen=madeUp12345 " + "a" * 31) == []


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_nested_encodings_map_to_outermost_span(depth):
    for names in itertools.product(ENCODERS, repeat=depth):
        encoded = SECRET
        for name in names:
            encoded = ENCODERS[name](encoded)
        spans = [finding[:3] for finding in find_secrets(f"é%20\\u00e9 {encoded} end")]
        assert ("assign", 11, 11 + len(encoded)) in spans, names


@pytest.mark.parametrize(
    "hidden",
    [
        "pass%77ord%3DmadeUp12345",
        "pass\u200bword=madeUp12345",
        "\uff50assword%" + "25" * 40 + "3DmadeUp12345",
    ],
)
def test_finds_partially_encoded_secrets(hidden):
    spans = [
        (finding.start, finding.end)
        for finding in find_secrets(f"a {hidden} b")
        if finding.kind == "assign"
    ]
    assert spans == [(2, 2 + len(hidden))]


def test_each_occurrence_is_reported_once():
    encoded = ENCODERS["base64"](SECRET)
    findings = find_secrets(f"{encoded} 100%25 {SECRET} files/{encoded}")
    assert [(finding.start, finding.encodings) for finding in findings] == [
        (0, ("base64",)),
        (36, ()),
        (57, ("base64",)),
    ]


def test_cyclic_decoding_terminates(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "unwrap",
        lambda text, **_: [DecodedLayer("mirror", text[::-1], lambda _: (0, 19))],
    )
    assert find_secrets(SECRET[::-1]) == [("assign", 0, 19, ("mirror",))]


def test_deeply_nested_escapes_do_not_rescan_long_prefix():
    prefix = generate_text(0, 80_000)
    suffix = (
        " %" + "25" * 9 + "41 &" + "amp;" * 9 + "lt; \\u005c" + "u005c" * 50 + "u0041"
    )
    assert (
        max(
            len(layer.text)
            for layer in secret_layers.unwrap(prefix + suffix, is_binary=False)
        )
        < len(suffix) + 40
    )
    assert find_secrets(prefix + suffix) == []
    encoded = "password  %" + "25" * 100_000 + "3D  madeUp12345"
    spans = [
        finding[1:3]
        for finding in find_secrets(f"{prefix} {encoded}{suffix}")
        if finding.kind == "assign"
    ]
    assert spans == [(len(prefix) + 1, len(prefix) + 1 + len(encoded))]


@pytest.mark.parametrize("place", [0, secret_layers.CHUNK_BYTES - 9, 5_000_000])
def test_finds_secret_at_any_offset_in_large_compressed_log(place):
    log = "".join(f"line {i}: nothing to see here\n" for i in range(170_000))
    compressed = ENCODERS["gzip"](f"{log[:place]}{SECRET} {log[place:]}")
    assert find_secrets(f"a {compressed} b") == [
        ("assign", 2, 2 + len(compressed), ("base64", "gzip"))
    ]


def test_decompression_bomb_is_fully_scanned_in_bounded_memory():
    bombs = [
        ENCODERS["gzip"](f"password{' ' * 30_000_000}{suffix}")
        for suffix in ("=madeUp12345", "is what I forgot")
    ]
    tracemalloc.start()
    spans = [[finding[:3] for finding in find_secrets(f"a {bomb}")] for bomb in bombs]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        spans == [[("assign", 2, 2 + len(bombs[0]))], []]
        and peak_bytes < 12 * secret_layers.CHUNK_BYTES
    )


@pytest.mark.parametrize(
    "names",
    [("gzip", "gzip", "zlib"), ("bzip2", "xz"), ("xz", "gzip"), ("unicode", "gzip")],
)
def test_nested_streams_exceeding_chunk_size_are_fully_scanned(monkeypatch, names):
    monkeypatch.setattr(secret_layers, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(secret_layers, "OVERLAP_CHARS", 500)
    noise = "".join(random.Random(0).choices("ghijklmnopqrstuvw ,;!", k=40_000))
    for payload in (SECRET, "none"):
        encoded = payload
        for name in names:
            encoded = ENCODERS[name](f"{noise} {encoded} {noise[:5000]}")
        assert [finding[:3] for finding in find_secrets(encoded)] == [
            ("assign", 0, len(encoded))
        ] * (payload == SECRET)


def test_report_matches_reference_regex_search(spark, data_dir):
    rules = [
        (
            "assign",
            r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    actual = collect_by_key(queries.secret_report(spark, data_dir))
    for document in load(data_dir, "documents").to_pylist():
        row, spans = actual[document["doc_id"]], []
        for rank, (kind, pattern, group, min_length) in enumerate(rules):
            matches = [
                match
                for match in re.finditer(pattern, document["text"])
                if len(match[group]) >= min_length
            ]
            assert row[f"n_{kind}"] == len(matches)
            spans += [
                (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
                for match in matches
            ]
        expected_spans = [span for *_, span in sorted(spans)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))


def test_redaction_changes_only_secrets(spark):
    long_text = generate_text(0, 100_000)
    cases = {
        None: None,
        "": "",
        "clean 100%": "clean 100%",
        f"é token={'ab' * 16}!": "é #!",
    }
    cases[f"{long_text} {SECRET}"] = f"{long_text} #"
    cases |= {f"a {encode(SECRET)} b": "a # b" for encode in ENCODERS.values()} | {
        "\uff54oken=madeUp12345": "#"
    }
    actual = collect_by_key(redact_secrets(make_documents_df(spark, cases), mask="#"))
    assert [actual[doc_id]["text"] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = [(None, SECRET, 1, 2), (None, SECRET, 1, 2), (1, None, 1, 2)]
    df = create_local_df(
        spark, rows, "doc_id long, text string, secrets int, _masked int"
    )
    assert collect_multiset(
        scan_secrets(df).selectExpr("doc_id", "size(secrets) n"), "doc_id", "n"
    ) == {(None, 1): 2, (1, 0): 1}
    assert collect_multiset(redact_secrets(df), "text", "_masked") == {
        ("[REDACTED]", 2): 2,
        (None, 2): 1,
    }
    assert scan_secrets(df.limit(0)).count() == redact_secrets(df.limit(0)).count() == 0
