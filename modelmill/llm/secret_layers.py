"""Decode one encoding layer of a text and map decoded characters back to their source offsets."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

Span = tuple[int, int]

# These patterns are valid both in Python and in RE2.
URL_ESCAPE_PATTERN = r"%[0-9A-Fa-f]{2}"
# Backslash escapes, HTML character references, full-width ASCII and invisible characters.
UNICODE_ESCAPE_PATTERN = (
    r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U000[0-9A-Fa-f]{5}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&[a-z]{2,8};"
    "|[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]"
)
# Covers the standard and URL-safe base64 alphabets. Shorter runs cannot contain a secret.
BASE64_RUN_PATTERN = r"[A-Za-z0-9+/_-]{19,}"

# The first alternative in each regex matches a repeatedly escaped "%" or "&", so it is decoded in a single step.
_URL_CHARACTER_RE = re.compile(
    rf"%(?:25){{4,}}+|%[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){{1,3}}|{URL_ESCAPE_PATTERN}"
)
_UNICODE_CHARACTER_RE = re.compile(
    rf"&(?:amp;){{4,}}+|\\\\(?=\\{{0,15}}[uUx][0-9A-Fa-f]{{2}})|{UNICODE_ESCAPE_PATTERN}"
)
_ESCAPED_SUFFIX_RE = re.compile(
    f"(?:{URL_ESCAPE_PATTERN}|{UNICODE_ESCAPE_PATTERN})[^ ]*"
)
# Matches the rest of a word plus two more, since a secret spans at most a name, an operator and a value.
_CONTEXT_RE = re.compile("[^ ]*+(?: ++[^ ]++){0,2}")
# Matches a base64 run, optionally line-wrapped at 64 (PEM) or 76 (MIME) characters.
_BASE64_BLOCK_RE = re.compile(
    rf"(?<![A-Za-z0-9+/_-])(?={BASE64_RUN_PATTERN})"
    r"(?:(?:[A-Za-z0-9+/]{64}|[A-Za-z0-9+/]{76})\r?\n)*[A-Za-z0-9+/_-]+={0,2}"
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "=\r\n")
# Magic bytes and decompressor factory for each format.
_COMPRESSION_FORMATS = {
    "gzip": (rb"\x1f\x8b\x08", lambda: zlib.decompressobj(31)),
    "zlib": (rb"\x78[\x01\x5e\x9c\xda]", lambda: zlib.decompressobj()),
    "bzip2": (rb"BZh[1-9]1AY&SY", lambda: bz2.BZ2Decompressor()),
    "xz": (rb"\xfd7zXZ\x00", lambda: lzma.LZMADecompressor(memlimit=128 << 20)),
}
_MAGIC_BYTES_RE = re.compile(
    b"|".join(
        b"(?P<%b>%b)" % (name.encode(), magic)
        for name, (magic, _) in _COMPRESSION_FORMATS.items()
    )
)
_READ_BYTES = 256

# Decompressed content is yielded in chunks of this size, each overlapping the previous one.
CHUNK_BYTES = 1 << 20
OVERLAP_CHARS = 1 << 16


class DecodedLayer(NamedTuple):
    """Decoded text with a function that maps its spans back to the parent text.

    ``cut_off`` is true if it comes from a compressed stream that is truncated in the parent text. Non-final chunks
    have an ``unfinished`` list for recording the spans of such streams, so the next chunk carries them over in full.
    """

    encoding: str
    text: str
    locate: Callable[[Span], Span]
    cut_off: bool = False
    unfinished: list[Span] | None = None


def unwrap(text: str, is_binary: bool) -> Iterator[DecodedLayer]:
    """Lazily yield every layer produced by a single decoding step.

    Escapes are replaced inline to catch partially encoded secrets, but only the surrounding words are copied.
    Invalid UTF-8 bytes are represented as surrogates. Compressed streams are only searched for when ``is_binary``
    indicates that the text may contain such bytes.
    """
    for match in _BASE64_BLOCK_RE.finditer(text):
        encoded = match[0].translate(_TO_STANDARD_BASE64)
        # A run may have a prefix that is not part of the payload (e.g. a path), so try all four alignments.
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            yield DecodedLayer(
                "base64",
                _to_text(base64.b64decode(aligned + "==")),
                _constant_span_mapper(match.span()),
            )
    if is_binary:
        yield from _decompress_streams(text)
    for start, end in _find_escape_spans(text):
        # Try URL decoding last, since a "%" followed by two hex digits may be literal text.
        window = text[start:end]
        layer = _replace_escapes(
            "unicode", window, start, _UNICODE_CHARACTER_RE, _decode_unicode_escape
        )
        if layer := layer or _replace_escapes(
            "url", window, start, _URL_CHARACTER_RE, _decode_url_escapes
        ):
            yield layer


def _find_escape_spans(text: str) -> Iterator[Span]:
    """Yield disjoint spans that cover every potential secret containing an escape sequence."""
    start = end = 0
    for match in _ESCAPED_SUFFIX_RE.finditer(text):
        context_start = (
            match.start() - _CONTEXT_RE.match(text[end : match.start()][::-1]).end()
        )
        if context_start > end:
            if end:
                yield start, end
            start = context_start
        end = _CONTEXT_RE.match(text, match.end()).end()
    if end:
        yield start, end


def _to_bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")


def _to_text(data: bytes) -> str:
    return data.decode("utf-8", "surrogateescape")


def _constant_span_mapper(span: Span) -> Callable[[Span], Span]:
    return lambda _: span


def _decode_url_escapes(escapes: str) -> str:
    return (
        "%"
        if escapes.startswith("%25")
        else _to_text(bytes.fromhex(escapes.replace("%", "")))
    )


def _decode_unicode_escape(escape: str) -> str:
    if escape == "\\\\":
        return "\\"
    if escape[0] == "\\":
        code_point = int(escape[2:], 16)
        return "\ufffd" if 0xD800 <= code_point <= 0xDFFF else chr(code_point)
    if escape[0] == "&":
        return html.unescape(escape[: escape.index(";") + 1])
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


def _replace_escapes(
    encoding: str,
    text: str,
    offset: int,
    escapes: re.Pattern,
    decode: Callable[[str], str],
) -> DecodedLayer | None:
    """Decode matching escapes in a substring found at ``offset``. Return ``None`` if the result is unchanged or empty."""
    decoded = escapes.sub(lambda match: decode(match[0]), text)
    if decoded in (text, ""):
        return None
    # (decoded start, decoded end, source start, source end) for each replacement. Populated lazily.
    edits: list[tuple[int, int, int, int]] = []

    def get_source_span(position: int) -> Span:
        _, end, src_start, src_end = edits[
            bisect_right(edits, position, key=lambda edit: edit[0]) - 1
        ]
        return (
            (src_start, src_end)
            if position < end
            else (src_end + position - end, src_end + position - end + 1)
        )

    def locate(span: Span) -> Span:
        if not edits:
            edits.append((0, 0, 0, 0))
            for match in escapes.finditer(text):
                start = edits[-1][1] + match.start() - edits[-1][3]
                edits.append((start, start + len(decode(match[0])), *match.span()))
        return (
            offset + get_source_span(span[0])[0],
            offset + get_source_span(span[1] - 1)[1],
        )

    return DecodedLayer(encoding, decoded, locate)


def _decompress_streams(text: str) -> Iterator[DecodedLayer]:
    """Yield the decompressed content of each embedded stream, up to any corruption or truncation."""
    data = _to_bytes(text)
    for magic in _MAGIC_BYTES_RE.finditer(data):
        stream = _CompressedStream(magic.lastgroup, data, magic.start())
        # The first pass finds the stream's end offset, which every chunk needs for span mapping.
        if sum(map(len, stream.blocks())) or stream.cut_off:
            locate = _constant_span_mapper(
                (
                    len(_to_text(data[: magic.start()])),
                    len(text) - len(_to_text(data[stream.end :])),
                )
            )
            for chunk, truncated_spans in _iter_overlapping_chunks(stream.blocks()):
                yield DecodedLayer(
                    magic.lastgroup, chunk, locate, stream.cut_off, truncated_spans
                )


class _CompressedStream:
    """A compressed stream in a byte buffer. Reading it sets its ``end`` offset and ``cut_off`` truncation flag."""

    def __init__(self, compression: str, data: bytes, start: int):
        self.compression = compression
        self.data = data
        self.start = start
        self.end, self.cut_off = len(data), False

    def blocks(self) -> Iterator[bytes]:
        """Yield the decompressed content in blocks of bounded size."""
        decompressor = _COMPRESSION_FORMATS[self.compression][1]()
        with suppress(zlib.error, lzma.LZMAError, OSError):
            for offset in range(self.start, len(self.data), _READ_BYTES):
                compressed = self.data[offset : offset + _READ_BYTES]
                read_end = offset + len(compressed)
                while not decompressor.eof and (
                    block := decompressor.decompress(compressed, CHUNK_BYTES)
                ):
                    yield block
                    compressed = getattr(decompressor, "unconsumed_tail", b"")
                if decompressor.eof:
                    self.end = read_end - len(decompressor.unused_data)
                    return
        self.cut_off = len(self.data) - read_end < _READ_BYTES


def _iter_overlapping_chunks(
    blocks: Iterator[bytes],
) -> Iterator[tuple[str, list[Span] | None]]:
    """Yield overlapping chunks, exceeding ``CHUNK_BYTES`` only to fit a nested compressed stream."""
    buffer = bytearray()
    chunk_size = CHUNK_BYTES
    previous_chunk = None
    for block in blocks:
        buffer += block
        while len(buffer) > chunk_size:
            chunk, truncated_spans = _to_text(buffer[:chunk_size]), []
            if chunk != previous_chunk:
                yield chunk, truncated_spans
            default_start = max(0, len(chunk) - OVERLAP_CHARS)
            overlap_start = min(
                [
                    default_start,
                    *(start for start, end in truncated_spans if end >= default_start),
                ]
            )
            # Collapse runs of spaces: nothing else can separate a secret's name and value by more than the overlap.
            overlap = _to_bytes(
                re.sub("  +", " ", chunk[:overlap_start])[-_READ_BYTES:]
                + chunk[overlap_start:]
            )
            buffer[:chunk_size] = overlap
            chunk_size = max(CHUNK_BYTES, 2 * len(overlap))
            previous_chunk = chunk
    yield _to_text(buffer), None
