"""Test that long-lived workers return freed memory to the OS after each batch."""

import mmap
from pathlib import Path

import pyarrow as pa

from modelmill.llm.batches import iter_slices


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_fragmented_memory_is_released_after_batch():
    for _ in iter_slices(pa.array(["one text"])):
        blocks = [bytearray(b"x") * (64 << 10) for _ in range(2000)]
        peak_rss = resident_bytes()
        blocks = blocks[::-20]
    assert resident_bytes() < peak_rss - (80 << 20)
