"""Tests for binary file I/O at any file size on Spark-supported file systems, using random bytes."""

import codecs
import gzip
import hashlib

import numpy as np
import pytest

from modelmill.datasets import digits
from modelmill.sources import file_sink
from modelmill.sources.file_sink import write_files
from modelmill.workspace import create_local_df


@pytest.fixture
def mounted(spark, tmp_path, request):
    """Return a new session and a ViewFs URI for tmp_path that only that session's Hadoop client can resolve."""
    session = spark.newSession()
    mount_table = f"store{abs(hash(request.node.nodeid))}"
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./digits", tmp_path.as_uri()
    )
    return session, f"viewfs://{mount_table}/digits"


def test_write_files_preserves_content_regardless_of_trailing_byte(
    mounted, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_sink, "ROW_BYTES", 50)
    session, base_uri = mounted
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    blob = np.random.default_rng(1).bytes(3000)
    contents = {
        "a/b": blob + b"\n",
        "a/c d": b"\0" * 900,
        "e": blob + b"\0",
        "f": b"x" * 500 + b"\xff",
        "g": b"\xff",
    }
    chunks = [
        (name, i, data[i : i + 40])
        for name, data in contents.items()
        for i in range(0, len(data), 40)
    ]
    chunks_df = create_local_df(
        session, chunks[::-1], "file_name string, part_no bigint, content binary"
    )
    write_files(chunks_df, f"{base_uri}/out")
    output_files = (
        path for path in (tmp_path / "out").rglob("[!.]*") if path.is_file()
    )
    assert {
        str(path.relative_to(tmp_path / "out")): path.read_bytes()
        for path in output_files
    } == contents
    with pytest.raises(OSError, match="exist already"):
        write_files(chunks_df.filter("file_name = 'g'"), f"{base_uri}/out")
