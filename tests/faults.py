"""Fault injection helpers that simulate a crash at a chosen write and corrupt files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from shoptrail.sources.files import HadoopFolder


@contextmanager
def stopped_at(table: str) -> Iterator[None]:
    """Inject a failure between the table's data write and commit, and expect the block to raise."""
    original_write_text = HadoopFolder.write_text

    def fail_on_commit(folder: HadoopFolder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}/versions"):
            raise OSError("stopped by the test")
        original_write_text(folder, name, text)

    with (
        patch.object(HadoopFolder, "write_text", fail_on_commit),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def corrupt_parquet_files(folder: Path) -> None:
    """Corrupt all Parquet files under `folder`, so that reading any of them fails the test."""
    files = list(folder.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_text("no Parquet")
