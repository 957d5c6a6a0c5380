"""Fault injection that simulates a node failure during a specific table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from solarcast.folders import HadoopDirectory


class SimulatedInterruption(Exception):
    """Raised when a test deliberately interrupts a job."""


@contextmanager
def stop_before_write(table: str, after: int = 0) -> Iterator[None]:
    """Allow `after` writes to `table`, then fail the next one with its files written but uncommitted."""
    original_write_text = HadoopDirectory.write_text
    write_counter = count()

    def write_or_fail(directory: HadoopDirectory, name: str, text: str) -> None:
        if directory.path.endswith(f"/{table}") and next(write_counter) == after:
            raise SimulatedInterruption(f"stopped at {table}")
        original_write_text(directory, name, text)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(HadoopDirectory, "write_text", write_or_fail)
        yield
