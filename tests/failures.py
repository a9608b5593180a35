"""Fault injection helpers that crash a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

from tallyhouse.storage.files import create_text

_tables_to_fail: set[str] = set()


class SimulatedCrash(RuntimeError):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def crash_on_publish(table: str) -> Iterator[None]:
    """Crash after a table's data is written but before it is committed. ``table`` is a suffix of its path."""
    _tables_to_fail.add(table)
    try:
        yield
    finally:
        _tables_to_fail.remove(table)


def create_text_or_crash(spark, path: str, text: str) -> None:
    """Wrap ``create_text`` with fault injection. Patched in for all tests, which may run jobs in multiple threads."""
    if any(f"/{table}/manifests/" in path for table in tuple(_tables_to_fail)):
        raise SimulatedCrash(f"crashed before writing {path}")
    create_text(spark, path, text)
