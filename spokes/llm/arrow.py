"""Helpers for functions over Arrow batches."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def schema_with(df: DataFrame, added: str) -> str:
    """The columns of ``df`` followed by the ``added`` ones, as a schema text."""
    own = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema]
    return ", ".join([*own, added])


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers live on after a task, and without this they keep the most
    that any earlier task took, beside the executor's own memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def _run(batches: Iterator[pa.RecordBatch], function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    yield from function(batches)
    give_back_memory()


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``function`` for ``mapInArrow``, which then gives back the memory that it freed."""
    return functools.partial(_run, function=function)
