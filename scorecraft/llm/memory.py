"""Memory of Python workers, which live on from one job of a session to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system: allocators keep it, and an executor's limit counts all its workers."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)               # only glibc has it
    if trim is not None:
        trim(0)


def lean(function: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that gives back memory after each incoming batch and at the end of its task."""
    @wraps(function)
    def run(batches: Iterator[pa.RecordBatch], **options) -> Iterator[pa.RecordBatch]:
        def fed() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch
                del batch
                give_back()

        yield from function(fed(), **options)
        give_back()

    return run
