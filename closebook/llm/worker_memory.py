"""Caching and memory cleanup between tasks in a Python worker.

Spark reuses Python workers across jobs. Without cleanup, each worker would retain the vocabularies
and peak heap of every operator it has run, on top of the memory used by the executor JVM.
"""

import ctypes
import gc
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager, suppress
from typing import Any, TypeVar

import pyarrow as pa

Kept = TypeVar("Kept")

_cache: dict[tuple, Any] = {}
_used_keys: set[tuple] = set()


def get_or_create_cached(factory: Callable[..., Kept], *args: Hashable) -> Kept:
    """Return `factory(*args)`, caching the result until a task completes without using it."""
    key = factory, *args
    _used_keys.add(key)
    if key not in _cache:
        _cache[key] = factory(*args)
    return _cache[key]


@contextmanager
def task_memory() -> Iterator[None]:
    """Wrap a task, then evict the cache entries it did not use and release free memory."""
    _used_keys.clear()
    yield
    if unused_keys := _cache.keys() - _used_keys:
        for key in unused_keys:
            del _cache[key]
        gc.collect()
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)
