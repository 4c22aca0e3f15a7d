"""Memory of the Python workers that Spark keeps between tasks and shares between operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa

_caches: list = []


def remembered(maxsize: int) -> Callable:
    """``lru_cache``, but forgotten once the worker gets to an operator that runs ``lean``."""
    def decorate(function: Callable) -> Callable:
        cached = lru_cache(maxsize=maxsize)(function)
        _caches.append(cached)
        return cached

    return decorate


def return_freed() -> None:
    """Return freed memory to the system; Arrow and the C library would keep most of it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)


def give_back() -> None:
    """Forget what is remembered, and return all freed memory."""
    for cached in _caches:
        cached.cache_clear()
    return_freed()


@contextmanager
def lean() -> Iterator[None]:
    """Start without the memory of earlier tasks, and leave none to later ones."""
    give_back()
    try:
        yield
    finally:
        give_back()
