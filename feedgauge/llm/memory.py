"""Release unused Python worker memory between tasks.

Spark reuses its workers, and their allocators retain memory that a task has freed. In a multi-stage
job, an executor would otherwise hold the peak memory of all earlier stages plus the current one.
"""

import ctypes
import inspect
import sys
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def releases_memory(step: Callable) -> Callable:
    """Release freed memory to the OS once the decorated function or generator completes."""

    @wraps(step)
    def function_wrapper(*args):
        result = step(*args)
        _release()
        return result

    @wraps(step)
    def generator_wrapper(*args):
        yield from step(*args)
        _release()

    return generator_wrapper if inspect.isgeneratorfunction(step) else function_wrapper


def _release() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
