"""Limit Python worker memory usage. Workers are reused across tasks and count against their executor's memory."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release freed memory to the operating system.

    Arrow and NumPy allocate from separate heaps, each of which retains freed memory. Without this, a worker's
    footprint grows to the sum of their peaks and stays there.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
