"""Memory management for Python workers, which Spark reuses across tasks."""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

BatchFunction = Callable[[Iterator], Iterator]


def releasing_memory(compute: BatchFunction) -> BatchFunction:
    """Wrap ``compute`` to release unused memory to the OS after its last batch.

    Otherwise allocators retain freed memory, and every idle worker stays at its peak memory usage.
    """

    @wraps(compute)
    def compute_and_release(batches: Iterator) -> Iterator:
        yield from compute(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return compute_and_release
