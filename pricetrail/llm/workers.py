"""Memory of Python workers, which outlive their tasks and serve one job after another.

What a job remembers in a worker saves time in its own later tasks. To the next job it is a burden, as is
memory that was freed but is still held back for new arrays.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa

_MEMORIES: list = []


def remembered(make: Callable) -> Callable:
    """Keep the latest result of ``make`` in each worker process, until a ``tidy`` step of another job runs there."""
    memory = functools.lru_cache(maxsize=1)(make)
    _MEMORIES.append(memory)
    return memory


def release() -> None:
    """Hand memory that is free back to the system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def forget_others(own: Callable | None = None) -> None:
    """Drop all that this process remembers, except by ``own``."""
    for memory in _MEMORIES:
        if memory is not own:
            memory.cache_clear()


def tidy(step: Callable, own: Callable | None = None) -> Callable:
    """A step for ``mapInArrow`` that starts without what other jobs remember, and holds no free memory back.

    ``own`` is the ``remembered`` function that the step itself uses.
    """

    @functools.wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(own)
        release()
        for batch in step(batches):
            yield batch
            release()

    return run
