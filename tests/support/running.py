"""Run small Spark jobs concurrently, since running them sequentially leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

THREADS = 6


@contextmanager
def in_background(function, cases):
    """Submit ``function(*case)`` for each case and yield the futures, keyed by case."""
    pool = ThreadPoolExecutor(THREADS)
    try:
        yield {case: pool.submit(function, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
