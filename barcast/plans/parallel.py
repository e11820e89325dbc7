"""Run independent Spark jobs concurrently from the driver.

Model comparisons and validation folds fit many small models whose cost is
mostly per-job scheduling. Submitting them from a few driver threads lets
the scheduler overlap them on the cluster; each fit is still a distributed
job over its own rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

K = TypeVar("K")
V = TypeVar("V")

MAX_CONCURRENT_FITS = 8


def run_all(tasks: dict[K, Callable[[], V]], workers: int = MAX_CONCURRENT_FITS) -> dict[K, V]:
    """Call every task, at most `workers` at a time; results keyed like tasks."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        return {k: f.result() for k, f in futures.items()}
