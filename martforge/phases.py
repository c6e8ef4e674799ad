"""Concurrent submission of the independent Spark jobs of one batch phase."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Jobs of one phase submitted at the same time; Spark's scheduler shares the
# executors between them, so small tables do not each wait for a free cluster.
PHASE_PARALLELISM = 8


def run_phase(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent jobs concurrently; the first failure propagates."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(PHASE_PARALLELISM, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
