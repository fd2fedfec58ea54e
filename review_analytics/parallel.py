"""Independent Spark jobs submitted side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")


def run_concurrently(work: Callable[[T], R], items: Iterable[T], name: Callable[[T], str]) -> dict[str, R]:
    """Run ``work`` for every item in its own driver thread; ``{name(item): result}``.

    Spark schedules jobs submitted from several driver threads side by side,
    so small writes do not wait for large ones and the cluster stays busy.
    The first error is raised after every job has ended.
    """
    items = list(items)
    if not items:
        return {}
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = {name(item): pool.submit(work, item) for item in items}
    return {key: future.result() for key, future in futures.items()}
