"""Running independent Spark jobs of one report at the same time.

A report writes several small tables that do not depend on each other. Each
write is its own Spark job; submitting them from separate threads lets the
scheduler run their tasks side by side instead of one job after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(*steps: Callable[[], object], max_workers: int = 4) -> list[object]:
    """Run ``steps`` in threads and return their results in order; the first error is raised."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
