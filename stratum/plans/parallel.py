"""Running independent Spark jobs side by side.

Small tables use only a few tasks each; submitting independent jobs from
parallel threads (Spark's scheduler accepts jobs from many threads) lets them
share the executors instead of running one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs from parallel threads so small tables share the cluster.

    Every task runs to its end; if any failed, the first failure is raised
    after all have finished, so no table is left half-written by an abandoned
    thread.
    """
    results: dict[str, object] = {}
    errors: list[BaseException] = []
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except BaseException as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results
