"""Runs Spark jobs that don't wait for each other at the same time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.util import inheritable_thread_target

#: Jobs submitted at once; the cluster's cores are shared among them.
AT_ONCE = 8


def together(*steps: Callable[[], object]) -> list:
    """The results of ``steps``, in order. All of them end before the first error, if any, is raised.

    While one step is planned, or waits for its last task, the others use the cores.
    """
    with ThreadPoolExecutor(min(AT_ONCE, len(steps))) as pool:
        running = [pool.submit(inheritable_thread_target(step)) for step in steps]
    return [step.result() for step in running]
