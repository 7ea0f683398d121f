"""Run a module's test cases concurrently, since query planning dominates runtime on small data."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_THREADS = 4


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, check: Callable[[object], None]
) -> Iterator[dict[object, Future]]:
    """Submit ``check`` to a thread pool for each selected ``case`` in the requesting module."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params["case"] for item in selected_tests]
    pool = ThreadPoolExecutor(_THREADS)
    try:
        yield {case: pool.submit(check, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
