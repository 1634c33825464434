"""Run slow parametrised test cases concurrently, since a single case uses only one core on small tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def cases_in_background(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check(**params)`` for each selected test using this fixture; yield futures keyed by parameter values."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {
            tuple(item.callspec.params.values()): pool.submit(
                check, **item.callspec.params
            )
            for item in test_items
        }
    finally:
        pool.shutdown(cancel_futures=True)
