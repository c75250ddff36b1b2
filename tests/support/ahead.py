"""Run Spark jobs for multiple test cases concurrently, since one case leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_for_selected_tests(
    request: pytest.FixtureRequest, func: Callable
) -> dict[pytest.Item, Future]:
    """Submit ``func`` with the parameters of each selected test using the requesting fixture."""
    pool = ThreadPoolExecutor(5)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return {test: pool.submit(func, **test.callspec.params) for test in tests}
