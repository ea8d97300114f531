"""Run a check across many queries concurrently, since Spark is mostly planning or idle on small data."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_query_checks(
    request: pytest.FixtureRequest, check: Callable
) -> dict[Callable, Future]:
    """Run ``check(query)`` for each selected test that uses the calling fixture and return futures keyed by query."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(check, query)
            for query in (test.callspec.params["query"] for test in tests)
        }
