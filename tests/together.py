"""Run slow, parametrised test cases concurrently, since each case uses only one core on small datasets."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

CONCURRENT_CASES = 6


def start_concurrent_checks(
    request: pytest.FixtureRequest, check_factory: Callable[..., Callable[[], None]]
) -> Iterator[dict[str, Future]]:
    """Submit a check for each selected test in the requesting module that uses the calling fixture.

    Intended as a fixture body; yields a dict of futures keyed by test name. ``check_factory`` is called with each
    test's parameters, may request other fixtures, and returns the check to run.
    """
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    tests = [test for test in module_tests if request.fixturename in test.fixturenames]
    checks = {test.name: check_factory(**test.callspec.params) for test in tests}
    pool = ThreadPoolExecutor(CONCURRENT_CASES)
    yield {name: pool.submit(check) for name, check in checks.items()}
    pool.shutdown(cancel_futures=True)
