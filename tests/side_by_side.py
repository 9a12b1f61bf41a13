"""Pytest plugin that runs independent tests concurrently in a shared Spark session.

Small jobs spend most of their time in single-threaded query planning, so running them concurrently is much faster.
A test is eligible if it needs only its parameters, a temporary directory and the shared fixtures. Other tests, such
as those that capture output, run first and sequentially. ``--threads 1`` runs all tests sequentially.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_SHARED_FIXTURES = {"spark", "strained", "sample_dir", "odd_dir", "empty_dir"}
# Parametrized fixtures whose parameter is the name of a shared fixture.
_SELECTOR_ARGS = {"session", "data_dir"}
_OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser):
    parser.addoption(
        "--threads", type=int, default=6, help="how many tests may run at once"
    )


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    items.sort(key=_can_run_concurrently)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if _OUTCOME_KEY in pyfuncitem.stash:
        pyfuncitem.stash[_OUTCOME_KEY].result()
        return True
    return None


@pytest.fixture(autouse=True)
def _join_in(request):
    if _can_run_concurrently(request.node):
        request.getfixturevalue("_started")


@pytest.fixture(scope="session")
def _started(request, spark, tmp_path_factory):
    def resolve_argument(item, name):
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name in _SHARED_FIXTURES | _SELECTOR_ARGS:
            return request.getfixturevalue(_get_parameters(item).get(name, name))
        return _get_parameters(item)[name]

    pool = ThreadPoolExecutor(request.config.getoption("threads"))
    for item in filter(_can_run_concurrently, request.session.items):
        item.stash[_OUTCOME_KEY] = pool.submit(
            item.function,
            **{name: resolve_argument(item, name) for name in _get_argument_names(item)}
        )
    yield
    pool.shutdown(cancel_futures=True)


def _can_run_concurrently(item) -> bool:
    required_args = set(_get_argument_names(item))
    available_args = _SHARED_FIXTURES | {"tmp_path", *_get_parameters(item)}
    return (
        item.config.getoption("threads") > 1
        and required_args <= available_args
        and bool(required_args & (_SHARED_FIXTURES | _SELECTOR_ARGS))
    )


def _get_argument_names(item) -> list[str]:
    return list(inspect.signature(item.function).parameters)


def _get_parameters(item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}
