"""Run the predefined queries on three landing datasets: realistic, messy and empty."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.landed import land
from tests.support.messy import land_mess
from tests.support.runs import QueryRunner

# On small datasets, per-stage latency dominates query time, so run several queries concurrently.
MAX_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="package", params=["realistic", "messy", "empty"])
def run(request, spark, data_dir, tmp_path_factory) -> Iterator[QueryRunner]:
    if request.param == "realistic":
        landing_dir = str(data_dir / "sf0.01")
    else:
        landing_dir = {"messy": land_mess, "empty": land}[request.param](
            tmp_path_factory.mktemp("landing")
        )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    runner = QueryRunner(spark, request.param, landing_dir, pool)
    for test in request.session.items:
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if parameters.get("run") == request.param and "query" in parameters:
            runner.start(parameters["query"])
    yield runner
    pool.shutdown(cancel_futures=True)
