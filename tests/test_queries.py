"""Check the built-in queries against their reference SQL."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tickloom.plans import all_queries
from tickloom.sources.captures import SCHEMAS, capture_path, read_capture

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def captures(small_capture, odd_capture, empty_capture) -> dict[str, str]:
    return {"small": small_capture, "odd_and_hot": odd_capture, "empty": empty_capture}


@pytest.fixture(scope="module")
def results(request, spark, spark_as_if_huge, captures):
    """Yield futures for the selected test cases. Queries run concurrently because each mostly waits on small inputs."""

    def run_query(name: str, capture: str):
        session = spark_as_if_huge if capture == "odd_and_hot" else spark
        return QUERIES[name](session, captures[capture]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["capture"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("capture", ["small", "odd_and_hot"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql(results, captures, name, capture):
    assert_matches_sql(
        results[name, capture].result(), REFERENCE_SQL[name], captures[capture]
    )


@pytest.mark.parametrize("capture", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(results, name, capture):
    assert results[name, capture].result().num_rows == 0


@pytest.mark.parametrize(
    "name", ["feed_ingest_stream", "market_stream_job", "market_activity_stream"]
)
def test_supports_multi_file_captures(spark, odd_capture, tmp_path, name):
    for table in SCHEMAS:
        read_capture(spark, odd_capture, table).repartition(3).write.parquet(
            capture_path(str(tmp_path), table)
        )
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path)), REFERENCE_SQL[name], odd_capture
    )


@pytest.mark.parametrize(
    "name",
    ["sliding_bars_stream", "cumulative_volume_stream", "price_move_alerts_stream"],
)
def test_results_do_not_depend_on_caching(spark, odd_capture, monkeypatch, name):
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    assert_matches_sql(
        QUERIES[name](spark, odd_capture), REFERENCE_SQL[name], odd_capture
    )
