"""Check that every query with reference SQL returns exactly the same result as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from mailsift.operators.lookup import BUDGET_SETTING
from tests.support.compare import assert_matches_sql
from tests.support.queries import QUERIES, SQL

# Plan joins as if the tables were too large to broadcast, and use a time zone with DST.
STRESS_SETTINGS = {
    BUDGET_SETTING: "4000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def start_comparisons(
    request, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries concurrently, since one query leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL[name])

    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    yield from start_comparisons(request, spark.newSession(), sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    stress_session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        stress_session.conf.set(name, value)
    yield from start_comparisons(request, stress_session, awkward_dir)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_data(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_cases_with_stress_settings(on_awkward, name):
    on_awkward[name].result()


def test_sql_comparison_detects_small_differences(spark, awkward_dir):
    df = QUERIES["decide_class"](spark, awkward_dir)
    for altered_df in (
        df.withColumn("margin", df.margin + 1e-7),
        df.filter("msg_id < 1000"),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(altered_df, awkward_dir, SQL["decide_class"])
