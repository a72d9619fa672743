"""Every query with reference SQL must return exactly the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from spotledger.catalog import QUERIES
from spotledger.statements import statement, statement_names
from tests.awkward import write_fuzzed_copy, write_empty_copy
from tests.builders import get_physical_plan

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in statement_names()]

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# Physical plans of all DataFrames written by the current query, from any of its threads.
WRITTEN_PLANS: ContextVar[list[str]] = ContextVar("written_plans")
# Spark runs streaming micro-batches in its own threads, so their plans cannot be tied to a query.
STREAMED_PLANS: list[str] = []


@pytest.fixture(scope="module", autouse=True)
def record_written_plans():
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        WRITTEN_PLANS.get(STREAMED_PLANS).append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, as_if_large, data_root, tmp_path_factory):
    """Yield an input directory and a future for each selected query's result and physical plans.

    The fuzzed ("awkward") tables are treated as large to also exercise salting and staging. The
    queries run concurrently because each is too small to use all cores on its own.
    """
    session, input_dir = spark, data_root / "sf0.01"
    if request.param == "awkward":
        session, input_dir = as_if_large, write_fuzzed_copy(
            input_dir, tmp_path_factory.mktemp("odd")
        )
    elif request.param == "empty":
        input_dir = write_empty_copy(input_dir, tmp_path_factory.mktemp("empty"))

    def run_query(name):
        WRITTEN_PLANS.set(plans := [])
        result_df = QUERIES[name](session, str(input_dir))
        return result_df.toArrow(), "\n".join(
            [get_physical_plan(result_df), *plans, *STREAMED_PLANS]
        )

    selected_queries = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }
    pool = ThreadPoolExecutor(4)
    yield input_dir, {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


def test_only_separately_tested_queries_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_REFERENCE_SQL) == {
        "approx_active_clients",
        "client_segments",
        "deal_win_scores",
        "dues_channel_prediction",
        "funnel_win_probability",
        "late_deal_retry",
        "raw_poll_landing",
        "responses_to_basket_run",
        "revenue_forecast",
        "second_full_sync",
    }
