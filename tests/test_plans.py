"""Check every plan against its SQL or brute-force reference on sample, edge-case and empty tables."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from quayline.plans.catalog import get_available_plans
from tests.support.event_log import EventLog
from tests.support.expectations import CHECKS
from tests.support.physical_plans import final_plan

# Broadcast joins are disabled for the edge-case tables to match how full-size tables would be joined.
SESSIONS = {
    "sample_dir": "spark",
    "awkward_dir": "shuffling_spark",
    "empty_dir": "spark",
}

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)
UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specifiedwindowframe)"
)


class Runs(NamedTuple):
    data_dir: str
    outcomes: dict[Callable, Future[tuple[pa.Table, str]]]


@pytest.fixture(scope="module", params=SESSIONS)
def runs(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Runs]:
    """Run the selected plans concurrently, since each barely uses one core on tables this small.

    Load and streaming plans return only their stored output, which hides their intermediate queries. For the
    edge-case tables, teardown therefore checks the scalability of every query executed by any plan.
    """
    data_dir = request.getfixturevalue(request.param)
    spark = request.getfixturevalue(SESSIONS[request.param])

    def run_plan(plan: Callable) -> tuple[pa.Table, str]:
        result = plan(spark, data_dir)
        return result.toArrow(), final_plan(result)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    event_log = (
        EventLog(spark, tmp_path_factory.mktemp("events"))
        if request.param == "awkward_dir"
        else None
    )
    pool = ThreadPoolExecutor(max_workers=8)
    plans = [
        params["plan"] for params in selected_params if params["runs"] == request.param
    ]
    yield Runs(data_dir, {plan: pool.submit(run_plan, plan) for plan in plans})
    pool.shutdown(cancel_futures=True)
    if event_log:
        executed_plans = event_log.physical_plans()
        assert len(executed_plans) >= len(plans)
        for physical_plan in executed_plans:
            assert_scalable(physical_plan)


def assert_scalable(physical_plan: str) -> None:
    assert not UNSCALABLE_OPERATORS.search(physical_plan)
    # Allow the unpartitioned window in the KPI history: it is a running sum over only one row per day.
    assert all(
        sort_order.startswith("as_of#")
        for sort_order, _ in UNPARTITIONED_WINDOW.findall(physical_plan)
    )


@pytest.mark.parametrize("plan", CHECKS, ids=lambda plan: plan.__name__)
def test_plan_is_correct_and_scalable(runs, plan):
    result, physical_plan = runs.outcomes[plan].result()
    CHECKS[plan](result, runs.data_dir)
    assert_scalable(physical_plan)


def test_unscalable_plans_are_detected(spark):
    assert UNSCALABLE_OPERATORS.search(final_plan(spark.range(2).join(spark.range(3))))
    assert UNPARTITIONED_WINDOW.search(
        final_plan(spark.range(2).selectExpr("rank() OVER (ORDER BY id)"))
    )
    assert UNPARTITIONED_WINDOW.search(
        final_plan(spark.range(2).selectExpr("sum(id) OVER ()"))
    )


def test_every_plan_has_a_check():
    assert set(get_available_plans().values()) == set(CHECKS)


def test_every_plan_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == set(
        get_available_plans()
    )
