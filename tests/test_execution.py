"""Tests for scratch storage, repartitioning small inputs, caching and concurrent actions."""

import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from quayline.execution import (
    cached,
    materialize,
    run_concurrently,
    repartition_if_small,
    staged,
)
from quayline.session import scratch_path
from tests.support.physical_plans import final_plan
from tests.support.records import values


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert values(df) == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_staging_dir_is_removed_on_error(spark):
    with pytest.raises(LookupError), staged(spark.range(3)) as df:
        staging_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert values(df) == [0, 1, 2]
        raise LookupError
    assert staging_dir.parent.exists()
    assert not staging_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster, "rows")


@pytest.mark.parametrize(
    ("rows", "shuffled"), [(10, False), (10**6, True), (10**12, False)]
)
def test_repartition_if_small_skips_tiny_and_large_inputs(spark, rows, shuffled):
    assert (
        "Exchange" in final_plan(repartition_if_small(spark.range(rows)))
    ) == shuffled


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(77)) as df:
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached


def test_all_actions_finish_before_an_error_is_raised(spark):
    failed = threading.Event()
    finished = threading.Event()

    def fail():
        failed.set()
        raise LookupError

    with pytest.raises(LookupError):
        run_concurrently(spark, fail, lambda: failed.wait() and finished.set())
    assert finished.is_set()
