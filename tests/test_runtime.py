"""Tests for temporary directories, size-checked broadcasts and concurrent actions."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from barlab import runtime
from barlab.models.per_symbol import forecast_per_symbol
from barlab.models.robust import fit_huber
from tests.support import make_bars_df, day


def session_without_shared_folder(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (runtime.new_temp_path(spark, "test") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(session_without_shared_folder(master))


def test_local_session_reuses_single_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    assert runtime.shared_folder(session) == runtime.shared_folder(session)
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_max_rows(spark, n_rows, is_broadcast):
    df = runtime.broadcast_if_small(spark.range(n_rows), max_rows=10)
    assert (
        "broadcast" in df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast
    assert df.count() == n_rows


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_udfs_deserialize_without_barlab_installed(spark, monkeypatch):
    df = spark.range(9).selectExpr("id AS x", "id % 4 AS y")
    captured_udfs = []

    def capture_udfs(cls, method_name):
        original = getattr(cls, method_name)
        monkeypatch.setattr(
            cls,
            method_name,
            lambda *args: captured_udfs.append(args[1]) or original(*args),
        )

    capture_udfs(type(df), "mapInArrow")
    capture_udfs(type(df.groupBy()), "applyInArrow")
    fit_huber(df, ["x"], "y", threshold=5)
    forecast_per_symbol(make_bars_df(spark, []), day(1))
    unpickle_script = "import pickle, sys; sys.modules['barlab'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(captured_udfs),
        check=True,
    )
    assert len(captured_udfs) >= 5
