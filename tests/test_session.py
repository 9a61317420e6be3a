"""Test SparkSession configuration and concurrent step execution."""

from threading import Barrier

import pytest

from shopstrata.session import apply_defaults, run_concurrently, temporary_defaults
from shopstrata.sources import scratch
from tests.helpers import INJECTED_FAILURE_MESSAGE


def test_steps_run_concurrently_and_inherit_job_description(spark):
    barrier = Barrier(2, timeout=60)

    def step() -> str:
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.job.description")

    spark.sparkContext.setJobDescription("nightly")
    try:
        assert run_concurrently(spark, step, step, lambda: 3) == [
            "nightly",
            "nightly",
            3,
        ]
    finally:
        spark.sparkContext.setJobDescription(None)


def test_failure_is_raised_only_after_other_steps_finish(spark):
    def fail() -> None:
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    counts = []
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]


def test_temporary_defaults_respect_explicit_config_and_persist_until_last_context_exits(
    spark,
):
    session = spark.newSession()
    session.conf.set("test.chosen", "mine")
    defaults = {"test.chosen": "default", "test.open": "default"}
    first_context, second_context = (
        temporary_defaults(session, defaults) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert [session.conf.get(key) for key in defaults] == ["mine", "default"]
    assert [session.conf.get(key, None) for key in defaults] == ["mine", None]


def test_cluster_defaults_to_many_shuffle_partitions_unless_configured(
    spark, monkeypatch
):
    monkeypatch.setattr("shopstrata.session.runs_on_one_machine", lambda session: False)
    session = spark.newSession()
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    apply_defaults(session)
    assert session.conf.get(key, None) is None
    session.conf.unset("spark.sql.shuffle.partitions")
    apply_defaults(session)
    assert int(session.conf.get(key)) >= 2000


def test_materialize_raises_on_cluster_without_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_configured_root", lambda session: None)
    monkeypatch.setattr(scratch, "runs_on_one_machine", lambda session: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.materialize(spark.range(1))
