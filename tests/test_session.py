from types import SimpleNamespace

import pytest

from casemart.operators.bounded import create_local_df
from casemart.schemas import TEXT, schema
from casemart.session import run_concurrently, session_settings
from casemart.sources.scratch import scratch_folder


def test_concurrent_actions_on_shared_local_df_are_thread_safe(spark):
    df = create_local_df(spark, [("1-2-3-4-5-6-7-8",)] * 50_000, schema(text=TEXT))
    digits_expr = "transform(array(text), each -> regexp_replace(each, '-', ''))[0]"
    shared_df = df.filter(f"{digits_expr} = '12345678'").selectExpr(
        f"{digits_expr} AS digits"
    )
    original_conf = spark.conf.getAll
    counts = run_concurrently(
        spark, *[lambda: shared_df.groupBy("digits").count().collect()] * 4
    )
    assert counts == [[("12345678", 50_000)]] * 4
    assert spark.conf.getAll == original_conf


def test_setting_is_restored_only_after_last_overlapping_context_exits(spark):
    first_context, second_context = (
        session_settings(spark, {"casemart.example": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("casemart.example") == "on"
    assert spark.conf.get("casemart.example", None) is None


def test_action_error_is_raised_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_scratch_folder_on_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert scratch_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session({}), "x")
