"""Tests for the CLI, scratch directory requirements and recovery from executor loss."""

import threading
from types import SimpleNamespace

import pytest

from homeground import cli
from homeground.plans.overlays import place_metro_assignment
from homeground.session import (
    CHECKPOINT_SETTING,
    checkpoint_iteration,
    get_shared_folder,
    run_concurrently,
)
from homeground.sinks.output import Output
from tests.support import assert_same_rows, collect_rows


def test_cli_runs_jobs_and_publishes_results(spark, sample, tmp_path, capsys):
    job_names = ["tract_home_values", "crosswalk_conflicts"]
    cli.main([job_names[0], sample.path, str(tmp_path), "--also", job_names[1]])
    for name, path in zip(job_names, capsys.readouterr().out.splitlines(), strict=True):
        assert_same_rows(spark.read.parquet(path), sample.expected(name))
    assert Output.at(spark, str(tmp_path)).has("tract_home_values")


def test_cli_overrides_expectations(spark, sample, tmp_path, capsys):
    arguments = ["release_checks", sample.path, str(tmp_path), "--expect"]
    cli.main([*arguments, '{"released_places_above": 1}'])
    report_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert report_df.filter("check_name = 'place_count'").first().passed
    with pytest.raises(SystemExit):
        cli.main([*arguments, '{"misspelt": 1}'])


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (["--help"], cli.discover_jobs()),
        (["full_refresh", "--help"], ["--stop-on-failed-checks", "--expect"]),
    ],
)
def test_cli_help_lists_all_jobs_and_their_options(capsys, arguments, expected):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in expected)


def test_output_defaults_to_shared_folder(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in Output.at(spark, None).folder.path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_job_recovers_from_lost_shuffle_files(spark, sample):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.sparkContext.getConf().get("spark.executor.id")
    timers = [
        threading.Timer(delay, tracker.removeOutputsOnExecutor, [executor_id])
        for delay in (0.4, 0.8, 1.2)
    ]
    for timer in timers:
        timer.start()
    result = collect_rows(place_metro_assignment(spark, sample.path))
    for timer in timers:
        timer.join()
    assert_same_rows(result, sample.expected("place_metro_assignment"))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_plan_size_estimates_stay_bounded_across_iterations(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(6):
        df = checkpoint_iteration(df.join(df, "id"))
    assert (
        df.count() == 3
        and int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 1 << 63
    )
