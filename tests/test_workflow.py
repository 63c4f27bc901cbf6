"""Tests for resuming the training-set build and running jobs from the CLI."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date

import pytest

from lowtide import cli
from lowtide.config import DistressRules
from lowtide.plans.balances.jobs import training_core
from lowtide.plans.definitions import definition
from lowtide.plans.evaluation.jobs import risk_buckets
from lowtide.plans.extracts.jobs import ingest_extracts
from lowtide.plans.workflow.jobs import build_training_set
from lowtide.plans.workflow.stages import STAGE_TABLES, TrainingSetBuild
from lowtide.sources.delimited import write_delimited
from lowtide.sources.workspace import Layer
from tests import odd_bank
from tests.helpers import assert_same_rows, run_sql


def test_restarted_build_reuses_only_completed_stages(spark, tmp_path, workspace):
    source = odd_bank.write_tables(tmp_path, odd_bank.tables())
    partial_build = TrainingSetBuild(source, workspace)
    partial_build.run(last_stage="first_incidents")
    spark.range(5).write.parquet(partial_build.table("fair_window").folder(1))

    report_df = build_training_set(spark, source, workspace).select(
        "stage", "attempt_no"
    )
    assert dict(report_df.collect()) == dict(zip(STAGE_TABLES, [1, 1, 1, 2, 2, 2]))
    for name in STAGE_TABLES:
        assert_same_rows(
            partial_build.table(name).read(), run_sql(source, definition(name))
        )

    assert TrainingSetBuild(source, workspace).is_done("fair_window")
    assert not TrainingSetBuild(source, workspace, DistressRules(51)).is_done(
        "fair_window"
    )
    odd_bank.write_tables(tmp_path, {"bank_trans": odd_bank.tables()["bank_trans"][1:]})
    assert not TrainingSetBuild(source, workspace).is_done("eod_balance")


def test_cli_runs_job(spark, odd_source, workspace, tmp_path):
    output_path = str(tmp_path / "result")
    snapshot_arg = "snapshot_date=1995-02-01"
    path_args = ["--workspace", workspace.root, "--output", output_path]
    cli.main(
        ["publish_primary_snapshot", odd_source, *path_args, "--set", snapshot_arg]
    )
    past_df = spark.read.parquet(output_path).where(
        "table_name = 'transactions' AND period = 'past'"
    )
    assert past_df.first().last_date == date(1995, 1, 31)
    assert (
        past_df.first().n_rows
        == workspace.table(Layer.PRIMARY, "transactions").read().count()
    )
