"""Tests for saved models, the model registry and the predictions table."""

from __future__ import annotations

import numpy as np
import pytest

from lowtide.functions.feature_names import SERVING_FEATURES
from lowtide.models.classifiers import fit_forest
from lowtide.operators import scoring_lines
from lowtide.operators.matrix import MissingFeatureError
from lowtide.plans.definitions import definition
from lowtide.plans.scoring import jobs
from lowtide.sources.inputs import input_path, read_input
from lowtide.sources.scratch import create_local_frame
from lowtide.sources.workspace import Layer
from tests.helpers import assert_same_rows, run_sql


def test_loads_only_result_files_and_quarantines_malformed_lines(
    spark, tmp_path, workspace
):
    # Both lines are synthetic; the second is deliberately truncated.
    line = '{"instance":["7"],"prediction":{"probability_negative":1,"probability_positive":0}}'
    batch_dir = tmp_path / "service" / "march"
    batch_dir.mkdir(parents=True)
    for file_name in ("a.results-0.jsonl", "a.preview-0.jsonl"):
        (batch_dir / file_name).write_text(f"{line}\n{line[:-1]}\n")
    for _ in range(2):
        loaded_df = jobs.load_result_shards(spark, str(batch_dir.parent), workspace)
    assert loaded_df.collect() == [("march", 7, 1.0, 0.0)]
    rejected_df = workspace.table(Layer.OUTPUT, "rejected_shard_lines").read()
    assert rejected_df.collect() == [("march", line[:-1])]


def make_result_line(account_id: str) -> str:
    """Build a synthetic JSON result line for the given account."""
    prediction = '{"probability_negative":1,"probability_positive":-0}'
    return f'{{"instance":[{account_id}],"prediction":{prediction}}}'


def test_late_arriving_shard_is_loaded_exactly_once(spark, tmp_path, workspace):
    batch_dir = tmp_path / "service" / "1+2 März"
    batch_dir.mkdir(parents=True)
    assert jobs.load_result_shards(spark, str(batch_dir.parent), workspace).isEmpty()
    for account_id in "12":
        (batch_dir / f"results-{account_id}.jsonl").write_text(
            make_result_line(account_id)
        )
        jobs.load_result_shards(spark, str(batch_dir.parent), workspace)
    loaded_df = jobs.load_result_shards(spark, str(batch_dir.parent), workspace)
    assert sorted(loaded_df.collect()) == [
        (batch_dir.name, 1, 1.0, 0.0),
        (batch_dir.name, 2, 1.0, 0.0),
    ]


def test_result_with_signed_id_or_trailing_value_is_invalid(spark):
    payloads = [
        make_result_line("0"),
        make_result_line("-0"),
        make_result_line("1") + ',{"end of payload":true}',
    ]
    parsed_df = scoring_lines.parse_results(
        create_local_frame(spark, zip(payloads), "payload string")
    )
    assert [row.is_valid for row in parsed_df.collect()] == [True, False, False]


def test_duplicate_key_in_one_instance_does_not_invalidate_others(spark):
    # The requests are synthetic.
    payloads = [
        '{"instances": [{"a": 1, "b": 2, "note": 1, "note": 2}, [7, 3, 4e-0], [-0, -0, 6]]}',
        '{"instances": [[1, 2]]},"end of payload"',
    ]
    lines_df = create_local_frame(
        spark, enumerate(payloads), "line_id bigint, payload string"
    )
    assert scoring_lines.align_requests(lines_df, ["a", "b"]).collect() == [
        (0, 1, True, None, [1, 2]),
        (0, 2, True, 7, [3, 4]),
        (0, 3, True, None, [0, 6]),
        (1, None, False, None, None),
    ]


def test_batch_scoring_fails_on_missing_feature(spark, odd_source, tmp_path):
    archive_df = read_input(spark, odd_source, "feature_archive").drop(
        SERVING_FEATURES[2]
    )
    archive_df.write.parquet(input_path(str(tmp_path), "feature_archive"))
    with pytest.raises(MissingFeatureError, match=SERVING_FEATURES[2]):
        jobs.batch_scoring(spark, str(tmp_path))


def test_result_lines_are_loaded_or_quarantined_exactly_once(
    spark, odd_source, workspace
):
    jobs.load_predictions(spark, odd_source, workspace)
    loaded_df = jobs.load_predictions(spark, odd_source, workspace).select("line_id")
    rejected_df = (
        workspace.table(Layer.OUTPUT, "rejected_results").read().select("line_id")
    )
    all_lines_sql = "SELECT DISTINCT line_id FROM scoring_lines WHERE contains(file_name, 'results')"
    assert_same_rows(loaded_df.union(rejected_df), run_sql(odd_source, all_lines_sql))
