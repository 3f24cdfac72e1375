"""Tests for batch job outputs after initial runs, reruns and interrupted runs."""

import json
import os
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from kerbside.domain import ACCIDENTS
from kerbside.jobs import datasets, evaluation, serving
from kerbside.jobs.preparation import write_split_tables
from kerbside.jobs.register import merge_reports
from kerbside.models.bundle import Bundle
from kerbside.plans.datasets import dataset_generate
from kerbside.sources.tables import read_table
from kerbside.sources.versions import Versions
from tests.made_up_tables import START_TIME, body, make_request


@pytest.fixture
def output(spark, tmp_path):
    return Versions(spark, str(tmp_path / "output"))


def test_reloading_overwritten_file_preserves_all_lines(spark, output, tmp_path):
    def write_and_load(*hours):
        lines = [f"{hour},50,0,0,0,2,0,1,0,1" for hour in hours]
        (tmp_path / "data.csv").write_text("\n".join(lines))
        datasets.load_dataset(spark, str(tmp_path / "data.csv"), output.folder)
        outcomes = datasets.read_load_outcomes(spark, output.folder).collect()
        return sorted(row.hour_of_day or 0 for row in outcomes)

    assert write_and_load(1, 2) == [1, 2]
    assert (
        write_and_load(3, "broken", 5)
        == write_and_load(3, "broken", 5)
        == [0, 1, 2, 3, 5]
    )


def test_reprocessing_day_overwrites_its_partition_in_both_tables(spark, table, output):
    def split_requests(requests, days=()):
        serving.divide_requests(table("score_requests", requests), output.folder, days)
        tables = (
            serving.read_partitioned_requests(spark, output.folder, name)
            for name in ("accepted", "rejects")
        )
        return [sorted(row.request_id for row in df.collect()) for df in tables]

    next_day = [make_request(3, body(), hours=24), make_request(4, "{", hours=24)]
    assert split_requests(
        [make_request(1, body()), make_request(2, "{"), *next_day]
    ) == [[1, 3], [2, 4]]
    corrected = [make_request(2, body()), make_request(5, body(), hours=24)]
    assert split_requests(corrected, [START_TIME.date()]) == [[2, 3], [4]]
    assert split_requests(corrected, [START_TIME.date() + timedelta(1)]) == [[2, 5], []]


def test_scoring_accepts_json_lines_and_replaces_both_outputs(
    spark, small, output, tmp_path
):
    requests = read_table(spark, small, "score_requests")
    serving.score_requests(spark, requests, small, small, output.folder)
    lines = [body(request_id="7"), body(model='"nn"')] * 2 + ["", "{"]
    (tmp_path / "requests.jsonl").write_text("\n".join(lines))
    serving.score_requests(
        spark, str(tmp_path / "requests.jsonl"), small, small, output.folder
    )
    results = output.read("answers").collect()
    assert sorted(row.model or row.error for row in results) == [
        "bad_json",
        "nn",
        "nn",
        "rf",
    ]
    assert [row.severity for row in results if row.request_id == 7] == ["Slight"]
    assert output.read("rejects").select("error", "body").collect() == [
        ("bad_json", "{")
    ]


def test_deduplicates_requests_across_files_keeping_earliest(
    spark, small, output, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for name, model, mtime in [
        ("a", '"nn"', 200),
        ("b", '"svm"', 100),
        ("c", '"svm"', 300),
    ]:
        (tmp_path / "inbox" / name).write_text(body(request_id="7", model=model))
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))
    results = serving.score_requests(
        spark, str(tmp_path / "inbox"), small, small, output.folder
    )
    assert results.select("request_id", "model").collect() == [(7, "svm")]


def test_unreadable_current_documents_are_listed(spark, awkward, output):
    evaluation.load_stored_results(
        read_table(spark, awkward, "run_documents"), output.folder
    )
    assert sorted(row.document_id for row in output.read("unreadable").collect()) == [
        5,
        9,
        10,
        11,
    ]


def test_publishes_one_table_per_chart(spark, small, output):
    accidents = read_table(spark, small, "accidents")
    evaluation.publish_charts(
        accidents, ACCIDENTS, Bundle.load(spark, small), output.folder
    )
    expected_counts = {
        "comparison": 6,
        "confusion": 27,
        "per_class": 9,
        "importance": 9,
        "distribution": 6,
    }
    assert {
        chart: output.read(f"charts/chart={chart}").count() for chart in expected_counts
    } == expected_counts
