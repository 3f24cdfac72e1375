import json
import shutil

import pytest

from kerbside.cli import main
from kerbside.jobs.evaluation import read_training_results
from kerbside.jobs.serving import read_responses
from kerbside.models.bundle import Bundle
from kerbside.sources.tables import read_table
from kerbside.sources.versions import Versions
from tests.made_up_tables import body


@pytest.mark.parametrize(
    ("command", "published"),
    [
        ("generate --rows 50 --seed 1", "dataset"),
        ("export-csv --tables {tables}", "dataset"),
        ("merge-reports --tables {tables}", "register_changes"),
        ("split --tables {tables}", "train"),
        ("retrain --tables {tables} --models {tables}", "decision.json"),
        (
            "divide-requests --tables {tables} --days 2025-01-05 2025-01-06",
            "table=accepted",
        ),
        ("score --tables {tables} --models {tables}", "answers"),
        ("respond --tables {tables} --models {tables}", "responses"),
        ("publish-evaluation --tables {tables}", "changes"),
        ("query --name risk.rule_baseline --tables {tables}", "result"),
    ],
)
def test_command_publishes_its_output(spark, small, tmp_path, command, published):
    main(
        [
            *(arg.format(tables=small) for arg in command.split()),
            "--output",
            str(tmp_path),
        ]
    )
    assert len(Versions(spark, str(tmp_path)).complete(holding=published)) == 1


@pytest.mark.parametrize("command", ["recalibrate", "fine-tune --steps 1"])
def test_adapted_models_can_be_served(spark, small, tmp_path, command):
    models_dir = str(tmp_path / "models")
    output_dir = str(tmp_path / "answers")
    main(
        [*command.split(), "--tables", small, "--models", small, "--output", models_dir]
    )
    main(["score", "--tables", small, "--models", models_dir, "--output", output_dir])
    predictions = (
        Versions(spark, output_dir).read("answers").filter("severity IS NOT NULL")
    )
    assert {row.model for row in predictions.collect()} == {"rf", "svm", "nn"}


def test_training_on_synthetic_data_reaches_reference_accuracy(spark, tmp_path, capsys):
    main(["train", "--rows", "3000", "--output", str(tmp_path)])
    capsys.readouterr()
    main(["results", "--models", str(tmp_path)])
    stdout = capsys.readouterr().out
    reference_accuracy = {
        "Random Forest": 0.8287,
        "SVM (RBF)": 0.8371,
        "Neural Network": 0.8521,
    }
    for row in read_training_results(spark, str(tmp_path)).collect():
        assert reference_accuracy.pop(row.model) - 0.01 < row.cv_accuracy < 0.89
        assert str(row.cv_accuracy) in stdout
    assert not reference_accuracy


def test_stream_command_converts_json_lines_to_responses(spark, small, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    args = [
        f"--files={input_dir}",
        f"--tables={small}",
        f"--models={small}",
        f"--output={output_dir}",
    ]
    plain = body(request_id="1")
    enveloped = f'{{"request_id": 2, "body": {body(hour=None)}}}'
    for name, lines in {"a": [plain, ""], "b": [plain, enveloped]}.items():
        (input_dir / name).write_text("\n".join([*lines, "{"]))
        main(["score-stream", *args])
    rows = read_responses(spark, f"{output_dir}/responses").collect()
    responses = {row.request_id: (row.status, json.loads(row.response)) for row in rows}
    assert len(rows) == 4 and responses.pop(2) == (400, {"error": "missing_field:hour"})
    status, response = responses.pop(1)
    name = (
        read_table(spark, small, "model_catalog")
        .filter("model = 'rf'")
        .first()
        .model_name
    )
    assert (status, response["severity"], response["algo"]["name"]) == (
        200,
        "Slight",
        name,
    )
    assert list(responses.values()) == [(400, {"error": "bad_json"})] * 2


def test_follow_models_scores_available_requests(spark, small, tmp_path):
    input_dir, models_dir, output_dir = (
        tmp_path / name for name in ("arrivals", "models", "output")
    )
    input_dir.mkdir()
    shutil.copyfile(f"{small}/score_requests.parquet", input_dir / "first.parquet")
    with Versions(spark, str(models_dir)).publish() as version_dir:
        Bundle.load(spark, small).save(spark, version_dir)
    main(
        [
            "follow-models",
            f"--files={input_dir}",
            f"--models={models_dir}",
            f"--output={output_dir}",
        ]
    )
    requests = read_table(spark, small, "score_requests").distinct()
    assert (
        Versions(spark, f"{output_dir}/answers").read("rows").count()
        == requests.count()
    )


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["train", "--tables", "somewhere"])
    assert "--output" in capsys.readouterr().err
