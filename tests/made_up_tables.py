"""Small synthetic test tables containing edge-case rows."""

import json
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbside.domain import FEATURES, REQUEST_KEYS
from kerbside.sources.text_files import CSV_HEADER

STATIC_TABLES = (
    "feature_specs",
    "severity_classes",
    "model_catalog",
    "forest_trees",
    "svm_pairs",
    "network_layers",
)
INT_MAX = 2**31 - 1
DEFAULT_CODES = dict(zip(FEATURES, (14, 50, 0, 0, 0, 2, 0, 1, 0), strict=True))
DEFAULT_DISPLAY_VALUES = dict(
    zip(
        FEATURES,
        ("14h", "50 km/h", "Fine", "One-way", "Dark, lit", "Two", "No", "Yes", "Dry"),
        strict=True,
    )
)

# In the test time zone, the daylight saving transition skips the hour after this timestamp.
START_TIME = datetime(2025, 10, 5, 1, 59, 59, 999999)


def body(**overrides: str | None) -> str:
    """Build the default request body with raw JSON overrides; None removes the key."""
    values = {
        REQUEST_KEYS[name]: f'"{code}"' for name, code in DEFAULT_CODES.items()
    } | overrides
    members = (f'"{key}": {text}' for key, text in values.items() if text is not None)
    return "{" + ", ".join(members) + "}"


# Edge-case and malformed request bodies, each paired with its expected error or parsed hour.
REQUEST_BODY_CASES = [
    (body(), 14),
    (body(model='"svm"', extra='{"hour": 3, "hour": 4}'), 14),
    (body(model='"nn"', hour="14.9"), 14),
    (body(hour="-0.5"), 0),
    (body(extra="null", _seal='"1"', corrupt='"no"', items="[]"), 14),
    (body(hour="-7.9"), -7),
    (body(hour="30.0"), 30),
    (body(hour="1e1"), 10),
    (body(hour="true"), 1),
    (body(hour="false"), 0),
    (body(hour=r'" \t+007\r\n"'), 7),
    (body(hour='"000000000000000000000012"'), 12),
    (body(hour="2147483647.9", model='"nn"'), INT_MAX),
    (body(hour='"-2147483648"', model='"svm"'), -INT_MAX - 1),
    (body(hour=None)[:-1] + ', "\\' + 'u0068our": 5}', 5),
    (body(hour='"x"')[:-1] + ', "hour": 6}', 6),
    (" \n" + body(note=json.dumps("é" * 60_000)) + "\r\n", 14),
    (body(**{f"extra_{i}": "1" for i in range(80)}), 14),
    (body()[:-1] + ', "hour": null}', "bad_value:hour"),
    (body(hour="2147483648"), "bad_value:hour"),
    (body(hour="1e30"), "bad_value:hour"),
    (body(hour="9" * 60), "bad_value:hour"),
    (body(hour='"14.5"'), "bad_value:hour"),
    (body(hour='"1e1"'), "bad_value:hour"),
    (body(hour='"1_0"'), "bad_value:hour"),
    (body(hour='"\N{ARABIC-INDIC DIGIT THREE}"'), "bad_value:hour"),
    (body(hour='"\N{NO-BREAK SPACE}3"'), "bad_value:hour"),
    (body(hour=json.dumps("\x013")), "bad_value:hour"),
    (body(hour='"true"'), "bad_value:hour"),
    (body(hour="[1]"), "bad_value:hour"),
    (body(hour='{"a": 1, "a": 2}'), "bad_value:hour"),
    (body(hour='""', speed=None, model='"other"'), "bad_value:hour"),
    (body(speed=None, Speed="50", weather='""'), "missing_field:speed"),
    (body(road_surface=None, model="null"), "missing_field:road_surface"),
    ('{"data": ' + body() + "}", "missing_field:hour"),
    ("{}", "missing_field:hour"),
    (body(model="null"), "unknown_model"),
    (body(model='"RF"'), "unknown_model"),
    (body(model='"rf "'), "unknown_model"),
    (body(model='["rf"]'), "unknown_model"),
    (body(model='"rf"')[:-1] + ', "model": null}', "unknown_model"),
    (None, "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    ("17", "bad_json"),
    (f"[{body()}]", "bad_json"),
    (body()[:-1], "bad_json"),
    (body()[:-1] + ",}", "bad_json"),
    (body().replace('"', "'"), "bad_json"),
    (body(model='"rf"') + " trailing", "bad_json"),
    (body(model='"rf"') + "}", "bad_json"),
    (body(model='"rf"') + "]", "bad_json"),
    (body(model='"rf"') * 2, "bad_json"),
    (body(model='"rf"') + "," + body(), "bad_json"),
    (body(model='"rf"', extra="NaN"), "bad_json"),
    (body(model='"rf\n'), "bad_json"),
    (body() + ',{"_seal": "0"}]}', "bad_json"),
    (body(model='"rf"', hour="014"), "bad_json"),
    (body(model='"rf"', extra='"raw\nline"'), "bad_json"),
    (body(model='"rf"', extra='"\\x"'), "bad_json"),
]


def make_accident(accident_id: int, label: int | None = 0, **overrides) -> dict:
    row = {"accident_id": accident_id, "district": "D1", "occurred_at": START_TIME}
    return row | DEFAULT_CODES | {"accident_severity": label} | overrides


def report(
    report_id: int, accident_id: int | None, minute: int = 0, **overrides
) -> dict:
    reported_at = START_TIME + timedelta(minutes=minute)
    row = {"report_id": report_id, "accident_id": accident_id, "source_severity": 3}
    timestamps = {
        "reported_at": reported_at,
        "received_at": reported_at,
        "occurred_at": START_TIME,
    }
    return (
        row
        | timestamps
        | {"district": "D9", "narrative": "two\nlines"}
        | DEFAULT_DISPLAY_VALUES
        | overrides
    )


def make_request(
    request_id: int, body_text: str | None, hours: float = 0, **overrides
) -> dict:
    timestamp = START_TIME + timedelta(hours=hours)
    row = {
        "request_id": request_id,
        "caller_id": 1,
        "sent_at": timestamp,
        "received_at": timestamp,
    }
    return row | {"body": body_text} | overrides


def accidents() -> list[dict]:
    rng = random.Random(1)
    random_rows = [
        make_accident(
            100 + i,
            rng.choice([0, 0, 1, 2, None, 7]),
            district=rng.choice(["D1", "d1", "D1 ", "", None]),
            occurred_at=rng.choice([START_TIME, datetime(2023, 12, 31, 23, 59), None]),
            hour_of_day=rng.choice([-1, 0, 5, 6, 23, 24]),
            speed_limit_kmh=rng.choice([30, 60, 70, 100, 120, None]),
            light_condition=rng.choice([0, 1, 2, 3]),
            alcohol_involved=rng.choice([0, 1]),
            seatbelt_worn=rng.choice([0, 1, 2]),
        )
        for i in range(150)
    ]
    identical_feature_rows = [make_accident(-i, 1) for i in range(1, 70)]
    return [
        *random_rows,
        *identical_feature_rows,
        make_accident(1, None, **dict.fromkeys(FEATURES), district="only nulls"),
        make_accident(2, None, **dict.fromkeys(FEATURES, INT_MAX), district="extreme"),
        make_accident(
            2**63 - 1, -1, **dict.fromkeys(FEATURES, -INT_MAX - 1), district="extreme"
        ),
    ]


def accident_reports() -> list[dict]:
    return [
        *[report(1, 100, source_severity=1)] * 20,
        report(2, 101, minute=5, district=None, occurred_at=None),
        report(3, 101, minute=1, hour_of_day="03h"),
        report(5, 102, hour_of_day="05H"),
        report(4, 102, hour_of_day="04h"),
        report(6, 900, weather_condition=" \tRAIN OR WIND\r\n", minute=3000),
        report(7, 900, minute=4000, source_severity=0),
        *[report(8, None, source_severity=2)] * 2,
        report(9, 103, speed_limit_kmh="50 \N{KELVIN SIGN}m/h"),
        report(10, 103, speed_limit_kmh="50", road_surface="\N{NO-BREAK SPACE}Dry"),
        report(
            11, 103, road_type="", light_condition="Dark,  lit", source_severity=None
        ),
        report(12, 104, **dict.fromkeys(FEATURES), source_severity=-INT_MAX - 1),
    ]


def dataset_lines() -> list[dict]:
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    valid = "14,50,0,0,0,2,0,1,0,2"
    lines = [
        *(f"{bom}{CSV_HEADER}\r", CSV_HEADER.lower(), None, "", "\r", bom, " "),
        *(
            valid,
            valid,
            f"{bom}{valid}\r",
            f"{bom}{bom}{valid}",
            f"{valid}\r\r",
            f"{valid}\n",
        ),
        *(
            '"14",+50,-0,"-1",0,2,0,1,0,"+002"',
            f"{INT_MAX},{-INT_MAX - 1},0,0,0,2,0,1,0,0",
        ),
        *(
            f'"{valid}',
            f'"{valid}"',
            f"{valid},",
            valid[:-2],
            valid[:-1] + "3",
            f" {valid}",
        ),
        *(
            valid.replace(",", ";"),
            f"{INT_MAX + 1}{valid[2:]}",
            f"1.{valid}",
            "9" * 50_000,
        ),
        CSV_HEADER,
    ]
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id in (1, 2)
        for line_no, line in enumerate(lines, 1)
    ]


def score_requests() -> list[dict]:
    rows = [
        make_request(i, body_text, i * 0.9)
        for i, (body_text, _) in enumerate(REQUEST_BODY_CASES)
    ]
    hour_boundary = datetime(2025, 1, 2, 6)
    return [
        *rows,
        *rows[::3],
        *[rows[0]] * 40,
        make_request(
            900, body(speed='"65"', vehicles="0"), sent_at=None, caller_id=None
        ),
        make_request(901, body(model='"nn"'), sent_at=hour_boundary),
        make_request(
            902, body(model='"nn"'), sent_at=hour_boundary - timedelta(microseconds=1)
        ),
        make_request(903, body(model='"svm"'), sent_at=datetime(1969, 12, 31, 23, 30)),
    ]


def eval_predictions() -> list[dict]:
    rng = random.Random(2)
    probabilities = [
        *(
            [0.4, 0.4, 0.2],
            [0.0, 0.0, 1.0],
            [0.3, 0.3, 0.3],
            [0.1, 0.7, 0.2],
            [0.0, -0.0, 0.0],
        ),
        *([0.5, 0.5], [0.1] * 4, [], None, [0.5, None, 0.5], [1.1, 0.0, 0.0]),
        [float("nan"), 0.0, 0.0],
    ]
    rows = [
        {
            "run_id": run_id,
            "model": model,
            "stage": stage,
            "accident_id": accident_id,
            "fold": rng.choice([0, 1, 4, None]),
            "actual": rng.choice([0, 0, 1, 2, None]),
            "predicted": rng.choice(
                [0, 1, -1] if model == "nn" else [0, 0, 1, 2, None]
            ),
            "probabilities": rng.choice(probabilities),
            "logged_at": START_TIME,
        }
        for run_id, stages in {
            1: ["test", "cv", "other"],
            2: ["test"],
            3: ["cv"],
        }.items()
        for model in ("rf", "RF", "svm", "nn")
        for stage in stages
        for accident_id in rng.sample(range(95, 130), 23)
    ]
    return [*rows, *rows[::7]]


def run_documents() -> list[dict]:
    report_text = (
        "   precision recall f1-score support\n\n  two  words 0.5 1. .25 7  \n"
        "accuracy   0.84 600\naccuracy 0.1 0.2 0.3 4\nFatal 1 1 1 9\n"
        "0.1 0.2 0.3 4\nx 0.1 0.2 0.3 4\r"
    )
    metrics_file = "metrics.json"
    reports_file = "classification_reports.json"
    files = [
        (1, metrics_file, 0, '{"old": {"f1": 0.1}}'),
        (
            1,
            metrics_file,
            1,
            '{"a": {"f1": 0.1}, "a": {"f1": 0.2, "f1": 0.915, "recall": 1}, "A": 3}',
        ),
        (
            1,
            reports_file,
            0,
            json.dumps(
                {"a": report_text, "Forêt": report_text, "b": {"f1": 0.5}, "": None}
            ),
        ),
        (1, "notes.json", 0, '{"ignored": {"f1": 1}}'),
        (2, metrics_file, 0, '{"hidden": {"f1": 0.1}}'),
        (2, metrics_file, 0, '{"cut": {"f1": 0.'),
        (2, reports_file, 0, '{"a": "no table here"}'),
        (
            3,
            metrics_file,
            0,
            '{"Forêt": {"f1":"0.5", "recall":true, "precision":1234.5e-1}, "s": "x"}',
        ),
        (3, reports_file, 0, json.dumps({"Forêt": report_text})),
        (4, metrics_file, 0, None),
        (4, reports_file, 0, '["a"]'),
        (5, metrics_file, 0, '{"a": {"f1": 0.5}} more'),
        (5, reports_file, 0, "{}"),
    ]
    return [
        {
            "document_id": document_id,
            "archive_id": archive_id,
            "file_name": file_name,
            "written_at": START_TIME + timedelta(days=day_offset),
            "body": text,
        }
        for document_id, (archive_id, file_name, day_offset, text) in enumerate(files)
    ]


TABLE_GENERATORS = (
    accidents,
    accident_reports,
    dataset_lines,
    score_requests,
    eval_predictions,
    run_documents,
)


def to_arrow_table(template_dir: str, name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table using the schema of table `name` in `template_dir`."""
    return pa.Table.from_pylist(rows, pq.read_schema(f"{template_dir}/{name}.parquet"))


def write_dataset(output_dir: Path, template_dir: str, **tables: list[dict]) -> str:
    """Write `tables` and the static tables from `template_dir` to `output_dir`; return its path."""
    for name in STATIC_TABLES:
        shutil.copyfile(
            f"{template_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(template_dir, name, rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
