import json

import pytest

from kerbside.operators.requests import parse_requests
from kerbside.plans import requests
from kerbside.runtime import _ALLOW_DUPLICATE_KEYS_CONF, session_settings
from kerbside.sources.tables import read_table
from tests.made_up_tables import REQUEST_BODY_CASES, body, make_request, write_dataset


def test_parse_requests_returns_value_or_first_error(table):
    requests_df = table(
        "score_requests",
        [make_request(i, text) for i, (text, _) in enumerate(REQUEST_BODY_CASES)],
    )
    parsed = parse_requests(requests_df, ["body"]).orderBy("request_id").collect()
    assert [row.error or row.hour_of_day for row in parsed] == [
        expected for _, expected in REQUEST_BODY_CASES
    ]
    for row, (text, _) in zip(parsed, REQUEST_BODY_CASES, strict=True):
        assert row.body == (text if row.error else None)
        assert (
            (row.model is None) == (row.road_surface is None) == (row.error is not None)
        )


def test_json_exceeding_parser_limits_is_bad_json(table):
    """Spark's JSON parser accepts numbers of up to 1,000 digits and a nesting depth of up to 1,000."""
    extras = [text for n in (900, 1200) for text in ("1" * n, "[" * n + "]" * n)]
    requests_df = table(
        "score_requests", [make_request(i, body(extra=x)) for i, x in enumerate(extras)]
    )
    errors = [
        row.error for row in parse_requests(requests_df).orderBy("request_id").collect()
    ]
    assert errors == [None, None, "bad_json", "bad_json"]


def test_domain_flags_drop_only_duplicates_and_invalid_requests(spark, small, tmp_path):
    # Synthetic data: duplicates, IDs reused across bodies, null IDs and malformed bodies.
    bodies_by_id = {
        1: [body()] * 3,
        2: [body(hour="24", speed="65")] * 2,
        3: [body(), body(hour="23.9"), body(extra="1"), body(speed="65")],
        4: [None, "", body()[:-1], body(weather="-1")],
        5: [None, None],
        None: [body(), body(), body(hour="3")],
    }
    request_rows = [
        make_request(request_id, text)
        for request_id, texts in bodies_by_id.items()
        for text in texts
    ]
    flags_df = requests.request_domain_flags(
        spark, write_dataset(tmp_path, small, score_requests=request_rows)
    )
    assert flags_df.orderBy("request_id", "outside").collect() == [
        *[(None, True, "")] * 2,
        (1, True, ""),
        (2, False, "hour_of_day,speed_limit_kmh"),
        *[(3, True, "")] * 3,
        (3, False, "speed_limit_kmh"),
        (4, False, "weather_condition"),
    ]


def test_building_plan_does_not_modify_session_config(spark, table):
    with session_settings(spark, {_ALLOW_DUPLICATE_KEYS_CONF: "false"}):
        with pytest.raises(RuntimeError, match="prepare_session"):
            parse_requests(table("score_requests", []))
        assert spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF) == "false"
