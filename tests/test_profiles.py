"""Test fetching, parsing and loading profile responses. All people, passwords and malformed bodies are synthetic."""

import json
import urllib.error
from pathlib import Path
from random import Random
from unittest.mock import MagicMock

from tests.support import (
    make_source_df,
    make_payload,
    make_profile,
    collect_sorted_rows,
)
from wardflow.incremental.profiles import upsert_profiles
from wardflow.ingest.profiles import (
    PROFILE_FIELDS,
    REJECTED_RESPONSES,
    USERS,
    extract_first_profiles,
    flatten_profiles,
    land_responses,
    poll_profiles,
)
from wardflow.sources.http import make_get_sender
from wardflow.sources.table import Table
from wardflow.streaming.appends import POLLED_USERS, profile_appender
from wardflow.streaming.feeds import start_stream


def parse_expected_profile(payload: str) -> tuple:
    """Return the first profile's fields and whether the payload is malformed, using Python's JSON parser."""

    def get_field(value: object, key: str) -> object:
        return value.get(key) if isinstance(value, dict) else None

    def as_text(value: object) -> str | None:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    try:
        results = get_field(json.loads(payload, parse_constant=int), "results")
    except ValueError:
        return *[None] * len(PROFILE_FIELDS), True
    fields = []
    for path in PROFILE_FIELDS.values():
        value = results[0] if results and isinstance(results, list) else None
        for key in path.split("."):
            value = get_field(value, key)
        fields.append(as_text(value))
    return *fields, False


def test_parsing_matches_strict_parser_on_edge_case_and_malformed_payloads(spark):
    valid_payload = make_payload(make_profile(), make_profile("second"))
    payloads = [
        make_payload(make_profile(username=[1, {"a": None}], email=True)),
        make_payload(
            make_profile(name=json.dumps({"first": "inside", "last": "a string"}))
        ),
        make_payload(make_profile(name="", location=[{"country": "in an array"}])),
        make_payload(7, make_profile()),
        make_payload(make_profile(), 7),
        json.dumps({"results": json.dumps([make_profile()])}),
        json.dumps({"results": make_profile()}),
        json.dumps(valid_payload),
        f"[{valid_payload}]",
        f"{valid_payload},{valid_payload}",
        f'{valid_payload},{{}}],"more":[1',
        valid_payload[:-1] + ',"results":"overridden"}',
        '{"results":5,' + valid_payload[1:],
        valid_payload[:-1] + ',"count":NaN}',
        valid_payload.replace('"', "'"),
        f'],"items":[{valid_payload}',
        f'1,"skipped":{valid_payload}',
        valid_payload[:-1] + f',"deep":{"[" * 1200}{"]" * 1200}}}',
        valid_payload[:-1] + f',"deep":{"[" * 1200}{"]" * 1199}}}',
        valid_payload[:-1] + f',"long":{"7" * 1200}}}',
        make_payload(make_profile(username=int("7" * 1200))),
        "[" * 1200 + "]" * 1200,
    ]
    rng = Random(1)
    for i in range(len(valid_payload)):
        payloads += [
            valid_payload[:i],
            valid_payload[:i] + rng.choice('{}[]",:\\ 0\n') + valid_payload[i + 1 :],
        ]

    parsed_df = extract_first_profiles(
        make_source_df(
            spark, "profile_payloads", [{"payload": payload} for payload in payloads]
        )
    )
    actual = (
        parsed_df.orderBy("response_id")
        .selectExpr(*PROFILE_FIELDS, "reject_reason <=> 'malformed'")
        .collect()
    )
    assert dict(zip(payloads, map(tuple, actual))) == {
        payload: parse_expected_profile(payload) for payload in payloads
    }


def test_each_response_is_loaded_or_rejected_with_reason_exactly_once(
    spark, source, output
):
    bodies = [
        make_payload(make_profile()),
        "{",
        make_payload(),
        make_payload(make_profile(email=None), make_profile()),
    ]
    source_dir = source(
        profile_payloads=[{"payload": body} for body in bodies]
        + [{"http_status": None}]
    )
    for _ in range(2):
        users_df = flatten_profiles(spark, source_dir, output)

    assert collect_sorted_rows(users_df, "username") == [("asha",)]
    assert Table(spark, output, USERS).read().first().date_time is not None
    reasons = collect_sorted_rows(
        Table(spark, output, REJECTED_RESPONSES).read(), "reject_reason"
    )
    assert reasons == [
        ("failed_call",),
        ("malformed",),
        ("missing_field",),
        ("no_results",),
    ]


def test_upsert_keeps_latest_profile_and_excludes_password(spark, source, output):
    january = {"response_id": 1, "payload": make_payload(make_profile())}
    february = {
        "response_id": 2,
        "payload": make_payload(make_profile(email="new@example.invalid")),
        "fetched_at": "2024-02-01",
    }
    for responses in ([january], [january, february], [january, february]):
        current_df = upsert_profiles(spark, source(profile_payloads=responses), output)

    assert collect_sorted_rows(current_df, "username", "email", "responses") == [
        ("asha", "new@example.invalid", 2)
    ]
    assert not any(
        b"password" in path.read_bytes() for path in Path(output).rglob("*.parquet")
    )


def test_failed_calls_are_retried_once_and_landed_responses_feed_the_stream(
    spark, tmp_path, output
):
    body = make_payload(make_profile())
    statuses_by_url = {
        "fine": [200],
        "flaky": [None, 200],
        "down": [500, 503, 200],
        "silent": [503, None, 200],
    }

    def send(request):
        if (status := statuses_by_url[request["url"]].pop(0)) is None:
            raise TimeoutError
        return status, body

    requests_df = make_source_df(
        spark, "profile_payloads", [{"url": url} for url in statuses_by_url]
    ).select("url")
    landing_dir = str(tmp_path / "landing")
    assert collect_sorted_rows(land_responses(requests_df, send, landing_dir)) == [
        ("down", 2, 503, None),
        ("fine", 1, 200, body),
        ("flaky", 2, 200, body),
        ("silent", 2, None, None),
    ]
    start_stream(spark, profile_appender(), landing_dir, output).awaitTermination()
    assert Table(spark, output, POLLED_USERS).read().count() == 2


def test_http_sender_decodes_responses_and_returns_error_status(monkeypatch):
    response = MagicMock(status=200, **{"read.return_value": "ñ".encode("latin-1")})
    response.headers.get_content_charset.return_value = "latin-1"
    response.__enter__.return_value = response
    http_error = urllib.error.HTTPError("", 429, "Too many requests", None, None)
    monkeypatch.setattr(
        "urllib.request.urlopen", MagicMock(side_effect=[response, http_error])
    )

    request = {"url": "https://profiles.example.invalid/"}
    assert [make_get_sender()(request), make_get_sender()(request)] == [
        (200, "ñ"),
        (429, None),
    ]


def test_polling_never_opens_a_local_file(spark, tmp_path):
    urls_file = tmp_path / "addresses.txt"
    urls_file.write_text(f"{urls_file.as_uri()}\n\n{urls_file.as_uri()}\n")
    responses_df = poll_profiles(spark, str(urls_file), str(tmp_path / "landing"))
    assert collect_sorted_rows(responses_df) == [(urls_file.as_uri(), 2, None, None)]
