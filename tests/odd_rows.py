"""Generate small random tables of edge cases: nulls, ties, duplicates, record versions, boundary values and a hot key.

All names, passwords and malformed strings are synthetic test data.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import make_payload, make_profile
from wardflow.metrics.exchange import LINK_CALL, SHARE_CALL

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded\t",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "a\r\nb\r",
    "\\N",
    "\\",
    "%0A",
    "ñ₹😀",
]

_BROKEN_JSON = [
    None,
    "",
    " ",
    "\\N",
    "null",
    "[]",
    "{}",
    "7",
    '{"a":',
    "{'a':1}",
    '{"a":1} x',
    "<html>",
]
_RESPONSES = [
    '{"acknowledgement":{"status":"SUCCESS"}}',
    '{\r\n "acknowledgement": {"status": "\\u0053UCCESS"}\r\n}',
    '{"acknowledgement":{"status":"FAILED","status":"SUCCESS"}}',
    '{"acknowledgement":1,"acknowledgement":{"status":"SUCCESS"}}',
    '{"acknowledgement":{"status":"SUCCESS"},"acknowledgement":"SUCCESS"}',
    '[{"acknowledgement":{"status":"SUCCESS"}}]',
    '{"Acknowledgement":{"status":"SUCCESS"}}',
    '{"acknowledgement":{"status":"SUCCESS"}}}',
]
_REQUESTS = [
    '{"tokenNumber":"007"}',
    '{"tokenNumber": "007"}',
    '{"tokenNumber":"070"}',
    '{"tokenNumber":7}',
]
_LINES_BY_LAYOUT = {
    "billing": [
        "day,total_bill,payment_mode",
        "2024-01-15,10.5,Cash",
        '"2024-01-15 00:00:00","-0.01","a,""b""",4',
        "2024-02-29,,",
        "2023-02-29,1,Cash",
        " 2024-01-15,1,Cash",
        "2024-01-15,1e3,Cash",
        "2024-01-15,12345678901234567,Cash",
        '2024-01-15,1,Ca"sh',
        "2024-01-15,1",
    ],
    "history": [
        "2024-01-15 00:00:00,3",
        '"2024-03-10 02:30:00","-4"',
        "2024-01-15 10:00:00,2147483647",
    ]
    * 12
    + [
        "2024-01-15 00:00:00,2147483648",
        "2024-01-15 24:00:00,1",
        "2024-01-15,1",
        "2024-01-15 00:00:00,1,",
    ],
    "profiles": [
        "a,b,c,d,e,f",
        ",,,,,",
        ' a,"b",NULL,\\n,e ,',
        "a,\\N,c,d,e,f",
        '"a,b",c,d,e,f,g',
        "a,b",
    ],
}

# Month ends, a leap day, a Sunday with a daylight-saving gap, and the boundaries of the jobs' default date ranges.
_DAYS = [
    "2023-10-31",
    "2023-11-01",
    "2024-01-01",
    "2024-01-31",
    "2024-02-29",
    "2024-03-10",
    "2024-04-30",
]
_TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 5, 10, 30, 150, 720, 1440)
]


class _RandomValueGenerator(Random):
    def one(self, *choices: object) -> object:
        return self.choice(choices)

    def mostly(self, common_value: object, *alternatives: object) -> object:
        return common_value if self.random() < 0.8 else self.choice(alternatives)

    def later(self, timestamp: datetime) -> datetime:
        return (
            timestamp
            + self.choice(_TIME_OFFSETS)
            + timedelta(microseconds=self.mostly(0, -1, 1))
        )

    def time(self) -> datetime:
        return self.later(datetime.fromisoformat(self.choice(_DAYS)))


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    rng = _RandomValueGenerator(seed)
    calls = [_generate_api_call(rng, log_id) for log_id in range(size)]
    return {
        "facilities": _generate_lookup_rows(rng, "facility_id", "facility_name"),
        "payment_modes": _generate_lookup_rows(rng, "mode_id", "mode_name"),
        "lab_tests": _generate_lookup_rows(rng, "test_code", "test_name"),
        "visits": _generate_fact_rows(rng, size, "visit_no"),
        "prescriptions": _generate_fact_rows(rng, size, "rx_no"),
        "stays": _generate_fact_rows(rng, size, "admission_no")
        + [_generate_fact_row(rng) | {"admission_no": None} for _ in range(10)],
        "payments": _generate_fact_rows(rng, size, "receipt_no"),
        "lab_orders": _generate_fact_rows(rng, size, "requisition_no"),
        "exchange_log": calls + rng.choices(calls, k=size // 4),
        "profile_payloads": [_generate_response(rng) for _ in range(size // 2)],
        "task_runs": [_generate_task_attempt(rng) for _ in range(size)],
        "staged_lines": [_generate_staged_line(rng) for _ in range(size)],
    }


def _generate_lookup_rows(
    rng: _RandomValueGenerator, code_col: str, name_col: str
) -> list[dict]:
    entries = [
        (1, "", 1),
        (1, "", 1),
        (1, None, 1),
        (2, "", 1),
        (3, "retired", 0),
        (None, "no code", 1),
    ]
    entries += [(rng.one(2, 4), text, rng.mostly(1, None)) for text in EDGE_CASE_TEXTS]
    return [
        {code_col: code, name_col: name, "is_valid": is_valid}
        for code, name, is_valid in entries
    ]


def _generate_fact_rows(
    rng: _RandomValueGenerator, size: int, key_col: str
) -> list[dict]:
    base_rows = [_generate_fact_row(rng) | {key_col: index} for index in range(size)]
    updates = [
        row | dict(rng.sample(list(_generate_fact_row(rng).items()), 5))
        for row in rng.choices(base_rows, k=size // 3)
    ]
    hot_key_rows = [_generate_fact_row(rng) | {key_col: 0} for _ in range(size // 5)]
    return (
        base_rows
        + updates
        + hot_key_rows
        + base_rows[1:2] * (size // 5)
        + rng.choices(base_rows, k=size // 10)
    )


def _generate_fact_row(rng: _RandomValueGenerator) -> dict:
    base_time = rng.time()
    event_time = rng.mostly(base_time, base_time, None)
    return {
        "patient_id": rng.one(
            1, 1, 1, 1, 2, 3, rng.randrange(60), rng.randrange(60), None
        ),
        "facility_id": rng.one(1, 1, 1, 1, 2, 3, 4, 41003, None),
        "is_valid": rng.mostly(1, 1, 0, 2, None),
        "entered_at": event_time,
        "paid_at": event_time,
        "admitted_at": event_time,
        "discharged_at": rng.mostly(
            rng.later(base_time), rng.time(), rng.time(), rng.mostly(base_time, None)
        ),
        "arrived_at": rng.mostly(rng.later(base_time), rng.time()),
        "is_autosave": rng.mostly(rng.one(0, 1), 1, 2, None),
        "status_code": rng.mostly(16, 12, None),
        "amount": rng.one(
            "14.50", "14.50", "14.50", "-15.50", "0.00", "999999999999999.99", None
        ),
        "mode_id": rng.mostly(1, 2, 3, 4, 5, None),
        "payment_status": rng.mostly(1, 1, 0, None),
        "test_code": rng.one(1, 2, 3, 4, 5, None),
    }


def _generate_api_call(rng: _RandomValueGenerator, log_id: int) -> dict:
    return _generate_fact_row(rng) | {
        "log_id": log_id,
        "facility_id": rng.one(
            "1", "1", "01", " 1 ", "HF-1", "", "9" * 20, "1\n", None
        ),
        "api_key": rng.mostly(
            rng.one(LINK_CALL, SHARE_CALL), LINK_CALL, LINK_CALL.upper(), None
        ),
        "status": rng.mostly("1", "1", " 1", "0", None),
        "request_body": rng.mostly(
            rng.choice(_REQUESTS), *_BROKEN_JSON, *EDGE_CASE_TEXTS
        ),
        "response_body": rng.mostly(rng.choice(_RESPONSES), *_BROKEN_JSON),
    }


def _generate_response(rng: _RandomValueGenerator) -> dict:
    def generate_profile() -> object:
        username = rng.one(
            "asha", "asha", " Asha", "", 7, f"user{rng.randrange(30)}", None
        )
        email = rng.mostly(
            f"{rng.randrange(150)}@example.invalid",
            "None@example.invalid",
            "asha",
            "",
            None,
        )
        name = rng.mostly(
            {
                "first": rng.choice(EDGE_CASE_TEXTS),
                "last": rng.mostly("Rao", [1, {"a": True}]),
            },
            "",
            [],
        )
        return rng.mostly(
            make_profile(username, email=email, name=name), make_profile(), None, 3
        )

    profiles = [generate_profile() for _ in range(rng.mostly(1, 0, 2, 3))]
    return {
        "fetched_at": rng.time(),
        "http_status": rng.mostly(200, 200, 503, None),
        "payload": rng.mostly(make_payload(*profiles), '{"results":{}}', *_BROKEN_JSON),
    }


def _generate_run(rng: _RandomValueGenerator) -> dict:
    day = datetime.fromisoformat(rng.choice(_DAYS))
    return {
        "dag_id": rng.mostly("job", "Job", "job ", ""),
        "execution_date": day
        + timedelta(hours=18.5)
        - timedelta(microseconds=rng.mostly(0, 1)),
    }


def _generate_task_attempt(rng: _RandomValueGenerator) -> dict:
    run = _generate_run(rng)
    return run | {
        "task_id": rng.one("export", "export", "compare", "load", "Compare"),
        "try_number": rng.mostly(1, 2),
        "started_at": rng.mostly(rng.later(run["execution_date"]), None),
        "ended_at": rng.mostly(rng.later(run["execution_date"]), None),
        "error_text": rng.one(None, None, None, rng.choice(EDGE_CASE_TEXTS)),
        "retries": rng.one(0, 1, None),
        "retry_delay_s": rng.one(60, 90_061, -1, None),
        "source_row": rng.one(0, 1, 2, 3, None),
        "destination_row": rng.one(0, 1, 2, 4, None),
        "hospital_name": rng.mostly(None, *EDGE_CASE_TEXTS),
    }


def _generate_staged_line(rng: _RandomValueGenerator) -> dict:
    layout = rng.choice(list(_LINES_BY_LAYOUT))
    text = rng.choice([*_LINES_BY_LAYOUT[layout], "", None])
    return _generate_run(rng) | {
        "layout": layout,
        "line_no": rng.randint(1, 9),
        "line_text": text,
    }
