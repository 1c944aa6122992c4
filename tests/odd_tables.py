"""Small edge-case tables for tests. All rows, including the corrupt ones, are synthetic.

Values come from short lists and timestamps cluster around minute, delivery and day boundaries,
so ties, duplicates and boundary values are common. A third of the records share one hot key.
"""

import json
from random import Random

from tests.builders import time_at, iso_timestamp_at

HOUR, DAY = 3600, 86400

USERS = [
    None,
    "",
    " ",
    "ann ",
    "Ann",
    "7",
    "é",
    "e\u0301",
    "😀",
    "\uffee",
    'q"\\\t',
    "x" * 2000,
]
AMOUNTS = [None, 0, -1, 1, 10_000_000, 10_000_001, 2**63 - 1, -(2**63)]
MISTYPED_AMOUNTS = [
    "12",
    "",
    "true",
    1.0,
    1e30,
    2**63,
    -(10**40),
    True,
    [1],
    {"value": 1},
]
SOURCES = [None, None, "", "WEB", " pos\t", "mobil", "fax", "none", "all", "wéb", "p"]
TIMES = [
    None,
    "",
    "soon",
    "1709164800",
    "2024-02-30T00:00:00Z",
    "2024-02-29T24:00:00Z",
    "2024-02-29T00:00:60Z",
    "2024-2-29T00:00:00Z",
    "2024-02-29T00:00:00Z\n",
    " 2024-02-29 00:00:00 ",
    "2024-02-29T00:00:00.999Z",
    "2024-03-01T00:30:00+07:00",
    "2024-02-29T00:00:00+18:01",
    "２０２４-02-29T00:00:00Z",
    "2024-02-29t06:00:00z",
    "0001-01-02T00:00:00Z",
    "1969-12-31T23:59:59Z",
    "2001-01-01T00:00:07Z",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \t",
    b"junk",
    b"null",
    b"12",
    b"{}",
    b"\xff\xfe",
    b'[{"user_id": "ann"}]',
    b'{"user_id": "ann", "amount": 5, "timest',
    b'{"user_id": "ann", "amount": "5"',
    b'{"USER_ID": "ann", "meta": {"amount": 5}, "a.b": null}',
    b'\r\n{"source" : "pos",\n"user_\\u0069d": 7, "timestamp": false, "amount": 5}',
]
REASONS = [
    None,
    "",
    "INVALID_SOURCE",
    "AMOUNT_OUT_OF_RANGE | INVALID_SOURCE",
    "OLD | OLD",
    "a|b",
]
BOUNDARY_OFFSETS_SECONDS = [
    -601,
    -181,
    -180,
    -60,
    -10,
    -1,
    -0.000001,
    0,
    0,
    0.5,
    1,
    9,
    10,
    60,
    180,
    181,
    600,
]
LAGS = [0, 0, 0, 0, 1, 10, 179, 180, 181, 600, DAY, -1, -180, -181]


def build_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    # The input spans four deliveries, with a gap between them.
    arrivals = _make_arrivals(rng, [6 * HOUR, DAY], 400)
    archive_arrivals = _make_arrivals(
        rng, [-9 * DAY, -9 * DAY + HOUR, -8 * DAY, -DAY], 500
    )
    archive = [
        (*log_metadata, *_fields(rng, arrival_sec))
        for arrival_sec, log_metadata in archive_arrivals
    ]
    messages = [
        (*log_metadata, _make_input_payload(rng, arrival_sec))
        for arrival_sec, log_metadata in arrivals
    ]
    return {
        "txn_messages": messages,
        "txn_archive": _with_duplicate_rows(rng, archive),
        "valid_messages": _make_output_messages(rng, is_valid=True),
        "dlq_messages": _make_output_messages(rng, is_valid=False),
        "window_snapshots": _with_duplicate_rows(rng, _make_snapshots(rng)),
        "offset_commits": _with_duplicate_rows(rng, _make_commits(rng, messages)),
        "rule_sets": _make_rule_sets(),
        "events": _with_duplicate_rows(rng, _make_events(rng)),
    }


def _pick_default_or_edge_case(
    rng: Random, default: object, edge_cases: list
) -> object:
    return default if rng.random() < 0.8 else rng.choice(edge_cases)


def _with_duplicate_rows(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _make_arrivals(
    rng: Random, boundaries: list[int], count: int
) -> list[tuple[int, tuple]]:
    """Return (whole arrival second, log metadata) pairs. Offsets have gaps and exceed 2^32."""
    next_offsets = {0: 0, 1: 2**20 - 30, 5: 2**32 - 30}
    arrivals = []
    for _ in range(count):
        arrival_time = rng.choice(boundaries) + rng.choice(BOUNDARY_OFFSETS_SECONDS)
        partition = rng.choice(list(next_offsets))
        arrivals.append(
            (
                int(arrival_time // 1),
                (partition, next_offsets[partition], time_at(arrival_time)),
            )
        )
        next_offsets[partition] += _pick_default_or_edge_case(
            rng, 1, [1, 1, 2, 3, 2**21]
        )
    return arrivals


def _fields(rng: Random, arrival_sec: int) -> tuple:
    amount = _pick_default_or_edge_case(
        rng, rng.choice([500, 500, 900, 6_000_000]), AMOUNTS
    )
    source = _pick_default_or_edge_case(
        rng, rng.choice(["web", "web", "mobile", "pos"]), SOURCES
    )
    if rng.random() < 1 / 3:
        return "hot", amount, iso_timestamp_at(6 * HOUR), source
    user = _pick_default_or_edge_case(
        rng, rng.choice(["ann", "ann", "bob", "cy", "di", "ed"]), USERS
    )
    return (
        user,
        amount,
        _pick_default_or_edge_case(
            rng, iso_timestamp_at(arrival_sec - rng.choice(LAGS)), TIMES
        ),
        source,
    )


def _make_payload_fields(rng: Random, arrival_sec: int) -> dict:
    return dict(
        zip(("user_id", "amount", "timestamp", "source"), _fields(rng, arrival_sec))
    )


def _make_input_payload(rng: Random, arrival_sec: int) -> bytes | None:
    fields = _make_payload_fields(rng, arrival_sec)
    if rng.random() < 0.1:
        fields["amount"] = rng.choice(MISTYPED_AMOUNTS)
    text = json.dumps(
        dict(rng.sample(list(fields.items()), 4)), ensure_ascii=rng.random() < 0.5
    )
    return text.encode() if rng.random() < 0.9 else rng.choice(MALFORMED_PAYLOADS)


def _make_output_messages(rng: Random, is_valid: bool) -> list[tuple]:
    """Build a previous run's output messages. Validation results may not match their fields."""
    rows = []
    for arrival_sec, log_metadata in _make_arrivals(rng, [0, 6 * HOUR], 200):
        fields = _make_payload_fields(rng, arrival_sec) | {
            "is_valid": _pick_default_or_edge_case(
                rng, is_valid, [None, "true", 1, not is_valid]
            ),
            "error_reason": _pick_default_or_edge_case(
                rng, None if is_valid else "INVALID_SOURCE", REASONS
            ),
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if value is not None}
        )
        rows.append(
            (
                *log_metadata,
                _pick_default_or_edge_case(rng, text.encode(), MALFORMED_PAYLOADS),
            )
        )
    return rows


def _make_snapshots(rng: Random) -> list[tuple]:
    return [
        (
            run_id,
            batch_id,
            time_at(batch_id),
            time_at(start),
            time_at(start + 60),
            *rng.choice([(1, 500), (1, 9), (2, 9)]),
        )
        for run_id in (1, 2)
        for batch_id in (0, 3, 2**16 - 1, 2**16, 2**18)
        for start in (-60 * 365 * DAY, -2 * DAY, -60, 0, 60, 6 * HOUR, DAY)
        if rng.random() < 0.8
    ]


def _make_commits(rng: Random, messages: list[tuple]) -> list[tuple]:
    """Build offset commits, unordered by offset or time, including one for an empty partition."""
    commits = [(9, "valid", 0, 5, time_at(0))]
    for consumer, num_batches in {"valid": 20, "Valid": 5, "": 1}.items():
        for batch_id, (partition, offset, *_) in enumerate(
            rng.sample(messages, num_batches)
        ):
            committed_offset = offset + rng.choice([0, 1, 2])
            commits.append(
                (
                    partition,
                    consumer,
                    batch_id,
                    committed_offset,
                    time_at(rng.uniform(0, 2 * DAY)),
                )
            )
    return commits


def _make_rule_sets() -> list[tuple]:
    return [
        (1, "draft", None, 1000, None, None, False),
        (2, None, time_at(-8 * DAY), None, None, ["web", None, "web"], True),
        (3, "same time", time_at(-8 * DAY), 0, 900, ["fax", "", "pos"], False),
        (4, "no source passes", time_at(-DAY), 900, 500, [], False),
        (-5, "only null", time_at(-9 * DAY + HOUR), None, 500, [None], True),
    ]


def _make_events(rng: Random) -> list[tuple]:
    values = [None, float("nan"), float("inf"), -0.0, 0.99, 1.0, 1e7, 1e7 + 0.5]
    return [
        (
            event_id // 2,
            _pick_default_or_edge_case(rng, time_at(event_id), [None]),
            _pick_default_or_edge_case(rng, 1, [None]),
            _pick_default_or_edge_case(rng, "click", [None, "", "Click", "error"]),
            rng.choice(values),
        )
        for event_id in range(80)
    ]
