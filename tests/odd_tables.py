"""Generate small input tables that consist mostly of edge cases.

Timestamps are sampled from a coarse grid around the queries' cutoff dates, so ties, adjacent intervals
and exact boundary values are common. All rows, including malformed response bodies, are synthetic.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from pulselake.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")

SCHEMAS = {
    "raw_points": dict(
        subject_id=_ID,
        data_type=_TEXT,
        extracted_at=_TIME,
        start_time=_TIME,
        end_time=_TIME,
        value=pa.float64(),
    ),
    "feed_responses": dict(
        response_id=_ID,
        subject_id=_ID,
        source_id=_TEXT,
        range_id=_TEXT,
        extracted_at=_TIME,
        body=_TEXT,
    ),
    "run_requests": dict(
        request_id=_ID,
        subject_id=_ID,
        requested_at=_TIME,
        start_date=_TEXT,
        end_date=_TEXT,
        data_types=pa.list_(_TEXT),
        full_refresh=pa.bool_(),
    ),
    "source_catalogs": dict(
        listing_id=_ID, subject_id=_ID, listed_at=_TIME, body=_TEXT
    ),
    "subjects": dict(
        subject_id=_ID, model_code=_TEXT, time_zone=_TEXT, linked_at=_TIME
    ),
    "metric_feeds": dict(source_id=_TEXT, data_type=_TEXT, value_field=_TEXT),
    "device_models": dict(
        model_code=_TEXT, maker=_TEXT, model_name=_TEXT, device_kind=_TEXT
    ),
}

FEEDS = [
    ("feed:steps", "steps", "intVal"),
    ("feed:pulse", "heart_rate", "fpVal"),
    ("feed:sleep", "sleep", "intVal"),
]

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MARCH = datetime(2026, 3, 1, tzinfo=UTC)
_DAYS = [_MARCH + offset * DAY for offset in (-1, 0, 7, 8, *range(16, 32))]
_CLOCK_SKEW_DAYS = [
    _EPOCH - DAY,
    datetime(2000, 1, 1, tzinfo=UTC),
    datetime(2026, 12, 31, tzinfo=UTC),
]
_SUBJECTS = [-3, 0, 1, 2, 3, 2**62]

_DURATIONS = [
    *(count * 30 * MINUTE for count in (0, 1, 1, 1, 2, 2, 4, 12)),
    *(
        MICROSECOND,
        59 * SECOND,
        29 * MINUTE,
        31 * MINUTE + MICROSECOND,
        -20 * SECOND,
        -HOUR,
    ),
]
_VALUES = {
    "steps": [None, 0, -900, 12.5, 700, 2500, 2500, 5000, 5000, 10000],
    "heart_rate": [None, 0, -1, 48, 50, 53, 55, 55.1, 60.1, 70, 100, 130, 255],
    "sleep": [None, 0, 1, 2, 3, 4, 4.5, 5, 5, 6, 6, 7, -1],
}
_MALFORMED_BODIES = [
    None,
    "",
    " ",
    "busy",
    "<html>",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"point": []}]',
    "{'point': []}",
    "{}{}",
]
_INVALID_NANOS = [
    "",
    "n/a",
    "1.775e18",
    "-5",
    "+5",
    " 5",
    "5\n",
    "١٢",
    str(2**63),
    "9" * 30,
]


def build(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    raw_points = _generate_raw_points(rng)
    time_zones = [
        "America/New_York",
        "Asia/Kathmandu",
        "Europe/Berlin",
        "PST",
        "europe/berlin",
        None,
        "+02:00",
        "EST",
    ]
    model_codes = ["band", "Band", "odd", "blank", " band", None, "", "band"]
    return {
        "raw_points": raw_points,
        "feed_responses": _generate_feed_responses(rng, raw_points),
        "run_requests": [
            _generate_run_request(rng, request_id) for request_id in range(150)
        ],
        "source_catalogs": [
            _generate_listing(rng, listing_id) for listing_id in range(60)
        ],
        "subjects": [
            (*subject, _MARCH)
            for subject in zip([*_SUBJECTS[1:], 10, 11, 12], model_codes, time_zones)
        ],
        "metric_feeds": FEEDS,
        "device_models": [
            ("band", 'Maker, "the"', " two\nlines\\ ", "band"),
            ("odd", "Ünï 手", "null", None),
            ("blank", "", None, ""),
        ],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write ``tables`` as Parquet files. Omitted tables are written with no rows."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def nanos(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // MICROSECOND * 1000


def _maybe_pick_edge_case(
    rng: Random, edge_cases: list, default: object, probability: float = 0.04
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_start_time(rng: Random) -> datetime:
    half_hours = rng.choice(
        [0, 0, 1, 2, 3, 4, 11, 12, 13, 23, 24, 36, 44, 45, 46, 47, 47]
    )
    jitter = _maybe_pick_edge_case(
        rng, [MICROSECOND, -MICROSECOND, 5 * MINUTE, 20 * SECOND], timedelta(0), 0.25
    )
    return (
        _maybe_pick_edge_case(rng, _CLOCK_SKEW_DAYS, rng.choice(_DAYS), 0.01)
        + half_hours * 30 * MINUTE
        + jitter
    )


def _generate_raw_points(rng: Random) -> list[tuple]:
    rows = [(3, "sleep", _MARCH, _MARCH - 400 * DAY, _MARCH + 20 * DAY, 4)]
    for _ in range(1800):
        subject_id = rng.choice(_SUBJECTS)
        metric = rng.choice(list(_VALUES))
        start = _generate_start_time(rng)
        data_type = _maybe_pick_edge_case(
            rng, ["calories", "Steps", "sleep ", "", "a/b=c%"], metric
        )
        payload = None
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            if payload is None or rng.random() < 0.5:
                end = start + _maybe_pick_edge_case(
                    rng, [DAY, 60 * HOUR], rng.choice(_DURATIONS), 0.02
                )
                payload = _maybe_pick_edge_case(rng, [None], end), rng.choice(
                    _VALUES[metric]
                )
            extracted_at = max(_MARCH, min(start, _DAYS[-1])).replace(
                hour=0, minute=0, second=0, microsecond=0
            )
            extracted_at += rng.choice(
                [0, 1, 1, 2, 3, 4, 15]
            ) * DAY + _maybe_pick_edge_case(rng, [MICROSECOND], timedelta(0))
            rows.append(
                (
                    subject_id,
                    data_type,
                    extracted_at,
                    _maybe_pick_edge_case(rng, [None], start, 0.01),
                    *payload,
                )
            )
    return rows


def _drop_random_keys(rng: Random, fields: dict) -> dict:
    return {key: value for key, value in fields.items() if rng.random() > 0.05}


def _generate_response_body(rng: Random, payload: dict) -> str | None:
    body = json.dumps(
        _drop_random_keys(rng, payload),
        indent=rng.choice([None, 1]),
        ensure_ascii=rng.random() < 0.5,
    )
    malformed_bodies = [
        body[:-1],
        body[: len(body) // 2],
        f"{body} and more",
        f"{body}}}",
        rng.choice(_MALFORMED_BODIES),
    ]
    error_bodies = ['{"error": {"code": 503, "message": "later"}}', '{"error": {}}']
    return _maybe_pick_edge_case(
        rng, [*malformed_bodies, *error_bodies, "{}", f"\n {body}\n"], body, 0.35
    )


def _generate_point(rng: Random, start: datetime) -> dict:
    start_nanos, end_nanos = (
        nanos(start + offset) + rng.choice([0, 0, 999])
        for offset in (0 * DAY, rng.choice(_DURATIONS))
    )
    values = [
        {"intVal": rng.randrange(8)},
        {"fpVal": 61.5},
        {"intVal": 4000, "fpVal": 70},
        {},
        {"map": [{"k": 1}]},
    ]
    fields = {
        "startTimeNanos": _maybe_pick_edge_case(
            rng,
            [*_INVALID_NANOS, f"000{start_nanos}", "0", str(2**63 - 1)],
            str(start_nanos),
            0.1,
        ),
        "endTimeNanos": _maybe_pick_edge_case(rng, _INVALID_NANOS, str(end_nanos)),
        "originDataSourceId": rng.choice(["", "é", "Z", "😀", "～", *"abcdefgh"]),
        "value": rng.choices(values, k=rng.choice([0, 1, 1, 1, 1, 1, 2])),
    }
    return _drop_random_keys(rng, fields) | _maybe_pick_edge_case(
        rng, [{"Value": {"nested": 1}}], {}
    )


def _generate_feed_responses(rng: Random, raw_points: list[tuple]) -> list[tuple]:
    rows = []
    for response_id in range(160):
        subject_id = rng.choice([*_SUBJECTS, 20])
        source_id, metric, _ = _maybe_pick_edge_case(
            rng, [("feed:other", "steps", None)], rng.choice(FEEDS), 0.1
        )
        range_start = rng.choice(_DAYS[-6:])
        range_end = range_start + rng.choice([1, 1, 3]) * DAY
        existing_starts = sorted(
            {
                row[3]
                for row in raw_points
                if row[:2] == (subject_id, metric)
                and row[3]
                and range_start <= row[3] < range_end
            }
        )
        starts = [start for start in existing_starts if rng.random() < 0.8] + [
            _generate_start_time(rng)
        ] * rng.randrange(3)
        rng.shuffle(starts)
        body = _generate_response_body(
            rng,
            {
                "dataSourceId": source_id,
                "point": [_generate_point(rng, start) for start in starts],
            },
        )
        extracted_at = _DAYS[-1] + rng.choice([0, 1, 2, 12]) * DAY
        rows += [
            (
                response_id,
                subject_id,
                source_id,
                f"{nanos(range_start)}-{nanos(range_end)}",
                extracted_at,
                body,
            )
        ] * rng.choice([1, 1, 3])
    return rows


def _generate_run_request(rng: Random, request_id: int) -> tuple:
    range_start = rng.choice(_DAYS)
    invalid_dates = [
        None,
        "",
        "2026-02-30",
        "2026-3-1",
        " 2026-03-01",
        "2026-03-01\n",
        "1969-12-31",
        "2262-01-01",
    ]
    date_strings = (
        f"{range_start + days * DAY:%Y-%m-%d}"
        for days in (0, rng.choice([-1, 0, 1, 3, 14]))
    )
    start_date, end_date = (
        _maybe_pick_edge_case(rng, invalid_dates, date_string, 0.1)
        for date_string in date_strings
    )
    data_types = rng.choice(
        [
            None,
            None,
            [],
            ["sleep"],
            ["steps", "steps", None],
            ["Steps", "weight"],
            [None],
        ]
    )
    requested_at = _DAYS[-1] + rng.randrange(-8, 4) * DAY
    return (
        request_id,
        rng.choice(_SUBJECTS),
        requested_at,
        start_date,
        end_date,
        data_types,
        _maybe_pick_edge_case(rng, [True, None], False, 0.15),
    )


def _generate_listing(rng: Random, listing_id: int) -> tuple:
    data_type_names = [
        "x.heart_rate.bpm",
        " X.HEART_RATE ",
        "x.heart-rate",
        "x.Heart_Rate.résumé",
        "x.step_count",
        "心拍",
    ]
    entries = [
        {
            "dataStreamId": rng.choice(
                ["feed:pulse", "Feed:Pulse", "raw:1", "raw:2", ""]
            ),
            "dataType": _drop_random_keys(rng, {"name": rng.choice(data_type_names)}),
            "device": _drop_random_keys(
                rng,
                {
                    "uid": _maybe_pick_edge_case(
                        rng, [""], str(rng.randrange(250)), 0.2
                    ),
                    "model": "m",
                },
            ),
        }
        for _ in range(rng.randrange(5))
    ]
    body = _generate_response_body(
        rng,
        {
            "dataSource": [
                _drop_random_keys(rng, entry) for entry in entries + entries[:1]
            ]
        },
    )
    return listing_id, rng.randrange(-3, 16), rng.choice(_DAYS[:3]), body
