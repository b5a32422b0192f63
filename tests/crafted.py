"""Small synthetic input tables with many ties, boundary values, nulls and duplicates."""

import json
import random
from datetime import timedelta

from haulbook.rules import FIELD_ALIASES
from haulbook.schemas import METRIC_COLUMNS
from tests.support import INF, NAN, at, day

LOOKUP_TABLES = {
    "vehicle_brand": [(1, "ALFA"), (2, "Alfa "), (3, None)],
    "vehicle_model": [(1, "Ação 'X', 100"), (2, None)],
    "body_type": [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 99), (7, None), (8, 6)],
    "vehicle_group": [
        (1, "TRUCK"),
        (2, "SEMI-REBOQUE"),
        (3, "reboque leve"),
        (4, None),
        (5, "TOCO"),
        (6, "TRUCK"),
    ],
    "vehicle_status": [
        (1, "ATIVO"),
        (2, "Ativo"),
        (3, "INATIVO"),
        (4, "VENDIDO"),
        (5, None),
        (6, "EM MANUTENÇÃO"),
        (7, "DESATIVADO"),
        (8, " ativo "),
        (9, "NUNCA USADO"),
    ],
}
HOT_PLATE = "HOT"
_PLATES = [
    HOT_PLATE,
    "A1",
    "A1 ",
    " A1",
    "a1",
    "\t",
    "Ç'1",
    "\U0001f69a",
    "Ａ",
    *(f"V{n}" for n in range(16)),
]
_BLANKS = [None, "", "  "]
_RUN_DATES = [
    day(text)
    for text in ("2024-01-02", "2024-01-11", "2024-01-21", "2024-02-01", "2024-02-02")
]
_TIMES_OF_DAY = [
    "00:00:00",
    "00:00:00.000001",
    "02:30:00",
    "12:00:00",
    "23:59:59",
    "23:59:59.000001",
    "23:59:59.5",
]
_STATUS_DATES = [
    "2020-11-30",
    "2023-03-12",
    "2023-11-05",
    "2023-12-20",
    "2023-12-31",
    "2024-01-01",
    "2024-01-05",
    "2024-01-10",
    "2024-01-20",
    "2024-01-31",
    "2024-02-01",
]


def registry(*plates):
    """Build registry tables in which each plate is an own-fleet truck, active since 2023-12-01."""
    return LOOKUP_TABLES | {
        "vehicle": [(plate, 1, 1, 1) for plate in plates],
        "vehicle_modality": [(plate, "FROTA") for plate in plates],
        "status_history": [
            (seq, plate, 1, at("2023-12-01")) for seq, plate in enumerate(plates)
        ],
    }


def make_fact(plate, record_date, **overrides):
    """Build a history row, using defaults for unspecified columns."""
    record_date = day(record_date) if isinstance(record_date, str) else record_date
    labels = dict(
        source="OLD",
        fleet="FROTA",
        brand="B",
        model="M",
        traction="6x2",
        vehicle_group="TRUCK",
    )
    metrics = dict(zip(METRIC_COLUMNS, (80.0, 100.0, 50.0, 40.0, 2.6, 1000.0)))
    key = {
        "plate": plate,
        "record_date": record_date,
        "year": record_date.year,
        "month": record_date.month,
    }
    return labels | metrics | key | overrides


def make_response(plate, body, attempt=1, run_date="2024-01-21", http_status=200):
    """Build a response log row. The body is serialized to JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {
        "plate": plate,
        "run_date": day(run_date),
        "attempt": attempt,
        "fetched_at": at(run_date),
    }
    return row | {"http_status": http_status, "body": text}


def make_response_body(**distances):
    """Build a valid response body with one record per argument: ``d5=10`` is 10 km on 2024-01-05."""
    return {
        "records": [
            {"date": f"2024-01-{name[1:]}", "mileage": km}
            for name, km in distances.items()
        ]
    }


def random_record(rng, first_day, malformed_rate=0.02):
    """Generate a possibly malformed daily record using a random subset of each field's aliases."""
    record_date = first_day + timedelta(
        days=rng.choice([-40, -1, 0, 0, 1, 2, 3, 4, 9, 10, 19, 20])
    )
    date_strings = [
        str(record_date),
        f"{record_date}T23:30:00-03:00",
        f"{record_date.year}-{record_date.month}-{record_date.day}",
    ]
    numbers = [
        5,
        12.5,
        -3,
        "0",
        "0.0",
        " 3.5 ",
        "1e2",
        "NaN",
        "Infinity",
        True,
        100000,
        100001,
        1e-7,
    ]
    falsy = [None, 0, 0.0, "", False, [], {}]
    malformed = [
        "1,5",
        " ",
        "true",
        "false",
        "[]",
        "null",
        [0],
        {"a": 1},
        "05/01/2024",
        "2024-02-30",
    ]
    if rng.random() < malformed_rate:
        return rng.choice([None, 0, "", "x", [], [1]])
    record = {"alerts": {"score": 1}}
    for field, aliases in FIELD_ALIASES:
        for alias in aliases:
            if rng.random() < 0.6:
                valid = date_strings if field == "record_date" else numbers
                record[alias] = rng.choice(
                    rng.choices(
                        [valid, falsy, malformed], [0.6, 0.4, malformed_rate / 4]
                    )[0]
                )
    return record


def _random_responses(rng):
    rows = []
    for run_date in _RUN_DATES:
        first_day = (run_date - timedelta(days=1)).replace(day=1)
        for plate in [*_PLATES, ""]:
            for attempt in rng.sample([1, 2, 3, 4], rng.randint(0, 4)):
                records = [
                    random_record(rng, first_day) for _ in range(rng.randint(1, 9))
                ]
                valid_bodies = [
                    {"records": records},
                    {"records": [], "data": records},
                    {"data": [1], "records": records},
                ]
                edge_case_bodies = [
                    records,
                    [],
                    {},
                    {"records": "0"},
                    {"data": 0},
                    "null",
                    '{"records":[{',
                    "{} x",
                    "",
                    None,
                ]
                body = rng.choice(
                    valid_bodies if rng.random() < 0.7 else edge_case_bodies
                )
                row = make_response(
                    plate,
                    body,
                    attempt,
                    str(run_date),
                    rng.choice([200] * 12 + [None, 401, 429, 206]),
                )
                row["fetched_at"] += timedelta(
                    seconds=rng.choice([-1, 0, 299.5, 300, 600, 7200])
                )
                rows += [
                    row | {"elapsed_ms": rng.choice([None, 10, 700])}
                ] * rng.choice([1, 1, 1, 3])
    return rows


def _random_fact(rng, plate, record_date, edge_values):
    def random_metric(*typical_values):
        return (
            float(rng.choice(typical_values))
            if rng.random() < 0.85
            else rng.choice(edge_values)
        )

    return make_fact(
        plate,
        record_date,
        source=rng.choice(["PROVIDER_A", "PROVIDER_A", "MANUAL"]),
        brand=rng.choice(["ALFA", "ALFA", "ALFA", None]),
        model=rng.choice(["Ação 'X', 100"] * 5 + [None]),
        vehicle_group=rng.choice(["TRUCK", "TRUCK", "TRUCK "]),
        score=random_metric(60, 75, 90),
        distance_km=random_metric(95, 100, 105, 106, 250, 2000, 2000.5, 100000, 100001),
        fuel_total=random_metric(25, 32, 40, 50, 400),
        onboard_avg=random_metric(1, 2, 4, 8),
        odometer=random_metric(
            *(100 * record_date.toordinal() + offset for offset in (0, 0, 5, -200))
        ),
    )


def _random_history(rng):
    days = [day("2023-11-28") + timedelta(days=n) for n in range(44)]
    rows = [
        _random_fact(rng, plate, record_date, [0.0, -4.0, None, NAN, INF, -INF])
        for plate in [*_PLATES, ""]
        for record_date in rng.sample(days, rng.choice([1, 9, 25, 44]))
    ]
    null_labels = dict.fromkeys(["source", "vehicle_group", "fleet"])
    return [row | null_labels if n % 7 == 0 else row for n, row in enumerate(rows)]


def _random_pending_facts(rng):
    first_day = day("2023-12-29")
    return [
        _random_fact(
            rng,
            _random_skewed_plate(rng),
            first_day + timedelta(rng.randrange(16)),
            [0.0, -4.0, NAN, INF],
        )
        | {"write_seq": seq, "load_date": rng.choice(_RUN_DATES[:3])}
        for seq in range(600)
    ]


def _random_readings(rng):
    start_times = [
        at(text)
        for text in (
            "2000-01-01",
            "2023-12-28 23:00",
            "2024-01-03 23:30",
            "2024-01-09 22:30",
        )
    ]
    rows = []
    for reading_id in rng.sample(range(-1000, 9000), 1500):
        seconds = 1800 * rng.randrange(7) + rng.choice([0, 0, 0, 1e-6, 1, 2.9, 600])
        reading_ts = rng.choice(start_times) + timedelta(seconds=seconds)
        row = (
            reading_id,
            _random_skewed_plate(rng, _BLANKS),
            rng.choice([reading_ts] * 20 + [None]),
            reading_ts
            + timedelta(seconds=rng.choice([5, -300, -300.5, 86400, 86400.5])),
            rng.choice(
                [int(20 * seconds) + offset for offset in (0, 0, 0, 100, 101, 150)]
                + [None, 0, 10**9]
            ),
            rng.choice([int(7 * seconds), int(7 * seconds), None]),
            rng.choice(
                [
                    0.0,
                    -1.0,
                    NAN,
                    INF,
                    None,
                    255.0,
                    *(float(speed) for speed in range(40, 90, 5)),
                ]
            ),
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 5])
    return rows


def _random_skewed_plate(rng, blanks=()):
    return HOT_PLATE if rng.random() < 1 / 3 else rng.choice([*_PLATES, *blanks])


def random_tables(seed):
    """Generate all input tables, skewed so one plate has a third of the status log, pending facts and readings."""
    rng = random.Random(seed)
    plates = [*_PLATES, *_BLANKS]
    foreign_key_choices = [1, 1, 2, 3, 9, None], [1, 1, 2, 9], [1, 1, *range(1, 10)]
    modalities = ["FROTA"] * 4 + ["FROTA ", "frota", None]
    tables = LOOKUP_TABLES | {
        "vehicle": [
            (plate, *map(rng.choice, foreign_key_choices)) for plate in plates[:-1] * 3
        ]
        + [(HOT_PLATE, 1, 1, 1)],
        "vehicle_modality": [
            (plate, rng.choice(modalities)) for plate in plates[1:] * 2
        ]
        + [(HOT_PLATE, "FROTA")],
        "status_history": [
            (
                seq,
                _random_skewed_plate(rng, _BLANKS),
                rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 6, 7, 8, 99, None]),
                (
                    None
                    if seq % 29 == 0
                    else at(f"{rng.choice(_STATUS_DATES)} {rng.choice(_TIMES_OF_DAY)}")
                ),
            )
            for seq in range(600)
        ],
        "api_responses": _random_responses(rng),
        "telemetry_history": _random_history(rng),
        "pending_facts": _random_pending_facts(rng),
        "tracker_readings": _random_readings(rng),
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    shuffled["vehicle_modality"] += [("v 1", "FROTA"), ("V-1", "FROTA")]
    return shuffled
