"""Builders for the empty and edge-case test datasets.

All names and malformed JSON are synthetic. Values are sampled from very short lists so that nulls, ties,
duplicates and near matches occur in every combination.
"""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from playmart.functions import clock
from playmart.schemas import inputs
from tests.support import INPUT_TABLES, make_event, create_df, to_epoch_millis, record

# The last two names sort differently by code point than by UTF-16 code unit.
ARTIST_NAMES = [
    "The Owls",
    "the owls ",
    "Ébène",
    "Ébène",
    "Kite",
    "",
    " ",
    "～",
    "\U0001f3b5",
]
TITLES = [
    "Night",
    "night",
    "Nihgt",
    "Nights ",
    "Day",
    "",
    "a/b=c%20'\"\\",
    "\U0001f3b5\U0001f3b6",
    "é" * 140,
]
SECONDS = [200.25, 200.5, 199.5, 119.999, 120.0, 0.5, 0.0, -1.0, 7300.0]
PAGES = ["NextSong"] * 14 + [
    "Upgrade",
    "Upgrade",
    "ConfirmUpgrade",
    "Home",
    "nextsong",
    "NextSong ",
    None,
]
LEVELS = ["free"] * 4 + ["paid"] * 3 + ["Paid", "", None]
GENDERS = ["F", "F", "M", "f", "ß", "", None]
COORDINATES = [
    (10.0, 179.99),
    (10.1, -179.9),
    (10.0, 179.99),
    (89.9, 0.0),
    (89.8, 170.0),
    (95.0, 0.0),
    (1.0, None),
]
DAYS = [
    "2024-10-06",
    "2024-11-30",
    "2024-12-01",
    "2024-12-02",
    "2024-12-29",
    "2024-12-31",
    "2025-01-01",
    "2025-01-20",
]
TIME_OFFSETS_MS = [0, 1, 999, 1000, 29_999, 30_000, 1_830_000, 3_630_001, clock.DAY - 1]
MALFORMED_LINES = [
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "12",
    "plain text",
    "{}",
    "{} {}",
    '{"page": "NextSong"',
    "{'ts': 1}",
]
INVALID_VALUES = ["", "n/a", "7", 1.5, 2**31, 2**63, True, None, [1, 2], {"ts": 1}]


def write_input_tables(
    spark: SparkSession, data_dir: Path, tables: Mapping[str, Iterable[Mapping]]
) -> str:
    """Write all input tables to ``data_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            create_df(spark, table, tables.get(table.name, ())).toArrow(),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    events = _add_duplicates(rng, [_random_event(rng) for _ in range(900)], "log_date")
    songs = _add_duplicates(rng, [_record(rng) for _ in range(70)], "load_date")
    paths = [
        rng.choice([f"$.{field}", f"$['{field}']"]) for field in inputs.EVENT_FIELDS
    ]
    paths[1], paths[9] = "$.method", "$.nested.method"
    tables = {
        "staging_events": events,
        "staging_songs": songs,
        "log_lines": [
            _random_log_line(rng, line_no, row)
            for line_no, row in enumerate(events[:500], start=1)
        ],
        "song_files": [
            _random_song_file(rng, file_no, row)
            for file_no, row in enumerate(songs[:50])
        ],
        "log_paths": [
            {"column_no": column_no, "json_path": path}
            for column_no, path in enumerate(paths, start=1)
        ],
        "prior_songplays": _add_duplicates(
            rng, [_random_existing_play(rng) for _ in range(80)]
        ),
        "prior_users": _add_duplicates(
            rng, [_random_existing_user(rng) for _ in range(12)]
        ),
    }
    resent_lines = [
        *rng.choices(tables["log_lines"], k=900),
        {"file_path": "unknown.json", "line_no": 1},
    ]
    erasures = enumerate([1, 1, 3, 12, 99, 2**62, None])
    return tables | {
        "log_corrections": _add_duplicates(
            rng, [_random_correction(rng, line) for line in resent_lines], "sent_date"
        ),
        "erasure_requests": [
            {"request_id": n, "userid": user, "request_date": date(2025, 2, 1)}
            for n, user in erasures
        ],
    }


def _add_duplicates(
    rng: random.Random, rows: list[dict], date_column: str | None = None
) -> list[dict]:
    duplicates = [dict(row) for row in rng.choices(rows, k=len(rows) // 4)]
    for row in duplicates if date_column else ():
        row[date_column] += timedelta(rng.choice([0, 1, 40]))
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _random_event(rng: random.Random) -> dict:
    day = rng.choice(DAYS)
    return make_event(
        artist=rng.choice([*ARTIST_NAMES, *ARTIST_NAMES[:1] * 4, "Unlisted", None]),
        song=rng.choice([*TITLES, *TITLES[:1] * 4, None]),
        length=rng.choice([*SECONDS, None]),
        page=rng.choice(PAGES),
        level=rng.choice(LEVELS),
        gender=rng.choice(GENDERS),
        firstname=rng.choice(["Sam", "Sam", "", None]),
        lastname=rng.choice(["Example", "Sample", None]),
        location=rng.choice(["Hilltown, AB"] * 4 + ["", None]),
        useragent=rng.choice(
            ["Player/1"] * 3
            + ["Player/2 (Box OS 3.1; phone)", '"Web/5 (Box)"', "x" * 300, None]
        ),
        userid=rng.choice([1] * 6 + [*range(2, 12), 0, -5, 2**62, None]),
        sessionid=rng.choice([1] * 6 + [*range(2, 14), -1, 2**62, None]),
        iteminsession=rng.choice([*range(6), -1, 2**31 - 1, None]),
        registration=rng.choice([1.7e12, 1.8e12, None]),
        ts=(
            to_epoch_millis(day) + rng.choice(TIME_OFFSETS_MS)
            if rng.random() > 0.04
            else None
        ),
        log_date=date.fromisoformat(day)
        + timedelta(rng.choice([0, 0, 0, 0, -1, 1, 2, 3, 35])),
    )


def _record(rng: random.Random) -> dict:
    artist_idx = rng.randrange(len(ARTIST_NAMES) + 3)
    latitude, longitude = (
        COORDINATES[artist_idx % len(COORDINATES)]
        if rng.random() > 0.3
        else (None, None)
    )
    return record(
        song_id=rng.choice([f"S{rng.randrange(45)}"] * 9 + ["s1", ""]),
        title=rng.choice(TITLES + TITLES[:1] * 3),
        duration=rng.choice(SECONDS),
        year=rng.choice([1959, 1960, 1969, 1970, 2001, 0, None]),
        artist_id=(
            ["007", "7", "a/b=c %"][artist_idx] if artist_idx < 3 else f"A{artist_idx}"
        ),
        artist_name=(
            ARTIST_NAMES[artist_idx % len(ARTIST_NAMES)]
            if rng.random() > 0.1
            else rng.choice(ARTIST_NAMES)
        ),
        artist_location=rng.choice(["Hilltown, Ohio", "hilltown oh", "(", "", None]),
        artist_latitude=latitude,
        artist_longitude=longitude,
        load_date=date.fromisoformat(rng.choice(DAYS))
        + timedelta(rng.choice([0, 7, 8])),
    )


def _fuzz_json(rng: random.Random, values: Mapping[str, object]) -> str:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_LINES)
    fields = list(values.items())
    name, value = fields.pop(rng.randrange(len(fields)))
    invalid = rng.choice(INVALID_VALUES)
    mutations = [
        [],
        [(name.upper(), value)],
        [(name, invalid)],
        [(name, invalid), (name, value)],
        [("extra", invalid)],
    ]
    fields += rng.choice(
        [
            *mutations,
            [(name, value), (name.upper(), invalid)],
            [(name, value)],
            [(name, value)],
        ]
    )
    encoder = json.JSONEncoder(ensure_ascii=rng.random() < 0.5, separators=(",", ":"))
    return (
        "{"
        + ", ".join(
            f"{encoder.encode(name)} : {encoder.encode(value)}"
            for name, value in fields
        )
        + "}"
    )


def _random_log_line(rng: random.Random, line_no: int, row: Mapping) -> dict:
    day = date(2024, 12, 30) + timedelta(rng.choice([0, 1, 2, 9]))
    return {
        "file_path": f"log_data/{day:%Y/%m/%Y-%m-%d}-events{rng.choice(['-001.json', ' é+%.json.gz'])}",
        "line_no": line_no,
        "line": _fuzz_json(
            rng, {field: row[field.lower()] for field in inputs.EVENT_FIELDS}
        ),
    }


def _random_correction(rng: random.Random, line: Mapping) -> dict:
    text = _random_log_line(rng, 0, _random_event(rng))["line"]
    return {
        **line,
        "line": rng.choice([text, text, text[:-1]]),
        "sent_date": date(2025, 1, rng.randint(4, 5)),
    }


def _random_song_file(rng: random.Random, file_no: int, row: Mapping) -> dict:
    template = rng.choice(
        ["A/B/C/{}.json"] * 8
        + ["A/_B/C/.{}.json", "A/B/{}.json", "A/B/C/D/{}.json", "A/B/C/{}.bak"]
    )
    return {
        "file_path": f"song_data/{template.format(file_no)}",
        "body": _fuzz_json(rng, {field: row[field] for field in inputs.SONG_FIELDS}),
    }


def _random_existing_play(rng: random.Random) -> dict:
    return {
        "songplayid": f"{rng.randrange(60):032x}",
        "start_time": datetime(2024, 8, 26)
        + timedelta(rng.choice([0, 6, 14]), rng.choice([-1, 0, 1])),
        "userid": rng.randrange(20),
        "level": rng.choice(LEVELS),
        "songid": rng.choice(["S1", "S2", "gone", "", None]),
        "artistid": rng.choice(["007", "07", None]),
        "sessionid": rng.choice([1, None]),
        "location": rng.choice(["Hilltown, AB", None]),
        "user_agent": rng.choice(["Player/1", None]),
    }


def _random_existing_user(rng: random.Random) -> dict:
    return {
        "userid": rng.randrange(5, 16),
        "first_name": rng.choice(["Sam", None]),
        "last_name": rng.choice(["Example", None]),
        "gender": rng.choice(GENDERS),
        "level": rng.choice(LEVELS),
    }
