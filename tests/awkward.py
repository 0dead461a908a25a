"""A small study dataset of edge cases and malformed data. All users, readings and corrupted text are synthetic."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
DAY_ZERO = datetime(2020, 1, 1)
SKEWED_USER = 7
# Day 67 is the start of daylight saving time in the test time zone, and day 366 starts a new year.
FIRST_DAYS = {
    SKEWED_USER: 364,
    -3: 67,
    0: 59,
    11: 10,
    12: 365,
    13: 200,
    14: 370,
    2**62: 5,
}
_TABLES = (
    "watch_readings",
    "watch_files",
    "daily_environment",
    "daily_questionnaire",
    "user_splits",
    "model_scores",
)


def write_study(folder: Path, template_dir: str, tables: dict[str, list[tuple]]) -> str:
    """Write ``tables`` using the schemas of the study in ``template_dir``. Omitted tables are written empty."""
    for name in _TABLES:
        schema = pq.read_schema(f"{template_dir}/{name}.parquet").remove_metadata()
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    shutil.copyfile(
        f"{template_dir}/network_checkpoint.parquet",
        folder / "network_checkpoint.parquet",
    )
    return str(folder)


def rows() -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    generators = (
        _generate_readings,
        _generate_uploads,
        _generate_environment,
        _generate_questionnaire,
        _splits,
        _generate_scores,
    )
    return {
        name: generate(random.Random(name))
        for name, generate in zip(_TABLES, generators, strict=True)
    }


def _inject_missing(rng: random.Random, value: float) -> float | None:
    return rng.choices([value, None, NAN], [18, 1, 1])[0]


def _generate_readings(rng: random.Random) -> list[tuple]:
    readings = []
    for user, first_day in FIRST_DAYS.items():
        minute = 0
        for _ in range(700 if user == SKEWED_USER else 190):
            minute += rng.choices([0, 5, 15, 16, 200], [2, 60, 10, 2, 1])[0]
            day = first_day + minute // 1440
            minute_of_day = minute % 1440
            if rng.random() < 0.05:
                day, minute_of_day = day - 1, minute_of_day + 1440
            hr_spike = 45 if minute % 900 < 50 else 0
            measures = (
                rng.randrange(240, 320) / 4 + hr_spike,
                float(rng.randrange(40)),
                float(rng.randrange(256)),
            )
            synced_at = DAY_ZERO + timedelta(
                days=first_day + rng.choices([0, 3, 320], [8, 1, 1])[0], minutes=minute
            )
            time = f"{minute_of_day // 60}:{minute_of_day % 60:02}:00"
            readings.append(
                (
                    user,
                    day,
                    time,
                    *(_inject_missing(rng, value) for value in measures),
                    synced_at,
                )
            )
    constant_readings = [
        (20, 3, f"{hour:02}:00:00", 72.1, 0.0, None) for hour in range(30)
    ]
    time_strings = [
        None,
        "",
        " ",
        "sync",
        "08:15",
        "12:61:00",
        "10:20:75",
        "123:00:00",
        "-1:00:00",
        "０９:１５:００",
    ]
    time_strings += ["09:15:00\n", "\t09:15:00", " 9:15:00  ", "99:59:59", "00:14:59"]
    edge_cases = [
        (21, 4, "10:00:00", 60.0, 1.0, 1.0),
        (22, 4, "10:00:00", None, 1.0, 1.0),
        (22, 4, "10:20:00", NAN, 1.0, 1.0),
        (11, -7305, "00:01:00", -1.0, None, NAN),
        (11, 36000, "23:59:59", 255.0, 1e6, 0.0),
        (None, 4, "10:00:00", 60.0, 1.0, 1.0),
        (11, None, "10:00:00", 60.0, 1.0, 1.0),
        (None, None, None, None, None, None),
        *[(13, 199, time_string, 0.0, 2.0, 3.0) for time_string in time_strings],
    ]
    readings += [
        (*row, DAY_ZERO) for row in constant_readings + edge_cases + edge_cases
    ] + readings[::40]
    rng.shuffle(readings)
    return readings


def _generate_uploads(rng: random.Random) -> list[tuple]:
    header = "user_key,date,time,hr,steps,intensity"
    edge_case_lines = [
        "1,2,3:04:05,72.0,1e1,.5",
        " +1 , -2 , 24:10:00 , 72 , NA , null ",
        "1,-1,00:10:00,72.,NaN,",
        "1,2",
        " ",
        ",,,,,",
        "1,2,03:04:05,1,2,3,",
        header,
        "9223372036854775808,1,03:04:05,1,2,3",
        "1.0,1,03:04:05,1,2,3",
        "1,2147483648,03:04:05,1,2,3",
        "1,２,03:04:05,1,2,3",
        "1,2,03:60:05,junk,2,3",
        "1,2,03:04:05,1e999,2,3",
        "1,2,03:04:05,Infinity,2,3",
        "1,2,03:04:05,70,1d,3",
        "1,2,03:04:05,70,1,nan",
        '1,2,03:04:05,"70",1,2',
        "1,2,03:04:05,\t70,1,2",
    ]
    base_csv = "\n".join([header, *edge_case_lines, edge_case_lines[0]])
    contents = [
        base_csv,
        base_csv,
        "",
        "\n\r\n",
        "\N{BYTE ORDER MARK}",
        "hr,lonely\n",
        "\N{BYTE ORDER MARK}\r\n\r\n hr , time,date,user_key,charging\r\n"
        "80,1:00:00,3,5,TRUE\r\n\r\n81,1:05:00,3,5,false",
        'HR,file_id,a.b,,user_key\n1,2,"quoted,4,5\nHR,file_id,a.b\n',
        "note,mood\nnote,mood\nx,y\n",
        "user_key,date\n1,2,3\n",
    ]
    for user, first_day in FIRST_DAYS.items():
        lines = [
            f"{first_day + i // 96},{i % 96 // 4}:{i % 4 * 15:02}:00,{user},{rng.randrange(30)},"
            f"{rng.randrange(60, 80) + (45 if i % 50 < 3 else 0)}"
            for i in range(120)
        ]
        contents.append("\n".join(["date,time,user_key,steps,hr", *lines, ""]))
    return [
        (i - 1, f"export {i % 5}/é.csv", DAY_ZERO + timedelta(days=i), text)
        for i, text in enumerate(contents)
    ]


def _generate_user_days(rng: random.Random) -> list[tuple]:
    days = [
        (user, (first_day + i) % 366)
        for user, first_day in FIRST_DAYS.items()
        for i in range(-2, 7)
    ]
    days = [day for day in days if rng.random() < 0.85]
    days += (
        days[::6]
        + [(SKEWED_USER, 1)] * 6
        + [(14, 370), (20, 4), (99, 4), (None, 5), (11, None), (None, None)] * 2
    )
    rng.shuffle(days)
    return days


def _generate_environment(rng: random.Random) -> list[tuple]:
    pollen = [
        None,
        "",
        "low",
        " padded ",
        'very, "high"',
        "two\r\nlines",
        "back\\slash",
    ]
    return [
        (
            i + 1,
            *day,
            *(_inject_missing(rng, rng.randrange(-40, 4000) / 4) for _ in range(7)),
            0.0,
            rng.choice(pollen),
        )
        for i, day in enumerate(_generate_user_days(rng))
    ]


def _generate_questionnaire(rng: random.Random) -> list[tuple]:
    return [
        (
            i + 1,
            *day,
            *rng.choices([False, True, None], [12, 1, 1], k=3),
            rng.choices([0.0, 1.9, 2.0, 99.0, None, NAN], [8, 2, 1, 1, 2, 2])[0],
            DAY_ZERO + timedelta(days=rng.randrange(5)),
            rng.choice([None, "", 'wheezy, "a bit"\nat night', "müde"]),
        )
        for i, day in enumerate(_generate_user_days(rng))
    ]


def _splits(rng: random.Random) -> list[tuple]:
    assignments = [
        (SKEWED_USER, "train"),
        (SKEWED_USER, "val"),
        (SKEWED_USER, "test"),
        (11, "train"),
        (11, "train"),
        (99, "val"),
    ]
    assignments += [
        (12, "Train"),
        (13, "test "),
        (14, None),
        (None, "train"),
        (None, "val"),
        (0, "val"),
        (0, "test"),
    ]
    rng.shuffle(assignments)
    return assignments


def _generate_scores(rng: random.Random) -> list[tuple]:
    scores = []
    for split in ("train", "val", "test"):
        for i in range(150):
            sample = (
                SKEWED_USER if i % 3 == 0 else i % 17,
                DAY_ZERO + timedelta(hours=5 * i),
                int(rng.random() < 0.4),
            )
            signal = min(max(rng.gauss(0.35 + 0.3 * sample[2], 0.2), 0.0), 1.0)
            by_model = {"network": signal, "forest": round(signal * 20) / 20}
            by_model |= {"Forest": signal**2, "a/b=ü": signal * 1e-9}
            if i % 4:
                by_model |= {"forest_small": round(rng.random(), 1), "": 0.0}
            scores += [
                (model, split, *sample, score) for model, score in by_model.items()
            ]
    invalid_pairs = [(None, 0.5), (2, 0.5), (1, None), (0, NAN), (1, -0.1), (0, 1.1)]
    scores += [
        (model, "test", 1, DAY_ZERO, *pair)
        for model in ("forest_small", "broken")
        for pair in invalid_pairs
    ]
    scores += [
        ("one_class", split, 1, DAY_ZERO, 1, 0.2 * i)
        for split in ("val", "test", "Test")
        for i in range(4)
    ]
    scores += [
        ("separable", "val", 1, DAY_ZERO, int(i > 2), min(i, 5 - (i == 3) * 3) / 5)
        for i in range(6)
    ]
    return scores + [("forest_small", "test", SKEWED_USER, DAY_ZERO, 1, 0.7)] * 60
