"""Small adversarial tables with frequent data quality issues and a third of the rows on one hot key.

All ids, names and malformed lines are synthetic. Values are sampled from small pools so that ties,
duplicates and identical consecutive values occur often.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from annals import OPEN_END
from annals.profiles import COUNTERS, PROFILES
from annals.sources.tables import SCHEMAS

HOT_USER = "made-up-import-account"
USERS = [
    *(
        None,
        "",
        " ",
        "a",
        "A",
        " a",
        "a ",
        "e\u0301",
        "é",
        "\uffe0",
        "\U0001f600",
        "#a",
    ),
    *(f"made-up-user-{number:09d}" for number in range(40)),
]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    " Ann ",
    "a,b",
    'q"q',
    '"',
    "b\\",
    '\\"',
    "None",
    "Zoë",
    "x" * 5000,
]
CONTROL_CHAR_NAMES = ["two\nlines", "two\r\nlines", "return\r", "\ufeffmark", "\ttab"]
ELITE = [
    None,
    "",
    "None",
    "2016",
    "2016 2017",
    " 2017  2016 2016",
    "2016,2017",
    "20166",
    "2015\n",
]
COUNTS = [None, -1, 1, 2, 9, 10, 2**31 - 1, -(2**31)]
STARS = [None, float("nan"), 0.0, -0.0, 3.7, 5.5]

RUNS = [date(2018, 7, 31), date(2018, 8, 31), date(2018, 9, 30), date(2018, 11, 30)]
LATE_RUNS = [date(2018, 3, 31), date(2018, 8, 31)]
BOUNDARY_DATES = [
    date(2017, 1, 31),
    date(2017, 7, 31),
    date(2017, 12, 31),
    date(2018, 3, 31),
]
BOUNDARY_DATES += [date(2018, 4, 30), date(2018, 5, 31), *RUNS[:3]]
DAYS = [day + timedelta(days=offset) for day in BOUNDARY_DATES for offset in (-1, 0, 1)]

EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        " ",
        '" "',
        " 7",
        '" 7"',
        "7 ",
        "\t7",
        "+7",
        "-0",
        "007",
        "7.",
        ".7",
        "1e3",
        "NaN",
    ),
    *(
        "2147483648",
        "-2147483648",
        "9" * 20,
        "٧",
        '"open',
        '"a"b',
        ' "a,b"',
        'a""b',
        "\r",
    ),
    *(
        "2016-02-29",
        "2018-02-29",
        "2018-04-31",
        "2018-1-1",
        "0000-01-01",
        " 2018-01-01",
    ),
    *(
        "2018-01-01 23:59:59",
        "2018-01-01 24:00:00",
        "2018-01-01T00:00:00",
        "a\x00b",
        "a\uffffb",
    ),
]
EDGE_CASE_LINES = [
    "",
    "  ",
    "\r",
    "\t",
    "junk",
    "#note",
    "," * 21,
    "," * 22,
    '"',
    "\x00",
]


def write_adversarial_tables(data_dir: Path, seed: int) -> None:
    """Generate every source table and write it to the data directory."""
    generator = RowGenerator(seed)
    write_tables(
        data_dir,
        snapshot_lines=generator.lines(),
        folder_history=generator.repeated(generator.version, 200),
        user_history=generator.repeated(generator.version, 400),
        user_snapshots=generator.repeated(lambda _: generator.snapshot_row(RUNS), 600),
        late_snapshots=generator.repeated(
            lambda _: generator.snapshot_row(LATE_RUNS), 250
        ),
        profile_changes=generator.repeated(generator.change, 600),
        reviews=generator.repeated(generator.review, 600),
        account_links=[generator.link(link_id) for link_id in range(40)],
        erasure_requests=[generator.erasure(erasure_id) for erasure_id in range(10)],
        run_requests=[generator.request(request_id) for request_id in range(40)],
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> None:
    """Write every source table as Parquet, using an empty table for any that is not provided."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")


class RowGenerator:
    """Generates reproducible random rows from a seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def repeated(self, make_row, count: int) -> list[dict]:
        rows = [make_row(i) for i in range(count)]
        rows += self.random.choices(rows, k=count // 10) + [self.pick(rows)] * (
            count // 10
        )
        self.random.shuffle(rows)
        return rows

    def user(self) -> str | None:
        return HOT_USER if self.chance(1 / 3) else self.pick(USERS)

    def moment(self, days: list[date]) -> datetime:
        return datetime.combine(
            self.pick(days), self.pick([time.min, time(2, 30), time.max])
        )

    def profile(self, names: list = NAMES + CONTROL_CHAR_NAMES) -> dict:
        values = dict.fromkeys(COUNTERS, 0) | {
            "user_id": self.user(),
            "name": self.pick(names),
            "member_since": self.pick(
                [None, date(1500, 1, 1), date(2011, 12, 20), RUNS[2]]
            ),
            "elite": self.pick(ELITE),
            "average_stars": self.pick(STARS) if self.chance(0.15) else 4.0,
        }
        for counter in (
            "review_count",
            "useful",
            "fans",
            "compliment_note",
            "compliment_photos",
        ):
            if self.chance(0.12):
                values[counter] = self.pick(COUNTS)
        return values

    def version(self, _: int) -> dict:
        start, end = sorted(self.random.choices(DAYS, k=2), reverse=self.chance(0.1))
        if self.chance(0.3):
            end = date(2100, 6, 1) if self.chance(0.05) else OPEN_END
        proc_dt = self.pick([None, start])
        return self.profile() | {
            "eff_dt": start,
            "exp_dt": end,
            "proc_dt": proc_dt,
            "date": proc_dt,
        }

    def snapshot_row(self, run_dates: list[date]) -> dict:
        return self.profile() | {
            "date": self.pick([None, *RUNS[:2]]),
            "run_date": self.pick(run_dates),
        }

    def change(self, change_id: int) -> dict:
        op = self.pick("UUUUIDd")
        changed_at = self.moment(DAYS[-9:] + [date(2018, 12, 24)])
        delay = timedelta(hours=self.pick([-30, 0, 0, 24, 25, 60, 900]))
        values = {"user_id": self.user()} if op == "D" else self.profile()
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        return values | timestamps | {"change_id": change_id, "op": op}

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "user_id": "made-up-stranger" if self.chance(0.02) else self.user(),
            "business_id": self.pick([None, 1, 2, 3]),
            "stars": self.pick([None, 0, 4, 5]),
            "written_at": None if self.chance(0.05) else self.moment(DAYS),
        }

    def link(self, link_id: int) -> dict:
        other_user_id = self.pick([*USERS, "made-up-stranger"])
        return {
            "link_id": link_id,
            "user_id": self.user(),
            "other_user_id": other_user_id,
        }

    def erasure(self, erasure_id: int) -> dict:
        return {
            "erasure_id": erasure_id,
            "user_id": self.user(),
            "requested_on": self.pick(DAYS),
        }

    def request(self, request_id: int) -> dict:
        invalid_args = [
            None,
            "",
            " 20180831",
            "20180831\n",
            "2018-08-31",
            "20180231",
            "18991231",
        ]
        valid_args = [
            "19000101",
            "20991230",
            *(f"{run_date:%Y%m%d}" for run_date in RUNS * 3),
        ]
        run_arg = self.pick([*invalid_args, "20991231", *valid_args])
        return {
            "request_id": request_id,
            "submitted_at": self.moment(RUNS),
            "run_arg": run_arg,
        }

    def record(self, edge_case_rate: float = 0.25) -> str:
        values = self.profile(NAMES) | {"date": self.pick([None, *RUNS[:2]])}
        quote_all = self.chance(0.2)
        fields = []
        for name in PROFILES.snapshot_schema.names:
            text = "" if values[name] is None else str(values[name])
            needs_quotes = quote_all or "," in text or text.startswith('"')
            fields.append('"' + text.replace('"', '""') + '"' if needs_quotes else text)
        if self.chance(edge_case_rate):
            fields[self.pick([0, 1, 2, 3, 9, 20, 21])] = self.pick(EDGE_CASE_FIELDS)
        return ",".join(fields) + self.pick(["", "", "\r"])

    def lines(self) -> list[dict]:
        header = ",".join(PROFILES.snapshot_schema.names)
        first_lines = [
            header,
            f"\ufeff{header}\r",
            header.upper(),
            "",
            self.record(0),
            None,
        ]
        valid_names = [
            f"user_{run_date:%Y%m%d}_{part}.csv"
            for run_date in RUNS[:3]
            for part in ("0", "01")
        ]
        invalid_names = [
            "user_20180831_x.csv",
            "user_20180831_1.csv.bak",
            "user_20180231_1.csv",
        ]
        rows = []
        for file_name, first_line in zip(valid_names + invalid_names, first_lines * 2):
            body = [self.record() for _ in range(70)] + self.random.sample(
                EDGE_CASE_LINES + [header], 6
            )
            self.random.shuffle(body)
            # Deliveries are written back to files, where an embedded line feed would split the line.
            line_feed = "\n" if file_name in invalid_names else ""
            rows += [
                {
                    "file_name": file_name,
                    "line_no": line_no,
                    "line": line.replace("\n", line_feed),
                }
                for line_no, line in enumerate([first_line, *body], start=1)
                if line is not None
            ]
        self.random.shuffle(rows)
        return rows
