"""Small synthetic source tables with far more edge cases than real data.

Keys are skewed: one order, employee, code and counterparty each account for about a third of their
table's rows. Timestamps come from a short list clustered around midnights and load times, so ties
and boundary values are common. Any nullable value may be null, and some rows have many duplicates.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from chronomart.functions.times import EPOCH, utc
from chronomart.sources.tables import SCHEMAS, table_path
from tests.support import OPEN_END, make_arrow_table

ANCHOR_TIMES = (
    "2024-12-28 05:00:00",
    "2025-01-12 23:59:59",
    "2025-01-15 12:00:00",
    "2025-01-20 00:00:00",
    "2025-01-28 23:00:00",
    "2025-01-30 10:00:00",
    "2025-01-31 17:00:00",
    "2025-01-31 23:00:00",
    "2025-02-01 00:00:00",
    "2025-02-28 23:00:00",
    "2025-03-31 23:00:00",
    "2025-04-01 00:00:00",
    "2025-04-30 23:00:00",
)
TIMES = [
    utc(anchor) + timedelta(seconds=offset)
    for anchor in ANCHOR_TIMES
    for offset in (-1, 0, 1)
]
PAST_TIMES = [timestamp for timestamp in TIMES if timestamp < utc("2025-02-02")]
ORDER_IDS = [*range(40), *[7] * 20]
STATUSES = list(range(10001, 10010))
EMPLOYEE_IDS = [*range(12), *[3] * 5]
NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "Аня",
    "😀",
    None,
]
AGES = [-3, 0, 12, 13, 19, 20, 34, 35, 49, 50, 200, None]
DATES = [
    date(1900, 1, 1),
    *(date(2020, 1, day) for day in range(1, 7)),
    date(2999, 12, 31),
]

VALID_FIELDS = {
    "id": ["1", "2", "+3", "-4", "007", '"5"', "", "9223372036854775807"],
    "time": [
        "2025-02-03 10:11:12+03",
        "2025-02-03 12:41:12+05:30",
        '"2024-02-29 00:00:00-11"',
        "",
    ],
    "operation": ["I", "U", "D", '"D"', "", '""', "X", "😀", '""""', '","'],
    "text": [
        "plain",
        "",
        '""',
        " padded ",
        '"a,b"',
        '"say ""hi"""',
        '"two\nlines"',
        "back\\",
    ],
    "flag": ["t", "f", "", '"t"'],
    "age": ["30", "-1", "", "2147483647"],
    "list": ["{}", "{1}", '"{1,NULL,+2}"', "", "{NULL}"],
}
INVALID_FIELDS = {
    "id": [" 1", "1 ", "1.0", "1e3", '""', "１", "9223372036854775808", "+"],
    "time": [
        "2025-02-30 10:11:12+03",
        "2025-02-03 24:00:00+03",
        "2025-02-03 10:11:60+03",
        "2025-02-03 10:11:12",
        "2025-02-03T10:11:12+03",
        "2025-02-03 10:11:12+0300",
        "2025-02-03 10:11:12+03\r",
    ],
    "operation": ["IU", "I "],
    "text": ['"open', 'stray"quote', '"closed"early', "one,more"],
    "flag": ["true", "T", '""', "1"],
    "age": ["2147483648", "x"],
    "list": ["{1,}", '"{1, 2}"', "1", "{null}", '""', "{99999999999999999999}"],
}
CSV_LAYOUTS = {
    "status_log": ("id", "id", "time", "operation", "time"),
    "assignment_log": ("id", "id", "time", "operation", "time"),
    "employee_dict": ("id", "text", "flag", "age"),
    "status_dict": ("id", "text", "list"),
}


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = _TestDataGenerator(seed)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, getattr(generator, name)()),
            table_path(output_dir, name),
        )
    return str(output_dir)


class _TestDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.07 else self.choice(values)

    def repeated(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 10) + self.sample(rows, 2) * 15
        self.shuffle(rows)
        return rows

    def log(self, values: list, size: int) -> list:
        def make_event() -> tuple:
            row = map(self.maybe, (ORDER_IDS, values, TIMES[:2]))
            return (*row, self.choice("IUUD"), self.maybe(TIMES))

        return self.repeated([make_event() for _ in range(size)])

    def history(self, values: list, size: int) -> list:
        def make_version() -> tuple:
            start_index = self.randrange(len(PAST_TIMES))
            end_times = [
                *PAST_TIMES[max(start_index - 1, 0) : start_index + 6],
                OPEN_END,
            ]
            row = map(
                self.maybe, (ORDER_IDS, values, [PAST_TIMES[start_index]], end_times)
            )
            deleted = self.random() < 0.15
            return (
                *row,
                deleted,
                self.maybe(PAST_TIMES[:2]) if deleted else None,
                self.choice("ab"),
            )

        return self.repeated([make_version() for _ in range(size)])

    def dictionary(self, ids: list, make_attributes) -> list:
        rows = []
        for key in sorted(set(ids))[:-1]:
            change_times = self.sample(
                PAST_TIMES, self.choice([0, 0, 1, 2]) + ids.count(key) - 1
            )
            starts = [EPOCH, *sorted(change_times)]
            for start, next_start in zip(
                starts, [*starts[1:], OPEN_END + timedelta(seconds=1)]
            ):
                contiguous = self.random() < 0.75
                end = (
                    next_start - timedelta(seconds=1)
                    if contiguous
                    else self.choice([*PAST_TIMES, OPEN_END])
                )
                rows.append(
                    (
                        key,
                        *make_attributes(key),
                        start,
                        end,
                        not contiguous,
                        None,
                        "lists",
                    )
                )
        return rows

    def person(self, _key: int) -> tuple:
        return self.choice(NAMES), self.maybe([True, False]), self.choice(AGES)

    def status_log(self) -> list:
        return self.log(STATUSES, 500)

    def assignment_log(self) -> list:
        return self.log(EMPLOYEE_IDS, 400)

    def status_hist(self) -> list:
        return self.history(STATUSES, 220)

    def assignment_hist(self) -> list:
        return self.history(EMPLOYEE_IDS, 130)

    def employee_hist(self) -> list:
        return self.dictionary(EMPLOYEE_IDS, self.person)

    def status_dict_hist(self) -> list:
        def make_attributes(key: int) -> tuple:
            transitions = [
                [key + 1],
                [key + 1],
                [key + 1, None, self.choice(STATUSES)],
                [],
                None,
            ]
            return self.choice(NAMES), (
                [key] if key in (10005, 10008) else self.choice(transitions)
            )

        return self.dictionary(STATUSES, make_attributes)

    def order_snapshots(self) -> list:
        return [
            (
                order_id,
                *map(self.maybe, (STATUSES[:2], EMPLOYEE_IDS[:2], TIMES[:1])),
                utc(snapshot_time),
            )
            for snapshot_time in (ANCHOR_TIMES[5], ANCHOR_TIMES[7], ANCHOR_TIMES[11])
            for order_id in self.sample(range(45), 30)
        ]

    def employee_snapshots(self) -> list:
        return [
            (
                (
                    key,
                    self.maybe(NAMES[:2] + NAMES[:1] * 3),
                    self.maybe([True]),
                    self.choice(AGES),
                    day,
                )
                if key < 14
                else (key, *self.person(key), day)
            )
            for day in (utc("2025-02-07") + timedelta(weeks=week) for week in range(7))
            for key in self.sample(range(30), 24)
        ]

    def csv_records(self) -> list:
        rows = []
        for feed, field_types in CSV_LAYOUTS.items():
            faults = [
                (i, value)
                for i, field_type in enumerate(field_types)
                for value in INVALID_FIELDS[field_type]
            ]
            faults += [(0, value) for value in INVALID_FIELDS["text"]] + [None] * 12
            for file_index, fault in enumerate(faults):
                records = [
                    [
                        self.choice(VALID_FIELDS[field_type])
                        for field_type in field_types
                    ]
                    for _ in range(6)
                ]
                if fault:
                    self.choice(records)[fault[0]] = fault[1]
                for record_number, fields in enumerate(records, start=1):
                    rows.append(
                        (
                            f"{feed}/{file_index}.csv",
                            feed,
                            record_number,
                            ",".join(fields),
                        )
                    )
        return rows

    def rate_quotes(self) -> list:
        anchor_dates = (
            datetime(2024, 5, 3),
            datetime(2024, 12, 30),
            datetime(2025, 4, 28),
        )
        times = [
            day + timedelta(hours=12 * offset)
            for day in anchor_dates
            for offset in range(-4, 9)
        ]
        codes = ["EUR"] * 6 + ["eur", "EUR ", "USD", *"ABCDEFGHIJ"]
        rows = [
            (
                self.randrange(4),
                self.choice(codes),
                self.choice(times),
                self.randrange(9) / 4,
            )
            for _ in range(90)
        ]
        unusable_quotes = [
            (1, "SAT", datetime(2025, 1, 4), 1.0),
            (1, "LATE", datetime(2026, 1, 1), 1.0),
        ]
        return self.repeated(rows + unusable_quotes)

    def bank_accounts(self) -> list:
        choices = (
            [
                "40702810300000000001",
                "30101810900000000123",
                "40702810300000000001\n",
                "",
            ],
            ["40702", "30101", "4070", ""],
            ["044525123", "054525123", "04452512", "044525124"],
            [True, False],
            ["810", "840", "RUB", "８１０"],
            [
                "1234567894",
                "123456789047",
                "0000000000",
                "1234567895",
                "123456789057",
                "1234X",
            ],
            [*range(8), 1, 1, 1],
            DATES,
        )
        return self.repeated([tuple(map(self.maybe, choices)) for _ in range(200)])

    def counterparty_hist(self) -> list:
        choices = ([*range(30), *[1] * 15], [1, 2], NAMES, DATES, DATES)
        return self.repeated([tuple(map(self.maybe, choices)) for _ in range(120)])
