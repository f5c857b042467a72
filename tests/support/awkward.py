"""Small test datasets with frequent edge cases: ties, boundary values, invalid or corrupt data and hot keys.

All names, phone numbers and corrupt bytes here are synthetic.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from linebook.sources.datasets import SCHEMAS
from tests.support import plain
from tests.support.frames import write_parquet_file

HOT_SUBSCRIBER = "18600000007"
SUBSCRIBERS = [f"186000001{index:02d}" for index in range(10)] + [
    HOT_SUBSCRIBER + "01",
    HOT_SUBSCRIBER + "_2",
    " " + HOT_SUBSCRIBER,
    "１８６",
    "😀",
    "￮",
]
PARTIES = [
    HOT_SUBSCRIBER,
    *SUBSCRIBERS,
    *(f"177000001{index:02d}" for index in range(12)),
    "sip:" + "é" * 90,
    "",
    None,
]

# Calls cluster around the month boundaries used by the queries, a leap day and a New York DST gap.
BASE_TIMESTAMPS = [
    "20170501000000",
    "20170601000000",
    "20170515120000",
    "20171214000000",
    "20170312023000",
    "20160229235959",
]
OFFSETS = [0, 0, 1, -1, 5, -5, 6, 299, 300, 600, 1800, 1801, 3600, 3601, 86_400, 86_401]
INVALID_DATES = [
    None,
    "",
    "20170229120000",
    "20170514240000",
    "20170514235960",
    "201705141200",
    "20170514120000\n",
]
INVALID_DATES += [
    "2017-05-14 12:00:00",
    "２０１７０５１４１２００００",
    "19700101235959",
    "19700102000000",
    "20991231235959",
]
LENGTH_SAMPLES = [
    "0",
    "0",
    "1",
    "5",
    "295",
    "1800",
    "007",
    "999999999",
    "1000000000",
    "-1",
    "4.5",
    "5\n",
    "５",
    "",
    None,
]
TYPE_SAMPLES = ["0"] * 5 + ["1"] * 7 + ["01", "1 ", "out", "", None]
PERSON_KEYS = [
    "123123",
    "1231230",
    "0123123",
    "100",
    "1001",
    "10029999",
    "1003",
    " 1002",
    "9",
    "10",
    "é",
    "😀",
    "￮",
]
PERSON_KEYS += [f"1002{index}" for index in range(20)]
TEXT_SAMPLES = [None, None, "", "30", "30", "07", "7", "120", "121", "null"]
TEXT_SAMPLES += ['a,"b"', "a\nb", "a\r\nb", "a\r", " É ", "x" * 300]


def write_datasets(data_dir: Path, datasets: dict[str, list[tuple]]) -> str:
    """Write every dataset to `data_dir` as Parquet. Omitted datasets are written with no rows."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(data_dir / f"{name}.parquet", datasets.get(name, []), schema)
    return str(data_dir)


def make_datasets(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    day_keys = sorted(
        {plain.day_key(rng.subscriber(), rng.valid_date()) for _ in range(60)}
    )
    people = [
        (key, *rng.texts(3), rng.choice(PARTIES), *rng.texts(1))
        for key in rng.sample(PERSON_KEYS, 28)
    ]
    replica = {key: (key, *rng.texts(4)) for key in rng.sample(PERSON_KEYS, 20)}
    replica |= {person[0]: (*person[:4], None) for person in people[:5]}
    ops = [
        "set",
        "insert",
        "insert",
        "append",
        "append",
        "remove",
        "patch",
        "patch",
        "clear",
        "SET",
        None,
    ]
    return {
        "call_records": rng.feed(900, rng.record),
        "phone_rows": rng.phone_rows(),
        "day_bundles": [(key, rng.calls()) for key in day_keys[:-8]],
        "late_bundles": rng.feed(60, lambda: (rng.skewed(day_keys), rng.calls())),
        "bundle_edits": rng.feed(
            300,
            lambda: (
                rng.skewed(day_keys),
                rng.choice(ops),
                rng.choice([0, 0, 1, 1, 2, 3, 9, -1, None]),
                rng.maybe(rng.call()),
            ),
        ),
        "people": people,
        "people_replica": list(replica.values()),
        "people_lines": [(rng.line(),) for _ in range(200)],
        "people_puts": rng.feed(
            120,
            lambda: (rng.time(), rng.skewed(PERSON_KEYS), *rng.texts(4, absent=0.6)),
        ),
        "cell_log": rng.feed(400, rng.cell_write),
        "get_requests": [
            (request_id, rng.skewed([*PERSON_KEYS, None, "", "123123 "]))
            for request_id in range(90)
        ],
        "scan_requests": [
            (
                request_id,
                rng.maybe(rng.subscriber()),
                rng.date(),
                rng.date(),
                rng.choice([None, None, *TYPE_SAMPLES]),
            )
            for request_id in range(150)
        ],
    }


class _RandomDataGenerator(Random):
    def skewed(self, values: list):
        """Return the first value with probability 1/3, otherwise a uniformly chosen value."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def maybe(self, value, absent: float = 0.1):
        return None if self.random() < absent else value

    def feed(self, count: int, make_row) -> list[tuple]:
        """Generate shuffled rows with a leading `seq`, including some duplicates."""
        rows = [
            (seq, *make_row()) for seq in self.sample(range(-count, 9 * count), count)
        ]
        rows += self.choices(rows, k=count // 5)
        return self.sample(rows, len(rows))

    def subscriber(self) -> str:
        return self.skewed([HOT_SUBSCRIBER, *SUBSCRIBERS])

    def time(self) -> datetime:
        return plain.parse_timestamp(self.choice(BASE_TIMESTAMPS)).replace(
            tzinfo=None
        ) + timedelta(seconds=self.choice(OFFSETS))

    def valid_date(self) -> str:
        return self.time().strftime("%Y%m%d%H%M%S")

    def date(self) -> str | None:
        return self.choice(INVALID_DATES) if self.random() < 0.1 else self.valid_date()

    def texts(self, count: int, absent: float = 0.2) -> list[str | None]:
        return [self.maybe(self.choice(TEXT_SAMPLES), absent) for _ in range(count)]

    def call(self) -> tuple:
        return (
            self.skewed(PARTIES),
            self.date(),
            self.choice(LENGTH_SAMPLES),
            self.choice(TYPE_SAMPLES),
        )

    def calls(self) -> list | None:
        return self.maybe([self.maybe(self.call()) for _ in range(self.randrange(6))])

    def record(self) -> tuple:
        logged_at = self.time() + timedelta(microseconds=self.randrange(2))
        return (
            logged_at,
            self.choice([None, ""]) if self.random() < 0.03 else self.subscriber(),
            *self.call(),
        )

    def cell_write(self) -> tuple:
        qualifier = self.skewed(["name", "age", "height", "Name", "name ", "", "tag_7"])
        value = self.choice([None, "", "a", "a", "b", "x" * 64, "x" * 300])
        return (
            self.time(),
            self.skewed(PERSON_KEYS[:6]),
            self.skewed(["cf1", "cf2"]),
            qualifier,
            value,
        )

    def line(self) -> str:
        fields = self.choices(
            ["", " ", "ann", "Ann", '"b"', "30", "é", "😀", "￮"],
            k=self.choice([0, 2, 3, 3, 3, 4]),
        )
        return ",".join([self.skewed([*PERSON_KEYS, "", ""]), *fields]) + self.choice(
            ["", "", "", ",,"]
        )

    def packed_day(self, known_calls: list[tuple]) -> bytes:
        calls = [
            tuple(text or "" for text in call)
            for call in [*known_calls, self.call(), self.call()]
        ]
        cell = plain.pack(self.choices(calls, k=self.randrange(1, 6)))
        encoded_call = plain.pack_call(calls[0])
        edge_cases = [
            b"",
            cell[:-1],
            cell + b"\x00",
            cell + plain.field(1, plain.field(1, "only a number")),
            plain.field(9, "unknown") + cell + b"\x08\x01",
            cell + plain.field(1, encoded_call + plain.field(1, b"given twice \xff")),
            plain.field(1, b"\x2b\x0a\x01x\x2c" + encoded_call) + cell,
        ]
        return self.choice(edge_cases) if self.random() < 0.3 else cell

    def phone_rows(self) -> list[tuple]:
        flat_calls, packed_days = {}, {}
        for _ in range(400):
            subscriber, call = self.subscriber(), self.call()
            date = (
                call[1]
                if plain.parse_timestamp(call[1]) and self.random() < 0.9
                else self.valid_date()
            )
            key = plain.key(subscriber, date)
            corrupt_keys = [
                key[:-4],
                key + "x",
                key + key[-20:],
                key.replace("_", "-"),
                key[-20:],
                key[:-19] + "9" * 19,
            ]
            flat_calls[self.choice(corrupt_keys) if self.random() < 0.15 else key] = (
                call
            )
            if self.random() < 0.3:
                day_key = plain.day_key(subscriber, date)
                packed_days[day_key[:-3] if self.random() < 0.1 else day_key] = (
                    self.packed_day([call])
                )
        people = {key: self.texts(2) for key in [HOT_SUBSCRIBER, *PERSON_KEYS]} | {
            "123123": ["", None]
        }
        return [
            (
                key,
                *people.get(key, (None, None)),
                *flat_calls.get(key, plain.NULL_CALL),
                packed_days.get(key),
            )
            for key in flat_calls | packed_days | people
        ]
