"""Small edge-case feeds. All rows are synthetic test data, and many are deliberately malformed.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values often occur
together. One hot key accounts for about a third of each feed, and batch numbers have gaps.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import FeedFolder, at
from tidemill.sources import feeds

DELIVERIES = [-3, 0, 2, 11]

STRING_VALUES = [
    "hot",
    "hot",
    "hot",
    "hot",
    "",
    "a",
    "A",
    "a ",
    "ß",
    "😀",
    "ﬁ",
    "o'q\"\\,",
    None,
]
NON_OBJECT_LINES = [
    "",
    "  ",
    "keepalive",
    "42",
    "null",
    "[]",
    '[{"id":1}]',
    '{"id":1',
    '{"id":1} x',
]
IDS = [1, 1, 1, 1, 2, 3, 4, 5, -6, 2**40, None]
MISTYPED_IDS = [*IDS, "2", 2.5]
QUANTITIES = [1, 1, 2, 3, -3, 0, 2**31 - 1, None]
GUITAR_ID_LISTS = [[], [1], [1, 1, 2], [3, None, 99], [2, 3, 4, 5], None]
NUMERIC_STRINGS = [
    "1",
    " -2\t",
    "+03",
    "2147483647",
    "2147483648",
    "1.5",
    "1e3",
    "١",
    "- 1",
    "1 2",
    "null",
]
TIMESTAMPED_LINES = [
    "",
    "x,red",
    "12",
    "12,",
    "12,,red",
    "-1,red",
    " 1,red",
    "123456789012345,red",
    "1;red",
]
BINARY_VALUES = [
    b"hot",
    b"hot",
    b"",
    b"a\nb",
    b"\xff",
    b"\xfe",
    b"caf\xc3",
    "ß".encode(),
    None,
]
MESSAGES = [
    b"{}",
    b'{"Name":"a\xff","Cylinders":"4","Horsepower":90}',
    b'{"Name":"b"',
    *BINARY_VALUES,
]


def write_awkward_feeds(folder: FeedFolder, seed: int = 7) -> None:
    rng = Random(seed)
    pick = rng.choice

    def random_timestamps(count: int, day: int) -> list[datetime]:
        """Sample timestamps at or near half-hour boundaries around ``day``. DST starts on day 2."""
        half_hours = (
            at(days=day + 25, hours=rng.randint(-70, 50) / 2) for _ in range(count)
        )
        return [ts + timedelta(microseconds=pick([0, 0, 1, -1])) for ts in half_hours]

    def make_json_line(**fields: object) -> str:
        if rng.random() < 0.1:
            return pick(NON_OBJECT_LINES)
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.93
        }
        extra_fields = pick(
            [
                {},
                {},
                {"ID": 9},
                {"note": None},
                {"more": {"id": [1, {}]}},
                {"more": 1.5},
            ]
        )
        return json.dumps(
            sampled_fields | extra_fields, ensure_ascii=pick([True, False])
        ) + pick(["", "", " "])

    def format_timestamp(ts: datetime) -> str:
        return pick(
            [ts.isoformat() + zone for zone in ("", "Z", "Z", "+05:30")] + ["soon"]
        )

    def make_timed_line(batch_index: int) -> tuple[datetime, str]:
        seconds = 50 * batch_index + pick(
            [0, 1, 2, 4, 10, 12, -48, -50, -52, -54, -100, 3.999]
        )
        millis = int(at(seconds=seconds).replace(tzinfo=UTC).timestamp() * 1000)
        text = f"{millis},{pick(['red', 'red', 'Red', ' red', 'blue,extra'])}"
        return at(seconds=50 * batch_index + pick([0, 1.9995, 2])), pick(
            [text] * 5 + [pick(TIMESTAMPED_LINES)]
        )

    def make_car_line() -> str:
        return make_json_line(
            Name=pick([*STRING_VALUES, 504]),
            Miles_per_Gallon=pick([18, 22.5, 22.5, 1e2, "?", None]),
            Cylinders=pick([4, 6, 8, 8, "V8"]),
            Displacement=pick([97, 350.5, 350.5, True]),
            Horsepower=pick([90, 130, 165, 2**40, 97.5, "130", None]),
            Weight_in_lbs=pick([2000, 3504, 3504, 2**70]),
            Acceleration=pick([12, 8.5, 8.5, [1]]),
            Year=pick(["1970-01-01", 1994, "unknown", None]),
            Origin=pick(["North", "South", ""]),
        )

    for batch_index, batch_no in enumerate(DELIVERIES):
        tied_timestamps = [at(days=26, hours=3)] * 8
        folder.add(
            feeds.PURCHASES,
            [
                (
                    pick([None, "", "hot", str(rng.randint(0, 99))]),
                    ts,
                    pick(STRING_VALUES),
                )
                + (pick(QUANTITIES), batch_no)
                for ts in [
                    None,
                    at(days=-365),
                    *tied_timestamps,
                    *random_timestamps(70, batch_index),
                ]
            ],
        )
        folder.add(
            feeds.CARS,
            [
                (
                    100 * batch_index + n,
                    batch_no,
                    pick(STRING_VALUES),
                    pick([20.0, 31.5, float("nan"), None]),
                )
                + (
                    pick([4, 0, None]),
                    pick([97.0, 350.0, float("inf")]),
                    pick([90, 150, None]),
                )
                + (
                    pick([2000, -1]),
                    pick([12.0, 9.5]),
                    pick(["1970", "?", None]),
                    pick(STRING_VALUES),
                )
                for n in range(20)
            ],
        )
        lines_by_feed = {
            feeds.TEXT_LINES: [
                pick(NUMERIC_STRINGS + STRING_VALUES) or "" for _ in range(40)
            ],
            feeds.TIMED_LINES: [make_timed_line(batch_index) for _ in range(60)],
            feeds.CAR_LINES: [make_car_line() for _ in range(50)],
            feeds.PURCHASE_LINES: [
                make_json_line(
                    id=pick(["p", 7]),
                    time=format_timestamp(ts),
                    item=pick(STRING_VALUES),
                    quantity=quantity,
                )
                for ts in random_timestamps(60, batch_index)
                for quantity in [pick([*QUANTITIES, "3", 3.5, 2**31])]
            ],
            feeds.BAND_LINES: [
                (
                    ts,
                    make_json_line(
                        id=pick(MISTYPED_IDS),
                        name=pick(STRING_VALUES),
                        hometown=town,
                        year=year,
                    ),
                )
                for ts in [*tied_timestamps, *random_timestamps(25, 0)]
                for town, year in [
                    pick([("x", 1970), ("x", 1970), ("X", "1970"), (None, None)])
                ]
            ],
            feeds.PLAYER_LINES: [
                (
                    ts,
                    make_json_line(
                        id=pick(IDS),
                        name=pick(STRING_VALUES),
                        guitars=guitars,
                        band=band,
                    ),
                )
                for ts in [*tied_timestamps, *random_timestamps(40, 0)]
                for guitars, band in [
                    (pick([*GUITAR_ID_LISTS, "1", [1, "2"]]), pick([*MISTYPED_IDS, 77]))
                ]
            ],
        }
        # Two batches contain only one side of the joins.
        lines_by_feed.pop(
            {0: feeds.BAND_LINES, 2: feeds.PLAYER_LINES}.get(batch_index), None
        )
        for feed, lines in lines_by_feed.items():
            folder.deliver(feed, batch_no, lines)

    # A batch in which no row has a timestamp.
    folder.deliver(feeds.TIMED_LINES, 5, TIMESTAMPED_LINES)
    folder.add(feeds.PURCHASES, [("timeless", None, "hot", 1, 5)])

    folder.add(
        feeds.BANDS,
        [
            (pick(IDS), pick(STRING_VALUES), pick(STRING_VALUES), pick(IDS))
            for _ in range(12)
        ],
    )
    folder.add(
        feeds.GUITAR_PLAYERS,
        [
            (pick(IDS), pick(STRING_VALUES), pick(GUITAR_ID_LISTS), pick([*IDS, 77]))
            for _ in range(40)
        ],
    )
    guitar_lines = [
        make_json_line(id=pick(MISTYPED_IDS), make=pick(STRING_VALUES), price=p)
        for p in [1, 2.5] * 10
    ]
    folder.deliver(feeds.GUITAR_LINES, 0, guitar_lines)

    records = [
        (
            pick(BINARY_VALUES),
            pick(MESSAGES),
            topic,
            partition,
            offset,
            at(hours=pick(range(6))),
            0,
        )
        for topic in ("training", "bigdata", "carsHistory", "Training")
        for partition, start_offset in [(0, 0), (3, 2**33 - 70)]
        for offset in [
            *rng.sample(range(start_offset, start_offset + 140), 120),
            start_offset + 1000,
        ]
    ]
    folder.add(feeds.TOPIC_RECORDS, records)
    folder.add(feeds.TOPIC_RECORDS, rng.sample(records, 60))
    for poll in (0, 1):
        folder.add(
            feeds.TOPIC_POLLS, [(*record[2:6], poll) for record in records[poll::2]]
        )
        commits = [("commit", 0, 50), ("commit", 3, None)]
        entries = [("start", None, None), *commits, ("stop", None, None)]
        log = [
            (10 * poll + n, poll, "readers", "training", *e)
            for n, e in enumerate(entries)
        ]
        folder.add(feeds.CONSUMER_LOG, log)


def write_empty_feeds(folder: FeedFolder) -> None:
    for feed in feeds.FEEDS.values():
        folder.add(feed, [])
