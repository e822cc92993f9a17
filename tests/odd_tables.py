"""Small edge-case tables for tests. All data, including the malformed records, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from moodmill import schemas
from tests.helpers import make_arrow_table

POSITIVE_WORDS = "good great love sunny win".split()
NEGATIVE_WORDS = "bad awful hate rainy lose".split()
NEUTRAL_WORDS = (
    "the bus day is not abc abcd abcde abcdef abcdefgh health flu shot".split()
)

FRAGMENTS = [
    *"a I isn't CAN'T won't shan't isn’t don&#39;t foo_isn't isn't_bar éisn't willn't n't".split(),
    *"@bob @ @é joe@x.org http://a.b/c https:// HTTP://X www www. www.x.org awww WWW.X".split(),
    *"<b> </b> <3 < > <br/> <!-- --> <!x> <script> </script> <STYLE> </style> <scripts>".split(),
    *"&amp; &amp;lt; &lt; &gt; &quot; &apos; &copy; &copy &#x27; &AMP; & &; ;".split(),
    *"Health #health healthy health_ c++ C++x e.r eXr Café :) :)) 健康 😊 İx ß 42 _".split(),
    *[
        '"',
        '""',
        ",",
        "\\",
        "'",
        "#",
        "None",
        "<a href='x>y'>",
        "</Script >",
        "flu  shot",
    ],
    *[" ", "  ", "\t", "\n", "\r", "\r\n", "\x00"],
    *map(chr, (0x85, 0xA0, 0x301, 0x2028, 0x212A, 0xFEFF, 0xFFFD, 0xFFFF)),
]
KEYWORDS = [
    *"health HEALTH #health c++ e.r Café :) 健康 😊 ? good isn't \\ _ nowhere".split(),
    *["flu shot", "", " ", " health"],
]
IDS = [
    *"007 +7 -7 1.03E+17 .5 5. 1e 2147483648 9223372036854775807 9223372036854775808 ٣ id".split(),
    *[" 7", "7 ", "7\n", "0" * 25 + "1"],
]
TIMESTAMPS = [
    "2018-03-11 02:30:00",
    "2018-02-30 10:00:00",
    "2016-02-29 23:59:59",
    "2018-03-14 24:00:00",
    "2018-03-14 12:00:60",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 10:10:10",
    "9999-12-31 23:59:59",
    "2018-03-14T12:00:00Z",
    "2018-3-14 12:00:00",
    "2018-03-14 12:00:00\n",
    "2018-03-14",
]
API_TIMESTAMPS = [
    "Wed Mar 14 12:00:01 +0000 2018",
    "Mon Mar 11 02:30:00 +0000 2018",
    "Sun Dec 31 22:00:00 -0530 2017",
    "Thu Mar 01 00:10:00 +0045 2018",
    "Fri Feb 30 10:00:00 +0000 2018",
    "yesterday",
    "",
]
TORONTO = (43.672267, -79.390415)
CENTRES = [TORONTO] * 4 + [(-16.9, 179.9), (-16.9, -179.9), (89.6, 10.0), (0.0, 0.0)]


class EdgeCaseRowGenerator:
    """Generates reproducible random rows for each table."""

    def __init__(self, seed: int = 7):
        self.random = random.Random(seed)
        self.choice = self.random.choice

    def text(self, sentiment_words: list[str] = NEUTRAL_WORDS) -> str:
        pools = self.random.choices(
            [FRAGMENTS, NEUTRAL_WORDS, sentiment_words], k=self.random.randint(1, 14)
        )
        return "".join(
            self.choice(pool) + self.choice(["", " ", " ", " "]) for pool in pools
        )

    def rarely(self, default, *edge_cases, chance: float = 0.04):
        return self.choice(edge_cases) if self.random.random() < chance else default

    def moment(self) -> datetime:
        day = self.choice([5, 11, 13, 14, 14, 15, 15, 16, 25])
        return datetime(2018, 3, day) + timedelta(
            seconds=self.choice([0, 899, 900, 9000, 86399])
        )

    def post(self, index: int) -> tuple:
        values = (
            self.rarely(str(10**17 + index), *IDS, chance=0.2),
            self.rarely(str(self.moment()), *TIMESTAMPS, chance=0.2),
            self.text(),
            self.choice(["web", "app, pro", " ", "None"]),
            self.rarely(self.choice(["1", str(index % 40)]), *IDS),
            self.choice(['An "A"', " padded ", "back\\"]),
            "name",
            self.choice(
                ["Île", "île", " Old  Town ", "old town", "None", " none", " ", "a\tb"]
            ),
        )
        post = tuple(self.rarely(value, None, "", chance=0.02) for value in values)
        return self.rarely(post, tuple(schemas.RAW_POSTS.names), (None,) * 8)

    def labelled_post(self, index: int) -> tuple:
        label = self.choice([0, 0, 0, 4, 4, 4, 4, 2])
        values = (
            str(self.rarely(index, 1, chance=0.1)),
            "Mon Jun 05 22:19:45 UTC 2017",
            self.choice(["untagged", "untagged", "flu", "Flu", " "]),
            "name",
            self.text({0: NEGATIVE_WORDS, 4: POSITIVE_WORDS, 2: ["meh"]}[label]),
        )
        label = self.rarely(label, None, 1, 3, -1, 10, 0, 4, chance=0.15)
        return label, *(self.rarely(value, None, "", chance=0.02) for value in values)

    def deliveries(self, index: int) -> list[dict]:
        created_at = self.moment()
        delays = self.random.sample(
            [-2, 0.5, 3600, 3600.000001, 90000], self.choice([1, 1, 2, 3])
        )
        return [self._delivery(10**17 + index, created_at, delay) for delay in delays]

    def _delivery(
        self, post_id: int, created_at: datetime, delay_seconds: float
    ) -> dict:
        lat, lon = (
            degrees + self.random.uniform(-0.9, 0.9) for degrees in self.choice(CENTRES)
        )
        coordinates = {
            "lat": self.rarely(lat, None, 90.0, 91.0),
            "lon": self.rarely(lon, None, -180.0),
        }
        author = {
            "id": self.choice([1, 1, 2, 3, None]),
            "name": self.choice(["Ann", "Ann", " Bo ", 'C "D"', "", None]),
            "screen_name": "name",
            "location": self.choice(["town", "town", "", None]),
        }
        return {
            "id": post_id,
            "created_at": self.rarely(
                created_at, created_at + timedelta(minutes=20), chance=0.1
            ),
            "text": self.rarely(self.text(["health", "good", "bad"]), None, ""),
            "source": self.rarely("web", None, ""),
            "lang": self.rarely("en", "EN", "fr", None, chance=0.2),
            "author": self.rarely(author, None),
            "coordinates": self.rarely(coordinates, None),
            "hashtags": self.choice(
                [None, [], ["Flu", "flu", "", None], ["É", " x"], ["flu"]]
            ),
            "received_at": created_at + timedelta(seconds=delay_seconds),
        }

    def search(self, search_id: int) -> tuple:
        lat, lon = self.rarely(
            self.choice(CENTRES), (136.3, 100.6), (0.0, 720.0), chance=0.1
        )
        return (
            search_id,
            KEYWORDS[search_id % len(KEYWORDS)],
            self.choice(["en", "en", "fr", None]),
            self.choice([None, date(2018, 3, 11), date(2018, 3, 14)]),
            self.choice([None, date(2018, 3, 14), date(2018, 3, 16)]),
            self.rarely(lat, None),
            self.rarely(lon, None),
            self.choice([None, None, -1.0, 0.0, 60.0, 150.0, 3000.0, 30000.0]),
            self.choice([-2, 0, 3, 3, 100, 2**31 - 1]),
            self.choice([-2, 1, 2, 10, 2**31 - 1]),
        )

    def fetch(self, fetch_id: int) -> tuple:
        statuses = [self._status() for _ in range(self.random.randint(0, 3))]
        page = json.dumps({"statuses": statuses, "search_metadata": {"count": 3}})
        malformed_pages = [
            page[:-1],
            page[:-2],
            page[:20],
            page + "x",
            page + "}",
            page * 2,
            f"[{page}]",
        ]
        unexpected_bodies = [
            None,
            "",
            "<html>",
            "{'statuses': []}",
            '{"statuses": {}}',
            '{"errors": []}',
        ]
        return (
            fetch_id,
            self.random.randint(1, 6),
            1,
            self.random.randint(0, 11),
            datetime(2018, 3, self.choice([14, 15])),
            self.rarely(200, 429, None, chance=0.1),
            self.rarely(page, *malformed_pages, *unexpected_bodies, chance=0.4),
        )

    def _status(self) -> dict:
        user = {
            "id": 2**64,
            "name": "Ann",
            "screen_name": "",
            "location": self.choice(["x", None]),
        }
        status = {
            "id": self.random.randrange(10**18),
            "created_at": self.choice(API_TIMESTAMPS),
            "text": self.text(),
            "source": "web",
            "user": user,
            "extra": {"statuses": [1]},
        }
        included_fields = [name for name in status if self.random.random() > 0.1]
        return {name: self.rarely(status[name], None) for name in included_fields}

    def record(self, values) -> str:
        """Format values as a CSV record, occasionally dropping or adding a field."""
        fields = []
        for value in self.rarely(values, values[1:], (*values, "more"), chance=0.1):
            text = "" if value is None else str(value)
            should_quote = (
                any(char in text for char in '",\r\n') or self.random.random() < 0.2
            )
            fields.append('"' + text.replace('"', '""') + '"' if should_quote else text)
        return ",".join(fields)

    def capture_file(self, file_id: int) -> tuple:
        posts = [
            self.post(file_id * 10 + offset)
            for offset in range(self.random.randint(0, 6))
        ]
        lines = [self.rarely(self.record(post), "") for post in posts + posts[:1]]
        newline = self.choice(["\n", "\r\n"])
        header = self.choice(["", chr(0xFEFF)]) + ",".join(schemas.RAW_POSTS.names)
        content = newline.join([header, *lines]) + self.choice([newline, ""])
        truncated = content[: self.random.randrange(len(content))]
        content = self.rarely(
            content, None, "", truncated, truncated, content[:-1], chance=0.3
        )
        return file_id, f"part-{self.random.randrange(40)}.csv", self.moment(), content

    def training_line(self, index: int) -> tuple:
        label, *other_fields = self.labelled_post(index)
        line = self.record(
            (self.rarely(label, "4.0", "sentiment", *IDS, chance=0.2), *other_fields)
        )
        malformed_lines = [
            None,
            "",
            " ",
            line[:-1],
            line + '"',
            line + "\n",
            line.replace('""', '"'),
        ]
        return index, "labelled.csv", self.rarely(line, *malformed_lines, chance=0.3)

    def with_repeats(self, rows: list) -> list:
        """Return the rows shuffled, with 5% duplicated and another 10% added as copies of one row."""
        with_duplicates = rows + rows[: len(rows) // 20] + rows[-1:] * (len(rows) // 10)
        return self.random.sample(with_duplicates, len(with_duplicates))


def write_edge_case_tables(output_dir: Path, rows: int = 900) -> None:
    """Write every table as Parquet; `rows` is the base row count of the largest tables."""
    generator = EdgeCaseRowGenerator()
    large_range = range(rows)
    small_range = range(rows // 8)
    tables = {
        "raw_posts": generator.with_repeats([generator.post(i) for i in large_range]),
        "raw_training": generator.with_repeats(
            [generator.labelled_post(i) for i in large_range]
        ),
        "api_statuses": generator.with_repeats(
            [row for i in large_range for row in generator.deliveries(i)]
        ),
        "saved_searches": [generator.search(i) for i in small_range],
        "search_pages": [generator.fetch(i) for i in range(rows // 4)],
        "capture_files": [generator.capture_file(i) for i in small_range],
        "training_lines": [generator.training_line(i) for i in large_range],
        "pages": [
            (i, None, generator.rarely(generator.text() * 20, None, ""))
            for i in small_range
        ],
        "broken_pages": [
            (i, generator.rarely(generator.text(), None, "")) for i in small_range
        ],
    }
    for name, table_rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], table_rows),
            output_dir / f"{name}.parquet",
        )
