"""Generators for small raw tables that consist mostly of edge-case values.

All data is synthetic, including the deliberately malformed JSON and corrupt files.
"""

import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierlake.listings import FIELDS

FIRST_DAY = date(2024, 2, 26)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
FIELD_TYPES = dict.fromkeys(FIELDS, pa.string())

BLANKS = [None, "", " "]
EDGE_CASE_STATES = [
    *BLANKS,
    "01",
    "1",
    "UNKNOWN",
    "Marrowvale",
    "marrowvale ",
    "Haut/Bas Orlé",
    "Haut/Bas Orlé",
    "a=b:c%2F'+\\*{x,y}[z]?",
    "two\nlines 🍺",
    "__HIVE_DEFAULT_PARTITION__",
    "half._COPYING_",
    "long " * 80,
]
MALFORMED_COORDINATES = [*BLANKS, "n/a", "41,2873", "1.5d", "0x1p3", "1_0"]
EDGE_CASE_COORDINATES = [
    "nan",
    "-inf",
    "Infinity",
    "1e999",
    "181",
    " +.5 ",
    "5.",
    "1E1",
    "0",
    "-0.0",
]
TOWN_COORDINATES = [
    (45.5, -122.6),
    (45.5, 122.6),
    (-16.8, 179.999),
    (-16.8, -179.999),
    (89.999, 10.0),
]
NAMES = [
    "Hop Yard Brewing",
    "Hop-Yard Brewing Co",
    "HOPYARD BREWNG",
    "Öl & Bräu 🍺",
    "Ol Bräu",
]
WEBSITE_URLS = [" HTTP://www.Ale.example:80/a/", "ale.example", "no site", "x.y?z"]
FIELD_VALUES = {
    "id": [*BLANKS, "A", *"abcdefghijklmnopqrstuvwx"],
    "name": [
        *BLANKS,
        *NAMES,
        'The "Quoted", Tap\r\nRoom',
        "𠮷𠮷 Ales",
        "𠮷 Ales",
        "ale " * 400,
    ],
    "brewery_type": [*BLANKS, "micro", "micro", "micro", "Micro ", "brewpub", "closed"],
    "address_1": [*BLANKS, "12 N Main St.", "12 North Main Street, Ste 4", "NA"],
    "city": [*BLANKS, *["Portwick"] * 6, " PORTWICK", "São\t Brás", "São Brás"],
    "state_province": [*EDGE_CASE_STATES, *["Marrowvale"] * 15],
    "postal_code": [*BLANKS, "01234", "01234-5678", "99999"],
    "country": [*BLANKS, *["Norland"] * 8, "norland ", "Tavu"],
    "phone": [
        *BLANKS * 9,
        "(555) 010-0199",
        "5550100199",
        "0000000",
        "12345",
        "٠١٢٣٤٥٦٧",
    ],
    "website_url": [*BLANKS * 5, *WEBSITE_URLS],
    "state": [*BLANKS, "Marrowvale"],
}
MALFORMED_LINES = [
    '{"id": "cut',
    '{"id": "a"} trailing',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{"id": "b"}',
    '{"id":"a"},null],"payload_ended":true} junk',
    '{"id":"a"},null],"more":[1',
    '{"id": 01.5}',
    "{1.5: 2}",
    "{'id': 'a'}",
    '[{"id": "a"}]',
    "[]",
    "null",
    '"text"',
    "7",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '[{"id": "a"}, {"id":',
    '[{"id": "a"}] trailing',
    '{"id": "a"}',
    '[{"id": "a"}, null]',
    '[{"id": "a"}, 1]',
    "[[]]",
    "null",
]


def make_timestamp(day: int, hours: float = 0) -> datetime:
    return datetime.combine(FIRST_DAY, datetime.min.time(), UTC) + timedelta(
        day, hours=hours
    )


def to_parquet_bytes(columns: dict) -> bytes:
    stream = io.BytesIO()
    pq.write_table(pa.table(columns), stream)
    return stream.getvalue()


class EdgeCaseTableGenerator:
    """Generates seeded random rows and their column types for each raw table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def listing(self, malformed_rate: float = 0.06) -> dict:
        record = {name: self.pick(FIELD_VALUES.get(name, BLANKS)) for name in FIELDS}
        for name, centre in zip(("latitude", "longitude"), self.pick(TOWN_COORDINATES)):
            record[name] = f"{centre + self.random.randint(-9, 9) * 0.00113:.5f}"
            if self.chance(malformed_rate):
                record[name] = self.pick(MALFORMED_COORDINATES)
            elif self.chance(0.08):
                record[name] = self.pick(EDGE_CASE_COORDINATES)
        return record

    def json_record(self) -> dict:
        record = {
            key: value for key, value in self.listing(0.01).items() if self.chance(0.97)
        }
        overrides = [
            {},
            {},
            {"City": "x"},
            {"phone": 5550100},
            {"id": 7},
            {"latitude": 45.5},
        ]
        nested = [
            {"name": {"a": [1, None]}},
            {"state": True},
            {"tags": [], "record": {"id": 1}},
        ]
        return record | self.pick(overrides + nested)

    def breweries(self):
        rows = [{"record_no": i, **self.listing()} for i in range(-5, 300)]
        rows += [{**self.pick(rows[:6]), "record_no": 2**40 + i} for i in range(30)]
        return rows, {"record_no": pa.int64(), **FIELD_TYPES}

    def brewery_snapshots(self):
        rows, current = [], [self.listing() for _ in range(30)]
        for day in (0, 1, 2, 3, 5, 6, 7, 9, 12, 16):
            current = [
                {**self.listing(), "id": old["id"]} if self.chance(0.2) else old
                for old in current
            ]
            snapshot = {3: current[:4], 6: current * 2}.get(day, current)
            rows += [
                {
                    "record_no": len(rows) * 100 + i,
                    "snapshot_date": FIRST_DAY + timedelta(day),
                    "landed_at": make_timestamp(
                        day, self.pick([-1, 0, 5, 5, 23.999, 24, 48, 95.99, 96])
                    ),
                    **record,
                    "id": None if day == 9 and i % 2 else record["id"],
                }
                for i, record in enumerate(snapshot)
                if self.chance(0.9)
            ]
        types = {
            "record_no": pa.int64(),
            "snapshot_date": pa.date32(),
            "landed_at": TIMESTAMP_TYPE,
        }
        return self.with_copies(rows), types | FIELD_TYPES

    def brewery_changes(self):
        changes = [
            {
                **self.listing(),
                "op": self.pick(["insert", "update", "delete", "DELETE"]),
            }
            for _ in range(50)
        ]
        merge_chains = (
            ["m1", "m2", "m3", "m4", "m5", "a"],
            ["n1", "n2", "n3", "n2"],
            ["self", "self"],
        )
        changes += [
            {"id": source_id, "op": "delete", "merged_into": target_id}
            for chain in (*merge_chains, ["k1", "k2", None])
            for source_id, target_id in zip(chain, chain[1:])
        ]
        rows = []
        for i, change in enumerate(changes):
            changed_at = make_timestamp(
                self.random.randint(0, 1), self.pick([0, 0.5, 1, 23.5])
            )
            received_at = changed_at + timedelta(hours=self.pick([0, 1, 24, 24.001]))
            rows.append(
                {
                    **change,
                    "change_id": -i,
                    "changed_at": changed_at,
                    "received_at": received_at,
                }
            )
        types = {"change_id": pa.int64(), "op": pa.string()}
        types |= {
            "changed_at": TIMESTAMP_TYPE,
            "received_at": TIMESTAMP_TYPE,
            "merged_into": pa.string(),
        }
        return self.with_copies(rows), types | FIELD_TYPES

    def bronze_lines(self):
        files = [[line, json.dumps(self.json_record())] for line in MALFORMED_LINES]
        files += [['{"latitude": ""}'], ['{"longitude": true}'], [None, " \t"]]
        files += [["{}", ' {"id": 1, "id": "twice"} ', '{\r\n"name": "two lines"}', ""]]
        files += [[json.dumps(self.json_record()) for _ in range(12)] for _ in range(8)]
        owners = [
            {"id": 2**63 - 1, "verified": "true"},
            {"id": "1", "verified": False},
            "{}",
            {},
        ]
        files += [[json.dumps({"owner": owner, "district": owner}) for owner in owners]]
        files += [
            [
                json.dumps({"tags": tags})
                for tags in (["a", "b,"], ["a", 1], [None], "[]")
            ]
        ]
        files += [
            ['{"latitude": "41,28", "longitude": "nan"}', '{"latitude": "1,2,3"}']
        ]
        lines = [
            (file_id, line) for file_id, file in enumerate(files, -2) for line in file
        ]
        rows = [
            {
                "line_id": i,
                "file_id": file_id,
                "run_date": make_timestamp(i % 4).date(),
                "line": line,
            }
            for i, (file_id, line) in enumerate(lines)
        ]
        types = {"line_id": pa.int64(), "file_id": pa.int64(), "run_date": pa.date32()}
        return rows, types | {"line": pa.string()}

    def response(self, is_last: bool) -> dict:
        records = (
            []
            if is_last
            else [self.json_record() for _ in range(self.random.randint(1, 5))]
        )
        response = {
            "status": self.pick([200, 200, 304]),
            "body": json.dumps(records, indent=1),
        }
        if self.chance(0.2):
            response["status"] = self.pick([None, 400, 503])
        elif self.chance(0.2):
            response["body"] = self.pick(MALFORMED_BODIES)
        return response | {
            "elapsed_ms": self.pick([None, 0, self.random.randint(1, 900)])
        }

    def api_responses(self):
        crawls = [
            (feed, day, self.random.randint(1, 4))
            for feed in range(8)
            for day in (0, 1, 3)
        ]
        rows = [
            {
                "feed_id": feed - 1,
                "run_date": FIRST_DAY + timedelta(day),
                "page": page,
                "attempt": attempt,
                "requested_at": make_timestamp(
                    self.pick([day, 3 - day]), self.random.randint(0, 5) / 24
                ),
                **self.response(page == last_page or self.chance(0.05)),
            }
            for feed, day, last_page in crawls
            for page in range(last_page + 2)
            for attempt in range(5)
            if self.chance(0.8 if 1 <= attempt <= 3 else 0.2)
        ]
        types = {"feed_id": pa.int64(), "run_date": pa.date32()}
        types |= {
            "page": pa.int32(),
            "attempt": pa.int32(),
            "requested_at": TIMESTAMP_TYPE,
        }
        types |= {"elapsed_ms": pa.int32(), "status": pa.int32(), "body": pa.string()}
        return self.with_copies(rows), types

    def lake_uploads(self):
        parquet_bytes = to_parquet_bytes(
            {"note": ["n", None], "id": ["a", "b"], "latitude": [1.5, None]}
        )
        payloads = {
            "json": [
                b'[{"id": "a", "taps": "1.2e1"}, {}]',
                b'{"latitude": " 2 "}',
                b"[]",
                b"[{",
            ],
            "CSV": [
                b'name,id\r\n"a\n""b""",NA\n\n01\n',
                b"id\n",
                b"id\n1,2\n",
                b"id\n\xff\n",
            ],
            "parquet": [parquet_bytes, parquet_bytes, parquet_bytes[:-9]],
            "bin": [b"\x00\xff", b"same"],
        }
        stems = [
            "a",
            "silver/a",
            "x y/é.v2+%20",
            "_hidden/.b",
            "k=v/[c]*:?",
            "../up",
            "a.bin/c",
        ]
        rows = [
            {
                "upload_id": i - 3,
                "layer": self.pick(
                    [*["bronze", "silver"] * 4, "gold", "Silver", "", None]
                ),
                "blob_path": f"{self.pick(stems)}.{extension}",
                "uploaded_at": make_timestamp(self.random.randint(0, 2)),
                "content": self.pick([*payloads[extension] * 3, b"", None]),
            }
            for i, extension in enumerate(list(payloads) * 30)
        ]
        types = {
            "upload_id": pa.int64(),
            "layer": pa.string(),
            "blob_path": pa.string(),
        }
        return rows, types | {"uploaded_at": TIMESTAMP_TYPE, "content": pa.binary()}

    def match_labels(self):
        rows = [
            {
                "pair_id": pair_id,
                "left_no": self.random.randint(-9, 40),
                "right_no": self.random.randint(-9, 40),
                "is_same": self.pick([True, False, False, None]),
            }
            for pair_id in range(-5, 60)
        ]
        id_types = dict.fromkeys(["pair_id", "left_no", "right_no"], pa.int64())
        return rows, id_types | {"is_same": pa.bool_()}

    def orders(self):
        rows = [
            {
                "o_orderkey": 2**62 + i,
                "o_custkey": self.pick([None, 1, 2]),
                "o_orderstatus": self.pick([*BLANKS, "O"]),
                "o_totalprice": self.pick(
                    [None, 0.1, 1e300, float("nan"), float("-inf")]
                ),
                "o_orderdate": self.pick([None, datetime(1995, 1, 1, 2, 3, 4, 567891)]),
                "o_orderpriority": self.pick([*BLANKS, "1-URGENT", "2"]),
            }
            for i in range(60)
        ]
        types = {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderstatus": pa.string(),
        }
        types |= {"o_totalprice": pa.float64(), "o_orderdate": pa.timestamp("us")}
        return rows, types | {"o_orderpriority": pa.string()}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = EdgeCaseTableGenerator(seed)
    for generate_table in (
        generator.api_responses,
        generator.breweries,
        generator.brewery_changes,
        generator.brewery_snapshots,
        generator.bronze_lines,
        generator.lake_uploads,
        generator.match_labels,
        generator.orders,
    ):
        rows, types = generate_table()
        table = pa.Table.from_pylist(rows, pa.schema(types))
        pq.write_table(table, output_dir / f"{generate_table.__name__}.parquet")
