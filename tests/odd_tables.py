"""Small edge-case datasets for the standard tables. All data is synthetic, including the
deliberately malformed lines."""

import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
FLOAT_LIST_TYPE = pa.list_(pa.float32())

FILES_SCHEMA = pa.schema(
    {"file_path": pa.string(), "body": pa.string(), "modified_at": TIMESTAMP_TYPE}
)
CHANGES_SCHEMA = pa.schema(
    {
        "change_id": pa.int64(),
        "file_path": pa.string(),
        "change_kind": pa.string(),
        "body": pa.string(),
        "changed_at": TIMESTAMP_TYPE,
        "logged_at": TIMESTAMP_TYPE,
    }
)
COUNTS_SCHEMA = pa.schema({"term": pa.string(), "doc": pa.string(), "n": pa.int32()})
LINES_SCHEMA = pa.schema({"line_id": pa.int64(), "raw_line": pa.string()})


def at(hours):
    return None if hours is None else START_TIME + timedelta(hours=hours)


NEWS = [
    (
        "wire/Sport/001.txt",
        "Goal! The goals, the GOALS; scoring ponies.\r\nIt's 3.5 news",
        at(-9),
    ),
    ("mirror/sport/001.txt", "goal goal team\tteams\x0bnews\x0cwell-known", at(2)),
    ("wire/sport/002.txt.txt", "team goal hopping hopped news news", None),
    ("wire/sport/003 copy.txt", "team goal hopping hopped news news", at(-9)),
    ("wire/sport/004.TXT", "market bank profit profits market", at(-9)),
    ("wire/markets/001.txt", "profit profit profit market news £1.07BN “café”", at(-9)),
    (
        "wire/markets/a+b%20c.txt",
        "market market bank\n \t \n  (news) \ne\u0301 _\u0301a",
        at(-9),
    ),
    ("wire/markets/003.md", "bank # ## #####x - - -\t-  goal", at(-9)),
    ("wire/markets/null.txt", None, at(-9)),
    ("wire/markets/blank.txt", " \n\t", at(-9)),
    ("wire/markets/stops.txt", "The! the OF ... don't", at(-9)),
    (
        "wire/town talk/001.txt",
        "no\u00a0break\u2028line\u0085 😀 ｚ " + "x" * 999,
        at(-9),
    ),
    (
        "wire/gadgets.reviews/001.txt",
        "relational relate phone phone phones NaN null",
        at(-9),
    ),
    ("wire/007/empty.txt", "", at(-9)),
    (f"wire/{'lông ' * 80}\0/001.txt", "unheard of", at(-9)),
    ("rootless.txt", "solitary phone generalizations", at(-9)),
    ("deep/er/still/.txt/.txt", "agreed feed agreed agreed", at(-9)),
]

CHANGE_FEED = [
    (change_id, path, change_kind, body, at(changed_hour), at(logged_hour))
    for change_id, path, change_kind, body, changed_hour, logged_hour in [
        (1, "live/sport/ticker.txt", "put", "Goal goal zorbing", 1, 1),
        (2, "live/sport/ticker.txt", "delete", None, 3, 3),
        (3, "live/sport/ticker.txt", "put", "stale team zorbing", 2, 30),
        (4, "wire/markets/001.txt", "put", "Profits fell; the bank's market", 5, 5),
        (4, "wire/markets/001.txt", "put", "Profits fell; the bank's market", 5, 5),
        (6, "wire/markets/new.txt", "put", "second bank zorbing quux", 6, 30),
        (5, "wire/markets/new.txt", "put", "first bank quux", 6, 31),
        (7, "mirror/sport/001.txt", "put", "older than stored", 1, 7),
        (8, "mirror/sport/001.txt", "put", "as old as stored", 2, 8),
        (9, "wire/sport/002.txt.txt", "put", None, -900, 9),
        (10, "wire/gadgets.reviews/001.txt", "delete", "ignored", 10, 10),
        (11, "wire/unknown/001.txt", "delete", None, 11, 11),
        (12, "wire/sport/005.txt", "PUT", "wrong kind", 12, 12),
        (13, "wire/sport/006.txt", None, "no kind", 13, 13),
        (14, None, "put", "no path", 14, 14),
        (15, "wire/sport/007.txt", "put", "no time goal", None, 15),
        (16, "wire/sport/008.md", "put", "", 23.5, 24.5),
        (17, "lonely.txt", "put", "solitary solitary", 25, 25),
        (18, "wire/sport/009.txt", "put", "entirely unheard", 26, 25),
    ]
]

STOP_WORDS = ["the", "the", "The", " of", "of", "don't", "", None, "unused"]

ARCHIVE = [
    *[("veld", f"sport.{i % 4}", 1 + i % 3) for i in range(12)],
    ("veld", "markets.1", 2**31 - 1),
    ("veld", "markets.1", 2**31 - 1),
    ("Veld", "markets.1", 1),
    ("bank", "markets.1", 2),
    ("bank", "markets.2", 1),
    ("rare", "markets.3", 2),
    ("tie", "markets.2", 3),
    ("", "", 3),
    ("two words", "a.b.c", 12),
    ("NaN", "nodot", 5),
    ('"007"', ".leading", 5),
    (None, "sport.1", 4),
    ("lost", None, 4),
    ("lost", "sport.1", None),
    ("lost", "sport.9", 0),
    ("lost", "sport.9", -1),
]

TRIPLES = [
    *[
        "x c.1 1.9",
        "x c.1\t1.9",
        "y c.1 1.0",
        " y  c.1\t2 extra",
        "z c.2 -1.5",
        "z c.2 5.0E0",
    ],
    *["a c.3 9", "b c.3 9.0000000001", "d c.3 8.", "e c.3 +7", "f c.3 .6e1", "f C.4 0"],
    *[
        "veld sport.1 3",
        "veld big 2147483647",
        "veld big 2147483647",
        "é .lead 4",
        "neg c.5 -4",
    ],
    *[None, "", " \t", "term doc value", "two fields", "a town talk.1 3", "a c.1 NaN"],
    *[
        "a c.1 2,5",
        "a c.1 9.9E99",
        "a c.1 2147483648",
        "a c.1 1d",
        "a c.1 0x1p3",
        "a c.1 3\u2028",
    ],
]

POINTS = [
    *[f"p,{x},{y}" for x in (0, 1, 2, 10, 11, 12) for y in (0, 0.25, 0.5, 0.75, 1)],
    *[",0.5,0", "q, 0.5 ,\t0 ,extra", "far,25,-9", "alone,-5e2,5e2", "p,0,0", "p,0,0"],
    *[
        None,
        "",
        "  ",
        "id,x,y",
        "1;2;3",
        "p,1",
        "p,1,",
        ",,",
        "p,NaN,1",
        "p,1 2,3",
        "p,1,1e10",
    ],
]
CENTRES = [
    "",
    "7 0.0 0.0",
    "x y z",
    "3\t1 0 extra",
    "3 1.0 0.0",
    "9 1000 1000",
    "0 -400 400",
    None,
]

VOCABULARY = ["b a\td c", "ignored line"]
VECTORS = [
    *["s.1 4 0 0 0", "s.2 3 4 0 0", "m.1 0 0 2 0", "m.2\t0 3 4 0.0 ", "s.3 0 5 0 0"],
    *["s.1 4 0 0 0", "s.1 1 2 3 4", "nodot 0 0 0 7", "m.3 -1 0 0.5 -2", "S.4 8 0 0 0"],
    *["s.5 1E-3 2 0 1", "s.6 2 2 1 0", "m.4 0.1 0 6 1", "s.7 0 0 -0.0 0"],
    *[
        None,
        "",
        "doc",
        "s.8 1 2 3",
        "s.9 1 2 3 4 5",
        "s.10 1 NaN 0 0",
        "s.11 1 3e9 0 0",
    ],
]
CENTROIDS = [
    "b 0 9 0 0",
    "a 1 0 0 0",
    "twin 1 0 0 0",
    "zero 0 0 0 0",
    "b 0 0 2 0",
    "b 0 0 0 0",
    "",
]

LABELLED = [
    *[
        "d1 a:4 b:0 c:0",
        "d2 b:4 a:3",
        "d3 a:0 b:0 c:2 never:0",
        "d4 a:0 b:3 c:4 10:30:0.5",
    ],
    *["d5 b:5 B:-1", "d1 a:1 c:1", "zero a:0 only:0", "bare"],
    *[
        None,
        "",
        "d6 a:1 a:2",
        "d7 a:1 b",
        "d8 :1",
        "d9 a:NaN",
        "d10 a:",
        "d11 a:1 b:1e10",
    ],
]


def embeddings():
    rng = random.Random(5)
    valid = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(30)]
    invalid = [
        [bad_value, *valid[0][1:]]
        for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        None,
        [],
        [0.0] * 64,
        valid[0][:63],
        valid[0] + [1.0],
        *invalid,
        valid[0],
        *valid,
    ]


def write_table(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write(output_dir, num_files=1):
    """Write all tables as Parquet, with non-contiguous, out-of-order line IDs.

    The rows of each table are distributed round-robin across ``num_files`` files.
    """

    def add_ids(values):
        return [(3 * index + 2, value) for index, value in enumerate(values)][::-1]

    def make_schema(id_column, value_column, value_type):
        return pa.schema({id_column: pa.int64(), value_column: value_type})

    tables = {
        "news_files": (FILES_SCHEMA, NEWS),
        "news_changes": (CHANGES_SCHEMA, CHANGE_FEED),
        "stop_words": (
            make_schema("line_id", "word", pa.string()),
            add_ids(STOP_WORDS),
        ),
        "archive_counts": (COUNTS_SCHEMA, ARCHIVE),
        "triple_lines": (LINES_SCHEMA, add_ids(TRIPLES)),
        "point_lines": (LINES_SCHEMA, add_ids(POINTS)),
        "centre_lines": (LINES_SCHEMA, add_ids(CENTRES)),
        "vocabulary_lines": (LINES_SCHEMA, add_ids(VOCABULARY)),
        "vector_lines": (LINES_SCHEMA, add_ids(VECTORS)),
        "centroid_lines": (LINES_SCHEMA, add_ids(CENTROIDS)),
        "labelled_lines": (LINES_SCHEMA, add_ids(LABELLED)),
        "documents": (
            make_schema("doc_id", "text", pa.string()),
            add_ids(row[1] for row in NEWS),
        ),
        "embeddings": (
            make_schema("vec_id", "embedding", FLOAT_LIST_TYPE),
            add_ids(embeddings()),
        ),
    }
    for name, (schema, rows) in tables.items():
        for part in range(num_files):
            write_table(
                output_dir / f"{name}.parquet/{part}.parquet",
                schema,
                rows[part::num_files],
            )
    return str(output_dir)
