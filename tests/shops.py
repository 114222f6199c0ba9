"""Shop datasets for the tests. All rows are synthetic, including the malformed ones."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Few enough reviews and products to compute every expected result by hand.
TINY_REVIEWS = [
    (1, "A", 5.0, "good book good"),
    (2, "A", 1.0, "bad book"),
    (3, "B", 3.0, "Good book."),
    (4, "B", 4.0, None),
    (5, "C", 2.5, ""),
    (6, "C", 3.5, " good\tread\n"),
    (7, "D", None, "no rating"),
    (8, None, 5.0, "orphan"),
    (9, "E", 2.0, None),
    (10, "F", 4.0, "book"),
    (11, "G", 5.0, "bad"),
]
TINY_PRODUCTS = [
    ("k1", "A", 10.0),
    ("k2", "B", 4.0),
    ("k3", "C", 2.0),
    ("k4", "D", 8.0),
    ("k5", "D", 9.0),
    ("k6", "E", 3.0),
    ("k7", "F", None),
    ("k8", "Z", 7.0),
]

EMOJI = "\N{GRINNING FACE}"

# Sorts before the emoji by code point, but after it by UTF-16 code unit.
FULL_WIDTH = "\N{FULLWIDTH LATIN CAPITAL LETTER G}"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "null",
    "\\N",
    'a "quoted", "word',
    'comma","inside',
    "two\nlines\r\nand a return\r",
    "trailing backslash\\",
    'nul\x00 after a quote"\x00',
    " good of them ",
    "no\N{NO-BREAK SPACE}break\N{IDEOGRAPHIC SPACE}wide\x1cfield\x85next\N{LINE SEPARATOR}line",
    "zero\N{ZERO WIDTH SPACE}width cafe\N{COMBINING ACUTE ACCENT}",
    f"{EMOJI} {FULL_WIDTH} {EMOJI * 25}",
    "100% .* a_b",
]

EDGE_CASE_JSON_LINES = [
    "",
    "null",
    "{}",
    "[]",
    '[{"asin":"HOT","price":1}]',
    '{"_id":{"$oid":"k1"},"asin":"HOT","pri',
    '{"_id":{"$oid":"k1"},"asin":"HOT","price":1} and more',
    '{"_id":{"$oid":"k1"},"price":1}{"price":2}',
    '{"_id":{"$oid":"k1"},"price":1},{"price":2}',
    '{"_id":"k2","asin":"HOT","price":3}',
    '{"_id":{"$oid":7},"asin":12345,"price":true}',
    '{"_id":{"$oid":"k3"},"ASIN":"HOT","Price":3,"extra":{"price":[1]}}',
    ' { "price" : 1e1 , "asin" : "0012" , "_id" : { "$oid" : "k4" } } ',
    "{'asin':'HOT','price':2}",
]

_EDGE_CASE_PRICES = [
    None,
    3,
    -2.5,
    "4.50",
    "$4.50",
    "1e3",
    "4.5\n",
    [1],
    {"$numberDecimal": "5.5"},
    {"$numberDouble": "NaN"},
    {"$numberInt": 4},
    {"$numberLong": "7"},
]


def write_shop(folder: Path, **tables) -> str:
    """Write all six tables as Parquet. Omitted tables are empty and short rows are null-padded."""
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema({field: _ARROW_TYPES[dtype] for field, dtype in fields})
        rows = [dict(zip_longest(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_skewed_tables() -> dict[str, list[tuple]]:
    """Build tables where one hot product, text and changed review each cover a third of the rows."""
    rng = random.Random(7)
    review_ids = [-(2**63), -5, *range(0, 840, 3), *range(2**40, 2**40 + 16), 2**63 - 1]
    timestamps = [
        None,
        -1,
        0,
        2**62,
        1577836799,
        1577836800,
        1600000000,
        1640995199,
        1700000000,
    ]
    reviews = [
        (review_id, *_random_review(rng), rng.choice(timestamps))
        for review_id in review_ids
    ]
    tables = {
        "reviews": reviews,
        "products": _make_products(rng),
        "review_changes": _make_changes(rng, review_ids),
        "review_csv_lines": _make_dump_lines(rng, reviews),
        "product_json_lines": _make_export_lines(rng),
        "browse_requests": _make_requests(rng, review_ids),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_asin(rng: random.Random) -> str | None:
    regular_asin = f"P{rng.randrange(45)}"
    edge_case_asin = rng.choice([None, "", "hot", "0012", "P1 "])
    return rng.choice(["HOT"] * 4 + [regular_asin] * 7 + [edge_case_asin])


def _random_review(rng: random.Random) -> tuple:
    edge_case_ratings = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 2.5, 3.5, 9.0]
    rating = rng.choice([1.0, 2.0, 3.0, 4.0, 5.0] * 4 + edge_case_ratings)
    words = ["the", "of the", "good", "Good", "bad", f"stars{rating}"]
    generated_text = " ".join(
        rng.choice([rng.choice(words), f"w{rng.randrange(1500)}"])
        for _ in range(rng.randrange(1, 80))
    )
    text = rng.choice(
        [generated_text] * 3
        + ["Great read, loved it"] * 2
        + [rng.choice(EDGE_CASE_TEXTS)]
    )
    return _random_asin(rng), rating, text


def _make_products(rng: random.Random) -> list[tuple]:
    edge_case_prices = [None, math.nan, math.inf, 0.0, -0.5, 900.0]
    category_lists = [
        None,
        [],
        ["Crime"],
        ["Crime", "crime", "Crime", None],
        ["Travel", "Crime"],
        [""],
    ]
    rows = []
    for i in range(120):
        price = rng.choice(
            [2.99, round(rng.uniform(1, 15), 2)] * 3 + [rng.choice(edge_case_prices)]
        )
        asin = _random_asin(rng)
        title = rng.choice([None, "Title"])
        rows.append((f"k{i}", asin, price, title, rng.choice(category_lists)))
    return [*rows, ("unreviewed", "LONELY", 5.0)]


def _make_changes(rng: random.Random, review_ids: list[int]) -> list[tuple]:
    rows = []
    for change_id in range(-3, 150):
        op = rng.choice(["insert", "insert", "update", "delete", "restore"])
        review_id = rng.choice([3, rng.choice(review_ids), 1000 + rng.randrange(20)])
        values = (None, None, None) if op == "delete" else _random_review(rng)
        time_offset = timedelta(hours=change_id, seconds=-(change_id % 2))
        changed_at = datetime(2025, 1, 1, tzinfo=UTC) + time_offset
        received_at = changed_at + timedelta(days=rng.choice([0, 0, 5, 400]))
        rows += [
            (change_id, op, review_id, *values, changed_at, received_at)
        ] * rng.choice([1, 1, 1, 3])
    return rows


def _make_dump_lines(rng: random.Random, reviews: list[tuple]) -> list[tuple]:
    rows = []
    for file_index in range(3):
        lines = ["the tail of a lost record", ""]
        for review_id, asin, rating, text, _ in rng.choices(reviews, k=60):
            raw_rating = rng.choice(
                [rating] * 8 + ["5", "4,5", "n/a", "", "1e1", "-4.5"]
            )
            fields = [
                rng.choice([review_id] * 9 + [f"00{review_id + 1}"]),
                asin,
                raw_rating,
                text,
            ]
            record = ",".join(
                f'"{"null" if field is None else field}"' for field in fields
            )
            lines += rng.choice(
                [record] * 12 + [record[:-1], '"1","two fields"']
            ).split("\n")
        rows += [
            (i * 3 + file_index, f"dump-{file_index}.csv", line)
            for i, line in enumerate(lines)
        ]
    return rows


def _make_export_lines(rng: random.Random) -> list[tuple]:
    lines = list(EDGE_CASE_JSON_LINES)
    for _ in range(150):
        key = rng.choice(["k0", f"k{rng.randrange(140)}", f"k{rng.randrange(140)}"])
        price = rng.choice([2.99, rng.choice(_EDGE_CASE_PRICES)])
        lines.append(
            json.dumps(
                {"_id": {"$oid": key}, "asin": _random_asin(rng), "price": price}
            )
        )
    return list(enumerate(lines))


def _make_requests(rng: random.Random, review_ids: list[int]) -> list[tuple]:
    edge_case_numbers = [
        None,
        "",
        "0",
        "-1",
        "2.5",
        " 1",
        "1\n",
        "007",
        "999999999",
        "1000000000",
    ]
    filters = [None, "reviewId", "reviewText", "featureLength"] * 4 + ["", "reviewtext"]
    phrases = [
        None,
        "",
        " ",
        "good",
        "good good",
        "of the",
        "%",
        ".*",
        "\\",
        EMOJI,
        "absent",
        "it",
    ]
    rows = []
    for request_id in range(400):
        page, size, length = (
            rng.choice(
                [str(rng.randrange(1, upper_bound))] * 4
                + [rng.choice(edge_case_numbers)]
            )
            for upper_bound in (4, 30, 8)
        )
        review_id = rng.choice(
            [None, 1, 3, rng.choice(review_ids), rng.choice(review_ids)]
        )
        filter_name = rng.choice(filters)
        phrase = rng.choice(phrases)
        row = (request_id, page, size, filter_name, review_id, phrase, length)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows
