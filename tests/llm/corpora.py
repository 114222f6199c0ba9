"""Synthetic test corpora. All words, addresses and numbers in them are fictitious."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from starsift.plans.sizing import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "...",
    "one",
    "Two  words",
    "nul\x00inside",
    "ÉCOLE école İstanbul ΟΔΟΣ \N{KELVIN SIGN}",
    "no\N{NO-BREAK SPACE} break\N{IDEOGRAPHIC SPACE} \N{LINE SEPARATOR}\n x\x85  y",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} \N{GRINNING FACE} 漢字 it's 'll",
    "before <|endoftext|> after\n\n",
]

# Column names that could collide with an operator's internal columns.
CLASHING_COLUMNS = (
    "key row place digest length ids piece start spans score root word a.b".split()
)


def make_doc_df(spark, rows):
    """Build a document DataFrame from (id, text) pairs, populating all ``CLASHING_COLUMNS``."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{n}` string" for n in CLASHING_COLUMNS)]
    )
    return create_local_df(spark, [(*row, *CLASHING_COLUMNS) for row in rows], schema)


def with_edge_case_rows(texts):
    """Enumerate ``texts``, then add edge cases, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, "a text without any id"),
    ]


def words(rng: random.Random, count: int) -> list[str]:
    letters = "abcdefghiklmnoprstué"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = rng.choice([[], ["the"], words(rng, 1)])
    return " ".join(tokens)


def write_corpus(data_dir, documents=(), labels=(), benchmark=(), embeddings=()):
    """Write the corpus tables as Parquet and return the path. ``documents`` are (id, text) pairs."""
    docs = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in documents
    ]
    long, string = pa.int64(), pa.string()
    tables = {
        "documents": (
            docs,
            dict(doc_id=long, text=string, lang=string, source=string, n_chars=long),
        ),
        "labels": (labels, dict(doc_id=long, quality=pa.int32())),
        "benchmark": (benchmark, dict(item_id=long, text=string)),
        "embeddings": (embeddings, dict(vec_id=long, embedding=pa.list_(pa.float32()))),
    }
    for name, (rows, fields) in tables.items():
        records = [dict(zip(fields, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def load_reference_encoder(file_name):
    """Return a function that encodes a single text using only the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
