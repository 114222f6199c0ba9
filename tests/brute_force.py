"""Single-machine reference implementations of the core logic, used to verify Spark results."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def is_finite(value):
    return value is not None and math.isfinite(value)


def filter_complete_reviews(rows):
    return [
        row
        for row in rows
        if row["asin"] is not None and is_finite(row["review_rating"])
    ]


def words(row):
    return (row["review_text"] or "").split()


def label(row):
    rating = row["review_rating"]
    return "positive" if rating >= 3.5 else "neutral" if rating > 2.5 else "negative"


def load_new_reviews(data_dir):
    changes = table(data_dir, "review_changes")
    return list(
        {row["change_id"]: row for row in changes if row["op"] == "insert"}.values()
    )


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


class Corpus:
    """A dataset's complete reviews, with their vocabulary and IDF weights."""

    def __init__(self, data_dir):
        self.rows = filter_complete_reviews(table(data_dir, "reviews"))
        self.counts = Counter(word for row in self.rows for word in words(row))
        self.ranked = sorted(self.counts, key=lambda word: (-self.counts[word], word))
        self.terms = self.ranked[:1000]
        doc_freq = Counter(word for row in self.rows for word in set(words(row)))
        self.idf = np.log(
            [(len(self.rows) + 1) / (doc_freq[term] + 1) for term in self.terms]
        )

    def weights(self, rows):
        term_index = {term: i for i, term in enumerate(self.terms)}
        tf = np.zeros((len(rows), len(term_index)))
        for i, row in enumerate(rows):
            np.add.at(
                tf[i],
                [term_index[word] for word in words(row) if word in term_index],
                1,
            )
        return tf * self.idf

    def units(self, rows):
        return normalize_rows(self.weights(rows))


def compute_points(data_dir):
    """Return each product's (mean review length, price), keyed by ``doc_key``."""
    lengths = defaultdict(list)
    for row in table(data_dir, "reviews"):
        if row["asin"] is not None and row["review_text"]:
            lengths[row["asin"]].append(len(row["review_text"]))
    return {
        row["doc_key"]: (np.mean(lengths[row["asin"]]), row["price"])
        for row in table(data_dir, "products")
        if row["asin"] in lengths and is_finite(row["price"])
    }


def pearson(pairs):
    pairs = np.array(pairs, dtype=float).reshape(-1, 2)
    if len(pairs) < 2 or not np.ptp(pairs, axis=0).all():
        return None
    return float(np.corrcoef(pairs.T)[0, 1])
