"""Detect and remove benchmark contamination in training documents using only built-in functions.

The benchmark's word windows (n-grams) are hashed and broadcast. Every document window is looked up
map-side, and each match is verified against the actual words to rule out hash collisions. Only the
matches are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window
is ``window_size`` consecutive words of a benchmark item. A shorter item with at least one word
forms a single window.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import evaluate_once
from starsift.llm import corpus
from starsift.plans.scratch import materialize

WINDOW_WORDS = 10

# Maximum size of one broadcast. A larger benchmark is split into shards, with one scan per shard.
SHARD_BYTES = 128 * 1024 * 1024

# Java matches these two named character classes several times faster than a list of ranges.
_WORD_CHARS = r"\p{Alnum}\P{ASCII}"
_WORD_PATTERN = f"[{_WORD_CHARS}]+"

# Texts are split into overlapping chunks first, so exploded word rows do not copy the full text.
_CHUNK_WORDS = 256
_ENTRY_OVERHEAD_BYTES = 160


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, contaminated ``spans`` and ``item_ids`` for each input row.

    ``spans`` are the maximal runs of words covered by benchmark windows, as ``start`` and ``end``
    word offsets (zero-based, end exclusive). ``item_ids`` lists the benchmark items with a window
    in the document, as sorted strings. Both are empty for a clean document.

    A null document or item text has no words. An item with a null id produces matches but is not
    listed, and items that share an id count as one. Every document row gets its own result, even
    if its id is null or duplicated. Other columns are ignored.
    """
    windows = _benchmark_windows(benchmark, window_size)
    contaminated = _find_contaminated_spans(docs, windows, window_size)
    matched_items = (
        contaminated.select("key", F.explode("windows").alias("window"))
        .join(windows, "window")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_words = F.regexp_count(corpus.text(), F.lit(_WORD_PATTERN)).cast("long")
    word_counts = docs.select(_document_key(), n_words.alias("n_words"))
    return word_counts.join(
        contaminated.join(matched_items, "key"), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    contaminated = _find_contaminated_spans(
        docs, _benchmark_windows(benchmark, window_size), window_size
    )
    keyed_docs = docs.select(_document_key(), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated, "key", "anti").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, keeping every row.

    Clean texts, null texts and all other columns are unchanged.
    """
    # The first segment is whatever precedes the first word, so word n is segment n + 1.
    segments = F.regexp_extract_all(
        F.concat(F.lit(" "), "row.text"),
        F.lit(f"^[^{_WORD_CHARS}]+|{_WORD_PATTERN}[^{_WORD_CHARS}]*"),
        0,
    )

    def remove_spans(parts: Column) -> Column:
        starts = F.array_prepend(F.col("spans.end"), F.lit(-1))
        ends = F.array_append(F.col("spans.start"), F.size(parts) - 1)
        clean_parts = F.zip_with(
            starts, ends, lambda start, end: F.slice(parts, start + 2, end - start)
        )
        return F.substr(F.array_join(F.flatten(clean_parts), ""), F.lit(2))

    clean_text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(
        evaluate_once(segments, remove_spans)
    )
    contaminated = _find_contaminated_spans(
        docs, _benchmark_windows(benchmark, window_size), window_size
    )
    return (
        docs.select(_document_key(), F.struct("*").alias("row"))
        .join(contaminated, "key", "left")
        .select(F.col("row").withField("text", clean_text).alias("row"))
        .select("row.*")
    )


def _document_key() -> Column:
    """Return a null-safe join key that distinguishes documents with the same id by text hash."""
    return F.struct(corpus.doc_id(), F.xxhash64(corpus.text()).alias("content")).alias(
        "key"
    )


def _words() -> Column:
    lowercased = F.translate(
        corpus.text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _places(texts: DataFrame, key: Column, window_size: int) -> DataFrame:
    """Explode texts into one row per word.

    ``place`` is the word's index in its ``chunk``, and ``first`` is the chunk's word offset in the
    text.
    """

    def split_into_chunks(words: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size(words), F.lit(_CHUNK_WORDS))
        length = _CHUNK_WORDS + window_size - 1
        return F.transform(
            offsets, lambda offset: F.struct(offset, F.slice(words, offset + 1, length))
        )

    chunked = texts.select(
        key,
        F.inline(evaluate_once(_words(), split_into_chunks)).alias("first", "chunk"),
    )
    words_without_overlap = F.slice("chunk", 1, _CHUNK_WORDS)
    return chunked.select(
        "*", F.posexplode(words_without_overlap).alias("place", "word")
    )


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with each window as space-joined words."""
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    positions = _places(
        benchmark, F.col("item_id").cast("string").alias("item_id"), window_size
    )
    words = F.slice("chunk", F.col("place") + 1, window_size)
    window_starts = positions.filter(
        (F.size(words) == window_size) | (F.col("first") + F.col("place") == 0)
    )
    return materialize(
        window_starts.select(
            "item_id", F.array_join(words, " ").alias("window")
        ).distinct()
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, window_size: int
) -> DataFrame:
    """Find all occurrences of ``windows``, which must be small enough to broadcast, in ``docs``."""
    window_words = F.split("window", " ")
    first_words = windows.select(
        window_words[0].alias("word"), F.size(window_words).alias("length")
    ).distinct()
    windows_by_hash = windows.groupBy(F.xxhash64(window_words).alias("hash")).agg(
        F.collect_set("window").alias("hashed")
    )
    words = F.slice("chunk", F.col("place") + 1, "length")
    start = F.col("first") + F.col("place")
    return (
        _places(docs, _document_key(), window_size)
        .join(F.broadcast(first_words), "word")
        .withColumn("hash", F.xxhash64(words))
        .join(F.broadcast(windows_by_hash), "hash")
        .withColumn("window", F.array_join(words, " "))
        .filter(F.array_contains("hashed", F.col("window")))
        .select(
            "key",
            start.alias("start"),
            (start + F.col("length")).alias("end"),
            "window",
        )
    )


def _find_contaminated_spans(
    docs: DataFrame, windows: DataFrame, window_size: int
) -> DataFrame:
    """Return merged ``spans`` and distinct ``windows`` for each contaminated document ``key``."""
    entry_bytes = F.octet_length("window") + _ENTRY_OVERHEAD_BYTES
    num_shards = math.ceil(
        (windows.agg(F.sum(entry_bytes)).first()[0] or 1) / SHARD_BYTES
    )
    if num_shards == 1:
        matches = _find_window_matches(docs, windows, window_size)
    else:
        shard_id = F.pmod(F.xxhash64("window"), F.lit(num_shards))
        shard_matches = (
            _find_window_matches(docs, windows.filter(shard_id == i), window_size)
            for i in range(num_shards)
        )
        matches = reduce(DataFrame.unionByName, map(materialize, shard_matches))

    window_spec = Window.partitionBy("key").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.col("start") > F.coalesce("reach", F.lit(-1))
    starts = F.sort_array(F.collect_list(F.when(is_span_start, F.col("start"))))
    previous_ends = F.sort_array(F.collect_list(F.when(is_span_start, F.col("reach"))))
    ends = F.array_append(previous_ends, F.max("end"))
    return materialize(
        matches.distinct()
        .withColumn("reach", max_previous_end)
        .groupBy("key")
        .agg(
            F.arrays_zip(starts, ends)
            .cast("array<struct<start: int, end: int>>")
            .alias("spans"),
            F.collect_set("window").alias("windows"),
        )
    )
