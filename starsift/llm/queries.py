"""Queries that run each corpus operator on a directory of tables with production parameters."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    corpus,
    decontamination,
    jaccard_join,
    licenses,
    nearest_neighbours,
    packing,
    pii,
    quality,
    substring_dedup,
    token_counts,
    token_files,
)
from starsift.llm.kernels.pii_spans import KINDS, VALIDATED_KINDS
from starsift.llm.pii_examples import generate_synthetic_examples
from starsift.llm.tokenization import encode_documents, load_encoder
from starsift.plans.scratch import create_workspace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_LENGTH = 2048
PACKING_END_ID = 0
FILE_END_ID = 2
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

# Shared fragments for the DuckDB reference SQL that defines some queries' expected results.
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def token_length_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each token length's document count, quantile, and tokens retained at that limit."""
    docs = corpus.read_documents(spark, sf_dir)
    histogram = token_counts.length_histogram(docs, load_encoder(BYTE_TOKENIZER))
    return token_counts.length_profile(histogram)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, replacing each piece's ids with a checksum."""
    docs = corpus.read_documents(spark, sf_dir)
    encoder = load_encoder(BYTE_TOKENIZER)
    pieces = encode_documents(docs, encoder, PACKING_END_ID, CONTEXT_LENGTH)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, CONTEXT_LENGTH).pieces


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's position and checksum."""
    docs = corpus.read_documents(spark, sf_dir)
    output_dir = create_workspace(spark, "tokens")
    token_files.write_token_files(
        docs, load_encoder(WORD_TOKENIZER), FILE_END_ID, output_dir
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages that exactly or nearly duplicate at least 50 words of an earlier document."""
    return substring_dedup.find_repeated_passages(corpus.read_documents(spark, sf_dir))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where each document explicitly names a common licence, and all rule-based labels."""
    scanned = licenses.scan_licenses(corpus.read_documents(spark, sf_dir))
    name_matches = F.filter("detections", lambda detection: detection["plain_name"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start_word"]).alias("first_word"),
        F.array_max(name_matches["start_word"]).alias("last_word"),
        F.array_join(licenses.distinct_labels(name_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


LICENSE_NAMES_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
names(label, phrase) AS (
    VALUES ('gpl', 'gnu general public license '), ('apache', 'apache license '),
           ('cc-by', 'cc by '), ('mit', 'mit license ')),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest([array_to_string(words[n + 1 : n + 4], ' ') FOR n IN range(len(words))]) AS ahead
    FROM docs),
hits AS (SELECT * FROM places JOIN names ON starts_with(ahead || ' ', phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, and the benchmark items matched."""
    benchmark = corpus.read_table(spark, sf_dir, "benchmark")
    overlaps = decontamination.find_contamination(
        corpus.read_documents(spark, sf_dir), benchmark
    )
    n_hit = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, least(10, len(words)) AS size,
           unnest([words[n + 1 : n + 10] FOR n IN range(greatest(1, len(words) - 9))]) AS run
    FROM items WHERE len(words) > 0),
places AS (
    SELECT doc_id, size, unnest(range(len(words))) AS place,
           unnest([words[n + 1 : n + size] FOR n IN range(len(words))]) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS word
    FROM places JOIN windows USING (size, run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distinct 5-word shingle count and cluster at Jaccard threshold 0.8."""
    return jaccard_join.cluster_near_duplicates(corpus.read_documents(spark, sf_dir))


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE
docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[n + 1 : n + 5] FOR n IN range(greatest(1, len(words) - 4))]) AS shingle
    FROM docs WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS origin FROM docs
    UNION SELECT other, origin FROM reach JOIN links USING (doc_id))
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id"""


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report counts and a digest of each document's validated PII, plus all spans to redact."""
    detector = pii.fit_detector(generate_synthetic_examples(spark))
    detections = pii.detect_pii(corpus.read_documents(spark, sf_dir), detector)
    validated_spans = F.filter("spans", lambda span: span["validated"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = F.concat(*(filter_by_kind(spans, kind) for kind in KINDS))
        formatted = F.transform(
            by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    counts = {
        kind: F.size(filter_by_kind(validated_spans, kind)).cast("long")
        for kind in VALIDATED_KINDS
    }
    return detections.select(
        "doc_id",
        *(count.alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth id, find the five nearest of all embeddings by cosine similarity."""
    vectors = corpus.read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours.nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training split of the labels. A quarter is held out to measure accuracy."""
    return corpus.read_table(spark, sf_dir, "labels").filter(~_is_held_out())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the filtering threshold."""
    docs = corpus.read_documents(spark, sf_dir)
    model = quality.fit_quality_model(docs, training_labels(spark, sf_dir))
    return quality.score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
