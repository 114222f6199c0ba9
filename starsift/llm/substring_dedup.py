"""Detect passages that are exact or near duplicates of passages in an earlier document.

1. Compute each passage's MinHash signatures with compact windows, one run of passages at a time.
2. Pair each run with the first run in the corpus that has the same signature. This keeps the number
   of candidate pairs linear, rather than quadratic, in the documents that contain a passage.
3. Merge runs aligned with the same source into regions. Fetch only those excerpts and verify every
   passage in them by exact Jaccard similarity.
4. Run an exact search for the passages still uncovered, at every shift, among all passages that
   share any signature with another document. A prefix filter prunes only comparisons that cannot
   cover another word. Sources are tried in progressively larger batches until none remain.

Recall therefore does not depend on which run is the first with a given signature.

There are too many signatures and shingles to shuffle as individual rows. Texts are hash-partitioned
into groups called sheets, and keys into buckets, both of bounded size. Each sheet pre-aggregates its
keys and sends one request row to each bucket, which responds with the corpus-wide aggregates. This
limits skew: a bucket receives even a hot key only about once per sheet.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import evaluate_once
from starsift.llm import corpus
from starsift.llm.kernels import passage_probes, shared_runs
from starsift.llm.kernels.compact_windows import CACHED_BYTES, Settings, verified_spans
from starsift.llm.kernels.packs import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    pack_by_bucket,
    pack_by_sheet,
)
from starsift.llm.kernels.passage_probes import filter_probed_totals, span_rows
from starsift.llm.kernels.ragged import run_offsets, slice_by_bytes
from starsift.llm.steps import IntermediateStore
from starsift.plans.sizing import task_count
from starsift.plans.top import top_n_per_group

DEFAULT_SETTINGS = Settings()

# Target bytes of text per sheet. The number of buckets equals the number of sheets.
_SHEET_BYTES = 4 * 1024 * 1024

# Approximate postings per probe in the first round, and the limit's growth factor per round.
_INITIAL_SOURCE_LIMIT = 4
_SOURCE_GROWTH_FACTOR = 16

_EXCERPT_COLUMNS = ("doc_id", "from_word", "from_byte", "to_byte")
_EXCERPT_SCHEMA = "from_word int, from_byte int, to_byte int"
_CANDIDATE_TEXT_SCHEMA = (
    "doc_id long, text binary, sheet int, runs binary, areas binary"
)
_REGION_SCHEMA = (
    f"doc_id long, source_doc_id long, shift int, first int, last int, {_EXCERPT_SCHEMA}, "
    "source_from_word int, source_from_byte int, source_to_byte int"
)
_POSTING_SCHEMA = f"key long, postings long, doc_id long, {_EXCERPT_SCHEMA}"
_PROBE_SCHEMA = f"key long, doc_id long, postings long, first_bare int, last_bare int, {_EXCERPT_SCHEMA}"
_SPAN_SCHEMA = (
    "doc_id long, source_doc_id long, similarity double, start_word int, end_word int, "
    "start_byte int, end_byte int, source_start_word int"
)


def find_repeated_passages(
    docs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per span of ``doc_id`` duplicated from ``source_doc_id``, a smaller id.

    A span covers words ``[start_word, end_word)`` and bytes ``[start_byte, end_byte)`` of the UTF-8
    text, and starts at ``source_start_word`` in the source. ``similarity`` is the maximum over its
    passages. Spans with different sources may overlap. A span starts and ends with a shingle that
    also occurs in the source, and is at least one passage long. In between, words may be replaced,
    inserted or deleted. Text found in many earlier documents is reported with only a subset of
    those sources.

    Words are split on ASCII whitespace, with A to Z lowercased. Texts are not truncated; null,
    empty and short texts contain no passages. Duplicates within a document are not reported. If
    rows share an id, only the text that sorts last is searched. Rows with a null id are skipped.
    Other columns are ignored.
    """
    if settings.width < 1 or not 0 < settings.similarity <= 1:
        raise ValueError(
            "a passage needs a shingle, and a similarity above 0 and up to 1"
        )

    with IntermediateStore(docs.sparkSession) as intermediates:
        candidates, num_buckets = _find_candidate_texts(docs, settings, intermediates)
        spans = _match_first_runs(candidates, num_buckets, settings, intermediates)
        spans = _match_remaining_passages(
            spans, candidates, num_buckets, settings, intermediates
        )
        return intermediates.keep(_stretches(spans, settings))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows, with the spans found by ``find_repeated_passages`` removed from ``text``.

    Preserves each passage's first occurrence, all other columns and any text that was not searched.
    """
    removal_ranges = (
        _assign_chain_ids(passages)
        .groupBy("doc_id", "chain")
        .agg(F.min("start_byte").alias("start"), F.max("end_byte").alias("end"))
        .groupBy("doc_id")
        .agg(
            *(
                F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
                for bound in ("start", "end")
            )
        )
    )
    searched = _prepare_texts(docs).select("doc_id", corpus.text_digest())
    rows = docs.select(
        corpus.doc_id(), corpus.text_digest(), F.struct("*").alias("row")
    )

    def remove_ranges(text_bytes: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend("ends", 0),
            F.array_append("starts", F.length(text_bytes)),
            lambda start, end: F.substr(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(segments, "")

    text = F.coalesce(
        evaluate_once(F.col("row.text").cast("binary"), remove_ranges), "row.text"
    )
    return (
        rows.join(removal_ranges.join(searched, "doc_id"), ["doc_id", "digest"], "left")
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(corpus.doc_id(), corpus.text_bytes()).filter(
        F.col("doc_id").isNotNull()
    )
    return top_n_per_group(texts, ["doc_id"], [F.desc("text")], 1).drop("place")


def _map_text_batches(
    kernel: Callable, texts: DataFrame, schema: str, *args, at_once: int = CACHED_BYTES
) -> DataFrame:
    """Apply ``kernel`` to batches of about ``at_once`` bytes of ``text``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], at_once):
                yield kernel(batch[row_slice], *args)

    return texts.mapInArrow(apply, schema)


def _build_requests(
    kernel: Callable, docs: DataFrame, num_buckets: int, *args
) -> DataFrame:
    """Apply ``kernel`` to each sheet, or partial sheet in a batch, and pack the output by bucket."""

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(run_offsets(batch["sheet"].to_numpy())):
                records = kernel(batch[start:stop], *args)
                yield pack_by_bucket(records, records["key"] % num_buckets)

    return docs.mapInArrow(pack_requests, REQUEST_SCHEMA)


def _build_responses(kernel: Callable, requests: DataFrame) -> DataFrame:
    """Apply ``kernel`` to each bucket's requests and pack the output by destination sheet."""

    def pack_responses(bucket_requests: pa.Table) -> pa.Table:
        return pack_by_sheet(
            kernel(bucket_requests), bucket_requests["bucket"][0].as_py()
        )

    return requests.groupBy("bucket").applyInArrow(pack_responses, RESPONSE_SCHEMA)


def _apply_responses(
    kernel: Callable, docs: DataFrame, responses: DataFrame, schema: str, *args
) -> DataFrame:
    """Apply ``kernel`` to each sheet and its responses, skipping sheets that have none."""

    def apply(sheet_docs: pa.Table, sheet_responses: pa.Table) -> pa.Table:
        if not len(sheet_responses):
            return pa.table({})
        return kernel(
            pa.concat_batches(sheet_docs.to_batches()), sheet_responses, *args
        )

    return (
        docs.groupBy("sheet")
        .cogroup(responses.groupBy("sheet"))
        .applyInArrow(apply, schema)
    )


def _with_excerpts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``source_text`` and ``text`` excerpts for each pair's byte ranges."""
    # Both joins use the same projection of the texts, so Spark shuffles them only once.
    full_texts = texts.toDF("whole_id", "whole_text")
    for prefix in ("source_", ""):
        start = F.col(f"{prefix}from_byte")
        stop = F.col(f"{prefix}to_byte")
        excerpt = F.substr("whole_text", start + 1, stop - start).alias(f"{prefix}text")
        with_text = pairs.join(
            full_texts, F.col(f"{prefix}doc_id") == F.col("whole_id")
        )
        pairs = with_text.select(*pairs.columns, excerpt)
    return pairs


def _find_candidate_texts(
    docs: DataFrame, settings: Settings, intermediates: IntermediateStore
) -> tuple[DataFrame, int]:
    """Return texts that share a signature with another, grouped by sheet, and the bucket count."""
    with IntermediateStore(docs.sparkSession) as scratch:
        texts = _prepare_texts(docs).withColumn("size", F.length("text"))
        texts, total_bytes = scratch.store_and_measure(texts, F.sum("size"))
        num_buckets = max(task_count(docs.sparkSession), total_bytes // _SHEET_BYTES)
        sheet = (
            F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets)).cast("int").alias("sheet")
        )
        texts = texts.filter(F.col("size") >= settings.passage_words).select(
            "doc_id", "text", sheet
        )
        requests = _map_text_batches(
            shared_runs.holder_packs,
            texts,
            REQUEST_SCHEMA,
            settings,
            num_buckets,
            at_once=_SHEET_BYTES,
        )
        responses = scratch.store(
            _build_responses(shared_runs.shared_holders, requests)
        )
        candidates = _apply_responses(
            shared_runs.sharing_texts,
            texts,
            responses,
            _CANDIDATE_TEXT_SCHEMA,
            settings,
        )
        return intermediates.store(candidates), num_buckets


def _match_first_runs(
    candidates: DataFrame,
    num_buckets: int,
    settings: Settings,
    intermediates: IntermediateStore,
) -> DataFrame:
    """Return the verified spans that match the first run of each key in the corpus."""
    with IntermediateStore(candidates.sparkSession) as scratch:
        runs = candidates.select("sheet", "runs")
        first_runs = _build_requests(shared_runs.first_runs_of_sheet, runs, num_buckets)
        first_runs = scratch.store(
            _build_responses(shared_runs.first_runs_of_corpus, first_runs)
        )
        regions = scratch.store(
            _apply_responses(shared_runs.region_rows, runs, first_runs, _REGION_SCHEMA)
        )
        regions = _with_excerpts(regions, candidates.select("doc_id", "text"))
        return intermediates.store(
            _map_text_batches(verified_spans, regions, _SPAN_SCHEMA, settings)
        )


def _match_remaining_passages(
    spans: DataFrame,
    candidates: DataFrame,
    num_buckets: int,
    settings: Settings,
    intermediates: IntermediateStore,
) -> DataFrame:
    """Extend ``spans`` to cover all remaining words duplicated between areas of shared runs."""
    texts = candidates.select("doc_id", "text")
    areas = candidates.drop("runs")
    totals = _build_requests(
        passage_probes.totals_of_sheet, areas, num_buckets, settings
    )
    totals = intermediates.store(
        _build_responses(passage_probes.totals_of_corpus, totals)
    )
    covered = _collect_per_document(
        _covered_ranges(spans, settings), "covered", "start_word", "end_word"
    )
    docs = areas.join(covered, "doc_id", "left")
    probes = _apply_responses(
        passage_probes.probe_rows, docs, totals, _PROBE_SCHEMA, settings
    )
    probes, max_postings = intermediates.store_and_measure(probes, F.max("postings"))
    if not max_postings:
        return spans
    probed_totals = intermediates.store(
        _select_probed_totals(totals, probes, num_buckets)
    )
    postings = _apply_responses(
        passage_probes.posting_rows, areas, probed_totals, _POSTING_SCHEMA, settings
    )
    postings = intermediates.store(postings)

    # Approximate each posting's rank within its key by hashing, so no task has to sort them all.
    rank_fraction = F.pmod(F.xxhash64(*_EXCERPT_COLUMNS), F.lit(2**40)) / 2**40
    source_columns = [f"source_{name}" for name in _EXCERPT_COLUMNS]
    sources = postings.select(
        "key", rank_fraction * F.col("postings"), *_EXCERPT_COLUMNS
    )
    sources = sources.toDF("key", "rank", *source_columns)
    is_covered = F.expr(
        "doc_id = covered_id AND start_word <= first_bare AND last_bare < end_word"
    )
    rank_start, rank_stop = 0, _INITIAL_SOURCE_LIMIT
    while rank_start < max_postings:
        pairs = intermediates.store(
            probes.join(
                sources.filter(f"rank >= {rank_start} AND rank < {rank_stop}"), "key"
            )
            .filter("doc_id > source_doc_id")
            .select(*_EXCERPT_COLUMNS, *source_columns)
            .distinct()
        )
        new_spans = _map_text_batches(
            span_rows, _with_excerpts(pairs, texts), _SPAN_SCHEMA, settings
        )
        spans = spans.unionByName(intermediates.store(new_spans))
        rank_start = rank_stop
        rank_stop = rank_stop * _SOURCE_GROWTH_FACTOR
        if rank_start < max_postings:
            covered = _covered_ranges(spans, settings).withColumnRenamed(
                "doc_id", "covered_id"
            )
            probes = probes.filter(F.col("postings") > rank_start).join(
                covered, is_covered, "anti"
            )
            probes, max_postings = intermediates.store_and_measure(
                probes, F.max("postings")
            )
    return spans


def _select_probed_totals(
    totals: DataFrame, probes: DataFrame, num_buckets: int
) -> DataFrame:
    """Filter ``totals`` to the probed shingles, since only those need postings."""

    def filter_bucket(bucket_totals: pa.Table, bucket_keys: pa.Table) -> pa.Table:
        if not len(bucket_keys):
            return pa.table({})
        return pack_by_sheet(
            filter_probed_totals(bucket_totals, bucket_keys),
            bucket_totals["bucket"][0].as_py(),
        )

    bucket = F.pmod("key", F.lit(num_buckets)).cast("int")
    keys = probes.select("key").distinct().withColumn("bucket", bucket)
    return (
        totals.groupBy("bucket")
        .cogroup(keys.groupBy("bucket"))
        .applyInArrow(filter_bucket, RESPONSE_SCHEMA)
    )


def _collect_per_document(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    collected = df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias(output_col)
    )
    # Prevent a broadcast join: the arrays are many times larger in memory than on disk.
    return collected.hint("merge")


def _covered_ranges(spans: DataFrame, settings: Settings) -> DataFrame:
    """Return each document's duplicated word ranges, merged across all sources."""
    return (
        _assign_chain_ids(_stretches(spans, settings))
        .groupBy("doc_id", "chain")
        .agg(
            F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word")
        )
    )


def _stretches(spans: DataFrame, settings: Settings) -> DataFrame:
    """Merge each document pair's spans across shifts, dropping results shorter than a passage."""
    return (
        _assign_chain_ids(spans, "source_doc_id")
        .groupBy("doc_id", "source_doc_id", "chain")
        .agg(
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
            F.min("start_byte").alias("start_byte"),
            F.max("end_byte").alias("end_byte"),
            F.min(F.array("start_word", "source_start_word"))[1].alias(
                "source_start_word"
            ),
            F.max("similarity").alias("similarity"),
        )
        .filter(F.col("end_word") - F.col("start_word") >= settings.passage_words)
        .drop("chain")
    )


def _assign_chain_ids(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Add a ``chain`` id shared by overlapping or adjacent spans within a document and group."""
    window = Window.partitionBy("doc_id", *group_cols).orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("chain", F.col("start_word") > prev_max_end)
    return flagged.withColumn("chain", F.count_if("chain").over(window))
