"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from starsift.llm import corpus
from starsift.plans.scratch import materialize
from tests.comparison import assert_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_doc_df,
    random_text,
    with_edge_case_rows,
    write_corpus,
)

RNG = random.Random(0)
HIGH_QUALITY_DOCS = {doc_id: random_text(RNG, 60 + doc_id) for doc_id in range(80)}
LOW_QUALITY_DOCS = {
    doc_id: random_text(RNG, doc_id).replace(" ", "### ") for doc_id in range(80, 120)
}
QUESTION = random_text(RNG, 25)
INJECTED_DOCS = {
    200: HIGH_QUALITY_DOCS[3],
    201: f"{HIGH_QUALITY_DOCS[4]} again",
    202: f"{random_text(RNG, 80)} {QUESTION}",
    203: f"{random_text(RNG, 80)} jo@example.org",
    204: random_text(RNG, 3000),
}
EXPECTED_DOCS = HIGH_QUALITY_DOCS | {
    203: INJECTED_DOCS[203].replace("jo@example.org", "[EMAIL]"),
    204: INJECTED_DOCS[204],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [(doc_id, int(doc_id in HIGH_QUALITY_DOCS)) for doc_id in range(0, 120, 2)]
    documents = (HIGH_QUALITY_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents, labels, [(0, QUESTION)]
    )


def test_applies_every_stage_despite_executor_loss(spark, folder, ids_of, losses):
    pieces = corpus_pipeline.run(spark, folder).collect()
    token_ids = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in EXPECTED_DOCS.items()
    }
    assert losses and {piece.doc_id for piece in pieces} == EXPECTED_DOCS.keys()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start :][: p.length])
        for p in pieces
    )


def test_redaction_updates_character_counts(spark, folder):
    docs_df = corpus.read_documents(spark, folder)
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs_df, folder)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows(
        redacted_df.filter("doc_id = 203"),
        [(203, EXPECTED_DOCS[203], "en", "web", len(EXPECTED_DOCS[203]))],
    )


def test_stages_preserve_edge_case_rows_except_duplicates(spark, tmp_path):
    rows = with_edge_case_rows(["first", random_text(random.Random(1), 30_000)])
    docs_df = make_doc_df(spark, rows)
    unlabeled_dir = write_corpus(tmp_path)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs_df = materialize(stage(spark, docs_df, unlabeled_dir))
    assert_rows(docs_df, [(*row, *CLASHING_COLUMNS) for row in set(rows)])
    assert pack(spark, docs_df, unlabeled_dir).filter("piece = 0").count() == len(
        set(rows)
    )


def test_cli_writes_empty_table_for_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([write_corpus(tmp_path), str(tmp_path / "sequences")])
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert "ids" in sequences_df.columns and sequences_df.isEmpty()
