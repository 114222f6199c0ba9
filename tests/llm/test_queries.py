"""Tests for the built-in corpus queries against reference SQL and on empty tables."""

import random

import duckdb
import pytest

from starsift.llm import queries
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    write_corpus,
)

EXPECTED_SCHEMAS = {
    queries.token_length_profile: "length:bigint,n_docs:bigint,from_limit:bigint",
    queries.packed_pieces: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.repeated_passages: "doc_id:bigint,source_doc_id:bigint,start_word:int,end_word:int",
    queries.license_report: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    queries.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.token_file_index: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.near_duplicate_classes: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.personal_data_report: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,"
    "n_phone:bigint,base_sha256:string,spans:string",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}
REFERENCE_SQL = {
    queries.license_report: queries.LICENSE_NAMES_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicate_classes: queries.NEAR_DUPLICATE_CLASSES_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    rng = random.Random(0)
    base_text = random_text(rng, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, base_text, i % 4) for i in range(20)),
    ]
    texts += [
        "CC-BY cc by\nMIT_License",
        "GNU general\tpublic LICENSE; Apache Licensed",
    ]
    items = [
        (1, base_text[:200]),
        (12, base_text[100:300]),
        (2, "two words"),
        (3, None),
        (4, "école"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), list(enumerate(texts)), benchmark=items
    )


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(REFERENCE_SQL[query])
        assert_rows(
            query(spark, corpus_dir).select(expected.columns), expected.fetchall()
        )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    assert result_df.collect() == []
