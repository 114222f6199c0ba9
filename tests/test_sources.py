"""Tests for file and database round trips and for parsing raw dumps into typed rows.

All malformed lines and records in this file are synthetic.
"""

import csv
import json
import math
import random
from pathlib import Path

import pytest

from starsift import storage
from starsift.sources import files, tables
from starsift.sources.review_dump import repair_review_lines, parse_review_lines
from starsift.sources.tables import REVIEW_SCHEMA
from tests.comparison import assert_rows
from tests.helpers import collect_column, make_line_df, make_review_df, settings
from tests.shops import EMOJI, EDGE_CASE_TEXTS

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "500",
    "spark.sql.files.openCostInBytes": "0",
}


def data_files(directory):
    return sorted(
        path for path in Path(directory).iterdir() if path.name[0] not in "._"
    )


def make_edge_case_reviews():
    rng = random.Random(0)
    fragments = [
        *'",\\\n\r \t\x00#a\x85\x1a',
        "\r\n",
        "null",
        "\\N",
        chr(0xFEFF),
        chr(0xFFFF),
        EMOJI,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(5000)]
    texts += [*EDGE_CASE_TEXTS, '"\r\n,' * 100_000]
    ratings = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 1e-300, 5.0]
    return [
        (i, rng.choice(texts), rng.choice(ratings), text)
        for i, text in enumerate(texts)
    ]


def test_quoted_csv_round_trips_edge_cases(spark, tmp_path):
    rows = make_edge_case_reviews()
    path = str(tmp_path / "csv")
    files.write_quoted_csv(make_review_df(spark, rows), path)
    assert_rows(files.read_quoted_csv(spark, path, REVIEW_SCHEMA), rows, tolerance=0)


def test_quoted_csv_is_compatible_with_standard_readers(spark, tmp_path):
    rows = [(1, "0012", None, 'say "hi",\nbye'), (2, None, 4.5, "")]
    files.write_quoted_csv(
        make_review_df(spark, rows).coalesce(1), str(tmp_path / "csv")
    )
    content = data_files(tmp_path / "csv")[0].read_text()
    assert content == '"1","0012",,"say ""hi"",\nbye"\n"2",,"4.5",""\n'
    assert next(csv.reader(content.splitlines(keepends=True)))[3] == rows[0][3]


def test_json_lines_round_trip_edge_cases(spark, tmp_path):
    rows = make_edge_case_reviews()
    path = str(tmp_path / "json")
    files.write_json_lines(make_review_df(spark, rows), path)
    assert_rows(files.read_json_lines(spark, path, REVIEW_SCHEMA), rows, tolerance=0)


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    existing_file = tmp_path / "theirs" / "notes.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep me")
    for path in (existing_file.parent, existing_file):
        with pytest.raises(FileExistsError):
            files.write_json_lines(spark.range(1), str(path))
    assert existing_file.read_text() == "keep me"


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    contents = {
        name: [f"{name} {i}" * (i % 5) for i in range(300)] for name in ("one", "two")
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with settings(spark, SMALL_SPLITS_CONF):
        rows = files.read_numbered_lines(spark, str(tmp_path)).collect()
    ordered_lines = [
        (name, line) for name in sorted(contents) for line in contents[name]
    ]
    expected = [(line_no, *row) for line_no, row in enumerate(ordered_lines, start=1)]
    assert_rows(
        [(line_no, Path(uri).name, line) for line_no, uri, line in rows], expected
    )


def test_only_lf_and_crlf_end_a_line(spark, tmp_path):
    (tmp_path / "dump.csv").write_bytes(b"one\r\nt\rwo\n\nlast")
    lines_df = files.read_numbered_lines(spark, str(tmp_path)).orderBy("line_no")
    assert collect_column(lines_df, "raw_line") == ["one", "t\rwo", "", "last"]


def test_bare_cr_ends_a_line_when_enabled(spark, tmp_path):
    (tmp_path / "dump.csv").write_bytes(b"one\r\nt\rwo\n\nlast")
    lines_df = files.read_numbered_lines(
        spark, str(tmp_path), at_bare_return=True
    ).orderBy("line_no")
    assert collect_column(lines_df, "raw_line") == ["one", "t", "wo", "", "last"]


def mock_hdfs_concat(monkeypatch, mode):
    """Simulate HDFS on the local disk: native file concatenation and no checksum sidecar files."""

    def concatenate(spark, target_uri, source_uris):
        target, *sources = (
            Path(uri.removeprefix("file:")) for uri in [target_uri, *source_uris]
        )
        target.with_name(f".{target.name}.crc").unlink()
        with target.open(mode) as sink:
            sink.writelines(source.read_bytes() for source in sources)

    monkeypatch.setattr(storage, "can_concatenate", lambda spark, path: True)
    monkeypatch.setattr(storage, "concatenate", concatenate)


@pytest.fixture(params=["copying", "chaining"])
def any_file_system(request, monkeypatch):
    if request.param == "chaining":
        mock_hdfs_concat(monkeypatch, "ab")


def test_dump_lines_are_parsed_verbatim_or_quarantined(spark, tmp_path):
    valid_cases = {
        '"007","A","5","say "hi","ok"\\"': (7, "A", 5.0, 'say "hi","ok"\\'),
        '"2","null","4,5",""': (2, None, None, None),
        '"3",",",",","NULL"': (3, ",", None, "NULL"),
        '"4","","-4.5"," a\N{LINE SEPARATOR}\r"': (
            4,
            None,
            -4.5,
            " a\N{LINE SEPARATOR}\r",
        ),
    }
    invalid_lines = [
        "",
        '"',
        '"5","A","5","',
        '"5","A"',
        '"5","A","5","x" ',
        f'"{10**18}","A","5","x"',
    ]
    stored = parse_review_lines(
        make_line_df(spark, [*valid_cases, *invalid_lines])
    ).store(str(tmp_path))
    assert_rows(stored.accepted.drop("line_no"), valid_cases.values())
    assert_rows(
        stored.rejected,
        [("dump.csv", line_no, line) for line_no, line in enumerate(invalid_lines, 5)],
    )


def test_repair_reassembles_records_within_file_boundaries(spark):
    file_a_lines = ["stray", '"1","A","5","one', "", 'two"', '"2","A","5","cut', "off"]
    file_b_lines = ['not its end"', '"3","B","1","whole"']
    lines_df = make_line_df(spark, file_a_lines, "a").union(
        make_line_df(spark, file_b_lines, "b")
    )
    result = repair_review_lines(lines_df)
    expected = [(2, 3, 1, "A", 5.0, "one\n\ntwo"), (2, 1, 3, "B", 1.0, "whole")]
    assert_rows(result.accepted, expected)
    assert_rows(
        result.rejected.drop("raw_line"), [("a", 1), ("a", 5), ("a", 6), ("b", 1)]
    )


def test_long_records_are_recovered_or_quarantined_if_malformed(spark, as_if_large):
    continuation_lines = ["more"] * 500
    valid_record = ['"1","A', 'B","5","opening', *continuation_lines, 'ending"']
    unterminated_record = ['"2","A","5","looks whole"', *continuation_lines]
    bad_prefix_record = ['"3",A,"5","text', *continuation_lines, 'ending"']
    result = repair_review_lines(
        make_line_df(spark, valid_record + unterminated_record + bad_prefix_record)
    )
    text = "\n".join(["opening", *continuation_lines, "ending"])
    assert_rows(result.accepted, [(1, len(valid_record), 1, "A\nB", 5.0, text)])
    assert (
        collect_column(result.rejected.orderBy("line_no"), "raw_line")
        == unterminated_record + bad_prefix_record
    )


def test_repair_accounts_for_every_line(spark, shop):
    lines_df = tables.read_review_dump_lines(spark, shop)
    result = repair_review_lines(lines_df)
    assert (
        sum(collect_column(result.accepted, "line_count")) + result.rejected.count()
        == lines_df.count()
    )
