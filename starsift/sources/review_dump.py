"""Parsers for unescaped CSV dumps of the review table: ``"id","asin","rating","text"``.

A standard CSV parser cannot read these dumps because review text contains unescaped quotes and
line breaks. The first three fields never contain quotes, so everything after them up to the final
quote is the text. Input DataFrames have the columns ``line_no``, ``file_name`` and ``raw_line``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import plain_decimal
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import forward_fill
from starsift.plans.scratch import checkpoint, materialize
from starsift.sources.quarantine import Screened
from starsift.sources.tables import REVIEW_COLUMNS

_RECORD_START = r'\A"[0-9]{1,18}",'
_RECORD_HEAD = _RECORD_START + r'"[^"]*","[^"]*","(?s:.)'
_RECORD_OPENING = _RECORD_START + r'"[^"]*(\z|","[^"]*(\z|","))'
_LINE_COLUMNS = ["file_name", "line_no", "raw_line"]
_RECORD_KEY = ["file_name", "first_line"]

# Records of up to this many lines skip the pre-check and are validated only after reassembly.
LONG_RECORD_THRESHOLD = 100

# Field values that represent null in a dump.
_NULL_FIELDS = ("", "null")


def normalize_dump_nulls(field: Column) -> Column:
    """Convert empty strings and the literal string ``null`` to null."""
    return F.when(~field.isin(*_NULL_FIELDS), field)


def _is_review(record: Column) -> Column:
    return record.endswith('"') & record.rlike(_RECORD_HEAD)


def _parse_review_records(
    records: DataFrame, record_col: str, *passthrough_cols: str
) -> DataFrame:
    record = F.col(record_col)
    fields = F.col("fields")
    unquoted = record.substr(F.lit(2), F.length(record) - 2)
    return (
        records.filter(_is_review(record))
        .select(
            *passthrough_cols,
            F.split(unquoted, '","', len(REVIEW_COLUMNS)).alias("fields"),
        )
        .select(
            *passthrough_cols,
            F.get(fields, 0).try_cast("long").alias("review_id"),
            normalize_dump_nulls(F.get(fields, 1)).alias("product_id"),
            plain_decimal(F.get(fields, 2)).alias("rating"),
            normalize_dump_nulls(F.get(fields, 3)).alias("text"),
        )
    )


def parse_review_lines(lines: DataFrame) -> Screened:
    """Parse lines that contain a complete review, keeping ``line_no``, and reject the rest."""
    return Screened(
        accepted=_parse_review_records(lines, "raw_line", "line_no"),
        rejected=lines.filter(~_is_review(F.col("raw_line"))).select(_LINE_COLUMNS),
    )


def repair_review_lines(lines: DataFrame) -> Screened:
    """Reassemble multiline records and parse them into typed rows.

    A record runs from a line that starts with a quoted ID to the next such line in the same file.
    Accepted rows include the ``line_no`` of their first line and their ``line_count``. Lines before
    a file's first record are rejected, as are all lines of records that remain malformed.
    """
    start_line_no = F.when(F.col("raw_line").rlike(_RECORD_START), F.col("line_no"))
    marked_lines = lines.withColumn("first_line", start_line_no)
    filled_lines = forward_fill(marked_lines, "file_name", "line_no", "first_line")
    # Each line before a file's first record gets its own record key.
    keyed_lines = materialize(
        filled_lines.withColumn("first_line", F.coalesce("first_line", "line_no"))
    )
    flagged_lines = lookup_join(
        keyed_lines,
        _find_long_invalid_records(keyed_lines),
        _RECORD_KEY,
        "left",
        frequency="length",
    )
    is_long_invalid = F.col("length").isNotNull()

    records = checkpoint(
        flagged_lines.filter(~is_long_invalid)
        .groupBy(_RECORD_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "raw_line"))).alias("lines")
        )
    ).withColumn("record", F.array_join("lines.raw_line", "\n"))
    records_with_counts = records.withColumns(
        {"line_no": F.col("first_line"), "line_count": F.size("lines")}
    )
    malformed_lines = records.filter(~_is_review(F.col("record"))).select(
        "file_name", F.inline("lines")
    )
    return Screened(
        accepted=_parse_review_records(
            records_with_counts, "record", "line_no", "line_count"
        ),
        rejected=malformed_lines.unionByName(
            flagged_lines.filter(is_long_invalid).select(_LINE_COLUMNS)
        ),
    )


def _find_long_invalid_records(keyed_lines: DataFrame) -> DataFrame:
    """Return the key and ``length`` of each long record with an invalid first or last line.

    Malformed lines are assigned to the preceding record, so record size is unbounded. Checking only
    the first and last lines avoids collecting such a record into a single row.
    """
    line = F.col("raw_line")
    has_valid_start = F.min_by(line.rlike(_RECORD_OPENING), "line_no")
    has_valid_end = F.max_by(line.endswith('"'), "line_no")
    record_stats = keyed_lines.groupBy(_RECORD_KEY).agg(
        F.count("*").alias("length"),
        (has_valid_start & has_valid_end).alias("plausible"),
    )
    return record_stats.filter(
        (F.col("length") > LONG_RECORD_THRESHOLD) & ~F.col("plausible")
    ).drop("plausible")
