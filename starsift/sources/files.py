"""Readers and writers for lossless round trips through CSV, JSON Lines and Parquet."""

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift import storage
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import with_offset
from starsift.plans.scratch import materialize

# Write a ``_SUCCESS`` marker on commit, even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Multiline CSV is not splittable (one task reads each file), so limit the file size.
_RECORDS_PER_CSV_FILE = 500_000

# Use gzip for portability, at its fastest level. It is not splittable, so limit the file size.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


def reserve_output_path(spark: SparkSession, path: str) -> None:
    """Check that ``path`` is safe to overwrite and mark it as owned by this library.

    Ownership is recorded in a hidden marker file next to the directory. A non-empty directory with
    no marker raises ``FileExistsError``, so a mistyped path cannot cause data loss.
    """
    parent, name = posixpath.split(str(path).rstrip("/"))
    marker = posixpath.join(parent, f"_{name}.starsift")
    if not storage.exists(spark, marker):
        if not storage.is_missing_or_empty(spark, path):
            raise FileExistsError(f"{path} holds data that this library did not write")
        storage.write_text(spark, marker, "")


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that this library can own ``path``."""
    reserve_output_path(df.sparkSession, path)
    return df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_lines(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with one JSON object per line, omitting null fields."""
    overwrite_writer(df, path).options(**(_GZIP_OPTIONS if compressed else {})).json(
        path, ignoreNullFields=True
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines using ``schema``. Missing fields are null; malformed lines fail the read."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def _quote_csv_field(name: str) -> Column:
    quote = F.lit('"')
    escaped = F.replace(F.col(name).cast("string"), quote, F.lit('""'))
    return F.coalesce(F.concat(quote, escaped, quote), F.lit(""))


def write_quoted_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with headerless CSV, quoting every non-null field.

    Nulls are written as empty, unquoted fields to distinguish them from any string. Spark's CSV
    writer cannot quote all values while leaving nulls unquoted, so records are formatted manually.
    """
    records = df.select(F.concat_ws(",", *map(_quote_csv_field, df.columns)))
    options = (
        _GZIP_OPTIONS if compressed else {"maxRecordsPerFile": _RECORDS_PER_CSV_FILE}
    )
    overwrite_writer(records, path).options(**options).text(path)


def read_quoted_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_quoted_csv``, applying ``schema`` by position."""
    return spark.read.schema(schema).csv(
        path,
        multiLine=True,
        lineSep="\n",
        escape='"',
        charToEscapeQuoteEscaping='"',
        # Unquoted empty fields are always null. A unique sentinel stops "" being read as null too.
        nullValue=uuid.uuid4().hex,
        positiveInf="Infinity",
        negativeInf="-Infinity",
        mode="FAILFAST",
    )


def read_numbered_lines(
    spark: SparkSession, path: str, at_bare_return: bool = False
) -> DataFrame:
    """Read all text files under ``path`` as ``line_no``, ``file_name`` and ``raw_line``.

    Lines are numbered from 1 across all files, ordered by file name. A line ends at LF or CRLF,
    and also at CR if ``at_bare_return`` is set. Input splits are read in parallel, then joined to
    a table of per-split offsets to assign global line numbers.
    """
    split_keys = ["file_name", "split_start"]
    line = F.col("value")
    separator = None
    if not at_bare_return:
        separator = "\n"
        line = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
            line
        )
    lines = materialize(
        spark.read.text(path, lineSep=separator, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            line.alias("raw_line"),
        )
    )
    split_sizes = lines.groupBy(split_keys).agg(
        F.count("*").alias("lines"), F.min("serial").alias("first")
    )
    split_offsets = with_offset(split_sizes, split_keys, weight="lines").select(
        *split_keys, "lines", (F.col("offset") + 1 - F.col("first")).alias("shift")
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    lines_with_offsets = lookup_join(
        lines, split_offsets, split_keys, frequency="lines"
    )
    return lines_with_offsets.select(line_no, "file_name", "raw_line")
