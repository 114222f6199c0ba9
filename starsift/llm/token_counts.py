"""Exact token counts for a corpus, computed from a histogram of document lengths.

The texts are encoded once. Totals, quantiles and truncation statistics for any context limit are
then derived from the histogram's suffix sums, without rescanning the corpus.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.kernels.encoding import Encoder
from starsift.llm.tokenization import encode_documents
from starsift.plans.scratch import materialize

# Lengths are summed in bands of this width. Spark's string size limit allows at most 2**31 / 4096.
_BAND_WIDTH = 4096


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Count documents (``n_docs``) per encoded ``length`` and materialize the result for reuse.

    Null and empty texts have length 0, and long texts are not truncated. Every row is counted,
    including duplicates, regardless of its other columns. An empty corpus produces no rows.
    """
    encoded = encode_documents(docs, encoder)
    return materialize(encoded.groupBy("length").agg(F.count("*").alias("n_docs")))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to the histogram. Each row covers the limits ``from_limit`` to ``length``.

    Adds ``docs_at_least`` and ``tokens_at_least`` (over documents of this length or longer),
    ``total_docs``, ``total_tokens``, ``quantile`` (the fraction of documents no longer than this)
    and ``truncated_tokens`` (the tokens retained if every document is truncated to this length).
    """
    banded = histogram.select(
        "length",
        "n_docs",
        (F.col("length") * F.col("n_docs")).alias("n_tokens"),
        F.floor(F.col("length") / _BAND_WIDTH).alias("band"),
    )
    band_window = Window.orderBy("band")
    cumulative_window = band_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = (
        banded.groupBy("band")
        .agg(
            F.sum("n_docs").alias("docs"),
            F.sum("n_tokens").alias("tokens"),
            F.max("length").alias("longest"),
        )
        .select(
            "band",
            F.sum("docs").over(full_window).alias("total_docs"),
            F.sum("tokens").over(full_window).alias("total_tokens"),
            F.sum("docs").over(cumulative_window).alias("docs_so_far"),
            F.sum("tokens").over(cumulative_window).alias("tokens_so_far"),
            F.lag("longest", default=-1).over(band_window).alias("longest_below"),
        )
    )
    suffix_window = Window.partitionBy("band").orderBy(F.desc("length"))

    def suffix_sum(unit: str) -> Column:
        higher_bands_total = F.col(f"total_{unit}") - F.col(f"{unit}_so_far")
        return (F.sum(f"n_{unit}").over(suffix_window) + higher_bands_total).alias(
            f"{unit}_at_least"
        )

    profile = banded.join(band_totals, "band").select(
        "length",
        "n_docs",
        (F.coalesce(F.lead("length").over(suffix_window), "longest_below") + 1).alias(
            "from_limit"
        ),
        suffix_sum("docs"),
        suffix_sum("tokens"),
        "total_docs",
        "total_tokens",
    )
    return profile.withColumns(
        {
            "quantile": (_shorter_doc_count() + F.col("n_docs")) / F.col("total_docs"),
            "truncated_tokens": _tokens_after_truncation(F.col("length")),
        }
    )


def truncation_stats(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents, retained tokens and lost tokens for each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    limit = F.col("context_limit")
    length = F.col("length")
    longer_docs = F.col("docs_at_least") - F.col("n_docs")
    retained_tokens = _tokens_after_truncation(F.least(limit, length))
    return (
        profile.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .filter(
            (limit >= F.col("from_limit")) & ((limit <= length) | (longer_docs == 0))
        )
        .select(
            limit,
            F.when(limit < length, F.col("docs_at_least"))
            .otherwise(longer_docs)
            .alias("cut_docs"),
            retained_tokens.alias("truncated_tokens"),
            (F.col("total_tokens") - retained_tokens).alias("lost_tokens"),
        )
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` covering at least each fraction (``share``) of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share must lie between 0 and 1")
    # Use decimals: in binary floating point, 0.07 of 100 documents would round up to 8.
    decimal_probs = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(16, 15)>"
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    return (
        profile.withColumn("share", F.explode(decimal_probs))
        .filter((rank - _shorter_doc_count()).between(1, F.col("n_docs")))
        .select(F.col("share").cast("double"), "length")
    )


def _shorter_doc_count() -> Column:
    return F.col("total_docs") - F.col("docs_at_least")


def _tokens_after_truncation(limit: Column) -> Column:
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("docs_at_least")
    )
