"""Filter and paginate the feature table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import sentiment
from starsift.functions.text import abbreviate
from starsift.plans.joins import with_summary
from starsift.plans.ordering import with_offset
from starsift.plans.scratch import checkpoint, materialize
from starsift.plans.sizing import TASK_BYTES, estimated_bytes
from starsift.plans.top import top_n_per_group

# Filter names accepted in a page request.
BY_ID, BY_TEXT, BY_FEATURE_COUNT = FILTER_NAMES = (
    "reviewId",
    "reviewText",
    "featureLength",
)

# Spark allocates memory for the full limit, regardless of the actual row count.
_MAX_LIMIT = 100_000

# Up to this many rows, Spark applies a top-N limit within each task before the shuffle.
_MAX_SHALLOW_PAGE_ROWS = 1000
_TASKS_PER_MERGE = 1000


def has_id(review_id: int) -> Column:
    """Match the review with the given id."""
    return F.col("review_id") == _validate_integer(review_id, "a review id")


def contains_text(phrase: str) -> Column:
    """Match reviews whose text contains ``phrase`` literally (case-sensitive, no wildcards)."""
    if not isinstance(phrase, str) or not phrase:
        raise ValueError("a search phrase must be a non-empty string")
    return F.col("text").contains(phrase)


def has_feature_count(count: int) -> Column:
    """Match reviews with exactly ``count`` distinct vocabulary terms. Zero is allowed."""
    return F.col("feature_count") == _validate_integer(
        count, "a feature count", least=0
    )


def _validate_integer(value: object, label: str, least: int | None = None) -> int:
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{label} must be a whole number, not {value!r}")
    if least is not None and value < least:
        raise ValueError(f"{label} must be at least {least}, not {value}")
    return value


_FILTERS = {BY_ID: has_id, BY_TEXT: contains_text, BY_FEATURE_COUNT: has_feature_count}


@dataclass(frozen=True)
class PageRequest:
    """A request for one page of reviews, with an optional filter. Page numbers start at 1.

    Raises ``ValueError`` for an unknown filter, a missing or invalid filter value, or a page number
    or size below 1.
    """

    page_num: int = 1
    page_size: int = 20
    filter_name: str | None = None
    value: int | str | None = None

    def __post_init__(self) -> None:
        _validate_integer(self.page_num, "a page number", least=1)
        _validate_integer(self.page_size, "a page size", least=1)
        self.condition()

    @property
    def rows_skipped(self) -> int:
        """The number of matching rows before this page."""
        return (self.page_num - 1) * self.page_size

    def condition(self) -> Column:
        """Build the filter predicate for the feature table."""
        if self.filter_name is None:
            return F.lit(True)
        if self.filter_name not in _FILTERS:
            raise ValueError(
                f"unknown filter {self.filter_name!r}; choose from {FILTER_NAMES}"
            )
        return _FILTERS[self.filter_name](self.value)


def total_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count as ``total_count``."""
    return df.agg(F.count("*").alias("total_count"))


def get_shallow_page(df: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """Return a page ordered by the unique ``review_id``, for a small ``limit`` and ``offset``.

    For a large table, each task emits only its top rows, which are merged in two stages.
    """
    if estimated_bytes(df) > TASK_BYTES:
        grouped = df.withColumn(
            "_merge", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
        )
        df = top_n_per_group(grouped, ["_merge"], ["review_id"], offset + limit).select(
            df.columns
        )
    # Checkpoint, or Spark may push later operators between the sort and limit and lose the order.
    return checkpoint(df.orderBy("review_id").offset(offset).limit(limit))


def get_page(df: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return ``limit`` rows from ``offset``, ordered by unique id, with the ``total_count``.

    For deep pagination of a large table, only the ids are numbered, in parallel, and the page is
    then fetched by id range.
    """
    if offset + limit <= (
        _MAX_LIMIT if estimated_bytes(df) <= TASK_BYTES else _MAX_SHALLOW_PAGE_ROWS
    ):
        return with_summary(get_shallow_page(df, limit, offset), total_count(df))

    numbered_ids = with_offset(materialize(df.select("review_id")), ["review_id"])
    page_ids = numbered_ids.filter(F.col("offset").between(offset, offset + limit - 1))
    min_id, max_id, total = page_ids.agg(
        F.min("review_id"), F.max("review_id"), F.max("total")
    ).first()
    page = checkpoint(df.filter(F.col("review_id").between(min_id, max_id)))
    return page.withColumn("total_count", F.lit(total).cast("long")).orderBy(
        "review_id"
    )


def browse(features: DataFrame, request: PageRequest) -> DataFrame:
    """Return the requested page with sentiment labels and the ``total_count`` of matching rows."""
    matches = features.filter(request.condition())
    return get_page(matches, request.rows_skipped, request.page_size).select(
        "review_id",
        F.col("text").alias("review_text"),
        F.col("feature_count").alias("feature_length"),
        "feature_indices",
        "feature_weights",
        sentiment().alias("sentiment"),
        "total_count",
    )


def paginate(df: DataFrame, page_size: int = 20) -> DataFrame:
    """Return one row per page: ``page_num``, sorted ``review_ids`` and the overall ``total_count``."""
    _validate_integer(page_size, "a page size", least=1)
    page_num = (F.floor(F.col("offset") / page_size) + 1).alias("page_num")
    return (
        with_offset(df.select("review_id"), ["review_id"])
        .groupBy(page_num, F.col("total").alias("total_count"))
        .agg(F.sort_array(F.collect_list("review_id")).alias("review_ids"))
        .select("page_num", "review_ids", "total_count")
    )


def preview(features: DataFrame, width: int = 20) -> DataFrame:
    """Format feature rows for display, truncating the text and term list to ``width``."""
    terms = F.concat(F.lit("["), F.array_join("feature_terms", ", "), F.lit("]"))
    return features.select(
        "review_id",
        abbreviate(F.col("text"), width).alias("text_preview"),
        "feature_count",
        abbreviate(terms, width).alias("terms_preview"),
        "rating",
    )
