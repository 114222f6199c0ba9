"""Validation and batch execution of logged page requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import whole_number
from starsift.operators.browse import BY_FEATURE_COUNT, BY_ID, BY_TEXT, FILTER_NAMES
from starsift.operators.phrases import match_phrases
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import split_into_blocks, build_range_bucketizer
from starsift.plans.scratch import materialize
from starsift.sources.quarantine import Screened

# Keys identifying a search and one page of its results. An empty filter name means no filter.
_SEARCH_KEYS = ["filter_name", "argument"]
_PAGE_KEYS = [*_SEARCH_KEYS, "rows_skipped", "page_size"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its ``verdict``: ``ok`` or the first validation error.

    ``argument`` is the selected filter's argument in canonical form; ``rows_skipped`` is null for
    a rejected request.
    """
    name = F.col("filter_name")
    length = whole_number(F.col("feature_length"))
    page_num = whole_number(F.col("page_num"))
    page_size = whole_number(F.col("page_size"))
    argument = (
        F.when(name.isNull(), "")
        .when(name == BY_ID, F.col("review_id").cast("string"))
        .when(name == BY_TEXT, F.col("search_text"))
        .when(
            name == BY_FEATURE_COUNT,
            F.coalesce(length.cast("string"), "feature_length"),
        )
    )
    status = (
        F.when(~((page_num > 0) & (page_size > 0)).eqNullSafe(True), "bad_page")
        .when(name.isNull(), "ok")
        .when(~name.isin(*FILTER_NAMES), "unknown_filter")
        .when(F.coalesce(argument, F.lit("")) == "", "missing_value")
        .when((name == BY_FEATURE_COUNT) & length.isNull(), "bad_value")
        .otherwise("ok")
    )
    return requests.select(
        "request_id",
        status.alias("verdict"),
        F.coalesce(name, F.lit("")).alias("filter_name"),
        argument.alias("argument"),
        F.when(status == "ok", (page_num - 1) * page_size).alias("rows_skipped"),
        page_size.alias("page_size"),
    ).distinct()


def split_valid_requests(requests: DataFrame) -> Screened:
    """Validate requests and split them into valid and rejected rows."""
    validated = validate_requests(requests)
    is_valid = F.col("verdict") == "ok"
    return Screened(
        validated.filter(is_valid).select("request_id", *_PAGE_KEYS),
        validated.filter(~is_valid),
    )


def _count_requests_by_argument(
    requests: DataFrame, filter_name: str, argument: str
) -> DataFrame:
    filtered = requests.filter(
        (F.col("filter_name") == filter_name) & F.col(argument).isNotNull()
    )
    return filtered.groupBy(argument).agg(
        F.count_distinct("request_id").alias("request_count")
    )


def count_requests_by_phrase(requests: DataFrame) -> DataFrame:
    """Return the ``request_count`` for each non-empty ``search_text`` used in a text filter."""
    return _count_requests_by_argument(
        requests.filter(F.col("search_text") != ""), BY_TEXT, "search_text"
    )


def count_requests_by_review_id(requests: DataFrame) -> DataFrame:
    """Return the ``request_count`` for each ``review_id`` used in an id filter."""
    return _count_requests_by_argument(requests, BY_ID, "review_id")


def execute_requests(
    features: DataFrame, valid_requests: DataFrame, block_size: int = 1000
) -> DataFrame:
    """Return ``total_count`` and the page's ``review_ids`` for each valid request.

    Each distinct search runs once, and its matches are materialised in numbered blocks. Each
    distinct page reads only the blocks it overlaps and is then joined back to the requests. Cost
    therefore scales with the sum of the match count and the output size, not their product.
    """
    matches = materialize(_matches(features, valid_requests))
    bucketizer = build_range_bucketizer(matches, "review_id")
    blocks = materialize(
        split_into_blocks(
            matches, _SEARCH_KEYS, bucketizer, F.col("review_id"), block_size
        )
    )

    totals = blocks.filter(F.col("block_no") == 0).select(*_SEARCH_KEYS, "total")
    pages = lookup_join(
        valid_requests.select(_PAGE_KEYS).distinct(), totals, _SEARCH_KEYS, "left"
    ).fillna(0, "total")
    is_out_of_range = F.col("rows_skipped") >= F.col("total")
    empty_pages = pages.filter(is_out_of_range).withColumn(
        "review_ids", F.array().cast("array<long>")
    )
    results = _add_page_review_ids(
        pages.filter(~is_out_of_range), blocks.drop("total"), block_size
    ).unionByName(empty_pages)
    return lookup_join(valid_requests, results, _PAGE_KEYS).select(
        "request_id", F.col("total").alias("total_count"), "review_ids"
    )


def _matches(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per search and matching ``review_id``."""

    def get_distinct_arguments(filter_name: str, column: Column) -> DataFrame:
        return (
            requests.filter(F.col("filter_name") == filter_name)
            .select(column)
            .distinct()
        )

    def tag_matches(df: DataFrame, filter_name: str, argument: Column) -> DataFrame:
        search_cols = [F.lit(filter_name), argument.cast("string")]
        return df.select(*search_cols, "review_id").toDF(*_SEARCH_KEYS, "review_id")

    ids = get_distinct_arguments(
        BY_ID, F.col("argument").try_cast("long").alias("review_id")
    )
    phrases = get_distinct_arguments(BY_TEXT, F.col("argument").alias("search_text"))
    phrase_matches = match_phrases(features.select("review_id", "text"), phrases)
    return (
        tag_matches(features, "", F.lit(""))
        .union(tag_matches(features, BY_FEATURE_COUNT, F.col("feature_count")))
        .union(
            tag_matches(
                features.join(ids, "review_id", "semi"), BY_ID, F.col("review_id")
            )
        )
        .union(tag_matches(phrase_matches, BY_TEXT, F.col("search_text")))
    )


def _add_page_review_ids(
    pages: DataFrame, blocks: DataFrame, block_size: int
) -> DataFrame:
    """Add ``review_ids`` to each page. Pages must start before the end of their search results."""
    start = F.col("rows_skipped")
    end = F.least(start + F.col("page_size"), "total")
    block_numbers = F.sequence(
        F.floor(start / block_size), F.floor((end - 1) / block_size)
    )
    block_start = F.col("block_no") * block_size
    slice_start = F.greatest(start - block_start, F.lit(0)).cast("int")
    slice_end = F.least(end - block_start, F.lit(block_size)).cast("int")
    block_slice = F.struct(
        "block_no",
        F.slice("entries", slice_start + 1, slice_end - slice_start).alias("ids"),
    )
    page_blocks = materialize(pages.withColumn("block_no", F.explode(block_numbers)))
    return (
        lookup_join(page_blocks, blocks, [*_SEARCH_KEYS, "block_no"])
        .groupBy(*_PAGE_KEYS, "total")
        .agg(
            F.flatten(F.sort_array(F.collect_list(block_slice))["ids"]).alias(
                "review_ids"
            )
        )
    )
