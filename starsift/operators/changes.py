"""Change data capture (CDC) for reviews. Events hold ``change_id``, ``op`` and the new values.

Changes to a review are ordered by ``change_id`` (highest is latest), regardless of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.kernels.rows import first_copies
from starsift.plans.joins import materialize_if_large
from starsift.sources.keyed import latest_per_key
from starsift.sources.tables import REVIEW_COLUMNS


def original_versions(reviews: DataFrame) -> DataFrame:
    """Return base versions that any change supersedes: null ``change_id`` and ``deleted`` false."""
    return reviews.select(
        *REVIEW_COLUMNS,
        F.lit(None).cast("long").alias("change_id"),
        F.lit(False).alias("deleted")
    )


def changed_versions(changes: DataFrame) -> DataFrame:
    """Convert each change to a review version: the review columns, ``change_id`` and ``deleted``."""
    return changes.select(
        *REVIEW_COLUMNS, "change_id", (F.col("op") == "delete").alias("deleted")
    )


def apply_changes(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the reviews. An update to an unknown id inserts the review."""
    latest = latest_per_key(changed_versions(changes), ["review_id"], "change_id")
    unchanged = reviews.join(
        materialize_if_large(changes.select("review_id").distinct()),
        "review_id",
        "anti",
    )
    upserts = latest.filter(~F.col("deleted"))
    return unchanged.select(REVIEW_COLUMNS).unionByName(upserts.select(REVIEW_COLUMNS))


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate change events from a batch or streaming DataFrame.

    A streaming query keeps every ``change_id`` in state. It uses no watermark, because lateness has
    no known bound and a watermark would drop late changes.
    """
    return changes.dropDuplicates(["change_id"])


def deduplicate_before_shuffle(changes: DataFrame) -> DataFrame:
    """Drop duplicate change events that arrive close together, before any shuffle.

    In a streaming query Spark shuffles every duplicate, so a burst of redeliveries would overload
    one task. The trade-off is that every row passes through Python.
    """
    return changes.mapInArrow(first_copies("change_id"), changes.schema)


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Return the insert events, including duplicates."""
    return changes.filter(F.col("op") == "insert")
