"""Tests for persisted results under late-arriving, duplicate and interrupted changes."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsift.errors import ResultNotReadyError
from starsift.operators.changes import apply_changes
from starsift.plans.sizing import create_local_df
from starsift.sources import keyed
from starsift.sources.keyed import KeyedTable
from tests.comparison import assert_rows
from tests.helpers import make_change_df, make_review_df, settings
from tests.shops import TINY_REVIEWS

NEWER_CHANGES = [
    (10, "delete", 1, None, None, None),
    (11, "update", 2, "B", 5.0, "moved to another product"),
    (12, "delete", 99, None, None, None),
    (13, "update", 7, "D", 4.0, "rated at last"),
]
OLDER_CHANGES = [
    (1, "update", 1, "A", 1.0, "must not revive"),
    (2, "update", 2, "A", 1.0, "must not overwrite"),
    (3, "insert", 99, "A", 1.0, "deleted before it came"),
    (4, "insert", 50, "E", 2.0, "late but new new new new"),
]
OUT_OF_ORDER_BATCHES = [NEWER_CHANGES, OLDER_CHANGES, NEWER_CHANGES + OLDER_CHANGES]


@pytest.fixture
def reviews(spark):
    return make_review_df(spark, TINY_REVIEWS)


@pytest.fixture
def changed(spark, reviews):
    return apply_changes(reviews, make_change_df(spark, OLDER_CHANGES + NEWER_CHANGES))


def test_changes_are_applied_in_change_id_order(changed):
    unchanged_rows = [row for row in TINY_REVIEWS if row[0] not in (1, 2, 7)]
    assert_rows(
        changed,
        [
            *unchanged_rows,
            NEWER_CHANGES[1][2:],
            NEWER_CHANGES[3][2:],
            OLDER_CHANGES[3][2:],
        ],
    )


@pytest.fixture
def many_reviews(spark, monkeypatch):
    """Return enough reviews to be stored in eight partitions."""
    monkeypatch.setattr(keyed, "PART_BYTES", 100)
    monkeypatch.setattr(keyed, "task_count", lambda spark: 8)
    return make_review_df(spark, [(i, "P", 1.0 + i % 5, "text") for i in range(400)])


def test_lookup_and_compaction_across_versions_with_different_partition_counts(
    spark, tmp_path, many_reviews, as_if_large
):
    def make_batch_df(count, step):
        return spark.range(count).select(
            F.col("id").alias("key"), F.lit(step).alias("step")
        )

    table = KeyedTable(spark, str(tmp_path), ["key"], "step", compact_every=3)
    for count, step in ((300, 1), (20, 3), (100, 2), (2, 0), (1, 4)):
        table.merge(make_batch_df(count, step))
    expected = [(key, 1 + (key < 100) + (key < 20) + (key < 1)) for key in range(300)]
    assert_rows(table.read(), expected)
    keys_df = create_local_df(spark, [(5,), (50,), (250,), (999,)], "key int")
    for version in (2, 4):
        assert_rows(table.lookup(keys_df, version), [(5, 3), (50, 2), (250, 1)])
    assert table.lookup(keys_df.limit(0)).isEmpty()


def test_compaction_preserves_data_and_deletes_only_its_own_files(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"], "sequence", compact_every=2)

    def make_batch_df(*rows):
        return create_local_df(spark, rows, "key string, sequence long")

    with pytest.raises(ResultNotReadyError):
        open_table().read()
    open_table().replace(make_batch_df(("kept", 9)))
    writer = open_table()
    for step in range(1, 8):
        writer.merge(make_batch_df(("kept", step), ("moving", step)))
    assert_rows(open_table().read(), [("kept", 9), ("moving", 7)])
    assert_rows(open_table().read(5), [("kept", 9), ("moving", 5)])
    assert sorted(
        int(path.name[1:]) for path in (tmp_path / "snapshots").iterdir()
    ) == [0, 4, 6]
