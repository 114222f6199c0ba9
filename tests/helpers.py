"""Helpers for building test DataFrames, overriding settings and inspecting query plans."""

from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from starsift.plans.sizing import create_local_df
from starsift.sources.tables import REVIEW_SCHEMA, SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def settings(spark, values):
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def make_review_df(spark, rows):
    return create_local_df(spark, rows, REVIEW_SCHEMA)


def make_text_df(spark, texts):
    return make_review_df(spark, [(i, "P", 5.0, text) for i, text in enumerate(texts)])


def make_change_df(spark, rows):
    return create_local_df(spark, rows, f"change_id long, op string, {REVIEW_SCHEMA}")


def make_line_df(spark, lines, file_name="dump.csv"):
    rows = [(line_no, file_name, line) for line_no, line in enumerate(lines, start=1)]
    return create_local_df(spark, rows, SCHEMAS["review_csv_lines"])


def make_point_df(spark, pairs):
    rows = [
        (f"k{i:05d}", f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(pairs)
    ]
    schema = "doc_key string, product_id string, avg_review_length double, price double"
    return create_local_df(spark, rows, schema)


def collect_column(df, column):
    return [row[column] for row in df.collect()]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans():
    """Record the physical plan of each DataFrame checkpointed, collected or written in the block."""
    plans = []

    def with_plan_recording(action, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(physical_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                DataFrame,
                name,
                with_plan_recording(getattr(DataFrame, name), lambda df: df),
            )
        write_parquet = with_plan_recording(
            DataFrameWriter.parquet, lambda writer: writer._df
        )
        patch.setattr(DataFrameWriter, "parquet", write_parquet)
        yield plans
