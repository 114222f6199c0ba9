"""Column expressions for arrays and sparse vectors (parallel index and weight arrays)."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal sent to the JVM in one call; ``lit`` makes several per element."""
    encoded = F.lit(json.dumps(list(values)))
    return F.from_json(encoded, f"array<{element_type}>", {"mode": "FAILFAST"})


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def value_counts(values: Column) -> Column:
    """Count each distinct element of an array, which must not contain nulls.

    Returns structs of ``value`` and ``count`` in ascending order of value. Run-length encoding the
    sorted array within the row avoids the shuffle of an explode and group by.
    """

    def run_length_encode(sorted_values: Column) -> Column:
        def is_run_boundary(index: Column) -> Column:
            return ~F.get(sorted_values, index).eqNullSafe(
                F.get(sorted_values, index - 1)
            )

        def build_runs(boundaries: Column) -> Column:
            return F.transform(
                F.slice(boundaries, 2, F.size(boundaries)),
                lambda end, i: F.struct(
                    sorted_values[end - 1].alias("value"),
                    (end - boundaries[i]).alias("count"),
                ),
            )

        return evaluate_once(
            F.filter(F.sequence(F.lit(0), F.size(sorted_values)), is_run_boundary),
            build_runs,
        )

    return evaluate_once(F.sort_array(values), run_length_encode)


def sparse_dot(
    indices: Column | str, weights: Column | str, lookup: Callable[[Column], Column]
) -> Column:
    """Return the dot product of a sparse vector and the vector defined by ``lookup(index)``."""
    products = F.zip_with(
        indices, weights, lambda index, weight: weight * lookup(index)
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def explode_sparse_vector(
    indices: Column | str, values: Column | str, value_name: str
) -> Column:
    """Explode a sparse vector into one (``term_index``, ``value_name``) row per stored entry."""
    return F.inline(F.arrays_zip(indices, values)).alias("term_index", value_name)
