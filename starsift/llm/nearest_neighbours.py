"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The two halves of a vector are quantised separately, so two small codebooks give a fine grid of
cells. Cells are laid out contiguously and split into equal-sized shards, which spreads a skewed
cell over several shards. A query probes cells in order of ascending distance and is routed to the
shards that hold them, where candidates are reranked using the original vectors. Each shard is
replicated only as often as its query load requires.

The number of probes depends on the data, so it is tuned: exact neighbours are computed for a
sample of queries, and the probe count is set high enough to reach the target recall.

Input rows have ``vec_id`` and ``embedding``; other columns are ignored. A vector is dropped if it
is null, empty or zero, has a null or non-finite component, has a null id, or does not have the most
common dimension. Duplicate ids are resolved by keeping the lexicographically smallest vector.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.kernels.multi_index import (
    Codebooks,
    QueryRouter,
    CellVectors,
    rerank,
    l2_normalize,
)
from starsift.llm.kernels.ragged import to_matrix, lengths_to_offsets
from starsift.llm.sharing import broadcast_model
from starsift.plans.joins import replicate_for_salts, lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.sizing import task_count
from starsift.plans.top import hash_sample, top_n_per_group

# Both limits cap the codebook training sample only. Every vector is still indexed.
SAMPLE_PER_CENTROID = 128
SAMPLE_COMPONENTS = 2**22

MAX_CENTROIDS = 1024
VECTORS_PER_CELL = 16

# A task compares one block of queries with one shard of up to about this many components.
SHARD_COMPONENTS = 2**19
BLOCK_QUERIES = 4096

TUNING_QUERIES = 256
TARGET_RECALL = 0.96

# Probing fewer cells than this saves too little to justify the loss in recall.
MIN_PROBES = 64

_QUERIES_PER_BATCH = 64
_SHARD_PROBES_SCHEMA = "vec_id long, shard long, cells array<int>"
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, cell long, score double"


class MultiIndex(NamedTuple):
    """Indexed ``entries`` (``vec_id``, ``embedding``, ``cell``, ``shard``) and their shard layout.

    Cell ``c`` starts at slot ``cell_offsets[c]``, and each shard spans ``shard_slots`` slots.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_offsets: np.ndarray
    shard_slots: int

    def shared_router(self) -> Broadcast:
        """Broadcast the query router, which has at most ``MAX_CENTROIDS`` squared cells."""
        router = QueryRouter(self.codebooks, self.cell_offsets, self.shard_slots)
        return broadcast_model(self.entries.sparkSession, router)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Index ``vectors``, tune the probe count on a sample of ``queries``, and run ``search``."""
    index = build_index(vectors)
    return search(
        index, queries, count, tune_probe_count(index, queries, count, target_recall)
    )


def build_index(
    vectors: DataFrame, sample_components: int = SAMPLE_COMPONENTS
) -> MultiIndex:
    """Fit the codebooks on a bounded sample and assign every vector to a cell and a shard."""
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimension, total = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = _prepare_vectors(vectors, dimension)
    num_centroids = min(MAX_CENTROIDS, math.isqrt(total // VECTORS_PER_CELL) + 1)
    sample_size = min(
        num_centroids * SAMPLE_PER_CENTROID, sample_components // dimension + 1
    )
    sample = hash_sample(valid_vectors, "vec_id", sample_size, total).toArrow()
    points = (
        to_matrix(sample["embedding"], dimension)
        if len(sample)
        else np.ones((1, dimension))
    )
    codebooks = Codebooks.fit(l2_normalize(points), num_centroids)
    codebooks_bc = broadcast_model(vectors.sparkSession, codebooks)

    @F.arrow_udf("long")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            codebooks_bc.value.cells(l2_normalize(to_matrix(embeddings, dimension)))
        )

    entries = materialize(valid_vectors.withColumn("cell", assign_cells("embedding")))
    cells, counts = entries.groupBy("cell").count().toArrow().columns
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cells.to_numpy()] = counts.to_numpy()
    offsets = lengths_to_offsets(cell_sizes)
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(num_cores, math.ceil(offsets[-1] * dimension / SHARD_COMPONENTS))
    shard_slots = max(1, math.ceil(offsets[-1] / num_shards))

    # Small enough to broadcast: at most MAX_CENTROIDS squared rows.
    layout = pa.table(
        {"cell": cells, "size": counts, "first": offsets[cells.to_numpy()]}
    )
    slot = F.col("first") + F.pmod(F.xxhash64("vec_id"), "size")
    joined = entries.join(
        F.broadcast(vectors.sparkSession.createDataFrame(layout)), "cell"
    )
    sharded = joined.select(
        *entries.columns, F.floor(slot / shard_slots).alias("shard")
    )
    return MultiIndex(sharded, codebooks, offsets, shard_slots)


def search(index: MultiIndex, queries: DataFrame, count: int, probes: int) -> DataFrame:
    """Find each query's ``count`` nearest vectors within its ``probes`` nearest non-empty cells.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact cosine similarity.
    A query's own id is excluded, and ties go to the smaller id. Probing continues until there are
    enough candidates, so fewer rows are returned only if the index has too few vectors.
    """
    router_bc = index.shared_router()
    dimension = index.codebooks.dimension
    probes = max(probes, count + 1)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                chunk = batch.slice(start, _QUERIES_PER_BATCH)
                unit_vectors = l2_normalize(to_matrix(chunk["embedding"], dimension))
                chunk_queries = zip(
                    chunk["vec_id"].to_pylist(), unit_vectors, strict=True
                )
                yield pa.concat_batches(
                    [router_bc.value.visits(*query, probes) for query in chunk_queries]
                )

    queries = materialize(_prepare_vectors(queries, dimension))
    repartitioned = queries.repartition(task_count(queries.sparkSession), "vec_id")
    shard_probes = materialize(
        repartitioned.mapInArrow(route_queries, _SHARD_PROBES_SCHEMA)
    )
    return _rerank(index, queries, shard_probes, count).drop("cell")


def exact_search(index: MultiIndex, queries: DataFrame, count: int) -> DataFrame:
    """Run a blockwise brute-force search, returning the ``search`` columns plus ``cell``."""
    queries = materialize(_prepare_vectors(queries, index.codebooks.dimension))
    return _search_all_shards(index, queries, count)


def tune_probe_count(
    index: MultiIndex,
    queries: DataFrame,
    count: int,
    target_recall: float,
    sample: int = TUNING_QUERIES,
) -> int:
    """Return the probe count needed to reach ``target_recall``, measured on ``sample`` queries."""
    router_bc = index.shared_router()
    dimension = index.codebooks.dimension

    @F.arrow_udf("array<long>")
    def count_required_probes(embeddings: pa.Array, cells: pa.Array) -> pa.Array:
        unit_vectors = l2_normalize(to_matrix(embeddings, dimension))
        probe_counts = map(
            router_bc.value.probes_to_reach, unit_vectors, cells.to_pylist()
        )
        return pa.array(list(probe_counts), pa.list_(pa.int64()))

    queries = _prepare_vectors(queries, dimension)
    tuning_queries = materialize(
        hash_sample(queries, "vec_id", sample, queries.count())
    )
    required_probes = (
        _search_all_shards(index, tuning_queries, count)
        .groupBy(F.col("query_id").alias("vec_id"))
        .agg(F.collect_list("cell").alias("cells"))
        .join(tuning_queries, "vec_id")
        .repartition(min(sample, task_count(queries.sparkSession)), "embedding")
        .select(F.explode(count_required_probes("embedding", "cells")).alias("probes"))
    )
    probe_counts = [0, *(row.probes for row in required_probes.collect())]
    return max(
        MIN_PROBES, int(np.quantile(probe_counts, target_recall, method="higher"))
    )


def assign_query_blocks(
    shard_probes: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each shard probe to a ``block`` and replicate the shard's entries to all its blocks.

    A shard gets one block per ``BLOCK_QUERIES`` queries, so unprobed shards are never shuffled.
    """
    query_counts = materialize(
        shard_probes.groupBy("shard").agg(F.count("*").alias("visitors"))
    )
    num_blocks = F.ceil(F.col("visitors") / BLOCK_QUERIES)

    def with_block(df: DataFrame, block: Column) -> DataFrame:
        joined = lookup_join(df, query_counts, ["shard"], frequency="visitors")
        return joined.select(*df.columns, block.alias("block"))

    return (
        with_block(shard_probes, F.pmod(F.xxhash64("vec_id"), num_blocks)),
        with_block(
            entries, F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))
        ),
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the recall of ``search`` against ``exact_search``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.join(
        approximate.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Single-precision input is upcast only for scoring, which halves the size of every shuffle.
    dtype = (
        "array<float>"
        if ("embedding", "array<float>") in vectors.dtypes
        else "array<double>"
    )
    typed = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(dtype))
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return typed.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _prepare_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == dimension
    )
    return top_n_per_group(valid_vectors, ["vec_id"], ["embedding"], 1).drop("place")


def _search_all_shards(index: MultiIndex, queries: DataFrame, count: int) -> DataFrame:
    num_shards = F.lit(max(1, math.ceil(index.cell_offsets[-1] / index.shard_slots)))
    shard_probes = replicate_for_salts(
        queries.select("vec_id"), "vec_id", num_shards, "shard"
    )
    return _rerank(index, queries, shard_probes, count)


def _rerank(
    index: MultiIndex, queries: DataFrame, shard_probes: DataFrame, count: int
) -> DataFrame:
    """Rank candidates from the probed ``cells``, or from whole shards if that column is absent."""
    dimension = index.codebooks.dimension
    has_cells = "cells" in shard_probes.columns

    def to_single_cell(table: pa.Table) -> CellVectors:
        unit_vectors = l2_normalize(to_matrix(table["embedding"], dimension))
        return CellVectors(
            table["vec_id"].to_numpy(),
            unit_vectors,
            np.arange(len(table)),
            np.zeros(len(table)),
        )

    def rerank_block(query_table: pa.Table, entry_table: pa.Table) -> pa.Table:
        query_vectors = to_single_cell(query_table)
        entry_vectors = to_single_cell(entry_table)
        if has_cells:
            rows = pc.list_parent_indices(query_table["cells"])
            cells = pc.list_flatten(query_table["cells"])
            query_vectors = query_vectors._replace(
                rows=rows.to_numpy(), cells=cells.to_numpy()
            )
            entry_vectors = entry_vectors._replace(cells=entry_table["cell"].to_numpy())
        query_indices, entry_indices, scores = rerank(
            query_vectors, entry_vectors, count
        )
        matches = (
            entry_table.select(["vec_id", "cell"])
            .take(entry_indices)
            .append_column("score", [scores])
        )
        return matches.add_column(
            0, "query_id", query_table["vec_id"].take(query_indices)
        )

    shard_probes, entries = assign_query_blocks(shard_probes, index.entries)
    shard_probes = shard_probes.join(queries, "vec_id")
    keys = ["shard", "block"]
    num_tasks = task_count(shard_probes.sparkSession)
    query_groups, entry_groups = (
        df.repartition(num_tasks, *keys).groupBy(keys) for df in (shard_probes, entries)
    )
    candidates = query_groups.cogroup(entry_groups).applyInArrow(
        rerank_block, _NEIGHBOURS_SCHEMA
    )
    neighbours = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count
    )
    return neighbours.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score", "cell"
    )
