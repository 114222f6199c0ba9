"""Bin packing of documents into training sequences, with per-partition optimality certificates.

Pieces are hashed into partitions of bounded size and packed by best-fit decreasing. A lower bound
from dual feasible functions then either proves a partition optimal or leaves an optimality gap.
Underfilled sequences from partitions with a gap are reshuffled and repacked. Packing shuffles only
the lengths; the full rows are joined back at the end.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.kernels.bins import best_fit_decreasing, bin_count_lower_bound
from starsift.llm.kernels.encoding import Encoder
from starsift.llm.steps import IntermediateStore
from starsift.llm.tokenization import encode_documents

PIECES_PER_PARTITION = 50_000
REPACK_ROUNDS = 3

# sequence_id = partition id * _IDS_PER_PARTITION + the sequence's index within the partition.
_IDS_PER_PARTITION = 2**32

# A partition's certificate is stored on the row of its first piece.
_CERTIFICATE_FIELDS = ("partition", "pieces", "sequences", "lower_bound", "saved")
_PLACEMENT_SCHEMA = (
    "piece_key long, draw long, length long, sequence_id long, offset long, unsettled boolean, "
    "certificate map<string, long>"
)


class PackingResult(NamedTuple):
    """Piece placements and certificates showing how close each partition is to optimal.

    ``pieces`` has ``sequence_id`` and ``offset``; a sequence's pieces are contiguous from offset 0.
    ``certificates`` has one row per round (``exchange``, 0 for the initial packing) and
    ``partition``, with its ``pieces`` and ``sequences`` counts, its ``lower_bound``, and the number
    of sequences ``saved`` by repacking.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> PackingResult:
    """Encode each document, append ``end_id`` and pack the result; see ``encode_documents``.

    Only documents longer than ``capacity`` are split. Null or empty text encodes to just the end
    id. Every row is packed, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    return pack_pieces(encode_documents(docs, encoder, end_id, capacity), capacity)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = PIECES_PER_PARTITION,
    exchanges: int = REPACK_ROUNDS,
) -> PackingResult:
    """Pack pieces (``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``) into sequences.

    Other columns are passed through, except that ``sequence_id`` and ``offset`` are overwritten.
    Ties in length are broken by row hash, so the packing of distinct rows does not depend on input
    order. Empty input returns no rows. Repacking stops when no optimality gap remains, when a round
    saves no sequences, or after ``exchanges`` rounds; it never increases the sequence count.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed = pieces.select(
        F.monotonically_increasing_id().alias("piece_key"),
        F.xxhash64("*").alias("draw"),
        F.col("length").cast("long"),
        F.struct("*").alias("row"),
    )
    with IntermediateStore(pieces.sparkSession) as store:
        keyed = store.keep(keyed)
        pending = _salt_duplicates(keyed.drop("row"), partition_pieces)
        num_pending, shuffle_key = keyed.count(), F.col("draw")
        completed, certificates, partition_offset = [], [], 0
        for round_index in range(exchanges + 1):
            num_partitions = max(1, math.ceil(num_pending / partition_pieces))
            partition_col = (
                F.pmod(
                    F.xxhash64(shuffle_key, F.lit(round_index)), F.lit(num_partitions)
                )
                + partition_offset
            )
            placements = store.keep(_pack_partitions(pending, partition_col, capacity))
            certificate_rows = placements.filter(F.col("certificate").isNotNull())
            metric_cols = [
                F.col("certificate")[name].alias(name) for name in _CERTIFICATE_FIELDS
            ]
            certificates.append(
                certificate_rows.select(
                    F.lit(round_index).alias("exchange"), *metric_cols
                )
            )
            completed.append(placements.filter(~F.col("unsettled")))
            pending, shuffle_key = placements.filter("unsettled"), F.col("sequence_id")
            if num_partitions == 1:
                break
            num_pending, num_saved = placements.agg(
                F.count_if("unsettled"), F.sum("certificate.saved")
            ).first()
            if not num_pending or (round_index and not num_saved):
                break
            partition_offset += num_partitions

    placements = reduce(DataFrame.unionByName, completed, pending)
    packed_pieces = keyed.join(placements, "piece_key").select(
        "row.*", "sequence_id", "offset"
    )
    return PackingResult(packed_pieces, reduce(DataFrame.unionByName, certificates))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _salt_duplicates(pieces: DataFrame, max_duplicates: int) -> DataFrame:
    """Salt row hashes that occur more than ``max_duplicates`` times to avoid partition skew."""
    hot_keys = pieces.groupBy("draw").count().filter(F.col("count") > max_duplicates)
    salted_hash = F.when(F.isnull("count"), F.col("draw")).otherwise(
        F.xxhash64("piece_key")
    )
    return pieces.join(hot_keys, "draw", "left").select(
        "piece_key", salted_hash.alias("draw"), "length"
    )


def _pack_partitions(
    pieces: DataFrame, partition_col: Column, capacity: int
) -> DataFrame:
    """Pack each partition, keeping existing placements unless repacking uses fewer sequences."""

    def pack_partition(key: tuple, table: pa.Table) -> pa.Table:
        partition_id, table = key[0].as_py(), table.sort_by("draw")
        lengths = table["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every piece must have 1 to {capacity} tokens")
        bins, offsets = best_fit_decreasing(lengths, capacity)
        sequence_ids = partition_id * _IDS_PER_PARTITION + bins
        num_saved = 0
        if "sequence_id" in table.column_names:
            previous_ids, previous_bins = np.unique(
                table["sequence_id"].to_numpy(), return_inverse=True
            )
            num_saved = max(0, len(previous_ids) - int(bins.max()) - 1)
            if not num_saved:
                bins = previous_bins
                sequence_ids = table["sequence_id"]
                offsets = table["offset"]

        bin_loads = np.bincount(bins, lengths)
        lower_bound = bin_count_lower_bound(lengths, capacity)
        metrics = (partition_id, len(lengths), len(bin_loads), lower_bound, num_saved)
        certificates = [dict(zip(_CERTIFICATE_FIELDS, metrics, strict=True))] + [
            None
        ] * (len(lengths) - 1)
        return pa.table(
            {
                **{name: table[name] for name in ("piece_key", "draw", "length")},
                "sequence_id": sequence_ids,
                "offset": offsets,
                "unsettled": (bin_loads[bins] < capacity)
                & (len(bin_loads) > lower_bound),
                "certificate": pa.array(certificates, pa.map_(pa.string(), pa.int64())),
            }
        )

    partitioned = pieces.drop("unsettled", "certificate").withColumn(
        "partition", partition_col
    )
    return partitioned.groupBy("partition").applyInArrow(
        pack_partition, _PLACEMENT_SCHEMA
    )
