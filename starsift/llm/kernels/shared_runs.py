"""Find passage runs whose signature is shared across documents, and each signature's first run."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.kernels.compact_windows import (
    CACHED_BYTES,
    SIGNATURES_PER_SET,
    Passages,
    Settings,
    build_position_batch,
    build_signature_rows,
)
from starsift.llm.kernels.packs import (
    sort_and_group,
    make_records,
    pack_by_bucket,
    unpack_records,
)
from starsift.llm.kernels.passage_probes import AREA_DTYPE, BLOCK_WORDS
from starsift.llm.kernels.ragged import (
    to_binary_rows,
    from_binary_rows,
    offsets_to_row_indices,
    run_offsets,
    slice_by_bytes,
)

# A long match is verified in regions of about this many words.
_REGION_WORDS = 1024

_OWNER_FIELDS = [("key", "<i8"), ("doc_id", "<i8"), ("sheet", "<i4")]
_POSITION_FIELDS = ("centre", "first", "last", "from_word", "from_byte", "to_byte")
_OWNER_DTYPE = np.dtype([*_OWNER_FIELDS, ("shared", "?")])
_RUN_DTYPE = np.dtype(_OWNER_FIELDS + [(name, "<i4") for name in _POSITION_FIELDS])


def holder_packs(
    docs: pa.RecordBatch, settings: Settings, buckets: int
) -> pa.RecordBatch:
    """Build bucketed owner records that map each signature to the documents containing it.

    Only one owner per signature is bucketed by signature key. The others are already known to be
    shared and are bucketed by ``sheet``, so that frequent signatures do not cause data skew.
    """
    keys, doc_indices = [], []
    for rows in slice_by_bytes(docs["text"], CACHED_BYTES):
        passages = Passages(docs["text"][rows].to_pylist(), settings)
        for signature_index in range(settings.signatures):
            signatures, _, run_starts, _ = passages.signature_runs(signature_index)
            keys.append(signatures + signature_index // SIGNATURES_PER_SET)
            doc_indices.append(
                rows.start
                + offsets_to_row_indices(np.searchsorted(run_starts, passages.offsets))
            )
    keys, doc_indices = np.concatenate(keys), np.concatenate(doc_indices)
    order, offsets = sort_and_group(keys)
    keys, doc_indices, group_starts = keys[order], doc_indices[order], offsets[:-1]
    is_other_doc = doc_indices != doc_indices[group_starts].repeat(np.diff(offsets))
    selected = np.append(group_starts, np.flatnonzero(is_other_doc))
    owner_columns = {
        name: docs[name].to_numpy()[doc_indices[selected]]
        for name in ("doc_id", "sheet")
    }
    owners = make_records(
        _OWNER_DTYPE, key=keys[selected], shared=True, **owner_columns
    )
    owners["shared"][: len(group_starts)] = np.logical_or.reduceat(
        is_other_doc, group_starts
    )
    return pack_by_bucket(
        owners,
        np.append(keys[group_starts], owner_columns["sheet"][len(group_starts) :])
        % buckets,
    )


def shared_holders(questions: pa.Table) -> np.ndarray:
    """Return owners whose signature occurs in multiple documents. Most occur once and are dropped."""
    owners = unpack_records(questions, _OWNER_DTYPE)
    order, offsets = sort_and_group(owners["key"].copy())
    counts = np.diff(offsets)
    return owners.take(order[(counts > 1).repeat(counts) | owners["shared"][order]])


def sharing_texts(
    docs: pa.RecordBatch, answers: pa.Table, settings: Settings
) -> pa.Table:
    """Return the batch's documents that have shared ``runs``, with the ``areas`` covering them."""
    owners = unpack_records(answers, _OWNER_DTYPE)
    docs = docs.filter(pc.is_in(docs["doc_id"], pa.array(owners["doc_id"]))).sort_by(
        "doc_id"
    )
    batches = [
        build_signature_rows(docs[rows], settings)
        for rows in slice_by_bytes(docs["text"], CACHED_BYTES)
    ]
    signature_rows = pa.Table.from_batches(batches)
    keys = pc.add(signature_rows["key"], signature_rows["signature_set"])
    signature_rows = signature_rows.filter(pc.is_in(keys, pa.array(owners["key"])))
    fields = {
        name: signature_rows[name].to_numpy() for name in signature_rows.column_names
    }
    order, offsets = sort_and_group(fields["doc_id"], fields["first"] // BLOCK_WORDS)
    runs = make_records(_RUN_DTYPE, **fields, sheet=docs["sheet"][0].as_py()).take(
        order
    )
    areas = make_records(
        AREA_DTYPE,
        first=np.minimum.reduceat(runs["first"], offsets[:-1]),
        last=np.maximum.reduceat(runs["last"], offsets[:-1]),
    )
    doc_offsets = run_offsets(runs["doc_id"])
    docs = docs.append_column("runs", to_binary_rows(runs, doc_offsets))
    area_offsets = np.searchsorted(offsets, doc_offsets)
    return pa.table(docs.append_column("areas", to_binary_rows(areas, area_offsets)))


def first_runs_of_sheet(docs: pa.RecordBatch) -> np.ndarray:
    """Return the earliest run of each signature in this batch's ``runs`` column."""
    runs, _ = from_binary_rows(docs["runs"], _RUN_DTYPE)
    order, offsets = _group_by_signature(runs)
    return runs.take(order[offsets[:-1]])


def first_runs_of_corpus(questions: pa.Table) -> np.ndarray:
    """Return each signature's earliest run in the corpus, once per ``sheet`` with that signature."""
    runs = unpack_records(questions, _RUN_DTYPE)
    order, offsets = _group_by_signature(runs)
    first_runs = runs.take(order[offsets[:-1]].repeat(np.diff(offsets)))
    first_runs["sheet"] = runs["sheet"][order]
    return first_runs


def region_rows(docs: pa.RecordBatch, answers: pa.Table) -> pa.Table:
    """Merge runs into regions that align with one earlier document, offset by ``shift`` words."""
    (runs, _), first_runs = from_binary_rows(docs["runs"], _RUN_DTYPE), unpack_records(
        answers, _RUN_DTYPE
    )
    sources = first_runs.take(
        pc.index_in(pa.array(runs["key"]), pa.array(first_runs["key"])).to_numpy()
    )
    later_indices = np.flatnonzero(runs["doc_id"] > sources["doc_id"])
    runs, sources = runs.take(later_indices), sources.take(later_indices)
    shifts = runs["centre"] - sources["centre"]
    region_ids = runs["centre"] // _REGION_WORDS
    order, offsets = sort_and_group(
        runs["doc_id"], sources["doc_id"], shifts, region_ids
    )
    first_indices = order[offsets[:-1]]

    def aggregate_bound(records: np.ndarray, name: str) -> np.ndarray:
        reducer = np.maximum if name in ("last", "to_byte") else np.minimum
        return reducer.reduceat(records[name][order], offsets[:-1])

    excerpt_fields = ("from_word", "from_byte", "to_byte")
    regions = build_position_batch(
        {
            "doc_id": runs["doc_id"][first_indices],
            "source_doc_id": sources["doc_id"][first_indices],
        },
        shift=shifts[first_indices],
        **{
            name: aggregate_bound(runs, name)
            for name in ("first", "last", *excerpt_fields)
        },
        **{f"source_{name}": aggregate_bound(sources, name) for name in excerpt_fields},
    )
    return pa.table(regions)


def _group_by_signature(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that sort by signature, then corpus position, and each signature's offset."""
    order = np.lexsort([runs[name] for name in ("to_byte", "centre", "doc_id", "key")])
    return order, run_offsets(runs["key"][order])
