"""Arrow kernels for frequent-token summaries and phrase matching."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc


def make_frequent_tokens_kernel(capacity: int) -> Callable:
    """Return a ``mapInArrow`` function that builds a Misra-Gries summary of a task's ``tokens``.

    The summary has at most ``capacity`` rows of ``term`` and ``seen``. ``seen`` never exceeds a
    term's true count in the task and undercounts by at most 1/(``capacity`` + 1) of the task's
    tokens, so summaries can be merged by summing (Agarwal et al., "Mergeable Summaries", 2012).
    """

    def update_summary(summary: pa.Table, tokens: pa.Array) -> pa.Table:
        terms, counts = pc.value_counts(tokens.cast(pa.string())).flatten()
        combined = pa.concat_tables(
            [summary, pa.table([terms, counts, counts], summary.column_names)]
        )
        by_term = combined.group_by("term", use_threads=False)
        sums = by_term.aggregate([("seen", "sum"), ("credit", "sum")])
        summary = sums.select(["term", "seen_sum", "credit_sum"]).rename_columns(
            combined.column_names
        )
        if len(summary) <= capacity:
            return summary
        summary = summary.sort_by([("credit", "descending")])
        decremented = pc.subtract(summary["credit"], summary["credit"][capacity])
        return (
            summary.drop_columns("credit")
            .append_column("credit", decremented)
            .slice(0, capacity)
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"term": pa.string(), "seen": pa.int64(), "credit": pa.int64()}
        )
        summary = schema.empty_table()
        for batch in batches:
            summary = update_summary(summary, batch["tokens"].flatten())
        yield from summary.select(["term", "seen"]).to_batches()

    return summarize_partition


def make_phrase_matcher(phrases: Sequence[str]) -> Callable:
    """Return an ``arrow_udf`` function that finds ``phrases`` in each text using Aho-Corasick."""

    def match_phrases(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in phrases:
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()
        for texts in batches:
            matches = [
                sorted({match for _, match in automaton.iter(text)})
                for text in texts.to_pylist()
            ]
            yield pa.array(matches, pa.list_(pa.string()))

    return match_phrases
