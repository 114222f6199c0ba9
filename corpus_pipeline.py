"""Pipeline that turns raw documents into packed training sequences in five materialized stages.

Each stage consumes the output of the previous one. ``sf_dir`` is the corpus directory, which also
contains the quality ``labels`` and ``benchmark`` tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    corpus,
    decontamination,
    jaccard_join,
    packing,
    pii,
    quality,
    queries,
)
from starsift.llm.pii_examples import generate_synthetic_examples
from starsift.llm.steps import IntermediateStore
from starsift.llm.tokenization import load_encoder
from starsift.session import build_session
from starsift.sources.files import reserve_output_path, overwrite_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keeps all if there are no negative labels."""
    model = quality.fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Blank texts are not clustered."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, corpus.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Rows without PII are unchanged."""
    return pii.redact_pii(
        docs, pii.fit_detector(generate_synthetic_examples(spark)), "n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and its position in a packed sequence.

    A null or empty text is encoded as a single end token.
    """
    encoder = load_encoder(queries.BYTE_TOKENIZER)
    packed = packing.pack_documents(
        docs, encoder, queries.CONTEXT_LENGTH, queries.PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = corpus.read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with IntermediateStore(spark) as steps:
        for _, stage in cleaning_stages:
            docs = steps.store(stage(spark, docs, sf_dir))
        return steps.keep(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a corpus folder into a Parquet table with one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="the folder for the sequences")
    args = parser.parse_args(argv)
    spark = build_session()
    reserve_output_path(spark, args.output)
    overwrite_table(packing.assemble_sequences(run(spark, args.corpus)), args.output)


if __name__ == "__main__":
    main()
