"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. Every stage but the last
returns documents, and each stage's output is written to Parquet before the next stage reads it.

Null text is treated as empty, text is never truncated, and extra columns pass through unchanged. The second stage
deduplicates repeated rows. The score threshold is inclusive; if there are no labels, no document passes.
Copies created by source mixing share a doc_id. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.llm import classifier, jaccard, mixing, packing, substrings, tokens
from readflow.llm.queries import cycling_weights, fit_quality_classifier, read_table
from readflow.queries.dataset import OUTPUT_SETTING, Dataset
from readflow.session import start_session
from readflow.sources.storage import scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``documents`` and ``labels`` tables."""
    model = fit_quality_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return classifier.filter_by_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return jaccard.deduplicate_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 or more words, dropping documents that lose all their words."""
    deduped = substrings.remove_repeats(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(n_removed > 0, length(text), row.n_chars)")
        )
    return (
        deduped.where("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that word counts per source follow the source weights."""
    return mixing.mix(docs, cycling_weights())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and pack the pieces into 2,048-token sequences."""
    pieces = tokens.tokenize_into_pieces(docs, tokens.load_encoder()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed = packing.pack(pieces)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, publishing each output under its stage name."""
    output = Dataset(spark, sf_dir).output("corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences"
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to publish each stage's result to"
    )
    args = parser.parse_args()
    pieces = run(
        start_session("corpus-pipeline", settings={OUTPUT_SETTING: args.output}),
        args.tables,
    )
    pieces.selectExpr(
        "count(*) AS pieces",
        "sum(length) AS tokens",
        "max(sequence_id) + 1 AS sequences",
    ).show()


if __name__ == "__main__":
    main()
