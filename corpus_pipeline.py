"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``
and ``labels`` tables. All stages but the last preserve the ``documents`` schema. Each result is
written as Parquet under ``spark.checkpoint.dir`` before the next stage reads it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.frames import stage
from dimflow.llm.mixing import compute_document_sizes, repeat_documents
from dimflow.llm.near_duplicates import drop_near_duplicates
from dimflow.llm.packing import pack_sequences
from dimflow.llm.quality_classifier import score_quality
from dimflow.llm.queries import fit_quality, read_table, plan_standard_mix
from dimflow.llm.secret_scan import redact_secrets
from dimflow.llm.tokenizing import count_tokens
from dimflow.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and filter out low-quality documents."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = score_quality(docs.select("text", F.struct("*").alias("doc")), model)
    return scored.filter(F.col("predicted") == 1).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust ``n_chars`` by the change in text length."""
    with_length_delta = docs.withColumn(
        "n_chars", F.col("n_chars") - F.zeroifnull(F.length("text"))
    )
    redacted = redact_secrets(with_length_delta)
    return redacted.withColumn(
        "n_chars", F.col("n_chars") + F.zeroifnull(F.length("text"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return repeat_documents(docs, plan_standard_mix(compute_document_sizes(docs)))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents, including upsampled copies, into training sequences."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return one row per packed segment."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
