"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.language_id import identify_language, train_language_model
from dimflow.llm.mixing import (
    assign_copies,
    cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from dimflow.llm.near_duplicates import find_near_duplicate_groups
from dimflow.llm.packing import pack_sequences
from dimflow.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from dimflow.llm.quality_rules import apply_quality_rules
from dimflow.llm.repeats import remove_repeats
from dimflow.llm.secret_scan import BASE_RULES, find_secrets
from dimflow.llm.token_files import read_token_files, write_token_files
from dimflow.llm.tokenizing import count_tokens
from dimflow.llm.top_k import quantize, top_k
from dimflow.llm.training import assign_fold
from dimflow.session import new_scratch_path


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings repeated anywhere in the corpus and return per-document stats."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return remove_repeats(_read_texts(spark, data_dir), min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash base-rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained with one of five folds held out."""
    docs = _read_texts(spark, data_dir)
    scored_df = score_quality(
        docs, fit_quality(docs, read_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    n_sampled = (F.col("copies") * F.col("size")).alias("taken")
    mixed_df = assign_copies(sizes, plan_standard_mix(sizes))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each vector whose id is a multiple of 20."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    folder = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder, end_id=2)
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles are at least 75% similar."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio and quality rule results."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    df = apply_quality_rules(_read_texts(spark, data_dir))
    return df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "ratio", "compression_fault"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 tokens and return each chunk's position."""
    return pack_sequences(count_tokens(_read_texts(spark, data_dir)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding the labels in the held-out test fold."""
    return train_quality_model(docs, labels.filter(~_in_fold(0, of=5)))


def plan_standard_mix(sizes: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, with cyclic source weights 5, 2, 1 and a two-epoch cap."""
    return plan_mix(
        sizes, cyclic_weights(sizes, (5, 2, 1)), total_share=1.5, max_epochs=2
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return assign_fold(of).eqNullSafe(fold)
