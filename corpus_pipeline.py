"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns. The filters run first, so PII detection and token counting
only process the documents that are retained.

The first stage drops null, empty and blank texts regardless of the classifier's prediction. Later
stages treat such texts as ordinary documents if they receive them. No stage truncates long texts.
A score equal to the threshold passes. Among exact or near duplicates the smallest id is kept (nulls
last), and rows with the same id and text are deduplicated. Extra columns pass through unchanged,
and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.columns import column, unique_column_name
from oddsmith.llm import exact_dedup, pii, quality, queries, simhash
from oddsmith.sources.tables import read_table
from oddsmith.storage import ScratchScope


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-quality documents."""
    return quality.drop_low_quality(
        docs, queries.train_quality_classifier(docs, data_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars``."""
    original_col = unique_column_name("original")
    nested_df = docs.select("doc_id", "text", F.struct("*").alias(original_col))
    pseudonymised_df = pii.pseudonymise_pii(
        nested_df, queries.get_surrogate_secret(spark)
    )
    output_cols = {name: column(original_col)[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in output_cols:
        n_chars = F.when(F.col("n_entities") > 0, F.length("text")).otherwise(
            output_cols["n_chars"]
        )
        output_cols["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return pseudonymised_df.select(
        [expr.alias(name) for name, expr in output_cols.items()]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token ids and position."""
    return queries.pack_corpus(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result to shared storage for the next.

    A stage's scratch tables are released when it finishes. Only the final result outlives the call.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    with ScratchScope(spark) as run_scope:
        for _, stage in filter_stages:
            with ScratchScope(spark) as stage_scope:
                docs = stage_scope.export(stage(spark, docs, data_dir))
        return run_scope.export(last_stage(spark, docs, data_dir))
