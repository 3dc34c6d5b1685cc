"""Convert raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full
output of the previous stage, and all but the last preserve their input columns. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowage.jobs.inputs import load
from stowage.llm.decontamination import drop_leaks
from stowage.llm.jobs import END_ID, PACKING_VOCABULARY, get_pseudonym_secret
from stowage.llm.packing import pack_documents
from stowage.llm.pseudonyms import pseudonymize_text
from stowage.llm.quality import drop_low_quality, train_quality_model
from stowage.llm.simhash import drop_near_duplicates
from stowage.llm.tokenizing import resolve_vocabulary_path
from stowage.session import build_session, materialize, repartition_if_small


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop rejected rows, such as null or empty text."""
    return drop_low_quality(docs, train_quality_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest ID per group and all null-ID rows."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_leaks(docs, load(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in the text column, preserving all rows, text lengths and nulls."""
    return docs.withColumn(
        "text", pseudonymize_text(col("text"), get_pseudonym_secret(spark))["text"]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed training sequence chunks with token IDs. Null text is treated as empty."""
    return pack_documents(docs, resolve_vocabulary_path(PACKING_VOCABULARY), END_ID)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_small(docs), sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )


if __name__ == "__main__":
    main()
