"""Jobs that export word counts and high-precision decimals to CSV files or a new table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from stowage.jobs.inputs import TargetWarehouse, load, prepare_warehouse
from stowage.session import create_scratch_folder
from stowage.sinks.files import export_files
from stowage.sources.files import read_files
from stowage.warehouse import Warehouse

WORD_COUNT_TABLE = "wordcount_dataset.wordcount_output"
MENTIONED_WORD = "spark"


def word_count_to_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export total counts for words without an apostrophe, most frequent first.

    Only positive counts are summed. The result is read back from the exported files, so it matches
    what downstream consumers see.
    """
    words = load(spark, data_dir, "corpus_words").filter(~col("word").contains("'"))
    # Many words share a small total; the secondary sort key spreads them across tasks to avoid skew.
    return _round_trip_csv(
        _sum_positive_counts(words).orderBy(desc("total_count"), "word"), folder
    )


def word_count_to_table(
    spark: SparkSession,
    data_dir: str,
    table: str = WORD_COUNT_TABLE,
    into: TargetWarehouse = None,
) -> DataFrame:
    """Write each word's total count across the corpus to a new table.

    Fails if the table already exists. Words that differ in case or Unicode normalization form are
    counted separately.
    """
    warehouse = prepare_warehouse(spark, data_dir, "corpus_words", into=into)
    return save_word_counts(warehouse, "source.corpus_words", table)


def save_word_counts(warehouse: Warehouse, words: str, table: str) -> DataFrame:
    """Aggregate the ``words`` table into ``table``, which must not exist, and read it back."""
    totals = (
        warehouse.read(words)
        .groupBy("word")
        .agg(F.sum("word_count").alias("word_count"))
    )
    warehouse.write(totals, table, mode="error")
    return warehouse.read(table)


def word_mentions_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the total count of ``MENTIONED_WORD`` as a single CSV file.

    Small results are easier to consume from one file. The export is empty if the word never occurs.
    """
    return export_mentions(
        load(spark, data_dir, "corpus_words"), MENTIONED_WORD, folder
    )


def export_mentions(words: DataFrame, word: str, folder: str | None) -> DataFrame:
    """Export the sum of one word's positive counts as a single CSV file.

    The aggregate has at most one row, so coalescing to a single write task is safe.
    """
    return _round_trip_csv(
        _sum_positive_counts(words.filter(col("word") == word)).coalesce(1), folder
    )


def wide_decimal_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export 38-digit decimals to CSV without losing precision.

    Values are never cast to double, which would keep only about 16 significant digits.
    """
    return export_wide_decimals(
        prepare_warehouse(spark, data_dir, "all_types"), "source.all_types", folder
    )


def export_wide_decimals(
    warehouse: Warehouse, table: str, folder: str | None
) -> DataFrame:
    """Export ``int_req`` and the two decimal fields of ``big_nums`` to CSV."""
    decimals = warehouse.read(table).select("int_req", "big_nums.lo", "big_nums.hi")
    return _round_trip_csv(decimals, folder)


def _sum_positive_counts(words: DataFrame) -> DataFrame:
    positive_counts = words.filter(col("word_count") > 0)
    return positive_counts.groupBy("word").agg(F.sum("word_count").alias("total_count"))


def _round_trip_csv(df: DataFrame, folder: str | None) -> DataFrame:
    """Write ``df`` as CSV to ``folder`` (a scratch folder by default) and read it back."""
    spark = df.sparkSession
    files = export_files(df, folder or f"{create_scratch_folder(spark)}/csv", "csv")
    return read_files(spark, files, df.schema)
