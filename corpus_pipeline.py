"""From raw documents to a shuffled training mixture, in five stages.

Every stage takes the documents that the one before it kept and returns documents with
the same columns (the last adds the copy's number).  ``run`` writes each stage's result
and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.llm import decontaminate, mixture, near_duplicates, personal_data, quality_rules
from cardwatch.sources.tables import new_run_dir, read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules do not reject."""
    return quality_rules.good_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.one_per_class(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontaminate.decontaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.masked(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A shuffled mixture with smoothed source weights."""
    return mixture.mixed(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmarks),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
