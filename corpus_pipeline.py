"""A training corpus from raw documents: stages that each read what the one before has written.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run`` writes
it as Parquet into the shared checkpoint folder and hands the stored rows on, so
that a lost executor repeats no earlier stage.  All stages but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.llm.decontaminate import without_benchmark_texts
from innkeep.llm.language import in_known_language
from innkeep.llm.mixing import mixed_sources
from innkeep.llm.ngram_join import one_of_each_group
from innkeep.llm.secrets import mask_secrets
from innkeep.session import cut_lineage


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language."""
    return in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that five-word shingles link at a Jaccard similarity of 0.8."""
    return one_of_each_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return without_benchmark_texts(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials masked."""
    return mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their places in the mixture of sources."""
    return mixed_sources(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", near_duplicates),
    ("benchmark", decontaminated),
    ("secrets", without_secrets),
    ("mixture", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus of the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
