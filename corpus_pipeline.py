"""From raw documents to a training mix.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last one returns the mixed blocks.  Between
stages the documents are written to the session's shared work folder, so a lost
executor or a stopped run never repeats a finished stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accessgap.llm.mixture import mix_documents
from accessgap.llm.ngram_join import keep_one_per_group
from accessgap.llm.phrase_index import drop_contaminated
from accessgap.llm.pseudonyms import pseudonymise_column, session_key
from accessgap.llm.quality_rules import keep_good_documents
from accessgap.llm.storage import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules themselves or through their host."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses in the texts."""
    return pseudonymise_column(docs, session_key(spark))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, as blocks of text in shards."""
    return mix_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("pseudonyms", pseudonyms),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
