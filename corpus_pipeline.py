"""From a raw corpus to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` writes every stage's result
to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.common import staged
from farebox.llm.line_dedup import drop_repeated_lines
from farebox.llm.packing import pack_documents, read_ranks
from farebox.llm.quality_model import keep_good_documents, train_on_tables
from farebox.llm.quality_rules import keep_good_text
from farebox.llm.simhash import keep_one_of_each
from farebox.sources.tables import read_table


def drop_low_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the learned quality score accepts; a NULL text scores like an empty one."""
    return keep_good_documents(docs, train_on_tables(docs, sf_dir))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule; NULL and empty texts are too short and go."""
    return keep_good_text(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document holds as well."""
    return drop_repeated_lines(docs).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies; NULL and blank texts count as copies of each other."""
    return keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024 ids, as pieces of documents."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("quality_classifier", drop_low_scores),
    ("quality_rules", drop_rule_breakers),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
