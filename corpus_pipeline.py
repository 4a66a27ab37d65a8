"""A corpus for training, from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before kept and the folder of the tables; all but the last
return documents with the same columns. ``run`` applies them and writes every
step's result under the session's shared work folder, so that no step repeats
the work of earlier ones when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.llm.digest_index import without_exact_copies
from hoopframe.llm.encoding import tokenizer_file
from hoopframe.llm.mixing import mixed_documents
from hoopframe.llm.near_copies import without_near_copies
from hoopframe.llm.packing import pack_documents
from hoopframe.llm.toxicity import without_toxic
from hoopframe.session import reliable_checkpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model from the ``labels`` table doesn't find toxic."""
    return without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 1,024."""
    return pack_documents(docs, tokenizer_file(), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
