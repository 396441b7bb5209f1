"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept and is written as
Parquet before the next one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import exact_dedup, line_rules, mixing, packing, simhash
from contrail.llm.jobs import VOCABULARY
from contrail.workspace import checkpoint_root


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Faulty lines go, and so do documents that fail or lose too much text."""
    return line_rules.clean_documents(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text, the one with the smallest id stays."""
    return exact_dedup.drop_duplicate_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return simhash.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are thinned out or repeated to their target weights."""
    return mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents become token ids, packed into sequences of one window."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over ``folder/documents.parquet``; returns the packed pieces.

    The stages' tables lie in a new folder under ``spark.checkpoint.dir``.
    """
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
