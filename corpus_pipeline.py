"""Prepare the `documents` table for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of the tables, and returns a DataFrame: toxic documents go, one of each group of
near duplicates stays, personal data is masked, and what remains is packed into
token sequences.  Stages are written as Parquet and read back, so a later stage
never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.llm.bag_minhash import drop_near_duplicates
from logsieve.llm.corpus import stored, table
from logsieve.llm.packing import pack_documents
from logsieve.llm.personal_data import mask_personal_data
from logsieve.llm.tokens import tokenizer_file
from logsieve.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, table(spark, folder, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_personal_data(docs)


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline_" + name.replace(" ", "_"))
    return docs
