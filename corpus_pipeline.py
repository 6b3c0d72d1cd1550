"""From raw documents to token ids for training, in five stages.

Toxic documents go first, then boilerplate lines, then near-duplicate
documents. What is left is mixed by source and encoded. Each stage reads what
the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.byte_pair_encoding import default_vocabulary, encoded_documents
from feedwright.llm.line_templates import without_recurring_lines
from feedwright.llm.mixing import mixed_documents
from feedwright.llm.near_duplicates import without_near_duplicates
from feedwright.llm.storage import stored
from feedwright.llm.toxicity import without_toxic_documents
from feedwright.session import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the labelled ones doesn't find toxic."""
    return without_toxic_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return without_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and whether decoding these gives the text again."""
    encoded = encoded_documents(docs, default_vocabulary())
    round_trip = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return encoded.withColumn("round_trip", round_trip).drop("decoded_text")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
