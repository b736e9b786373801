"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, as a table in the shared folder,
and returns them with its own decisions applied. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendlens.llm.language import keep_identified
from sendlens.llm.mixing import in_mixed_order
from sendlens.llm.packing import packed_sequences
from sendlens.llm.personal_data import mask_personal_data
from sendlens.llm.simhash import keep_one_of_each_group
from sendlens.llm.tables import documents, staged, stored_place


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told, and fill in languages that are missing."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by placeholders."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents so that every stretch holds the sources by their target weights."""
    return in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, in the order in which the mix was stored."""
    return packed_sequences(docs, stored_place())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under ``folder``, with a stored table between stages."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
