"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with the columns they came with; the last returns packed token ids. A
stage's result is written and read back before the next one starts, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larch.llm.decontamination import without_items
from larch.llm.language import in_known_language
from larch.llm.near_duplicates import keep_one_of_each
from larch.llm.packing import pack_documents
from larch.llm.personal_data import mask_personal_data
from larch.llm.storage import stored
from larch.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages; ``lang`` becomes the identified one."""
    return in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return without_items(docs, read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data masking", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
