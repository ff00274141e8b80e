"""Prepare a document corpus for training: filter, remove copies, mix sources and pack.

The stages run in order, each on everything its predecessor kept:

1. language: documents without any recognisable language (null text, no letter) go.
2. exact copies: of identical texts the document with the largest id stays.
3. near copies: of documents linked by SimHash fingerprints the one with the smallest id stays.
4. mixing: sources are evened out; documents of smaller sources appear more than once.
5. packing: documents become pieces of 2048-token sequences.

All stages but the last return the columns they were given. Ids may repeat or be null: copies are told by their
text, and of rows that repeat both id and text one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import exact_copies, language, mixing, near_copies, packing
from starmart.llm.scratch import stored, table, tokenizer_file
from starmart.llm.survivors import keep_marked


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    langs, weights = language.learn(docs)
    if not langs:
        return language.with_letters(docs)
    judged = language.predict(docs, langs, weights, names=("_predicted", "_probability"))
    return judged.where(F.col("_predicted") != language.UNKNOWN).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_marked(docs, exact_copies.exact_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_marked(docs, near_copies.near_copies(docs))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, tokenizer_file(packing.VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the corpus in ``sf_dir``; every stage is written to the shared folder and reread."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
