"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame; `run`
writes it as Parquet and hands what it reads back to the next stage.  Stages
before the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.llm import near_duplicates, packing, pseudonyms, quality, toxicity
from streamflat.llm.tables import keep, read_corpus


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    score = toxicity.scorer(toxicity.train(docs, read_corpus(spark, base, "labels")))
    return docs.where(score("text") < toxicity.TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model accepts."""
    score = quality.scorer(quality.train(docs, read_corpus(spark, base, "labels")))
    return docs.where(score("text") >= quality.GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the least id of every group of near-duplicates; one row
    of it, also if ids repeat or are missing."""
    rows = near_duplicates.numbered(docs)
    others = near_duplicates.row_groups(rows).where("_row != group").select("_row")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with pseudonyms for personal values."""
    text = pseudonyms.pseudonymiser(pseudonyms.key_of(spark))("text")["text"]
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table below `base`."""
    docs = read_corpus(spark, base)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base), name)
    return docs
