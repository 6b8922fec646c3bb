"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps, with the
same columns; the last returns their token ids. `run` writes each stage's result under the
shared checkpoint folder and reads it again as the next one's input, so a job that breaks
off repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount.llm import exact_dedup, language, mixture, pieces, simhash
from pointcount.llm.common import saved
from pointcount.llm.queries import PIECE_MODEL, fold
from pointcount.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a language.

    Without labelled documents no language is known; then all documents with a letter stay.
    """
    model = language.learn_languages(docs.where(fold(4) != 2))
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (language.identify_languages(docs.withColumnRenamed("language", "_language"), model)
            .where(F.col("language.lang_pred") != language.UNDETERMINED).drop("language")
            .withColumnRenamed("_language", "language"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the latest of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixture.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the mixed documents; the model lies in $TOKENIZER_DIR."""
    return pieces.encode_texts(docs, pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
