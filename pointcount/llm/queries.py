"""The text operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount.llm import exact_dedup, jaccard, language, mixture, nearest, pieces, pii, secrets, simhash, toxicity
from pointcount.llm.spans import counted, listed
from pointcount.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def fold(modulus: int) -> Column:
    """The fold of a document, from a checksum of its id; null ids belong to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus, F.lit(0))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.group_near_copies(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxicity.learn_toxicity(docs, labels.where(fold(5) != 0))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside fold 2 of 4."""
    docs = read_table(spark, data_dir, "documents")
    model = language.learn_languages(docs.where(fold(4) != 2))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "language.lang_pred", "language.score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", nearest.scaled_integers(F.col("embedding")).alias("embedding"))
    return nearest.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def piece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document; the model lies in `tokenizer_dir` or $TOKENIZER_DIR."""
    model = pieces.load_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode_texts(read_table(spark, data_dir, "documents"), model)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and positions."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return span_report(found, "pii", pii.BASE_KINDS)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and positions."""
    return span_report(secrets.find_secrets(read_table(spark, data_dir, "documents")), "secrets", secrets.BASE_KINDS)


def span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[counted(F.col(spans), k).alias(f"n_{k}") for k in kinds],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col(spans)).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of its sources at target weights."""
    return mixture.mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard.group_similar(read_table(spark, data_dir, "documents"))
