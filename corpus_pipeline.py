"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import jobs
from barcast.llm.chunk_dedup import without_repeats
from barcast.llm.common import stored, table
from barcast.llm.minhash_links import one_per_group
from barcast.llm.packing import packed
from barcast.llm.pseudonyms import pseudonymised


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = jobs.learned_quality(docs, table(spark, sf_dir, "labels"))
    score = "score_" + "_".join(docs.columns)  # no column of ``docs`` has this name
    return model.score(docs, score_col=score).where(F.col(score) >= jobs.QUALITY_THRESHOLD).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document of smaller id already holds."""
    return _measured(without_repeats(docs))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets with pseudonyms."""
    return _measured(pseudonymised(docs, jobs.pseudonym_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents into sequences of 1024 tokens."""
    return packed(docs, jobs.tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("private data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
