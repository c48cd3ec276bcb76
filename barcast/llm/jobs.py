"""Corpus jobs: each takes ``(spark, table_folder)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.chunk_dedup import repeated_passages
from barcast.llm.common import table
from barcast.llm.kd_shards import kd_shards
from barcast.llm.minhash_links import near_duplicates
from barcast.llm.packing import packed
from barcast.llm.piece_lattice import decoded, encoded
from barcast.llm.pseudonyms import pseudonymised
from barcast.llm.quality_rules import fit_quality_rules
from barcast.llm.suffix_levels import without_repeated_strings
from barcast.llm.url_rules import judged_urls
from barcast.llm.vector_links import vector_links

QUALITY_THRESHOLD = 0.3
URL_RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block",
}
KEY_SETTING = "spark.barcast.pseudonym.key"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, from the session's settings; unset, a public one for trials."""
    return spark.conf.get(KEY_SETTING, "public-trial-key")


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learned_quality(docs: DataFrame, labels: DataFrame):
    """The quality rules fitted on the labelled documents that are not held out."""
    return fit_quality_rules(docs, labels.where(~held_out()))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document: probability of label 1, and the decision."""
    docs = table(spark, base_dir, "documents")
    model = learned_quality(docs, table(spark, base_dir, "labels"))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def link_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, on two-word shingles; one of each is kept."""
    groups = near_duplicates(table(spark, base_dir, "documents"), words=2, percent=80)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def find_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that a document repeats from one of smaller id, one row each."""
    found = repeated_passages(table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "start", "length", F.col("first_id").alias("first_doc_id"))


def cut_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without strings of 200 bytes that start twice in the corpus, as sizes and a digest."""
    found = without_repeated_strings(table(spark, base_dir, "documents"), size=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return found.select(
        F.col("id").alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def mask_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by pseudonyms."""
    return pseudonymised(table(spark, base_dir, "documents"), pseudonym_key(spark))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of every document's token pieces in sequences of 1024 tokens, with a digest of their ids."""
    return packed(table(spark, base_dir, "documents"), tokenizer_file()).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return kd_shards(table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judged_urls(table(spark, base_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def link_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, over all embeddings."""
    return vector_links(table(spark, base_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def encode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that these ids stand for."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decoded(encoded(table(spark, base_dir, "documents"), model), model).withColumnRenamed("id", "doc_id")
