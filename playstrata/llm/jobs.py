"""Jobs that read tables from a corpus directory, apply one operator and return the result.

The directory contains ``documents.parquet`` (``doc_id, text, lang, source, n_chars``) and, for the
jobs that need them, ``labels.parquet`` (``doc_id, quality, toxic``) and ``benchmark.parquet``
(``item_id, text``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from playstrata.llm.decontamination import find_contamination
from playstrata.llm.language_model import score_texts
from playstrata.llm.line_dedup import remove_repeated_chunks
from playstrata.llm.packing import pack_documents
from playstrata.llm.quality import score_quality
from playstrata.llm.simhash import near_duplicate_groups
from playstrata.llm.toxicity import fit_toxicity
from playstrata.sources import files

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join_path(corpus_dir, f"{name}.parquet"))


def default_tokenizer_path() -> str:
    """Return the path to the byte-level BPE tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_manifest(
    spark: SparkSession, corpus_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the corpus into 1024-token sequences and list each piece with its token id checksum."""
    docs = read_table(spark, corpus_dir, "documents")
    return with_checksum(
        pack_documents(docs, tokenizer_path or default_tokenizer_path())
    ).drop("ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed pieces so that readers can verify the token ids they load."""
    checksum = crc32("ids").alias("ids_crc32")
    metadata_columns = "doc_tokens", "sequence_id", "offset", "curve_key"
    return pieces.select(
        "doc_id", "start", "length", checksum, *metadata_columns, "ids"
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return a row for each pair of a document and a benchmark item it contains."""
    docs, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("key")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus."""
    scores = score_texts(
        read_table(spark, corpus_dir, "documents"), train_on=_fold(10) != 0
    )
    return scores.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for quality, using ``source`` as the host and ``lang`` as the path."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, host=col("source"), path=col("lang")).drop("key")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels of two thirds of the corpus."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold(3).eqNullSafe(1).alias("held_out")
    model = fit_toxicity(docs, labels.filter(~held_out))
    scores = docs.select("doc_id", held_out, model.score(docs["text"]).alias("score"))
    return scores.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def texts_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across all documents, keeping the first occurrence of each."""
    return remove_repeated_chunks(
        read_table(spark, corpus_dir, "documents"), count_as="removed_lines"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _fold(num_folds: int) -> Column:
    """Assign each document to a deterministic fold by hashing its id."""
    return crc32(col("doc_id").cast("string")) % num_folds
