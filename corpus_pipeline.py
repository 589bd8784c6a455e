"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of corpus tables. All but the last stage preserve the input columns.
See each stage's operator for how it handles nulls, long texts, ties and duplicate rows. An empty
corpus produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playstrata.llm.decontamination import remove_contaminated
from playstrata.llm.jobs import with_checksum, default_tokenizer_path, read_table
from playstrata.llm.line_dedup import remove_repeated_chunks
from playstrata.llm.packing import pack_documents
from playstrata.llm.quality import remove_low_quality
from playstrata.llm.simhash import remove_near_duplicates
from playstrata.sources.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    labels = read_table(spark, sf_dir, "labels")
    return remove_low_quality(docs, labels, host=col("source"), path=col("lang"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop any documents left empty."""
    return remove_repeated_chunks(docs, drop_emptied=True)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest id in each group of near duplicates."""
    return remove_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments with their token ids."""
    return with_checksum(pack_documents(docs, default_tokenizer_path()))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
