"""Shared helpers for document operators: document keys, joins on those keys, and sampling.

A corpus is a DataFrame with ``doc_id`` and ``text``. It may have other columns of any name.
Operators scan it several times, so it should be read from storage.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from playstrata.operators.joins import split_by_bloom_filter
from playstrata.sources.workspace import stage


def null_to_empty(column: str | Column) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(column, lit(""))


def document_key() -> Column:
    """Build the document key: a struct of the id and the text hash, which sorts in that order.

    The key is never null, so documents with null or duplicate ids can still be distinguished and
    joined. Rows with the same id and text are treated as one document.
    """
    return struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias("key")


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for n in count() if (name := f"_note{n}") not in existing_names)


def semi_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is in ``keys``."""
    return _join_candidate_docs(
        docs, keys.select("key"), unused_column_name(docs), "left_semi"
    )[0]


def anti_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``keys``."""
    false_positives, non_candidates = _join_candidate_docs(
        docs, keys.select("key"), unused_column_name(docs), "left_anti"
    )
    return non_candidates.union(false_positives)


def with_annotation(
    docs: DataFrame, annotations: DataFrame, column_name: str
) -> DataFrame:
    """Add a struct column with the ``annotations`` row matching the document's ``key``, or null.

    ``annotations`` must have at most one row per key.
    """
    annotated, non_candidates = _join_candidate_docs(
        docs, annotations, column_name, "left"
    )
    return non_candidates.unionByName(annotated, allowMissingColumns=True)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically by hashing the unique column ``key``."""
    hash_bucket = pmod(xxhash64(key), lit(max(df.count(), 1)))
    # Filter first so the number of rows reaching the final sort is independent of the input size.
    return (
        df.filter(hash_bucket < 2 * max_rows).orderBy(hash_bucket, key).limit(max_rows)
    )


def labelled_sample(
    df: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows, one per ``doc_id``, each with its ``label`` in [0, 1].

    Null ids and null labels are ignored. Multiple labels for the same id are averaged.
    """
    mean_labels = (
        labels.select("doc_id", col(label_column).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = broadcast(bounded_sample(mean_labels, "doc_id", max_rows))
    row_struct = struct(*df.columns, "label")
    deduplicated = (
        df.join(sampled_labels, "doc_id")
        .groupBy("doc_id")
        .agg(F.min(row_struct).alias("row"))
    )
    return deduplicated.select("row.*")


def _join_candidate_docs(
    docs: DataFrame, annotations: DataFrame, column_name: str, how: str
) -> tuple[DataFrame, DataFrame]:
    """Join ``annotations`` to the documents that pass a Bloom filter on its keys.

    Return the join result and the non-candidate documents, which are never shuffled.
    """
    annotations = stage(annotations)
    keyed_docs = docs.withColumn(column_name, document_key())
    keys = annotations.select(col("key").alias(column_name))
    candidates, non_candidates = (
        df.drop(column_name)
        for df in split_by_bloom_filter(keyed_docs, keys, [column_name])
    )
    annotation_structs = annotations.select(struct("*").alias(column_name)).hint(
        "merge"
    )
    return (
        candidates.join(
            annotation_structs, document_key() == col(column_name)["key"], how
        ),
        non_candidates,
    )
