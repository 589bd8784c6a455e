"""Broadcast, salted and Bloom filter joins for skewed keys and tables of very different sizes."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from playstrata.sources.workspace import materialize

# A key is hot when it would fill more than this fraction of an average shuffle partition.
HOT_KEY_PARTITION_FRACTION = 0.25

# The Bloom filter uses one 64-bit word per four keys, for a false positive rate of about 1%. At
# its maximum size, the rate is about 10% with 100 million keys.
BLOOM_KEYS_PER_WORD = 4
FILTER_WORDS = 1 << 23


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` table that is unique on ``key``.

    ``lookup`` is read several times and should be materialized. Its ``count_col`` column estimates
    how many of ``rows`` have each key; it is used only for planning and is not returned.

    The lookup is broadcast if its estimated size fits ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled, with hot keys and null keys salted across many tasks.
    """
    payload = lookup.drop(count_col)
    size_bytes, total_rows = lookup.agg(
        F.sum(_estimate_row_bytes(payload)), F.sum(count_col)
    ).first()
    if (size_bytes or 0) <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(payload), key, how)
    return _salted_join(rows, lookup, key, count_col, total_rows or 0, how)


def apply_bloom_filter(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], batch_rows: int | None = None
) -> DataFrame:
    """Keep the rows whose ``keys`` may occur in ``batch``. See ``split_by_bloom_filter``."""
    return split_by_bloom_filter(df, batch, keys, batch_rows)[0]


def split_by_bloom_filter(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], batch_rows: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the ``keys`` in ``batch``.

    ``df`` is scanned but not shuffled: a Bloom filter sized for the batch, with at most
    ``FILTER_WORDS`` rows, is broadcast instead. Matches can include a few false positives. The
    batch is counted unless ``batch_rows`` gives an estimate. Key types must match in both inputs.
    """
    batch_rows = batch.count() if batch_rows is None else batch_rows
    n_words = min(batch_rows // BLOOM_KEYS_PER_WORD + 1, FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({key_hash}, {n_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == bloom_filter["_word"]) & (
        mask.bitwiseAND(bloom_filter["_bits"]) == mask
    )
    return tuple(
        df.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimate_row_bytes(df: DataFrame) -> Column:
    size_bytes = lit(8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_bytes += zeroifnull(octet_length(col(name).cast("string")))
    return size_bytes


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    total_rows: int,
    how: str,
) -> DataFrame:
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_salts = int(n_partitions / HOT_KEY_PARTITION_FRACTION)
    n_salts = greatest(ceil(col(count_col) / max(total_rows / max_salts, 1)), lit(1))

    # Fewer than ``max_salts`` keys can each hold over 1/max_salts of the rows, at any data size.
    hot_keys = materialize(
        lookup.select(key, n_salts.alias("_salts")).filter("_salts > 1")
    )
    salt_buckets = when(col(key).isNull(), max_salts).otherwise(
        coalesce("_salts", lit(1))
    )
    # Hashing the partition id spreads duplicate rows; a retried task still picks the same salts.
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), salt_buckets)

    salted_rows = (
        rows.join(broadcast(hot_keys), key, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop(count_col)
    return salted_rows.join(salted_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )
