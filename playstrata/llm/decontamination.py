"""Detect short benchmark items in long documents using size-partitioned MinHash search.

A document contains an item if at least ``threshold`` of the item's distinct word shingles occur in
it. The equivalent Jaccard similarity falls as documents get longer, so no single signature length
works for all sizes. As in LSH Ensemble (Zhu et al., 2016), shingle sets are partitioned by size
and the search is tuned to the bounds of each partition.

A signature consists of a set's smallest shingle hashes (bottom-k MinHash). A contained item is
detected if the smallest hash it shares with the document appears in both signatures:

* An item's signature has one more hash than the number of shingles that an item in its partition
  may be missing, so it always includes that hash.
* For a document in a partition with upper bound ``u``, the smallest ``depth * u`` hashes are
  probed. The probability of missing all ``m`` shared shingles is at most ``(1 - depth) ** m``, and
  each item partition uses the depth at which this bound equals ``miss_rate``.

Candidate pairs are then verified against the actual shingles. Only built-in Spark expressions are
used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    try_divide,
    xxhash64,
    zeroifnull,
)

from playstrata.llm.corpus import document_key, null_to_empty, anti_join_by_key
from playstrata.llm.shingles import shingles
from playstrata.operators.joins import apply_bloom_filter
from playstrata.sources.workspace import stage

CONTAINMENT_THRESHOLD = 0.8
SHINGLE_WORDS = 5
FALSE_NEGATIVE_RATE = 1e-6

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
PARTITIONS_PER_DOUBLING = 4


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return each ``(doc_id, item_id)`` pair where the document contains the benchmark item.

    ``containment`` is ``shared_shingles / item_shingles``, and ``key`` is the document key. Words
    are lowercased runs of letters and digits, so case, punctuation and whitespace are ignored.

    Null texts and texts without words match nothing. A text with fewer than ``shingle_words``
    words forms a single shingle, so such an item only matches documents with exactly those words.
    Texts are never truncated. The threshold is inclusive. Null ids are preserved, and duplicate
    rows are reported once. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 <= miss_rate < 1):
        raise ValueError("need a threshold in (0, 1] and a miss rate in [0, 1)")
    word_shingles = shingles(
        _words(), shingle_words, lambda *words: concat_ws(" ", *words)
    )
    word_shingles = array_distinct(word_shingles)
    item_columns = {
        "item_key": xxhash64("text"),
        "item_shingles": F.size(word_shingles).cast("bigint"),
    }
    items = stage(items.select("item_id", "text").distinct().withColumns(item_columns))
    texts = docs.select(document_key(), "text")
    candidates = stage(
        _find_candidate_pairs(texts, items, threshold, shingle_words, miss_rate)
    )
    containment = try_divide("shared_shingles", "item_shingles").alias("containment")
    return (
        _count_shared_shingles(candidates, texts, items, word_shingles)
        .join(items, "item_key")
        .select(
            "key.doc_id",
            "item_id",
            "shared_shingles",
            "item_shingles",
            containment,
            "key",
        )
        .filter(col("containment") >= threshold)
    )


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return anti_join_by_key(
        docs, find_contamination(docs, items, threshold, shingle_words)
    )


def size_partition_bounds(size: Column) -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds of the size partition containing ``size``."""
    power_of_two = F.pow(2, floor(log2(greatest(size, lit(1)))))
    width = ceil(power_of_two / PARTITIONS_PER_DOUBLING)
    lower_bound = size - size % width
    return lower_bound, lower_bound + width - 1


def _find_candidate_pairs(
    texts: DataFrame,
    items: DataFrame,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    """Return the ``(key, item_key)`` pairs whose signatures share a hash within the probe depth."""
    hashes = shingles(_words(), shingle_words, xxhash64)
    sorted_hashes = sort_array(array_distinct(hashes)).alias("hashes")
    lower_bound, upper_bound = size_partition_bounds(F.size("hashes"))
    size_bound = col("size_bound")

    def min_overlap(size: Column) -> Column:
        # The epsilon stops floating-point error from rounding a product such as 0.8 * 15 up to 13.
        return greatest(ceil(size * threshold - 1e-9), lit(1))

    def explode_signature(length: Column) -> Column:
        return posexplode(F.slice("hashes", 1, length.cast("int"))).alias(
            "rank", "min_hash"
        )

    depth = (1 - F.pow(miss_rate, 1 / min_overlap(lower_bound))).alias("depth")
    item_signatures = stage(
        items.select("item_key", sorted_hashes)
        .select("*", depth, upper_bound.alias("size_bound"))
        .select(
            "item_key",
            "depth",
            explode_signature(size_bound - min_overlap(size_bound) + 1),
        )
        .drop("rank")
        .distinct()
    )
    max_depth, item_hash_count = item_signatures.agg(
        zeroifnull(F.max("depth")), count("*")
    ).first()
    doc_signatures = (
        texts.select("key", sorted_hashes)
        .withColumn("size_bound", upper_bound)
        .select("key", size_bound, explode_signature(ceil(size_bound * max_depth)))
    )
    return (
        apply_bloom_filter(
            doc_signatures, item_signatures, ["min_hash"], item_hash_count
        )
        .join(item_signatures, "min_hash")
        .filter(col("rank") < col("depth") * size_bound)
        .select("key", "item_key")
        .distinct()
    )


def _count_shared_shingles(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, word_shingles: Column
) -> DataFrame:
    """Count ``shared_shingles`` per candidate pair, scanning each document once for all its items.

    Full texts are never shuffled, regardless of the number of candidates. Only shingles that may
    match an item are.
    """
    shingle = explode(word_shingles).alias("phrase")
    item_shingles = stage(items.select("item_key", shingle).distinct())
    candidate_docs = apply_bloom_filter(texts, candidates, ["key"])
    doc_shingles = apply_bloom_filter(
        candidate_docs.select("key", shingle), item_shingles, ["phrase"]
    )
    return (
        candidates.join(item_shingles, "item_key")
        .join(doc_shingles, ["key", "phrase"], "left_semi")
        .groupBy("key", "item_key")
        .agg(count("*").alias("shared_shingles"))
    )


def _words() -> Column:
    return regexp_extract_all(lower(null_to_empty("text")), lit(WORD_PATTERN), 0)
