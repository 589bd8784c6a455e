"""Deduplicate repeated line sequences across the corpus using content-defined chunking.

A rolling hash over each document's line hashes determines chunk boundaries in two steps:

* If the hash of two adjacent lines is unique in the corpus, no duplicate chunk can contain both.
  Splitting there isolates even a short copied passage from its surrounding text.
* The remaining runs are split at local minima of the hash, into chunks of three lines on average.
  Partially overlapping runs are therefore split at the same boundaries.

Neither step depends on line position, so an edit only affects nearby chunks. An unwrapped
paragraph is a single long line, and is also compared as a standalone chunk.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from playstrata.llm.corpus import (
    document_key,
    null_to_empty,
    unused_column_name,
    with_annotation,
)
from playstrata.llm.shingles import bind
from playstrata.operators.joins import apply_bloom_filter
from playstrata.sources.workspace import stage

WINDOW_LINES = 2
PARAGRAPH_WORDS = 50


def line_chunks(lines: Column, window_lines: int = WINDOW_LINES) -> Column:
    """Split an array of lines into structs of ``first`` and ``last`` line index and ``chunk`` text.

    Every chunk has at least two lines, unless the input has only one. Joining the chunks with
    newlines reproduces the original text.
    """
    if not 1 <= window_lines <= 64:
        raise ValueError("the rolling window must have 1 to 64 lines")

    def build_chunks(line_array: Column) -> Column:
        ends = bind(_rolling_hashes(line_array, window_lines), _chunk_ends)
        return bind(ends, lambda bound_ends: _join_lines(line_array, bound_ends))

    return bind(lines, build_chunks)


def find_repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    paragraph_words: int | None = PARAGRAPH_WORDS,
) -> DataFrame:
    """Return the document ``key`` and ``first`` and ``last`` line index of each duplicate chunk.

    First occurrences are excluded. Hashes only select candidates; chunks are compared byte for
    byte. Lines, line pairs and chunks are matched only through aggregations, so even a hot key
    covering a third of the corpus is partially aggregated before the shuffle.
    """
    candidates = stage(_find_candidate_lines(docs))
    line_bounds = [
        (col("start") + col(bound)).alias(bound) for bound in ("first", "last")
    ]
    chunks = (
        _find_shared_runs(candidates)
        .select("key", "start", inline(line_chunks(col("lines"), window_lines)))
        .filter(_has_words(col("chunk")))
        .select("key", *line_bounds, "chunk")
    )
    if paragraph_words is not None:
        is_paragraph = col("line").rlike(rf"\A\s*+(?:\S++\s++){{{paragraph_words}}}\S")
        chunks = chunks.union(
            candidates.filter(is_paragraph).select("key", "at", "at", "line")
        )
    # The chunks are used twice in the same plan, so Spark shuffles their lines only once.
    occurrences = chunks.drop("chunk")
    earliest = chunks.groupBy("chunk").agg(
        F.min(struct(*occurrences.columns)).alias("place")
    )
    return occurrences.distinct().exceptAll(earliest.select("place.*"))


def remove_repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    paragraph_words: int | None = PARAGRAPH_WORDS,
    drop_emptied: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate multi-line chunks in ``docs``, keeping the first occurrence of each.

    Lines with more than ``paragraph_words`` words are also deduplicated, unless it is ``None``.
    Occurrences are ordered by ``doc_id`` (nulls first), then by position in the text. ``n_chars``,
    if present, is recomputed for modified texts. ``count_as`` names an output column for the
    number of lines removed. A text left with no words becomes empty, or its row is dropped if
    ``drop_emptied`` is set.

    Null and empty texts, shorter single lines and whitespace-only chunks are unchanged. Texts are
    processed in full regardless of length. Rows with the same id and text are treated as one
    document and get the same result. Other columns pass through; empty input gives empty output.
    """
    temp_col = unused_column_name(docs)
    duplicates_by_doc = find_repeated_chunks(
        docs, window_lines, paragraph_words
    ).groupBy("key")
    duplicate_indices = flatten(collect_set(sequence("first", "last"))).alias("numbers")
    annotated = with_annotation(
        docs, duplicates_by_doc.agg(duplicate_indices), temp_col
    )

    def remove_duplicate_lines(lines: Column) -> Column:
        indices = array_except(
            sequence(lit(0), size(lines) - 1), col(temp_col)["numbers"]
        )
        text = array_join(transform(indices, lambda index: lines[index]), "\n")
        return bind(
            text, lambda remaining: when(_has_words(remaining), remaining).otherwise("")
        )

    deduped_text = bind(split(docs["text"], "\n"), remove_duplicate_lines)
    annotated = annotated.withColumn(
        temp_col, when(col(temp_col).isNotNull(), deduped_text)
    )
    if drop_emptied:
        annotated = annotated.filter(~col(temp_col).eqNullSafe(""))
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        char_count = length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(char_count, "n_chars")
    if count_as:
        updates[count_as] = zeroifnull(
            _line_count(col("text")) - _line_count(col(temp_col))
        )
    return annotated.withColumns(updates).drop(temp_col)


def _find_candidate_lines(docs: DataFrame) -> DataFrame:
    """Return every repeated ``line`` with its document ``key`` and line index ``at``.

    The result may include Bloom filter false positives. ``seam`` is the rolling hash of the line
    and the preceding line.
    """

    def with_pair_hashes(line_array: Column) -> Column:
        return zip_with(
            line_array,
            _rolling_hashes(line_array, 2),
            lambda line, pair_hash: struct(line.alias("line"), pair_hash.alias("seam")),
        )

    # Compute the key first. Selecting it with a generator would rehash the whole text per line.
    texts = docs.select(
        document_key(), split(null_to_empty("text"), "\n").alias("lines")
    )
    digests = texts.select(explode(_line_hashes(col("lines"))).alias("digest"))
    repeated = stage(
        digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    lines = texts.select(
        "key", posexplode(bind(col("lines"), with_pair_hashes)).alias("at", "entry")
    )
    lines = lines.select("key", "at", "entry.*").withColumn("digest", xxhash64("line"))
    return apply_bloom_filter(lines, repeated, ["digest"]).drop("digest")


def _find_shared_runs(candidates: DataFrame) -> DataFrame:
    """Return maximal runs of two or more ``lines`` whose line-pair hashes all occur elsewhere too.

    ``start`` is the index of a run's first line. Leading and trailing blank lines are trimmed.
    """
    index = col("at")
    line = col("line")
    location = struct("key", "at")
    boundaries = (
        candidates.groupBy("seam")
        .agg(F.min(location).alias("place"), F.max(location).alias("last_place"))
        .filter("place = last_place")
        .select("place.*", lit(True).alias("is_cut"))
    )
    # Repartition by document so both aggregations and the window share one shuffle.
    flagged_lines = (
        candidates.drop("seam")
        .unionByName(boundaries, allowMissingColumns=True)
        .repartition("key")
        .groupBy("key", "at")
        .agg(F.max(line).alias("line"), (count("is_cut") > 0).alias("is_cut"))
    )
    doc_window = Window.partitionBy("key").orderBy("at")
    is_run_start = col("is_cut") | ~F.lag(index).over(doc_window).eqNullSafe(index - 1)
    nonblank_index = when(_has_words(line), index)
    return (
        flagged_lines.withColumn(
            "run", F.max(when(is_run_start, index)).over(doc_window)
        )
        .groupBy("key", "run")
        .agg(
            sort_array(collect_list(struct(index, line)))["line"].alias("lines"),
            F.min(nonblank_index).alias("start"),
            F.max(nonblank_index).alias("stop"),
        )
        .filter("start < stop")
        .selectExpr(
            "key", "start", "slice(lines, start - run + 1, stop - start + 1) AS lines"
        )
    )


def _line_hashes(lines: Column) -> Column:
    return transform(lines, lambda line: xxhash64(line))


def _rolling_hashes(lines: Column, window_lines: int) -> Column:
    """Return the cyclic polynomial hash (buzhash) of the window ending at each line."""

    def hash_windows(hashes: Column) -> Column:
        def hash_window(acc: Column, index: Column) -> Column:
            for lag in range(1, window_lines):
                lagged = zeroifnull(get(hashes, index - lag))
                rotated = shiftleft(lagged, lag).bitwiseOR(
                    shiftrightunsigned(lagged, 64 - lag)
                )
                acc = acc.bitwiseXOR(rotated)
            return acc

        return transform(hashes, hash_window)

    return bind(_line_hashes(lines), hash_windows)


def _chunk_ends(rolling: Column) -> Column:
    """Return the exclusive end line index of each chunk, given the rolling hashes."""
    num_lines = size(rolling)

    def is_chunk_end(end: Column) -> Column:
        neighbour_min = least(get(rolling, end - 2), get(rolling, end))
        return (end == num_lines) | (
            end.between(2, num_lines - 2) & (rolling[end - 1] < neighbour_min)
        )

    return F.filter(sequence(lit(1), num_lines), is_chunk_end)


def _join_lines(lines: Column, ends: Column) -> Column:
    def build_chunk(end: Column, chunk_index: Column) -> Column:
        first = zeroifnull(get(ends, chunk_index - 1))
        last = end - 1
        text = array_join(
            transform(sequence(first, last), lambda index: lines[index]), "\n"
        )
        return struct(first.alias("first"), last.alias("last"), text.alias("chunk"))

    return transform(ends, build_chunk)


def _has_words(text: Column) -> Column:
    return text.rlike(r"\S")


def _line_count(text: Column) -> Column:
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return (newline_count + (text != "").cast("int")).cast("bigint")
