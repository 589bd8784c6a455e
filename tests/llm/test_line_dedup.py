"""Tests for content-defined chunking and chunk deduplication, which keeps the first occurrence."""

import random
from collections import Counter
from itertools import accumulate, pairwise, product

import pytest
import xxhash
from pyspark.sql.functions import lit, split

from playstrata.llm import jobs, line_dedup
from playstrata.llm.line_dedup import line_chunks, remove_repeated_chunks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_lines,
    make_text,
)


def rolling_hash_chunks(text, window=2):
    """Chunk text with an incremental rolling hash, sliding the window one line at a time."""

    def rotate_left(value, bits):
        return (value << bits | value >> (64 - bits)) % 2**64

    lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling, value = [], 0
    for incoming, outgoing in zip(hashes, [0] * window + hashes):
        value = rotate_left(value, 1) ^ incoming ^ rotate_left(outgoing, window)
        rolling.append(value - 2**64 * (value >> 63))
    boundaries = [
        n + 1
        for n in range(1, len(lines) - 2)
        if rolling[n - 1] > rolling[n] < rolling[n + 1]
    ]
    return [
        "\n".join(lines[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, None])
    ]


def candidate_spans(lines, pair_counts):
    """Yield the line ranges to check for duplicates: chunks of repeated runs, and paragraphs."""
    boundaries = [
        n for n, pair in enumerate(pairwise(lines), 1) if pair_counts[pair] == 1
    ]
    for start, end in pairwise([0, *boundaries, len(lines)]):
        non_blank = [n for n in range(start, end) if lines[n].strip()]
        if len(non_blank) > 1:
            chunks = rolling_hash_chunks(
                "\n".join(lines[non_blank[0] : non_blank[-1] + 1])
            )
            sizes = (chunk.count("\n") + 1 for chunk in chunks)
            yield from pairwise(accumulate(sizes, initial=non_blank[0]))
    yield from (
        (n, n + 1) for n, line in enumerate(lines) if len(line.encode().split()) > 50
    )


def brute_force(rows):
    docs = [(doc_id, text.split("\n")) for doc_id, text in sorted(rows)]
    pair_counts = Counter(pair for _, lines in docs for pair in pairwise(lines))
    seen = set()
    for doc_id, lines in docs:
        removed = set()
        for start, end in candidate_spans(lines, pair_counts):
            chunk = "\n".join(lines[start:end])
            if chunk in seen and chunk.strip():
                removed.update(range(start, end))
            seen.add(chunk)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield doc_id, "" if removed and not deduped_text.strip() else deduped_text


@pytest.mark.parametrize("window", [1, 2, 5])
def test_chunks_match_rolling_hash_reference(odd_docs, window):
    chunked = odd_docs.select("text", line_chunks(split("text", "\n"), window)["chunk"])
    for text, chunks in chunked.dropna(subset="text").collect():
        assert chunks == rolling_hash_chunks(text, window)
        assert "\n".join(chunks) == text
        assert len(chunks) == 1 or all("\n" in chunk for chunk in chunks)


def test_fully_removes_duplicate_short_passages_and_paragraphs(spark):
    passages = [make_lines(size, size) for size in range(2, 7)] + [
        [make_text("paragraph", 51)]
    ]
    rows, expected = [], []
    for passage, copy_index in product(passages, range(4)):
        n = len(rows)
        head = make_lines(("head", n), copy_index)
        tail = make_lines(("tail", n), 3 - copy_index)
        rows.append((n, "\n".join(head + passage + tail)))
        expected.append((n, "\n".join(head + tail)) if copy_index else rows[-1])
    assert (
        sorted(remove_repeated_chunks(make_corpus(spark, rows)).collect()) == expected
    )


def test_keeps_single_duplicate_lines_even_between_blank_lines(spark):
    def make_texts_with(line):
        return [
            f"{make_text((line, n), 9)}\n\n{line}\n\n{make_text((n, line), 9)}"
            for n in range(3)
        ]

    rows = list(
        enumerate(
            make_texts_with("A heading") + make_texts_with(make_text("sentence", 50))
        )
    )
    assert sorted(remove_repeated_chunks(make_corpus(spark, rows)).collect()) == rows
    rows = list(enumerate(make_texts_with(make_text("paragraph", 80))))
    deduped = remove_repeated_chunks(make_corpus(spark, rows), paragraph_words=None)
    assert sorted(deduped.collect()) == rows


def test_duplicate_rows_of_first_occurrence_keep_their_paragraph(spark):
    paragraph = make_text("paragraph", 60)
    rows = [(1, paragraph), (1, paragraph), (2, paragraph), (2, paragraph)]
    actual = sorted(remove_repeated_chunks(make_corpus(spark, rows)).collect())
    assert actual == [*rows[:2], (2, ""), (2, "")]


def test_overlapping_duplicates_match_brute_force_and_keep_every_distinct_line(spark):
    rng = random.Random(0)
    pool = [*make_lines("pool", 30), make_text("paragraph", 60), "", " "]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for n in range(200)]
    actual = sorted(remove_repeated_chunks(make_corpus(spark, rows)).collect())
    assert actual == list(brute_force(rows)) != rows
    assert {line for _, text in actual for line in text.split("\n")} == set(pool)


def test_removes_duplicate_passage_at_any_offset_and_keeps_unique_lines(
    spark, as_if_large
):
    passage = make_lines("shared", 40)
    unique_lines = {
        n: (make_lines(("head", n), n), make_lines(("tail", n), 3)) for n in range(12)
    }
    rows = [
        (n, "\n".join([*head, *passage, *tail]))
        for n, (head, tail) in unique_lines.items()
    ]
    rows += [
        (20, "\n".join(make_lines("twice", 30) * 2)),
        (21, passage[7]),
        (22, passage[7]),
    ]
    actual = sorted(remove_repeated_chunks(make_corpus(spark, rows)).collect())
    assert actual == list(brute_force(rows))
    assert actual[0] == rows[0] and actual[-2:] == rows[-2:]
    for n, text in actual[1:12]:
        assert text.split("\n") == unique_lines[n][0] + unique_lines[n][1]


def test_removes_all_lines_from_large_duplicate_document(spark):
    text = "\n".join(
        f"line {n} of a text of about ten megabytes in all" for n in range(200_000)
    )
    deduped = remove_repeated_chunks(
        make_corpus(spark, [(1, text), (2, text)]), count_as="removed"
    )
    assert sorted(deduped.collect()) == [(1, text, 0), (2, "", 200_000)]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup.F, "xxhash64", lambda *_: lit(0).cast("bigint"))
    rows = [(1, "a\nb"), (2, "a\nB"), (3, "a\nb")]
    assert sorted(remove_repeated_chunks(make_corpus(spark, rows)).collect()) == [
        *rows[:2],
        (3, ""),
    ]


def test_deduplicates_edge_case_documents(odd_docs):
    docs = odd_docs.withColumn("n_chars", lit(-1))
    deduped = remove_repeated_chunks(docs, count_as="count")
    assert deduped.columns == docs.columns
    expected = [
        (8, "", 0, 2, "key") if row[0] == 8 else (*row, -1, 0, "key")
        for row in EDGE_CASE_ROWS
    ]
    rows = deduped.select("doc_id", "text", "n_chars", "count", "key").collect()
    assert sort_rows(rows) == sort_rows(expected)

    remaining = remove_repeated_chunks(docs, drop_emptied=True)
    assert sort_rows(remaining.collect()) == sort_rows(
        r for r in docs.collect() if r.doc_id != 8
    )


def test_sample_corpus_matches_brute_force(spark, sample_data):
    docs = (
        jobs.read_table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = sorted(jobs.texts_without_repeats(spark, sample_data).collect())
    assert [(row.doc_id, row.text) for row in actual] == list(brute_force(docs))
    assert any(row.removed_lines for row in actual)
    assert all(row.n_chars == len(row.text) for row in actual)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_chunks(no_docs).collect() == []
