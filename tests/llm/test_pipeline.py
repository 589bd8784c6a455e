"""Tests that each stage of the corpus pipeline drops exactly the expected documents."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from playstrata.llm.jobs import read_table
from playstrata.sources.workspace import stage
from tests.helpers import losing_executors
from tests.llm.corpora import sort_rows, make_lines, needs_tokenizers, make_text

pytestmark = needs_tokenizers

TABLES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(data_dir, **tables):
    for name, fields in TABLES.items():
        records = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_synthetic_corpus(data_dir):
    """Write clean documents 0-39, junk, an exact and a reflowed duplicate, and a benchmark leak."""
    item = make_text("question", 25)
    texts = {n: "\n".join(make_lines(n, 8)) for n in range(40)}
    texts |= {n: make_text(n, 70).replace(" ", "$$$ ") for n in range(40, 50)}
    texts |= {
        50: texts[0],
        51: texts[1].replace("\n", " "),
        52: f"{make_text('leak', 50)} {item}",
    }
    return write_corpus(
        data_dir,
        documents=[(n, text, "en", f"site{n % 3}") for n, text in texts.items()],
        labels=[(n, int(n < 40)) for n in range(0, 50, 2)],
        benchmark=[(1, item)],
    )


def dropped_by_stage(spark, docs, data_dir):
    dropped_ids = []
    for name, apply_stage in corpus_pipeline.STAGES:
        result = stage(apply_stage(spark, docs, data_dir))
        assert name == "packing" or result.dtypes == docs.dtypes
        before, after = (
            {n for (n,) in df.select("doc_id").collect()} for df in (docs, result)
        )
        dropped_ids.append(before - after)
        docs = result
    return dropped_ids, docs


def test_stages_drop_expected_documents_and_tolerate_executor_loss(
    spark, tmp_path, request
):
    data_dir = write_synthetic_corpus(tmp_path)
    dropped_ids, pieces = dropped_by_stage(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert dropped_ids == [set(range(40, 50)), {50}, {51}, {52}, set()]

    request.getfixturevalue("as_if_large")
    with losing_executors(spark):
        actual = corpus_pipeline.run(spark, data_dir).collect()
    assert sort_rows(actual) == sort_rows(pieces.collect())


def test_all_stages_handle_edge_case_documents(spark, tmp_path, odd_docs):
    null_string = lit(None).cast("string")
    docs = odd_docs.withColumns({"lang": null_string, "source": null_string})
    dropped_ids, pieces = dropped_by_stage(spark, docs, write_corpus(tmp_path))
    assert dropped_ids == [{1, 2, 3}, {8}, set(), set(), set()]
    assert pieces.filter("start = 0 AND doc_id = 9").count() == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
