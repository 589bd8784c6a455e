"""Corpus fixtures shared by all operator tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_corpus(spark, [])
