"""Shared tests for operators that add a column: they preserve all rows and columns and never shuffle."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df
from tillwire.llm import bpe, fingerprints, language, licenses, quality, toxicity
from tillwire.llm.automata import Merges

ADDED_COLUMNS = (
    "language",
    "toxicity",
    "quality",
    "signature",
    "ids",
    "round_trip",
    "licenses",
)


@pytest.fixture(scope="module")
def operators(spark) -> dict:
    docs = create_docs_df(
        spark, [(0, "kind words", "a"), (1, "harsh words", "b")], ", lang string"
    )
    labels = docs.selectExpr("doc_id", "doc_id AS toxic", "doc_id AS quality")
    merges = Merges([bytes([byte]) for byte in range(256)], {})
    transforms = (
        partial(language.identify_languages, model=language.train_language_model(docs)),
        partial(
            toxicity.score_toxicity,
            model=toxicity.train_toxicity_model(docs, labels, steps=2),
        ),
        partial(
            quality.score_quality,
            model=quality.train_quality_model(docs, labels, steps=2),
        ),
        fingerprints.order_minhash,
        partial(bpe.encode_texts, merges=merges),
        partial(bpe.round_trip, merges=merges),
        licenses.scan_licenses,
    )
    return dict(zip(ADDED_COLUMNS, transforms))


@pytest.mark.parametrize("added", ADDED_COLUMNS)
def test_rows_and_other_columns_pass_through(spark, operators, capsys, added):
    other_columns = [
        name
        for name in (*ADDED_COLUMNS, "given", "words", "ring", "score", "odd.name")
        if name != added
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        (5, EDGE_CASE_TEXTS[5]),
    ]
    docs = create_docs_df(spark, rows).select(
        "*", *(F.lit(name).alias(name) for name in (added, *other_columns))
    )
    result_df = operators[added](docs)
    actual = result_df.collect()
    assert sorted(result_df.columns) == sorted(docs.columns)
    assert [(row.doc_id, row.text) for row in actual] == rows
    assert all(
        [row[name] for name in other_columns] == other_columns
        and row[added] not in (None, added)
        for row in actual
    )
    assert actual[0][added] == actual[1][added] == actual[-2][added]
    assert operators[added](docs.filter("doc_id < 0")).collect() == []
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("added", ADDED_COLUMNS)
def test_invalid_utf8_reads_as_replacement_characters(spark, operators, added):
    # Synthetic test input with deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.lit(b"cut \xff short\xe2\x82").cast("string").alias("text")
    )
    valid_df = invalid_df.select(F.make_valid_utf8("text").alias("text"))
    assert (
        operators[added](invalid_df).select(added).collect()
        == operators[added](valid_df).select(added).collect()
    )
