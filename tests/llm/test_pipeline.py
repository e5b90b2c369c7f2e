import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    insert_insults,
)
from tests.llm.test_packing import count_sequences, reference_pieces

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"
TOXIC, NO_LETTERS, NO_TEXT, UNLABELLED, FOREIGN, COPY, NEAR_COPY, QUOTING, EXCERPT = (
    range(1000, 1009)
)


def write_corpus(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    documents = [
        (doc_id, text, lang, "made-up", text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    create_docs_df(spark, documents, EXTRA_COLUMNS_DDL).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, generate_prose(rng, 150, lang), lang)
        for n, lang in enumerate(["north", "south"] * 80)
    ]
    rows[120:] = [
        (doc_id, insert_insults(rng, text), lang) for doc_id, text, lang in rows[120:]
    ]
    long_text = generate_prose(rng, 6000)
    unique_text = generate_prose(rng, 200)
    passage = " ".join(long_text.split()[100:160])
    rows += [
        rows[3],
        (999, long_text, "north"),
        (
            TOXIC,
            generate_prose(rng, 3000) + insert_insults(rng, " the very end"),
            "north",
        ),
        (NO_LETTERS, "123 456 !!!", "north"),
        (NO_TEXT, None, None),
        (UNLABELLED, generate_prose(rng, 50, "south"), None),
        (FOREIGN, "漢字だけの文章です", None),
        (COPY, rows[7][1], "south"),
        (NEAR_COPY, long_text + " karo", "north"),
        (QUOTING, f"{passage} {unique_text}", "north"),
        (EXCERPT, passage, "north"),
    ]
    input_dir = write_corpus(
        spark, tmp_path / "in", rows, [(n, int(n >= 120)) for n in range(160)]
    )
    packed = corpus_pipeline.run(spark, input_dir, tmp_path / "out").collect()

    remaining_ids = {doc_id for doc_id, _, _ in rows}
    removed_by_stage = [
        {TOXIC, *range(120, 160)},
        {NO_LETTERS, NO_TEXT, FOREIGN},
        {COPY, NEAR_COPY},
        {EXCERPT},
    ]
    for (name, _), expected in zip(corpus_pipeline.PIPELINE_STAGES, removed_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        rows_by_id = {row.doc_id: row for row in stage_df.collect()}
        assert (
            tuple(stage_df.columns) == corpus_pipeline.COLUMNS
            and remaining_ids - set(rows_by_id) == expected
        )
        remaining_ids = set(rows_by_id)
    texts = {
        doc_id: unique_text if doc_id == QUOTING else text
        for doc_id, text, _ in rows
        if doc_id in remaining_ids
    }
    assert {doc_id: (row.text, row.n_chars) for doc_id, row in rows_by_id.items()} == {
        k: (t, len(t)) for k, t in texts.items()
    }
    assert rows_by_id[UNLABELLED].lang == "south"
    assert sorted(row[:4] for row in packed) == [
        piece[:4] for piece in reference_pieces(texts, 2048)
    ]
    assert count_sequences(packed, 2048)


@pytest.mark.parametrize(
    ("number", "n_rows"), [(0, 16), (1, 11), (2, 11), (3, 15), (4, 16)]
)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, number, n_rows):
    _, stage = corpus_pipeline.PIPELINE_STAGES[number]
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    input_dir = write_corpus(
        spark, tmp_path, [*rows, rows[5], (None, "no id at all", None)], [(None, None)]
    )
    conflicting_columns = dict.fromkeys(
        ("toxicity", "language", "component_id", "place", "n_removed", "length"),
        F.lit(1),
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").withColumns(
        conflicting_columns
    )
    assert stage(spark, docs, input_dir).count() == n_rows
    assert stage(spark, docs.filter("doc_id < 0"), input_dir).collect() == []
