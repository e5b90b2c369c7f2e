import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_ordered_by_id,
    create_docs_df_from_texts,
    generate_prose,
    insert_insults,
    words,
)
from tests.support import read_table_rows
from tillwire.llm import corpus, jobs, recurrent, toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        (
            insert_insults(rng, generate_prose(rng, 120))
            if n % 4 == 0
            else generate_prose(rng, 120)
        )
        for n in range(240)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(243)], LABELS_SCHEMA
    )
    return toxicity.train_toxicity_model(
        create_docs_df_from_texts(spark, [*texts, None, "", "?!"]), labels, steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=param.shape)
        for name, param in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 2, 1]
    d_logits = rng.normal(size=3)
    d_weights, d_inputs = recurrent.BiGRUPass(weights, inputs, mask).gradients(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            outputs = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                outputs.append(
                    recurrent.BiGRUPass(weights, inputs, mask).logits @ d_logits
                )
            assert gradient[index] == pytest.approx(
                (outputs[0] - outputs[1]) / 2e-6, abs=1e-6
            )


def test_logits_ignore_padding_but_depend_on_word_order():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=param.shape)
        for name, param in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(6, 1, 3))
    mask = np.arange(6)[:, None] < 4
    padded = recurrent.BiGRUPass(weights, inputs, mask)
    unpadded = recurrent.BiGRUPass(weights, inputs[:4], mask[:4])
    assert padded.logits == pytest.approx(unpadded.logits)
    assert recurrent.BiGRUPass(
        weights, inputs[3::-1], mask[:4]
    ).logits != pytest.approx(unpadded.logits)


def test_detects_unseen_insult_variants_at_any_position(spark, model):
    rng = random.Random(2)
    clean_words = words(rng, 300)
    insults = ["GROBNIKxyz,", "fleazoqq!"]
    texts = [
        " ".join(clean_words[:i] + insults + clean_words[i:])
        for i in (0, 47, 63, 64, 150, 300)
    ]
    texts += [
        generate_prose(rng, 5000) * 80 + " " + " ".join(insults),
        " ".join(clean_words),
        generate_prose(rng, 20_000),
    ]
    results = collect_ordered_by_id(
        toxicity.score_toxicity(create_docs_df_from_texts(spark, texts), model),
        "toxicity",
    )
    assert [result.score >= 0.5 for result in results] == [True] * 7 + [False] * 2


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    docs = create_docs_df_from_texts(spark, EDGE_CASE_TEXTS)
    coalesced, repartitioned = (
        collect_ordered_by_id(toxicity.score_toxicity(df, model), "toxicity")
        for df in (
            docs.coalesce(1),
            docs.repartitionByRange(len(EDGE_CASE_TEXTS), "doc_id"),
        )
    )
    assert coalesced[:4] == [(0.0, None)] * 4
    assert all(0 <= result.score < 0.5 for result in coalesced)
    assert [result.score for result in repartitioned] == pytest.approx(
        [result.score for result in coalesced], abs=1e-6
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, 0), (1, None), (2, 1), (None, 1), (77, 1)]]
)
def test_scores_are_zero_when_a_class_has_no_training_text(spark, labels):
    docs = create_docs_df_from_texts(spark, ["some words", "other words", None])
    untrained_model = toxicity.train_toxicity_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert collect_ordered_by_id(
        toxicity.score_toxicity(docs, untrained_model), "toxicity.score"
    ) == [0, 0, 0]


def test_labelled_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    rows = [(n, f"{n:03d}" * (200 if n % 10 == 0 else 3)) for n in range(100)]
    docs = create_docs_df(spark, rows + rows[:20])
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(100)] + [(1, 0), (2, 7)], LABELS_SCHEMA
    )
    texts, sampled_labels = corpus.collect_labelled_sample(
        docs, labels, "toxic", 30, 200
    )
    assert {len(text) for text in texts.to_pylist()} == {9} and np.bincount(
        sampled_labels
    ).max() == 200 // 9
    assert [int(text[:3]) % 2 for text in texts.to_pylist()] == sampled_labels.tolist()
    assert (
        corpus.collect_labelled_sample(
            docs.repartition(7), labels.repartition(3), "toxic", 30, 200
        )[0]
        == texts
    )
    assert np.bincount(
        corpus.collect_labelled_sample(docs, labels, "toxic", 5, 10_000)[1]
    ).tolist() == [5, 5]


def test_held_out_sample_documents_are_ranked_correctly(spark, sample):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample, "labels")
    }
    rows = jobs.score_document_toxicity(spark, sample).collect()
    assert len(rows) == len(read_table_rows(sample, "documents"))
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    clean_scores, toxic_scores = (
        np.array(
            [
                r.score
                for r in rows
                if r.held_out and labels_by_id.get(r.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9 and (
        clean_scores >= 0.5
    ).mean() < 0.08
