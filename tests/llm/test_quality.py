import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df_from_texts,
    generate_prose,
    words,
)
from tests.support import read_table_rows
from tillwire.llm import jobs, quality
from tillwire.llm.descent import sigmoid

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(rng: random.Random, n_lines: int) -> str:
    """Generate deliberately corrupted synthetic text for these tests."""
    corrupt = rng.choice(
        [
            " | ".join,
            lambda line: "!! ".join(line).upper(),
            lambda line: f"{line[0]} " * 30,
        ]
    )
    return "\n".join(corrupt(words(rng, 30)) for _ in range(n_lines))


def compute_path_scores(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    paths = product((0, 1), repeat=len(emissions))
    return {
        path: emissions @ path + sum(transitions[step] for step in pairwise(path))
        for path in paths
    }


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 150) if n % 2 else generate_low_quality_text(rng, 5)
        for n in range(120)
    ]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(122)] + [(None, 1), (3, None)], LABELS_SCHEMA
    )
    return quality.train_quality_model(
        create_docs_df_from_texts(spark, [*texts, None, ""]), labels
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 7, 9])
    emissions = 2 * rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    marginals = sigmoid(
        emissions + sum(quality.forward_backward(emissions, bounds, transitions))
    )
    for start, end in pairwise(bounds):
        scores = compute_path_scores(emissions[start:end], transitions)
        expected = np.average(
            list(scores), axis=0, weights=np.exp(list(scores.values()))
        )
        assert marginals[start:end] == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 4, 5, 8])
    features = rng.normal(size=(8, 2))
    labels = rng.integers(2, size=8)
    shapes = {"features": (3, 2), "bias": 1, "transitions": (2, 2)}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}

    def compute_loss() -> float:
        emissions = quality._emission_scores(weights, features, bounds)
        total = 0.0
        for start, end in pairwise(bounds):
            scores = compute_path_scores(emissions[start:end], weights["transitions"])
            total += (
                np.logaddexp.reduce(list(scores.values()))
                - scores[tuple(labels[start:end])]
            )
        return (
            total / len(labels)
            + quality._WEIGHT_DECAY * (weights["features"] ** 2).sum() / 2
        )

    gradients = quality._gradients(weights, features, labels, bounds)
    base_loss = compute_loss()
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            assert gradients[name][index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            )
            values[index] -= 1e-7


def test_mixed_quality_document_is_scored_per_line(spark, model):
    rng = random.Random(2)
    text = "\n".join(
        [
            generate_prose(rng, 120),
            generate_low_quality_text(rng, 4),
            generate_prose(rng, 90),
        ]
    )
    result = (
        quality.score_quality(create_docs_df_from_texts(spark, [text]), model)
        .first()
        .quality
    )
    assert [line_score > 0.5 for line_score in result.lines] == [True] * 4 + [
        False
    ] * 4 + [True] * 3
    assert result.score == pytest.approx(
        np.average(result.lines, weights=list(map(len, text.split("\n"))))
    )


def test_scores_edge_case_and_long_texts(spark, model):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000) + "\n" + generate_low_quality_text(rng, 9000),
    ]
    results = collect_ordered_by_id(
        quality.score_quality(
            create_docs_df_from_texts(spark, texts).repartition(15), model
        ),
        "quality",
    )
    assert [len(result.lines) for result in results] == [
        (text or "").count("\n") + 1 for text in texts
    ]
    assert all(0 <= result.score <= 1 for result in results)
    assert (
        results[0].score == results[1].score == results[3].score == 0
        and results[-1].score < 0.3
    )


def test_empty_training_set_gives_neutral_scores(spark):
    docs = create_docs_df_from_texts(spark, ["some\nwords"])
    untrained_model = quality.train_quality_model(
        docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert quality.score_quality(docs, untrained_model).first().quality == (
        0.5,
        [0.5, 0.5],
    )


def test_held_out_sample_documents_are_classified(spark, sample):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    rows = jobs.score_document_quality(spark, sample).collect()
    assert len(rows) == len(read_table_rows(sample, "documents"))
    assert (
        np.mean(
            [
                r.predicted == labels_by_id[r.doc_id]
                for r in rows
                if r.held_out and r.doc_id in labels_by_id
            ]
        )
        > 0.95
    )
