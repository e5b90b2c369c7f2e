import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_docs_df,
    collect_ordered_by_id,
    create_docs_df_from_texts,
    generate_prose,
)
from tests.support import read_table_rows
from tillwire.llm import jobs, language


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (doc_id, generate_prose(rng, 60, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 12)
    ]
    return [
        *rows,
        rows[0],
        (90, None, "north"),
        (91, "", "silent"),
        (92, "unlabelled words", None),
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return language.train_language_model(
        create_docs_df(spark, examples, ", lang string")
    )


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length of ``text`` in bits, byte by byte, using PPM method C with exclusions."""

    def iter_contexts(text: str):
        padded = b"\xff" * order + text.encode()
        for i in range(order, len(padded)):
            yield [padded[i - length : i] for length in range(order, -1, -1)], padded[i]

    counts = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in iter_contexts(training_text)
    ):
        for context in contexts:
            counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for symbol_counts in filter(None, (counts[context] for context in contexts)):
            total = sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            ) + len(symbol_counts)
            bits -= math.log2(symbol_counts.get(byte, len(symbol_counts)) / total)
            if byte in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("part_size", [37, 1 << 20])
def test_code_lengths_match_reference_ppm(spark, examples, monkeypatch, part_size):
    monkeypatch.setattr(language, "_GRAMS_PER_PART", part_size)
    rng = random.Random(2)
    model = language.train_language_model(
        create_docs_df(spark, examples, ", lang string")
    )
    texts = [generate_prose(rng, 15, lang) for lang in SYLLABLES] + [
        "karo Qxz 🙂 zapé",
        "x",
        "жи llo ull",
    ]
    predictions = collect_ordered_by_id(
        language.identify_languages(create_docs_df_from_texts(spark, texts), model),
        "language",
    )
    for text, prediction in zip(texts, predictions):
        texts_by_lang = {
            lang: [row[1] for row in examples if row[1] and row[2] == lang]
            for lang in SYLLABLES
        }
        bits, lang = min(
            (reference_ppm_bits(texts_by_lang[lang], text, 3), lang)
            for lang in SYLLABLES
        )
        assert (prediction.lang, prediction.bits_per_byte) == (
            lang,
            pytest.approx(bits / len(text.encode())),
        )
    assert [prediction.lang for prediction in predictions[:3]] == list(SYLLABLES)


@pytest.mark.parametrize("max_nodes", [60, 50_000])
def test_context_tree_size_is_bounded_and_probabilities_sum_to_one(
    spark, examples, max_nodes
):
    tree = language.train_language_model(
        create_docs_df(spark, examples, ", lang string"), 3, max_nodes
    )["north"]
    assert len(tree.nodes) <= 4 * max_nodes
    for context in (b" ka", b"ull", b"qqv", b"\xff\xff\xff"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_ordered_by_id(
        language.identify_languages(
            create_docs_df_from_texts(spark, EDGE_CASE_TEXTS), model
        ),
        "language",
    )
    for text, prediction in zip(EDGE_CASE_TEXTS, predictions):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0 <= prediction.score <= 1
        else:
            assert prediction == ("und", 0.0, None)
    assert predictions[EDGE_CASE_TEXTS.index("漢字だけの文章です")].score < 0.01


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(3)
    docs = create_docs_df_from_texts(
        spark,
        [
            generate_prose(rng, 2000, "north") * 60
            + generate_prose(rng, 2000, "south") * 200
        ],
    )
    assert language.identify_languages(docs, model).first().language.lang == "south"


def test_language_ties_are_broken_alphabetically(spark):
    docs = create_docs_df(
        spark, [(1, "same old words", "b"), (2, "same old words", "a")], ", lang string"
    )
    prediction = (
        language.identify_languages(docs, language.train_language_model(docs))
        .first()
        .language
    )
    assert (prediction.lang, prediction.score) == ("a", pytest.approx(0.5))


def test_language_is_undetermined_without_training_data(spark):
    docs = create_docs_df(spark, [(1, "some words", None)], ", lang string")
    assert (
        language.train_language_model(docs.limit(0))
        == language.train_language_model(docs)
        == {}
    )
    assert language.identify_languages(docs, {}).first().language.lang == "und"


def test_rejects_model_too_large_to_broadcast(spark, examples):
    with pytest.raises(ValueError, match="languages"):
        language.train_language_model(
            create_docs_df(spark, examples, ", lang string"), max_nodes=5_000_000
        )


def test_identifies_languages_of_held_out_sample_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    rows = jobs.identify_document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert min(row.score for row in rows if row.lang_pred != "und") > 0.3
