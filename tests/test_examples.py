"""Test balancing, splitting, augmentation and encoding against Python references and invariants."""

import json
import math
import string
import unicodedata
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.support import read_csv_records, add_row_ids, read_table_rows, write_tables
from tillwire.functions.labels import CLEANED_SENTIMENTS, SENTIMENTS
from tillwire.functions.stock_terms import FINANCE_TERMS
from tillwire.functions.text import CLEANED_FIELDS
from tillwire.operators import sampling
from tillwire.plans import examples


def training_text(article: dict) -> str:
    title, description, content = (
        article[f] or "" for f in ("title", "description", "content")
    )
    return " ".join(
        filter(None, [title.strip(), description.strip(), *content.split()[:150]])
    )


def join_cleaned_fields(article: dict) -> str:
    return " ".join(article[field] or "" for field in CLEANED_FIELDS)


def read_articles_by_id(data_dir: str, table: str) -> dict[int, dict]:
    return {row["article_id"]: row for row in read_table_rows(data_dir, table)}


def read_valid_articles(data_dir: str) -> dict[int, tuple[int, str]]:
    return {
        article_id: (
            SENTIMENTS.index(article["stock_sentiment"]),
            training_text(article),
        )
        for article_id, article in read_articles_by_id(
            data_dir, "labelled_news"
        ).items()
        if article["stock_sentiment"] in SENTIMENTS and len(training_text(article)) > 10
    }


def allocate_stratified_counts(counts: Counter, fraction: Fraction) -> Counter:
    total = counts.total()
    quota = math.ceil(fraction * total)
    allocated = Counter({label: quota * n // total for label, n in counts.items()})
    ranked = sorted(counts, key=lambda label: (-(quota * counts[label] % total), label))
    return allocated + Counter(ranked[: quota - allocated.total()])


def expected_augmented_counts(counts: Counter) -> Counter:
    target_count = max(counts.values()) // 2
    return counts | Counter(
        {label: min(target_count, 3 * counts[label]) for label in (0, 2)}
    )


def count_labels(rows, *splits: str) -> Counter:
    return Counter(row.label for row in rows if not splits or row.split in splits)


def assert_train_val_test_split(rows):
    holdout_counts = allocate_stratified_counts(count_labels(rows), Fraction(1, 4))
    assert count_labels(rows, "validation", "test") == holdout_counts
    assert count_labels(rows, "test") == allocate_stratified_counts(
        holdout_counts, Fraction(3, 10)
    )
    assert count_labels(rows, "train") == count_labels(rows) - holdout_counts


def assert_originals_and_copies(rows, valid_articles):
    originals = [row for row in rows if not row.augmented]
    assert len(originals) == len(valid_articles)
    assert {
        row.article_id: (row.label, row.training_text) for row in originals
    } == valid_articles
    for row in rows:
        label, source = valid_articles[row.article_id]
        words, source_words = row.training_text.split(), source.split()
        assert row.label == label and sorted(words) == sorted(source_words)
        assert sum(a != b for a, b in zip(words, source_words)) <= 4
        if row.augmented:
            assert row.training_text == (" ".join(words) if len(words) >= 3 else source)


def is_ideograph(character: str) -> bool:
    return unicodedata.name(character, "").startswith("CJK UNIFIED IDEOGRAPH")


def reference_wordpiece_ids(text: str, vocab: dict[str, int]) -> list[int]:
    category = unicodedata.category
    text = "".join(c for c in text if c in "\t\r\n" or category(c) not in ("Cc", "Cf"))
    spaced_chars = (
        (
            f" {c} "
            if c in string.punctuation or category(c)[0] == "P" or is_ideograph(c)
            else c
        )
        for c in unicodedata.normalize("NFD", text.lower())
        if category(c) != "Mn"
    )

    def tokenize_word(word: str, prefix: str) -> list[int] | None:
        for end in range(len(word), 0, -1):
            if prefix + word[:end] in vocab:
                suffix_ids = tokenize_word(word[end:], "##") if word[end:] else []
                return (
                    None
                    if suffix_ids is None
                    else [vocab[prefix + word[:end]], *suffix_ids]
                )
        return None

    words = "".join(spaced_chars).split()
    return [
        token_id
        for word in words
        for token_id in (len(word) <= 100 and tokenize_word(word, "")) or [100]
    ]


def vocabulary(data_dir: str) -> dict[str, int]:
    return {
        row["piece"]: row["code"] for row in read_table_rows(data_dir, "subword_vocab")
    }


def test_shuffle_is_permutation_uncorrelated_with_ids(spark, sample):
    positions = [
        row.position
        for row in sorted(examples.shuffle_examples(spark, sample).collect())
    ]
    n = len(read_articles_by_id(sample, "cleaned_news"))
    assert sorted(positions) == list(range(n))
    assert abs(np.corrcoef(positions, range(n))[0, 1]) < 4 / math.sqrt(n)
    reseeded = sorted(examples.shuffle_examples(spark, sample, seed=1).collect())
    assert abs(
        np.corrcoef(positions, [row.position for row in reseeded])[0, 1]
    ) < 4 / math.sqrt(n)


def test_split_and_shuffle_are_exact_with_large_buckets(spark):
    df = spark.range(200_003).selectExpr(
        "id", "int(IF(id % 10 < 9, 1, id % 3)) AS label"
    )
    splits = sampling.stratified_split(df, "label", (0, 1, 2), ["id"], 0.25, 0.3)
    assert_train_val_test_split(splits.rows.select("label", "split").collect())
    positions = sampling.shuffle(df, ["id"]).toArrow()["position"].to_numpy()
    assert np.array_equal(np.sort(positions), np.arange(200_003))


def test_balancing_keeps_minority_classes_and_undersamples_neutral(
    spark, tables, tmp_path
):
    rows = examples.balance_news(spark, tables, tmp_path).collect()
    labelled = [
        a
        for a in read_table_rows(tables, "cleaned_news")
        if a["sentiment"] in CLEANED_SENTIMENTS
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        (a["article_id"], a["sentiment"]) for a in labelled
    )
    sampled = sorted(
        (row for row in rows if row.position is not None), key=lambda row: row.position
    )
    counts = Counter(row.sentiment for row in sampled)
    assert counts == {**Counter(row.sentiment for row in rows), "neutral": 80}
    assert [row.position for row in sampled] == list(range(len(sampled)))
    for row in rows:
        assert row.label == CLEANED_SENTIMENTS.index(row.sentiment)
        assert row.class_weight == pytest.approx(
            len(sampled) / (3 * counts[row.sentiment])
        )

    written = read_csv_records(tmp_path / "balanced.csv", "utf-8-sig")
    assert [int(record["article_id"]) for record in written] == [
        row.article_id for row in sampled
    ]
    assert list(written[0]) == ["article_id", *CLEANED_FIELDS, "sentiment", "label"]
    for path in (tmp_path / "balanced.csv").glob("*.csv"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbfarticle_id,")


def test_balancing_raises_on_too_few_neutral_articles(spark, awkward):
    with pytest.raises(ValueError, match="Cannot draw 500 'neutral' rows"):
        examples.balance_news(spark, awkward, n_neutral=500)


def test_weighted_examples_use_stratified_80_20_split(spark, tables, tmp_path):
    rows = examples.prepare_weighted_examples(spark, tables, tmp_path).collect()
    articles = read_articles_by_id(tables, "cleaned_news")
    assert len(rows) == sum(
        a["sentiment"] in CLEANED_SENTIMENTS for a in articles.values()
    )
    assert count_labels(rows, "validation") == allocate_stratified_counts(
        count_labels(rows), Fraction(1, 5)
    )
    train_counts = count_labels(rows, "train")
    for row in rows:
        assert row.text == join_cleaned_fields(articles[row.article_id])
        assert CLEANED_SENTIMENTS[row.label] == articles[row.article_id]["sentiment"]
        assert row.class_weight == pytest.approx(
            train_counts.total() / (3 * train_counts[row.label])
        )
    assert (tmp_path / "examples" / "split=validation").is_dir()


def test_labels_and_weights_use_observed_classes(spark, tmp_path):
    articles = add_row_ids(
        [("a", None, None, "positive"), (None, None, None, "negative")]
    )
    df = examples.prepare_weighted_examples(
        spark, write_tables(tmp_path, cleaned_news=articles)
    )
    assert sorted(df.collect()) == [
        (1, "a  ", 1, "train", 1.0),
        (2, "  ", 0, "validation", None),
    ]


def test_augmentation_before_split(spark, tables, tmp_path, caplog):
    rows = examples.prepare_augmented_examples(spark, tables, tmp_path).collect()
    valid_articles = read_valid_articles(tables)
    assert_originals_and_copies(rows, valid_articles)
    assert count_labels(rows) == expected_augmented_counts(
        Counter(label for label, _ in valid_articles.values())
    )
    assert_train_val_test_split(rows)
    assert "imbalanced" in caplog.text
    assert sum(
        json.loads((tmp_path / "summary.json").read_text())["after"].values()
    ) == len(rows)


def test_augmentation_after_split_only_affects_train(spark, tables):
    rows = examples.split_then_augment(spark, tables).collect()
    originals = [row for row in rows if not row.augmented]
    assert_originals_and_copies(rows, read_valid_articles(tables))
    assert_train_val_test_split(originals)
    assert count_labels(rows, "train") == expected_augmented_counts(
        count_labels(originals, "train")
    )
    augmented_ids = {row.article_id for row in rows if row.augmented}
    assert {row.split for row in rows if row.article_id in augmented_ids} == {"train"}


def test_augmentation_samples_uniformly_with_replacement(spark, tmp_path):
    labels = ["Negative"] * 2000 + ["Neutral"] * 12_000
    articles = add_row_ids(
        ("one two three four", None, None, None, None, label) for label in labels
    )
    data = write_tables(tmp_path, labelled_news=articles)
    augmented = (
        examples.prepare_augmented_examples(spark, data, method="insert")
        .filter("augmented")
        .collect()
    )
    assert len(augmented) == 4000 and {
        len(row.training_text.split()) for row in augmented
    } == {5}
    unsampled_fraction = 1 - len({row.article_id for row in augmented}) / 2000
    assert unsampled_fraction == pytest.approx(math.exp(-2), abs=0.03)


@pytest.mark.parametrize(
    "job",
    [
        examples.balance_news,
        examples.prepare_weighted_examples,
        examples.prepare_augmented_examples,
        examples.split_then_augment,
        examples.shuffle_examples,
        examples.swap_words,
        examples.insert_finance_term,
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, awkward, tmp_path, conf, job
):
    expected = sorted(map(repr, job(spark, awkward).collect()))
    reversed_tables = {
        name: [tuple(row.values()) for row in reversed(read_table_rows(awkward, name))]
        for name in ("labelled_news", "cleaned_news")
    }
    conf("spark.sql.shuffle.partitions", 5)
    conf("spark.sql.adaptive.enabled", False)
    assert (
        sorted(
            map(repr, job(spark, write_tables(tmp_path, **reversed_tables)).collect())
        )
        == expected
    )


def test_word_swaps_match_recorded_positions(spark, tables):
    articles = read_articles_by_id(tables, "labelled_news")
    rows = examples.swap_words(spark, tables).collect()
    assert len(rows) == len(articles)
    for row in rows:
        text = training_text(articles[row.article_id])
        words = text.split()
        assert (row.training_text, row.n_words) == (text, len(words))
        assert len(set(row.positions)) == len(row.positions) == min(2, len(words) // 3)
        for position in row.positions:
            assert 0 <= position < len(words)
            words[position : position + 2] = words[position : position + 2][::-1]
        assert row.swapped_text == (" ".join(words) if row.positions else text)
    relative_positions = [
        (position + 0.5) / row.n_words for row in rows for position in row.positions
    ]
    assert np.mean(relative_positions) == pytest.approx(
        0.5, abs=1.2 / math.sqrt(len(relative_positions))
    )


def test_term_insertions_match_recorded_positions(spark, tables):
    articles = read_articles_by_id(tables, "labelled_news")
    rows = examples.insert_finance_term(spark, tables).collect()
    assert len(rows) == len(articles) and {row.term for row in rows} == {
        *FINANCE_TERMS,
        None,
    }
    for row in rows:
        words = training_text(articles[row.article_id]).split()
        assert row.n_words == len(words)
        if len(words) > 3:
            assert 0 <= row.gap <= len(words)
            words.insert(row.gap, row.term)
        else:
            assert (row.term, row.gap) == (None, None)
        assert row.new_text == " ".join(words)


def test_subword_ids_match_reference_wordpiece(spark, tables):
    vocab, expected = vocabulary(tables), []
    for article_id, article in read_articles_by_id(tables, "labelled_news").items():
        token_ids = reference_wordpiece_ids(training_text(article), vocab)
        expected.append((article_id, len(token_ids), [101, *token_ids[:126], 102]))
    assert sorted(examples.encode_subwords(spark, tables).collect()) == sorted(expected)


def test_padding_and_attention_masks(spark, tables):
    vocab, expected = vocabulary(tables), []
    for article_id, article in read_articles_by_id(tables, "cleaned_news").items():
        ids = [
            101,
            *reference_wordpiece_ids(join_cleaned_fields(article), vocab)[:62],
            102,
        ]
        padding = [0] * (64 - len(ids))
        expected.append((article_id, ids + padding, [1] * len(ids) + padding))
    assert sorted(examples.pad_and_mask(spark, tables).collect()) == sorted(expected)


def test_pads_to_longest_sequence(spark, tmp_path):
    data = write_tables(
        tmp_path, cleaned_news=[(1, "a b"), (2, None)], subword_vocab=[("a", 5)]
    )
    assert sorted(examples.pad_and_mask(spark, data).collect()) == [
        (1, [101, 5, 100, 102], [1, 1, 1, 1]),
        (2, [101, 102, 0, 0], [1, 1, 0, 0]),
    ]


def test_encoded_splits_match_augmented_examples_padded_per_split(spark, small_sample):
    vocab = vocabulary(small_sample)
    expected = [
        (
            *row[:3],
            row.split,
            [101, *reference_wordpiece_ids(row.training_text, vocab), 102],
        )
        for row in examples.prepare_augmented_examples(spark, small_sample).collect()
    ]
    rows = examples.export_encoded_splits(
        spark, small_sample, max_length=2000
    ).collect()
    assert sorted(
        (*row[:4], row.input_ids[: sum(row.attention_mask)]) for row in rows
    ) == sorted(expected)
    for row in rows:
        assert len(row.input_ids) == max(
            len(ids) for *_, split, ids in expected if split == row.split
        )
