import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df_from_texts,
    split_words,
    words,
)
from tillwire.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    order_minhash,
)


def spark_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's xxhash64, which uses the hash of each value as the seed for the next."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest


def reference_signature(
    tokens: list[str], k: int, tuple_size: int, n_slots: int
) -> list[int]:
    """Compute an Order MinHash signature naively, sorting all (k-mer, occurrence) hashes for each slot."""
    kmers = [
        spark_xxhash64(*map(str.encode, tokens[i : i + k]))
        for i in range(max(len(tokens) - k, 0) + 1)
    ]
    counts, occurrence_hashes = Counter(), []
    for kmer in (kmer_hash >> 32 << 32 for kmer_hash in kmers):
        occurrence_hashes.append(
            spark_xxhash64(
                kmer.to_bytes(8, "little"), counts[kmer].to_bytes(4, "little")
            )
            >> 32
        )
        counts[kmer] += 1
    signature = []
    for slot in range(n_slots):
        origin = (2 * slot + 1 - n_slots) * 2**31 // n_slots
        sorted_indices = sorted(
            range(len(kmers)), key=lambda i: (occurrence_hashes[i] - origin) % 2**32
        )
        selected_indices = sorted((sorted_indices * tuple_size)[:tuple_size])
        signature.append(
            spark_xxhash64(*(kmers[i].to_bytes(8, "little") for i in selected_indices))
        )
    return signature


def compute_similarity_to_first(
    spark, texts: list[str], **minhash_kwargs
) -> list[float]:
    signatures_df = order_minhash(
        create_docs_df_from_texts(spark, texts), slots=256, **minhash_kwargs
    )
    first_signature = F.lit(collect_ordered_by_id(signatures_df, "signature")[0]).cast(
        "array<bigint>"
    )
    return collect_ordered_by_id(
        signatures_df.withColumn(
            "near", signature_similarity(F.col("signature"), first_signature)
        ),
        "near",
    )


@pytest.mark.parametrize("settings", [(5, 2, 32), (1, 3, 7), (2, 1, 1)])
def test_signatures_match_reference_implementation(spark, settings):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "la di " * 200 + "la " * 77,
        " ".join(words(rng, 6)),
        " ".join(words(rng, 30_000)),
    ]
    signatures = collect_ordered_by_id(
        order_minhash(create_docs_df_from_texts(spark, texts), *settings), "signature"
    )
    for text, signature in zip(texts, signatures):
        tokens = list(text) if text == "漢字だけの文章です" else split_words(text)
        assert [slot % 2**64 for slot in signature] == reference_signature(
            tokens, *settings
        )


def test_similarity_decreases_with_edit_distance(spark):
    original = words(random.Random(2), 4000)
    variants = [
        [word for i, word in enumerate(original) if (i + 1) % interval]
        for interval in (9999, 200, 40, 12, 3)
    ]
    similarities = compute_similarity_to_first(
        spark, [" ".join(variant) for variant in variants]
    )
    assert (
        similarities == sorted(set(similarities), reverse=True)
        and similarities[0] == 1
        and similarities[-1] < 0.01
    )


def test_order_minhash_is_sensitive_to_order_and_repetition(spark):
    rng = random.Random(3)
    passages = [" ".join(words(rng, 500)) for _ in range(10)]
    texts = [" ".join(passages), " ".join(reversed(passages)), " ".join(passages * 4)]
    _, reordered_similarity, repeated_similarity = compute_similarity_to_first(
        spark, texts
    )
    assert reordered_similarity < 0.25 and repeated_similarity < 0.25
    assert compute_similarity_to_first(spark, texts, tuple_size=1)[1] > 0.9


def test_plan_is_single_pass_without_python_udfs_or_shuffles(spark, capsys):
    hex_df = order_minhash(create_docs_df_from_texts(spark, ["some words"])).select(
        signature_to_hex(F.col("signature"))
    )
    hex_df.explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("split(") == 1
    )
    assert re.fullmatch("[0-9a-f]{512}", hex_df.first()[0])
