import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_docs_df_from_texts,
    reference_connected_components,
    words,
)
from tests.support import read_table_rows
from tillwire.llm import jobs
from tillwire.llm.components import connected_components
from tillwire.llm.simhash import Pigeonring, simhash_components


def plain_simhash(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_near_duplicates(
    texts: dict[int, str | None], max_distance: int = 3
) -> list[tuple]:
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    )


def collect_unsigned_fingerprints(result_df) -> list[tuple]:
    return sorted(
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in result_df.collect()
    )


@pytest.mark.parametrize("distance", range(5))
def test_pigeonring_has_no_false_negatives_within_max_distance(distance):
    ring = Pigeonring(distance)
    bit_flips = (
        bits
        for count in range(distance + 1)
        for bits in combinations([1 << n for n in range(64)], count)
    )
    differences = np.fromiter(map(sum, bit_flips), np.uint64)
    matched = np.zeros(len(differences), bool)
    for start in range(ring.size):
        candidates = ring.within_budget(differences, np.full(len(differences), start))
        for mask in ring.key_masks(start):
            matched[candidates] |= differences[candidates] & np.uint64(mask) == 0
    assert matched.all()


def test_chains_prune_nearly_all_pairs_that_share_only_a_segment():
    ring = Pigeonring(3)
    differences = np.random.default_rng(0).integers(
        1 << 48, size=10_000, dtype=np.uint64
    ) << np.uint64(16)
    assert len(ring.within_budget(differences, np.zeros(10_000, int))) < 3
    assert [mask.bit_count() for mask in ring.key_masks(2)] == [32] * 5


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(3, 2048), (3, 4), (6, 16), (0, 16)]
)
def test_components_match_brute_force(spark, conf, distance, tile_size):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    rng = random.Random(distance)
    mutated_words = words(rng, 300)
    texts = [*EDGE_CASE_TEXTS, "TWO\twords\n", " ".join(words(rng, 200_000))]
    for _ in range(150):
        mutated_words[rng.randrange(300)] = words(rng, 1)[0]
        texts += [" ".join(mutated_words)] * rng.randint(1, 2)
    rng.shuffle(texts)
    result_df = simhash_components(
        create_docs_df_from_texts(spark, texts),
        max_distance=distance,
        tile_size=tile_size,
    )
    assert collect_unsigned_fingerprints(result_df) == brute_force_near_duplicates(
        dict(enumerate(texts)), distance
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b c", 0, 0),
        (7, "a b c", 0, 0),
        (7, "a b c", 0, 0),
        (-2, "A B C", 0, 0),
        (9, None, 0, 0),
    ]
    docs = create_docs_df(spark, rows, ", fingerprint int, component_id int")
    assert collect_unsigned_fingerprints(
        simhash_components(docs)
    ) == brute_force_near_duplicates({7: "a b c", -2: "A B C", 9: None})
    assert simhash_components(docs.limit(0)).collect() == []


def test_components_span_partitions(spark, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1400), 400)
    edges = (
        [(n, n + 1) for n in range(300)]
        + list(zip(shuffled, shuffled[1:]))
        + [(5000, 5000)]
    )
    edges += [(2999, leaf) for leaf in range(2000, 2999)] + [
        tuple(rng.sample(range(-300, 0), 2)) for _ in range(200)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, parent bigint")
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_job_matches_brute_force_on_sample_documents(spark, sample):
    expected = brute_force_near_duplicates(
        {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    )
    actual = sorted(jobs.simhash_near_duplicates(spark, sample).collect())
    assert actual == [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    ]
