"""Order MinHash fingerprints: locality-sensitive hashing for edit distance (Marçais et al., 2019).

A k-mer is a sequence of consecutive words, tagged with its occurrence index so that repeats count.
Each signature slot randomly permutes the tagged k-mers, takes the first few, restores their text
order and hashes the tuple. Two texts match in a slot only if they share these k-mers *and* have
them in the same order, so reordering passages lowers the similarity.

The permutations are rotations of one hash ring, so a single sort serves all slots.
Everything is a row-wise SQL expression, with no Python UDFs and no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.llm.corpus import sanitized_text
from tillwire.operators.frames import with_computed_once

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"

# Each k-mer is packed into a bigint for fast sorting: hash in the high 32 bits, position in the low 32.
_POSITION_MASK = (1 << 32) - 1


def order_minhash(
    docs: DataFrame, kmer_words: int = 5, tuple_size: int = 2, slots: int = 32
) -> DataFrame:
    """Add or replace the ``signature`` column with ``slots`` bigints computed from the full ``text``.

    Texts with the same word sequence have the same signature. A text shorter than a k-mer counts
    as one k-mer, so null, empty and blank texts share a signature. Hashing is row-wise, so
    duplicate rows and rows with null ids are preserved.
    """
    if min(kmer_words, tuple_size, slots) < 1:
        raise ValueError(
            "The k-mer, the tuple and the signature need a size of 1 or more"
        )
    # Temporary names are longer than any input name, so input columns and their partitioning are preserved.
    temp_cols = [
        "_" * max(map(len, docs.columns)) + name
        for name in ("words", "kmers", "by_kmer", "ring")
    ]
    words, kmers, by_kmer, ring = map(F.col, temp_cols)

    def hash_with_occurrence(entry: Column, index: Column) -> Column:
        kmer = _entry_hash(entry)
        is_repeat = _entry_hash(F.get(by_kmer, index - 1)) == kmer
        occurrence = F.when(is_repeat, index - count_below(by_kmer, kmer)).otherwise(0)
        return _pack_entry(F.xxhash64(kmer, occurrence), _entry_position(entry))

    def hash_slot(start: Column) -> Column:
        positions = F.array(
            *(
                _entry_position(ring[(start + offset) % F.size(ring)])
                for offset in range(tuple_size)
            )
        )
        return F.xxhash64(
            F.transform(F.sort_array(positions), lambda place: kmers[place])
        )

    positions = F.sequence(F.lit(0), F.greatest(F.size(words) - kmer_words, F.lit(0)))
    start_hashes = F.array(
        *(F.lit(((2 * slot + 1 - slots) << 31) // slots << 32) for slot in range(slots))
    )
    expressions = (
        F.array_remove(
            F.split(
                F.regexp_replace(sanitized_text(), _UNSPACED_SCRIPT_PATTERN, " $0 "),
                r"\s",
            ),
            "",
        ),
        F.transform(
            positions,
            lambda place: F.xxhash64(
                *(F.get(words, place + i) for i in range(kmer_words))
            ),
        ),
        _sorted_entries(kmers, _pack_entry),
        _sorted_entries(by_kmer, hash_with_occurrence),
        F.transform(
            F.transform(start_hashes, lambda start_hash: count_below(ring, start_hash)),
            hash_slot,
        ),
    )
    for name, expression in zip([*temp_cols, "signature"], expressions):
        docs = with_computed_once(docs, name, expression)
    return docs.drop(*temp_cols)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of slots, from 0 to 1, in which two signatures match."""
    return F.size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    ) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    return F.lower(
        F.array_join(
            F.transform(signature, lambda slot: F.lpad(F.hex(slot), 16, "0")), ""
        )
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        advance,
    )


def _sorted_entries(
    values: Column, make_entry: Callable[[Column, Column], Column]
) -> Column:
    # Spark only uses a primitive sort when the array's element type is non-nullable.
    return F.sort_array(
        F.transform(values, lambda value, i: F.coalesce(make_entry(value, i), F.lit(0)))
    )


def _pack_entry(hashed: Column, place: Column) -> Column:
    return _entry_hash(hashed).bitwiseOR(place)


def _entry_hash(entry: Column) -> Column:
    return entry.bitwiseAND(~_POSITION_MASK)


def _entry_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)
