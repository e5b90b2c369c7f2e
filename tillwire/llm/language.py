"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts of all lengths up to a maximum order. A byte is encoded
in the longest context in which it was observed. Each longer context adds an escape cost (method C)
and excludes the bytes it would have predicted. The statistics are frozen after training, so a text
has an exact code length under each language, and the language with the shortest code is predicted.

A tree node is a context and its next byte packed into one integer: a leading 1 bit, the context
bytes, then the next byte. Dropping the lowest eight bits gives the context.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwire.llm.arrays import (
    offsets_to_row_indices,
    reduce_rows,
    find_run_offsets,
    texts_to_buffers,
)
from tillwire.llm.corpus import apply_text_udf, sanitized_text
from tillwire.operators.frames import collect_if_small
from tillwire.sources.storage import materialize

UNDETERMINED = "und"
# Bytes unseen in a language cost more than this, while text full of numbers and keys costs less.
UNKNOWN_BITS_PER_BYTE = 12
MAX_ORDER = 5
MAX_MODEL_NODES = 20_000_000

# This byte never occurs in valid UTF-8, so it can pad the contexts at the start of a text.
_BEFORE_TEXT = 0xFF
_GRAMS_PER_PART = 2 << 20


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language: sorted nodes and contexts, with their hit and escape costs in bits."""

    order: int
    nodes: np.ndarray
    hit_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls,
        order: int,
        nodes: np.ndarray,
        counts: np.ndarray,
        context_totals: np.ndarray,
    ):
        """Build a tree from each node's count and context total. Pruned counts add to the escape probability."""
        offsets = find_run_offsets(nodes >> 8)
        probs = counts / (
            context_totals + np.diff(offsets)[offsets_to_row_indices(offsets)]
        )
        lower_order_probs = np.full(len(nodes), 1 / 256)
        for length in range(1, order + 1):
            level_mask = nodes >> 8 * (length + 1) == 1
            lower_order_probs[level_mask] = probs[
                np.searchsorted(nodes, _node_keys(nodes[level_mask], length - 1))
            ]
        escape_probs = 1 - reduce_rows(np.add, probs, offsets)
        remaining_mass = 1 - reduce_rows(np.add, lower_order_probs, offsets)
        return cls(
            order,
            nodes,
            -np.log2(probs),
            nodes[offsets[:-1]] >> 8,
            np.log2(remaining_mass / escape_probs),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        unmatched = np.arange(len(ngrams))
        for length in range(self.order, -1, -1):
            nodes = _node_keys(ngrams[unmatched], length)
            hit, cost = _lookup_sorted(self.nodes, self.hit_bits, nodes)
            bits[unmatched] += cost
            unmatched = unmatched[~hit]
            bits[unmatched] += _lookup_sorted(
                self.contexts, self.escape_bits, nodes[~hit] >> 8
            )[1]
        bits[unmatched] += 8
        return bits


def train_language_model(
    docs: DataFrame, order: int = 3, max_nodes: int = 50_000
) -> dict[str, ContextTree]:
    """Train one context tree per ``lang`` from the byte n-gram counts of ``text``.

    Counts are pre-aggregated before the shuffle, so a dominant language does not become a hot key.
    Nodes that account for less than ``1 / max_nodes`` of a language's bytes are pruned. This caps
    each tree at ``max_nodes`` per order regardless of corpus size, and rare bytes back off to shorter
    contexts. Rows with a null language or null or empty text are ignored; duplicate rows are counted
    each time. The model is empty if there are no usable rows.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
    examples = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    ngrams = examples.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram bigint, count bigint"
    )
    suffixes = [
        F.col("gram") % (256 << 8 * length) + (256 << 8 * length)
        for length in range(order + 1)
    ]
    counts = materialize(
        ngrams.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("node", F.explode(F.array(*suffixes)))
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "total",
            F.sum("count").over(Window.partitionBy("lang", F.shiftright("node", 8))),
        )
    )
    max_languages = MAX_MODEL_NODES // (256 + order * max_nodes)
    language_sizes = collect_if_small(
        counts.groupBy("lang").agg(F.max("total")), max_languages
    )
    if language_sizes is None:
        raise ValueError(
            f"More than {max_languages} languages need a smaller max_nodes or order"
        )
    if not language_sizes:
        return {}
    language_size = F.create_map(
        *(F.lit(value) for row in language_sizes for value in row)
    )[F.col("lang")]
    frequent_nodes = (
        counts.filter(F.col("count") >= language_size / max_nodes)
        .toArrow()
        .sort_by("node")
    )

    def build_tree(language: str) -> ContextTree:
        language_nodes = frequent_nodes.filter(pc.field("lang") == language)
        return ContextTree.from_counts(
            order,
            *(language_nodes[name].to_numpy() for name in ("node", "count", "total")),
        )

    return {
        language: build_tree(language)
        for language in sorted(frequent_nodes["lang"].unique().to_pylist())
    }


def identify_languages(docs: DataFrame, model: Mapping[str, ContextTree]) -> DataFrame:
    """Add or replace the ``language`` struct column with a prediction for the full ``text``.

    ``lang`` is the language with the shortest code, with ties broken by sort order, and
    ``bits_per_byte`` is that code's rate. ``score`` is its posterior probability among all languages
    plus a fixed-rate unknown language, so it is near 0 for an unseen script. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model is empty. Scoring is
    row-wise, so duplicate rows and rows with null ids are preserved.
    """
    schema = "struct<lang: string, score: double, bits_per_byte: double>"
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(schema)
    if not model:
        return docs.withColumn("language", undetermined)
    prediction = apply_text_udf(lambda: partial(_predict_language, dict(model)), schema)
    return docs.withColumn(
        "language", F.when(has_letter(), prediction).otherwise(undetermined)
    )


def has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: dict[str, ContextTree], texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(model), len(texts)))
    for ngrams, offsets in _iter_ngrams(
        texts, max(tree.order for tree in model.values())
    ):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams, indices = (
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy().astype(np.intp),
        )
        bits += [
            reduce_rows(np.add, tree.code_lengths(unique_ngrams)[indices], offsets)
            for tree in model.values()
        ]
    byte_lengths = pc.binary_length(texts).to_numpy().astype(float)
    min_bits = bits.min(axis=0)
    score = np.exp2(
        -np.logaddexp2.reduce(
            min_bits - np.vstack([bits, UNKNOWN_BITS_PER_BYTE * byte_lengths])
        )
    )
    languages = pa.array(list(model)).take(bits.argmin(axis=0))
    bits_per_byte = min_bits / np.maximum(byte_lengths, 1)
    return pa.StructArray.from_arrays(
        [languages, score, bits_per_byte], ["lang", "score", "bits_per_byte"]
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].filter(pc.not_equal(batch["text"], "")).unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            chunk_counts = (
                np.unique(ngrams, return_counts=True)
                for ngrams, _ in _iter_ngrams(texts, order)
            )
            counts = pa.concat_tables(
                pa.table(list(chunk), ["gram", "count"]) for chunk in chunk_counts
            )
            totals = counts.group_by("gram", use_threads=False).aggregate(
                [("count", "sum")]
            )
            columns = [
                pa.repeat(language, len(totals)),
                totals["gram"],
                totals["count_sum"],
            ]
            yield from pa.table(columns, ["lang", "gram", "count"]).to_batches()


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of packed n-grams (each byte and its ``order`` preceding bytes) with chunk-relative text offsets."""
    all_data, all_offsets = texts_to_buffers(texts)
    for start in range(0, len(all_data), _GRAMS_PER_PART):
        overlap = min(order, start)
        data = all_data[start - overlap : start + _GRAMS_PER_PART]
        offsets = all_offsets - start + overlap
        text_starts = offsets[(offsets >= 0) & (offsets < len(data))]
        ngrams = np.zeros((len(data), 8), np.uint8)
        for lag in range(order + 1):
            ngrams[:, lag] = data
            data = np.roll(data, 1)
            data[text_starts] = _BEFORE_TEXT
        yield ngrams.view("<i8").ravel()[overlap:], np.clip(
            offsets, overlap, len(data)
        ) - overlap


def _node_keys(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the node key of each n-gram's last byte in a context of ``length`` bytes."""
    sentinel_bit = 256 << 8 * length
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``query_keys`` in sorted ``keys``, returning a match mask and the values, with zero for misses."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    found = keys[indices] == query_keys
    return found, np.where(found, values[indices], 0.0)
