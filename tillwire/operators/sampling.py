"""Seeded shuffles, samples and stratified splits with exact sizes.

Each row gets a random sort key (``ticket``) hashed from its ``ids``, which must identify it
uniquely. The keys are uniform, so their leading bits divide even the largest class into evenly
sized buckets, and the bucket counts locate any rank without sorting the class.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwire.functions.draws import SEED, random_int64
from tillwire.functions.numeric import collection_literal

BUCKET_BITS = 12
NUM_BUCKETS = 1 << BUCKET_BITS

ClassCounts = dict[Any, int]


class DatasetSplits(NamedTuple):
    """Rows tagged with a ``split`` name, and the per-class row counts of each split."""

    rows: DataFrame
    sizes: dict[str, ClassCounts]

    @property
    def totals(self) -> ClassCounts:
        split_counts = list(self.sizes.values())
        return {
            label: sum(counts[label] for counts in split_counts)
            for label in split_counts[0]
        }


class RandomKeyIndex:
    """A histogram of the rows' random sort keys for each of the ``classes`` in ``label_col``.

    Rows of any other class are excluded. Without ``label_col``, all rows form one class.
    """

    def __init__(
        self,
        df: DataFrame,
        ids: Sequence[str],
        seed: int,
        salt: str,
        label_col: str | None = None,
        classes: Sequence = (None,),
    ):
        self.ticket = ticket(ids, seed, salt)
        self.rows, self.stratum = df, F.lit(0)
        if label_col:
            self.rows = df.filter(F.col(label_col).isin(*classes))
            self.stratum = F.array_position(F.lit(list(classes)), F.col(label_col)) - 1
        leading_bits = F.shiftright(self.ticket[0], 64 - BUCKET_BITS) + NUM_BUCKETS // 2
        self.bucket = (self.stratum * NUM_BUCKETS + leading_bits).cast("int")
        histogram = self.rows.groupBy(self.bucket.alias("bucket")).count().toArrow()
        self._sizes = np.zeros((len(classes), NUM_BUCKETS), dtype=np.int64)
        self._sizes.flat[histogram["bucket"].to_numpy()] = histogram["count"].to_numpy()
        self._before = self._sizes.cumsum(axis=1) - self._sizes
        self.counts: ClassCounts = dict(zip(classes, self._sizes.sum(axis=1).tolist()))

    def position(self) -> Column:
        """Return each row's 0-based rank within its class, ordered by sort key."""
        offset = collection_literal(self._before.ravel().tolist(), "array<bigint>")[
            self.bucket
        ]
        return (
            offset
            + F.row_number().over(Window.partitionBy(self.bucket).orderBy(self.ticket))
            - 1
        )

    def tickets_at(
        self, class_positions: set[tuple[int, int]]
    ) -> dict[tuple[int, int], list[int]]:
        """Look up the sort keys at (class index, position) pairs, sorting only their buckets."""
        if not class_positions:
            return {}
        buckets = [
            index * NUM_BUCKETS
            + int(np.searchsorted(self._before[index], position, "right"))
            - 1
            for index, position in class_positions
        ]
        ranked = self.rows.filter(self.bucket.isin(buckets)).select(
            self.stratum, self.position().alias("position"), self.ticket
        )
        matched = ranked.filter(
            F.col("position").isin([position for _, position in class_positions])
        )
        return {
            (index, position): sort_key
            for index, position, sort_key in matched.collect()
        }


def ticket(ids: Sequence[str], seed: int = SEED, salt: str = "shuffle") -> Column:
    """Return a 128-bit random sort key. The default salt gives the same order as ``shuffle``."""
    return F.array(
        random_int64(seed, salt, *ids), random_int64(seed, f"{salt} tie", *ids)
    )


def shuffle(df: DataFrame, ids: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``position``, the row's 0-based index in a seeded random order."""
    return df.withColumn(
        "position", RandomKeyIndex(df, ids, seed, "shuffle").position()
    )


def _assign_splits(
    key_index: RandomKeyIndex,
    plan_sizes: Callable[[ClassCounts], dict[str, ClassCounts]],
) -> DatasetSplits:
    """Assign rows to splits of the planned sizes, in sort key order.

    Only the key at each split's lower boundary is looked up. Rows are assigned by comparing
    against those boundaries, so the table itself is never shuffled.
    """
    sizes = plan_sizes(key_index.counts)
    boundaries = []
    for index, label in enumerate(key_index.counts):
        start = 0
        for name, counts in sizes.items():
            if counts[label]:
                boundaries.append((index, start, name))
            start += counts[label]
    boundary_keys = key_index.tickets_at(
        {(index, start) for index, start, _ in boundaries if start}
    )
    split_expr = F.when(F.lit(False), "")
    for index, start, name in reversed(boundaries):
        condition = key_index.stratum == index
        if start:
            condition &= key_index.ticket >= collection_literal(
                boundary_keys[index, start], "array<bigint>"
            )
        split_expr = split_expr.when(condition, name)
    return DatasetSplits(key_index.rows.withColumn("split", split_expr), sizes)


def _allocate_proportionally(
    counts: ClassCounts, fraction: float
) -> tuple[ClassCounts, ClassCounts]:
    """Allocate a fraction of the total, rounded up, across classes by the largest remainder method.

    Ties go to earlier classes. Return the allocated and the remaining counts.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, but is {fraction}")
    total = sum(counts.values())
    quota = math.ceil(Fraction(str(fraction)) * total)
    exact_quotas = {
        label: Fraction(quota * n, total or 1) for label, n in counts.items()
    }
    allocated = {label: math.floor(amount) for label, amount in exact_quotas.items()}
    by_remainder = sorted(
        counts, key=lambda label: allocated[label] - exact_quotas[label]
    )
    for label in by_remainder[: quota - sum(allocated.values())]:
        allocated[label] += 1
    return allocated, {label: n - allocated[label] for label, n in counts.items()}


def stratified_split(
    df: DataFrame,
    label_col: str,
    classes: Sequence,
    ids: Sequence[str],
    holdout_fraction: float,
    test_fraction: float = 0.0,
    seed: int = SEED,
) -> DatasetSplits:
    """Split into train, validation and test sets, preserving the class proportions in each.

    ``holdout_fraction`` of the rows are excluded from training, and ``test_fraction`` of those
    form the test set.
    """

    def plan_sizes(counts: ClassCounts) -> dict[str, ClassCounts]:
        holdout, train = _allocate_proportionally(counts, holdout_fraction)
        test, validation = _allocate_proportionally(holdout, test_fraction)
        return {
            "train": train,
            "validation": validation,
            **({"test": test} if test_fraction else {}),
        }

    return _assign_splits(
        RandomKeyIndex(df, ids, seed, "split", label_col, classes), plan_sizes
    )


def downsample(
    df: DataFrame,
    label_col: str,
    classes: Sequence,
    ids: Sequence[str],
    targets: ClassCounts,
    seed: int = SEED,
) -> DatasetSplits:
    """Mark exactly ``targets[class]`` rows as kept and the rest as dropped.

    Classes without a target are kept in full.
    """

    def plan_sizes(counts: ClassCounts) -> dict[str, ClassCounts]:
        for label, target in targets.items():
            if not 0 <= target <= counts[label]:
                raise ValueError(
                    f"Cannot draw {target} {label!r} rows from {counts[label]}"
                )
        sample_sizes = {**counts, **targets}
        return {
            "kept": sample_sizes,
            "dropped": {label: n - sample_sizes[label] for label, n in counts.items()},
        }

    return _assign_splits(
        RandomKeyIndex(df, ids, seed, "downsample", label_col, classes), plan_sizes
    )
