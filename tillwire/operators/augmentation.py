"""Oversampling of minority classes with augmented copies of their ``training_text``."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.functions.draws import SEED, random_int_below
from tillwire.functions.labels import LABELS, label_to_sentiment
from tillwire.functions.stock_terms import FINANCE_TERMS
from tillwire.functions.text import words
from tillwire.operators.sampling import RandomKeyIndex

MINORITY_LABELS = (0, 2)
GROWTH_FACTOR = 3
EXAMPLE_ID = ("article_id", "copy")
METHODS = ("swap", "insert", "none")


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("_words", words("training_text")).withColumn(
        "n_words", F.size("_words")
    )


def _swap_adjacent_sql(position: str) -> str:
    """Build SQL that swaps the word at ``position`` with the next word, if there is one."""
    return f"""IF({position} + 1 < n_words,
        concat(slice(_words, 1, {position}), reverse(slice(_words, {position} + 1, 2)),
               slice(_words, {position} + 3, n_words)), _words)"""


def swap_words(df: DataFrame, id_columns: Sequence[str], seed: int = SEED) -> DataFrame:
    """Randomly swap adjacent words, adding ``n_words``, the sampled ``positions`` and ``swapped_text``.

    Samples one distinct position per three words, up to two. Texts under three words are unchanged.
    """
    n_positions = F.greatest("n_words", F.lit(2))
    first = random_int_below(n_positions, seed, "first swap", *id_columns)
    second = (
        first + 1 + random_int_below(n_positions - 1, seed, "second swap", *id_columns)
    ) % n_positions
    positions = F.slice(
        F.array(first, second).cast("array<int>"), 1, F.expr("int(n_words div 3)")
    )
    return (
        _with_words(df)
        .withColumn("positions", positions)
        .withColumn("_words", F.expr(_swap_adjacent_sql("get(positions, 0)")))
        .withColumn("_words", F.expr(_swap_adjacent_sql("get(positions, 1)")))
        .selectExpr(
            "* EXCEPT (_words)",
            "IF(n_words < 3, training_text, array_join(_words, ' ')) AS swapped_text",
        )
    )


def insert_term(
    df: DataFrame,
    id_columns: Sequence[str],
    terms: Sequence[str] = FINANCE_TERMS,
    seed: int = SEED,
) -> DataFrame:
    """Insert a random term, adding ``n_words``, ``term``, its position ``gap`` and single-spaced ``new_text``.

    Nothing is inserted into a text of three words or fewer.
    """
    is_long_enough = F.col("n_words") > 3
    term = F.lit(list(terms))[
        random_int_below(len(terms), seed, "term", *id_columns).cast("int")
    ]
    insert_position = random_int_below(
        F.col("n_words") + 1, seed, "gap", *id_columns
    ).cast("int")
    return (
        _with_words(df)
        .withColumns(
            {
                "term": F.when(is_long_enough, term),
                "gap": F.when(is_long_enough, insert_position),
            }
        )
        .selectExpr(
            "* EXCEPT (_words)",
            "array_join(coalesce(array_insert(_words, gap + 1, term), _words), ' ') AS new_text",
        )
    )


def plan_oversampling(examples: DataFrame, factor: int = GROWTH_FACTOR) -> DataFrame:
    """Return each label's row count ``n``, ``target`` size and number of copies ``needed``.

    A minority class's target is ``factor`` times its size, capped at half the size of the largest class.
    """
    class_counts_sql = ", ".join(f"count_if(label = {label})" for label in LABELS)
    return (
        examples.selectExpr(f"array({class_counts_sql}) AS sizes")
        .selectExpr("posexplode(sizes) AS (label, n)", "array_max(sizes) div 2 AS half")
        .withColumn("stock_sentiment", label_to_sentiment("label"))
        .selectExpr(
            "label",
            "stock_sentiment",
            "n",
            f"IF(label IN {MINORITY_LABELS}, least(half, {factor} * n), n) AS target",
            "greatest(target - n, 0) AS needed",
        )
    )


def _apply_augmentation(copies: DataFrame, method: str, seed: int) -> DataFrame:
    if method == "swap":
        return swap_words(copies, EXAMPLE_ID, seed).withColumn(
            "training_text", F.col("swapped_text")
        )
    if method == "insert":
        augmented = insert_term(copies, EXAMPLE_ID, seed=seed)
        return augmented.withColumn("training_text", F.col("new_text"))
    return copies


def generate_augmented_copies(
    examples: DataFrame,
    copies_per_label: Mapping[int, int],
    method: str = "swap",
    seed: int = SEED,
) -> DataFrame:
    """Sample ``copies_per_label`` examples with replacement and augment them, numbering ``copy`` from 1.

    Each copy is assigned a random position in its class and joined to the article at that position.
    That join uses only ids, so the texts are shuffled just once, in the final join.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")
    source_index = RandomKeyIndex(
        examples.drop("copy"),
        ["article_id"],
        seed,
        "source",
        "label",
        list(copies_per_label),
    )
    sampled_positions = [
        examples.sparkSession.range(1, copies_per_label[label] + 1).select(
            F.lit(label).alias("label"),
            F.col("id").alias("copy"),
            random_int_below(max(class_size, 1), seed, f"copy of {label}", "id").alias(
                "position"
            ),
        )
        for label, class_size in source_index.counts.items()
    ]
    sampled_ids = (
        source_index.rows.select(
            "article_id", "label", source_index.position().alias("position")
        )
        .join(reduce(DataFrame.union, sampled_positions), ["label", "position"])
        .select(*EXAMPLE_ID)
    )
    copies = _apply_augmentation(
        source_index.rows.join(sampled_ids, "article_id"), method, seed
    )
    return copies.select(*source_index.rows.columns, "copy")
