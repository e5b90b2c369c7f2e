"""Helpers for building small test corpora. All text, including the insults, is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "ka ro mi tel van sk ull ja ord".split(),
    "south": "za pé ñu bo cia que llo és ga".split(),
    "east": "жи ну ко вля щё да пры зе ты".split(),
}
INSULT_STEMS = ("grobnik", "fleazo")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "x",
    "Two Words",
    "12 345 !? 6.7",
    "nul\x00inside and\x1ccontrols\x85too",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} wide\N{IDEOGRAPHIC SPACE}\N{IDEOGRAPHIC SPACE} spaces ",
    "ÀÉÎ İstanbul ẞ STRASSE e\N{COMBINING ACUTE ACCENT}",
    "漢字だけの文章です",
    "emoji 🙂🙂 𝔘𝔫𝔦 👩‍🔬",
    "it's   they'll 've <|endoftext|>  \n\n  end  ",
    "a" * 5000,
]


def words(rng: random.Random, n_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    random_words = words(rng, n_words, language)
    sentences = [
        " ".join(random_words[i : i + 10]).capitalize() + "."
        for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def insert_insults(rng: random.Random, text: str) -> str:
    tokens = text.split(" ")
    for _ in range(3):
        tokens.insert(
            rng.randrange(len(tokens)),
            rng.choice(INSULT_STEMS) + rng.choice(SYLLABLES["north"]),
        )
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{extra_columns_ddl}"
    )


def create_docs_df_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_docs_df(spark, enumerate(texts))


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
