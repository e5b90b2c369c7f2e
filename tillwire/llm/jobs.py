"""Corpus jobs, each applying one operator to a full table.

The inputs are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic)
and ``embeddings`` (vec_id, embedding). Classifiers exclude one fold of ids from training and flag
it as ``held_out``, so generalisation can be measured directly from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.llm import (
    bpe,
    language,
    lattice,
    licenses,
    packing,
    quality,
    repeats,
    simhash,
    toxicity,
)
from tillwire.llm.corpus import in_fold, read_corpus_table
from tillwire.sources.tables import Inputs, repartition_for_compute

TABLES = ("documents", "labels", "embeddings")
PACKING_TOKENIZER = "byte_bpe_50k.json"


def identify_document_languages(spark: SparkSession, data: Inputs) -> DataFrame:
    """Predict each document's language using context trees trained on two thirds of the corpus."""
    docs = _read_documents(spark, data)
    held_out = in_fold(1, 3)
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.bits_per_byte",
    )


def simhash_near_duplicates(
    spark: SparkSession, data: Inputs, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.simhash_components(
        _read_documents(spark, data), shingle_words, max_distance
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_document_toxicity(
    spark: SparkSession, data: Inputs, *, threshold: float = 0.5
) -> DataFrame:
    """Score each document for toxicity and report the triggering word for flagged documents."""
    docs = read_corpus_table(spark, data, "documents")
    model = toxicity.train_toxicity_model(docs, read_training_labels(spark, data))
    score = F.col("toxicity.score")
    word = F.when(score >= threshold, F.col("toxicity.word")).alias("word")
    return toxicity.score_toxicity(repartition_for_compute(docs), model).select(
        *_prediction_columns(score, threshold), word
    )


def score_document_quality(
    spark: SparkSession, data: Inputs, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality from its lines, and count the lines predicted to be low quality."""
    docs = read_corpus_table(spark, data, "documents")
    model = quality.train_quality_model(docs, read_training_labels(spark, data))
    return quality.score_quality(repartition_for_compute(docs), model).select(
        *_prediction_columns(F.col("quality.score"), threshold),
        F.size("quality.lines").alias("n_lines"),
        F.size(F.filter("quality.lines", lambda line_score: line_score < 0.5)).alias(
            "n_bad_lines"
        ),
    )


def pack_documents(
    spark: SparkSession,
    data: Inputs,
    *,
    tokenizer_file: str = PACKING_TOKENIZER,
    capacity: int = 2048
) -> DataFrame:
    """Pack tokenized documents into training sequences, returning the layout with a checksum per piece."""
    return build_packing_layout(_read_documents(spark, data), tokenizer_file, capacity)


def embedding_near_duplicates(
    spark: SparkSession, data: Inputs, *, threshold: float = 0.9
) -> DataFrame:
    """Cluster embeddings by cosine similarity and flag the smallest id in each cluster as ``kept``."""
    clusters = lattice.embedding_components(
        read_corpus_table(spark, data, "embeddings"), threshold
    )
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def remove_repeated_passages(
    spark: SparkSession, data: Inputs, *, window: int = 20
) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and return word counts and a hash of the remaining text."""
    docs = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\x09-\x0D]", " ")
    )
    deduplicated = repeats.remove_repeats(docs, window)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data: Inputs, *, rank_file: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Encode each document with byte-level BPE, decode it again, and hash both results."""
    # to_json serializes the ids into one buffer, whereas joining them would allocate a string per id.
    ids_csv = F.replace(F.replace(F.to_json("round_trip.ids"), F.lit("[")), F.lit("]"))
    return bpe.round_trip(
        _read_documents(spark, data), bpe.read_merges(rank_file)
    ).select(
        "doc_id",
        F.size("round_trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("round_trip.decoded", 256).alias("decoded_sha256"),
    )


def scan_document_licenses(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return one row per license found in each document, or one row with null license fields if there is none."""
    scanned = licenses.scan_licenses(_read_documents(spark, data))
    return scanned.select("doc_id", F.inline_outer("licenses"))


def read_training_labels(session: SparkSession, data: Inputs) -> DataFrame:
    """Read the labels, excluding the held-out fold (one of five)."""
    return read_corpus_table(session, data, "labels").filter(~in_fold(0, 5))


def build_packing_layout(
    docs: DataFrame, tokenizer_file: str = PACKING_TOKENIZER, capacity: int = 2048
) -> DataFrame:
    """Build the packing layout, replacing token ids with checksums to avoid storing or shuffling tokens."""
    pieces = packing.tokenize_and_split_documents(docs, tokenizer_file, capacity)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def _read_documents(spark: SparkSession, data: Inputs) -> DataFrame:
    return repartition_for_compute(read_corpus_table(spark, data, "documents"))


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        F.col("doc_id"),
        in_fold(0, 5).alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]
