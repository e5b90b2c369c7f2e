"""Pipeline that turns raw documents into packed training sequences.

The stages filter out toxic documents and those in no known language, remove near duplicates and
repeated passages, then tokenize and pack the remaining text. Each stage is written to Parquet
before the next one reads it, so losing an executor recomputes at most part of one stage. Stages
can also run independently, so each one sets the session's Arrow batch size limit.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwire.llm import jobs, language, repeats, simhash, toxicity
from tillwire.llm.corpus import read_corpus_table, limit_arrow_batch_size
from tillwire.sources.tables import Inputs, repartition_for_compute
from tillwire.sources.workspace import Workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MAX_TOXICITY = 0.5
MIN_LANGUAGE_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts are kept. If either class is missing from the labels, nothing is dropped.
    """
    limit_arrow_batch_size(spark)
    model = toxicity.train_toxicity_model(
        docs, jobs.read_training_labels(spark, sf_dir)
    )
    scored_df = toxicity.score_toxicity(repartition_for_compute(docs), model)
    return scored_df.filter(F.col("toxicity.score") < MAX_TOXICITY).select(*COLUMNS)


def drop_unidentified(
    spark: SparkSession, docs: DataFrame, sf_dir: Inputs
) -> DataFrame:
    """Drop documents that have no letters or score too low for every language in ``lang``.

    A null ``lang`` is filled with the prediction. If no document has a language label, only
    documents without letters are dropped.
    """
    limit_arrow_batch_size(spark)
    docs = repartition_for_compute(docs.select(*COLUMNS))
    model = language.train_language_model(docs)
    if not model:
        return docs.filter(language.has_letter())
    identified_df = language.identify_languages(docs, model).filter(
        F.col("language.score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "language.lang")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Inputs
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each SimHash component.

    Among rows sharing that ID, the first in text order is kept. Null and blank texts form one
    component. Rows with a null ``doc_id`` are dropped.
    """
    limit_arrow_batch_size(spark)
    docs = docs.select(*COLUMNS)
    canonical_df = simhash.simhash_components(repartition_for_compute(docs)).filter(
        F.col("doc_id") == F.col("component_id")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*COLUMNS[1:]))
    return (
        docs.join(canonical_df, "doc_id", "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: Inputs
) -> DataFrame:
    """Remove previously seen passages of 20 or more words and drop documents left empty as a result.

    Texts with no such passage, including nulls, are unchanged. Rows with a null ``doc_id`` are dropped.
    """
    limit_arrow_batch_size(spark)
    deduplicated_df = repeats.remove_repeats(docs.select(*COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduplicated_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences. A null or empty text yields one EOS token."""
    limit_arrow_batch_size(spark)
    return jobs.build_packing_layout(repartition_for_compute(docs))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, write each output under its stage name, and return the packing layout.

    Columns outside the ``documents`` schema are dropped. Empty input gives empty output at every stage.
    """
    workspace = Workspace(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = workspace.write_table(name, stage(spark, docs, sf_dir))
    return docs
