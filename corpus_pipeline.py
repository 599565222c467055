"""From raw documents to token files: the stages of the training-data pipeline.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables ``labels`` and ``benchmark``.  A stage's result is written
to the shared folder and read back, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import decontamination, mixing, near_duplicates, quality_classifier, queries
from murmur.operators.marks import mapped
from murmur.session import materialize
from murmur.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier gives 0.3 or more."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    labels = queries.training_labels(spark, sf_dir, "quality")
    measured = materialize(quality_classifier.with_statistics(labelled_texts(docs, labels), ["doc_id"]))
    model = quality_classifier.fit_quality(measured.join(labels, "doc_id"))
    return quality_classifier.score_texts(whole, model, ["row"]).filter("score >= 0.3").select("row.*")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(row, doc_id, text)`` of all documents with a label, and of a few others: no text is shuffled to find them."""
    row = F.xxhash64(F.col("doc_id").cast("string")).alias("row")
    return mapped(docs.select(row, "doc_id", "text"), labels.select(row), "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose members share four fifths of their runs of five words."""
    return near_duplicates.drop_near_duplicates(docs, percent=80, width=5)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark text."""
    clean = decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as its source's target weight asks for."""
    mixed = mixing.mix_sources(docs, mixing.n_words())
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files, and what they hold of each document."""
    return queries.token_files_of(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmarks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
