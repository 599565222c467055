"""Jobs over the ``documents``, ``labels`` and ``benchmark`` tables of a folder, one per operator."""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import decontamination, language_model, line_dedup, mixing, near_duplicates, packing, pii, quality_classifier, quality_rules, token_alignment, token_files, toxicity, whitening
from murmur.llm.texts import is_held_out
from murmur.session import materialize, new_run_dir
from murmur.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much of it comes from benchmark items, and which."""
    found = decontamination.find_benchmark_text(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), ["doc_id"]
    )
    return found.select(
        "doc_id", "n_words", decontamination.n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: heuristic counts, distances to its language, and whether it stays."""
    return quality_rules.apply_quality_rules(read_table(spark, root, "documents"), ["doc_id"])


def training_labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    """``(doc_id, label)`` of the labelled documents that models may learn from."""
    return read_table(spark, root, "labels").filter(~is_held_out()).select("doc_id", F.col(label).alias("label"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: calibrated probability of good quality; statistics are measured once and fitted over all labels."""
    measured = materialize(quality_classifier.with_statistics(read_table(spark, root, "documents"), ["doc_id"]))
    model = quality_classifier.fit_quality(measured.join(training_labels(spark, root, "quality"), "doc_id"))
    return _verdicts(quality_classifier.score_quality(measured, model, ["doc_id"]), 0.3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: probability that it is toxic."""
    docs = read_table(spark, root, "documents")
    machine = toxicity.fit_toxicity(docs, training_labels(spark, root, "toxic"))
    return _verdicts(toxicity.score_toxicity(docs, machine, ["doc_id"]), 0.5)


def _verdicts(scored: DataFrame, least: float) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


BASE_PII = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many spans of each main kind, and where all spans lie."""
    found = pii.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "pii")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("pii", lambda s: s["kind"].isin(*BASE_PII))
    return found.select(
        "doc_id",
        *((F.size("pii.kind") - F.size(F.array_remove("pii.kind", k))).cast("long").alias(f"n_{k}") for k in BASE_PII),
        F.sha2(F.array_join(F.transform(base, place), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("pii", place), ",").alias("spans"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the words that the mix takes of it, and its source's target.  Texts are counted once."""
    counted = materialize(read_table(spark, root, "documents").select("doc_id", "source", mixing.n_words().alias("size")))
    return mixing.mix_sources(counted, F.col("size")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        "source", "mix.copies",
    )


def token_files_of(docs: DataFrame) -> DataFrame:
    """Writes the token files of ``docs`` to a new shared folder; per document, what they hold."""
    path = new_run_dir(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(docs.sparkSession, path)


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, read back: place, length and checksum of each."""
    return token_files_of(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: log-probability under the byte model and the word baseline, both learned from four fifths."""
    docs = read_table(spark, root, "documents")
    counted = materialize(language_model.count_corpus(docs.filter(~is_held_out(fold=1))))
    model = language_model.fit_language_model(counted)
    return language_model.score_texts(docs, model, counted, ["doc_id"]).select(
        "doc_id", is_held_out(fold=1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many shingles and links it has, and the smallest id that links lead to."""
    groups = materialize(near_duplicates.shingle_groups(read_table(spark, root, "documents")))
    least = groups.filter("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    return groups.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "n_links")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text without lines that an earlier line repeats but for one word."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def whitened_embeddings(spark: SparkSession, root: str, components: int = 4) -> DataFrame:
    """Per embedding and main component: its whitened value, fitted on the distinct vectors in steps of 1/256.

    Rows whose vector is null, or has a null, infinite or undefined entry, are left out.
    """
    entry = lambda c: F.floor(F.lit(256.0) * c.cast("double"))
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    table = read_table(spark, root, "embeddings").filter(usable)
    stepped = materialize(table.select("vec_id", F.transform("embedding", entry).alias("x")))
    distinct = materialize(stepped.select("x").distinct())
    model = whitening.fit_whitening(distinct, "x", components)
    sums = [r.s for r in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]
    away = F.aggregate(F.zip_with("x", F.lit(sums), lambda x, s: x * model.n - s), F.lit(0).cast("long"), lambda a, d: a + d * d)
    error = whitening.identity_error(distinct, "x", model)
    whitened = whitening.whiten(stepped, "x", model, ["vec_id", "x"]).withColumn("deviation", away)
    return whitened.select("vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(F.lit(model.explained), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: where it lies in which packed sequence, and a checksum of its ids, read from the sequences."""
    path = new_run_dir(spark, "sequences")
    packing.write_sequences(read_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    reads = ["doc_id", "start", "length", "doc_tokens", "offset"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, ids = batch.column("records"), batch.column("ids").to_pylist()
            flat = pa.RecordBatch.from_struct_array(records.flatten())
            at = records.value_parent_indices().to_numpy()
            places = zip(at, flat.column("offset").to_pylist(), flat.column("length").to_pylist(), strict=True)
            checks = [crc32(ids[i][4 * a : 4 * (a + n)]) for i, a, n in places]
            yield pa.RecordBatch.from_arrays(
                [*(flat.column(c) for c in reads), batch.column("sequence_id").take(pa.array(at)), pa.array(checks, pa.int64())],
                [*reads, "sequence_id", "ids_crc32"],
            )

    longs = ", ".join(f"{c} bigint" for c in [*reads, "sequence_id", "ids_crc32"])
    found = packing.read_sequences(spark, path).mapInArrow(pieces, longs)
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how its tokens of two tokenizers line up, and how usual those pairs are in all documents."""
    docs, folder = read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_texts(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = materialize(found.withColumn("groups", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")))
    scores = token_alignment.score_links(aligned, materialize(token_alignment.count_pairs(aligned)))
    measures = aligned.drop("copies", "links").join(scores, "text_key", "left")
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return docs.select("doc_id", token_alignment.text_key().alias("text_key")).join(measures, "text_key").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.col("groups").alias("groups_sha256")
    )
