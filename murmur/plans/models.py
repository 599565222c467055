"""Learned models over root messages: will a root get a reply, and what is it about.

Both are Spark ML pipelines: features are built by JVM-side transformers
(hashed term frequencies, one-hot channels) and fitted by distributed
estimators, so training scales with the cluster like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.text import clean_text
from murmur.functions.tokens import tokenize
from murmur.operators.messages import is_root
from murmur.operators.terms import lemma_rows, lemma_sequences, with_row_id
from murmur.plans.common import load_kept
from murmur.session import materialize, new_run_dir
from murmur.sources import tables

HOLDOUT_START = "2022-01-01"
TEXT_FEATURES = 1 << 12
TOPICS = 10
TOPIC_FEATURES = 1 << 16


def labelled_roots(kept: DataFrame) -> DataFrame:
    """One root per (channel, message id) with a time, its text and ``answered`` label.

    A root is answered when a kept reply in its channel carries its ``ts`` as
    ``thread_ts`` and comes from another member; repliers are reduced to the
    least and greatest per thread before the lookup.
    """
    roots = kept.where(is_root() & F.col("client_msg_id").isNotNull() & F.col("time").isNotNull())
    one = roots.groupBy("channel_name", "client_msg_id").agg(
        F.min(F.struct("time", F.col("user").isNull().alias("anon"), "ts", "user", "text")).alias("r")
    ).select("channel_name", "client_msg_id", "r.time", "r.ts", "r.user", "r.text")
    repliers = (
        kept.where(~is_root() & F.col("user").isNotNull())
        .groupBy("channel_name", F.col("thread_ts").alias("ts"))
        .agg(F.min("user").alias("lo"), F.max("user").alias("hi"))
    )
    answered = F.coalesce((F.col("lo") != F.col("user")) | (F.col("hi") != F.col("user")), F.lit(False))
    return one.join(repliers, ["channel_name", "ts"], "left").withColumn("answered", answered.cast("int")).drop("lo", "hi")


def root_features(roots: DataFrame) -> DataFrame:
    """Columns a model may use: the root's own words, channel, hour and weekday, and text shape."""
    raw = F.coalesce(F.col("text"), F.lit(""))
    text = clean_text(raw)
    return roots.select(
        "*",
        tokenize(text).alias("words"),
        F.hour("time").cast("double").alias("hour"),
        F.dayofweek("time").cast("double").alias("weekday"),
        F.log1p(F.length(text)).alias("log_length"),
        raw.contains("?").cast("double").alias("has_question"),
        raw.contains("<http").cast("double").alias("has_link"),
        raw.contains("<@").cast("double").alias("has_mention"),
    )


def reply_model_pipeline() -> Pipeline:
    """Hashed word presence, one-hot channel, hour and weekday, and text shape into a logistic regression."""
    stages = [
        HashingTF(inputCol="words", outputCol="tf", numFeatures=TEXT_FEATURES, binary=True),
        StringIndexer(inputCols=["channel_name"], outputCols=["channel_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_ix", "hour", "weekday"], outputCols=["channel_v", "hour_v", "weekday_v"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["tf", "channel_v", "hour_v", "weekday_v", "log_length", "has_question", "has_link", "has_mention"],
            outputCol="features",
        ),
        LogisticRegression(labelCol="answered", featuresCol="features", regParam=0.05, maxIter=30),
    ]
    return Pipeline(stages=stages)


def reply_outcome(spark: SparkSession, kept: DataFrame, model_dir: str, holdout_start: str = HOLDOUT_START) -> tuple[DataFrame, float]:
    """Train on roots before ``holdout_start``, save the model, score every root.

    Returns ``(scores, holdout_auc)``; the AUC is measured on roots from
    ``holdout_start`` on and also saved beside the model.
    """
    data = root_features(labelled_roots(kept)).persist()
    try:
        return _fit_and_score(spark, data, model_dir, holdout_start)
    finally:
        data.unpersist()


def _fit_and_score(spark: SparkSession, data: DataFrame, model_dir: str, holdout_start: str) -> tuple[DataFrame, float]:
    cut = F.lit(holdout_start).cast("timestamp")
    model = reply_model_pipeline().fit(data.where(F.col("time") < cut))
    model.write().overwrite().save(f"{model_dir}/model")
    scored = model.transform(data).withColumn("probability", vector_to_array("probability")[1])
    evaluator = BinaryClassificationEvaluator(labelCol="answered", rawPredictionCol="probability", metricName="areaUnderROC")
    auc = evaluator.evaluate(scored.where(F.col("time") >= cut))
    spark.createDataFrame([(holdout_start, float(auc))], "holdout_start string, auc double").write.mode("overwrite").json(
        f"{model_dir}/metrics"
    )
    scored.select("channel_name", "client_msg_id", "answered", "probability").write.mode("overwrite").parquet(
        f"{model_dir}/scores"
    )
    return spark.read.parquet(f"{model_dir}/scores"), auc


def reply_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Will a root message get a reply: a logistic model trained on earlier roots, scoring every root."""
    scores, _ = reply_outcome(spark, load_kept(spark, root, time=True, require=("client_msg_id", "parent_user_id")), new_run_dir(spark, "reply-model"))
    return scores


def topic_model(roots: DataFrame, lemmas: DataFrame, stops: DataFrame, model_dir: str, topics: int = TOPICS) -> DataFrame:
    """Fit LDA over root-message content lemmas and give each root its main topic.

    Returns ``(client_msg_id, channel_name, topic, topic_weight)`` per root
    row, with a null topic for a root without content lemmas.  Lemmas are
    hashed, so none is left out and the model's size does not grow with the
    vocabulary.  The fitted model and each topic's ten most frequent lemmas
    are saved.
    """
    rows = lemma_rows(with_row_id(roots.withColumn("text", F.coalesce("text", F.lit("")))), lemmas, stops, stop_lists=None, drop_numbers=True, keep_empty=True,
                      carry=("client_msg_id", "channel_name"))
    docs = materialize(lemma_sequences(rows, carry=("client_msg_id", "channel_name")))
    vectorizer = HashingTF(inputCol="lemmas", outputCol="counts", numFeatures=TOPIC_FEATURES)
    lda = LDA(featuresCol="counts", k=topics, maxIter=15, optimizer="online", seed=7)
    model = Pipeline(stages=[vectorizer, lda]).fit(docs)
    model.write().overwrite().save(f"{model_dir}/model")
    known = F.size("lemmas") > 0
    best = F.array_max("d")
    scored = materialize(model.transform(docs).withColumn("d", vector_to_array("topicDistribution")).select(
        "client_msg_id",
        "channel_name",
        F.when(known, F.array_position("d", best) - 1).cast("int").alias("topic"),
        F.when(known, best).alias("topic_weight"),
        "lemmas",
    ))
    counts = scored.select("topic", F.explode("lemmas").alias("lemma")).groupBy("topic", "lemma").count()
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("count"), "lemma"))
    counts.withColumn("place", place).where("place <= 10").write.mode("overwrite").parquet(f"{model_dir}/topics")
    return scored.drop("lemmas")


def message_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Main LDA topic of every root message of the workspace."""
    roots = load_kept(spark, root).where(is_root())
    return topic_model(roots, tables.lemma_forms(spark, root), tables.stop_terms(spark, root), new_run_dir(spark, "topics"))
