"""Models over root messages: one row per root, valid values, saved models and measures."""

import os
import tempfile

from murmur.operators.messages import is_root
from murmur.plans import models
from murmur.plans.common import load_kept
from murmur.sources import tables


def test_reply_outcome_scores_every_root(spark, data_root):
    out = tempfile.mkdtemp(prefix="murmur-model-")
    kept = load_kept(spark, data_root, time=True)
    scores, auc = models.reply_outcome(spark, kept, out)
    assert scores.count() == models.labelled_roots(kept).count() == scores.select("channel_name", "client_msg_id").distinct().count()
    assert scores.where("probability BETWEEN 0 AND 1").count() == scores.count()
    assert os.path.isdir(f"{out}/model") and spark.read.json(f"{out}/metrics").first().auc == auc


def test_roots_without_known_terms_have_no_topic(spark, data_root):
    out = tempfile.mkdtemp(prefix="murmur-topics-")
    roots = load_kept(spark, data_root).where(is_root()).select("client_msg_id", "channel_name", "text")
    odd = spark.createDataFrame([("none", "made-up", None), ("stop", "made-up", "the and of")], roots.schema)
    found = models.topic_model(roots.union(odd), tables.lemma_forms(spark, data_root), tables.stop_terms(spark, data_root), out)
    assert found.count() == roots.count() + 2
    assert {(r.topic, r.topic_weight) for r in found.where("channel_name = 'made-up'").collect()} == {(None, None)}
    assert found.where("topic IS NOT NULL AND topic_weight BETWEEN 0 AND 1 AND topic < 10").count() > roots.count() / 2
    assert os.path.isdir(f"{out}/model") and spark.read.parquet(f"{out}/topics").groupBy("topic").count().where("count > 10").count() == 0
