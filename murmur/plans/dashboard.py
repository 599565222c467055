"""The eight datasets behind the community dashboard, produced in one run.

Activity over time, the largest time zones, the most used emoji, the top
terms, the reply and reaction graphs and their weight distributions.  The
eight are written as concurrent jobs over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.activity import activity_series, daily_message_counts
from murmur.operators.messages import is_root
from murmur.operators.network import REACTION, REPLY, network_tables
from murmur.operators.ranking import top_k
from murmur.operators.reactions import reaction_counts, reaction_events
from murmur.operators.users import clean_users
from murmur.plans import terms
from murmur.plans.common import load_kept, load_members, run_all
from murmur.plans.graphs import written_edges
from murmur.plans.members import timezone_counts
from murmur.session import new_run_dir

DATASETS = (
    "activity",
    "top_timezones",
    "top_reactions",
    "top_terms",
    "reply_network",
    "reaction_network",
    "reply_weight_distribution",
    "reaction_weight_distribution",
)


def dashboard_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight dashboard datasets; each reads only the message columns it uses.

    The strong edges of both graphs are computed and written here, once.
    """
    members = load_members(spark, root)
    timed = load_kept(spark, root, time=True, require=("ts",))
    replies = network_tables(written_edges(spark, root, REPLY), members)
    reactions = network_tables(written_edges(spark, root, REACTION), members)
    return {
        "activity": activity_series(
            {
                "messages_daily": daily_message_counts(timed.where(is_root())),
                "thread_replies_daily": daily_message_counts(timed.where(~is_root())),
            }
        ),
        "top_timezones": top_k(timezone_counts(clean_users(members)), 30, [F.desc("count"), F.asc("tz"), F.asc("tz_label")]),
        "top_reactions": top_k(reaction_counts(reaction_events(load_kept(spark, root, require=("reactions",)))), 10, [F.desc("count"), F.asc("name")]),
        "top_terms": terms.top_terms(spark, root),
        "reply_network": replies["graph"],
        "reaction_network": reactions["graph"],
        "reply_weight_distribution": replies["distribution"],
        "reaction_weight_distribution": reactions["distribution"],
    }


def build_dashboard(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the eight datasets as Parquet under ``out`` as concurrent jobs; returns dataset -> path."""
    paths = {name: f"{out}/{name}" for name in DATASETS}
    frames = dashboard_frames(spark, root)
    run_all([lambda n=n: frames[n].write.mode("overwrite").parquet(paths[n]) for n in DATASETS], workers=8)
    return paths


def dashboard_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Build the dashboard datasets in one run; one row per dataset with its row count."""
    paths = build_dashboard(spark, root, new_run_dir(spark, "dashboard"))
    frames = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("dataset"), "rows", F.lit(p).alias("path"))
        for n, p in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
