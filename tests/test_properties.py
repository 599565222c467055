"""Laws that hold for any message rows, checked on small generated inputs.

The generated rows are made up for the test.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.operators.messages import is_root, kept_messages
from murmur.operators.network import REACTION, REPLY, directed_edges
from murmur.operators.reactions import reaction_events
from murmur.schemas import REACTION_TYPE

IDS = st.sampled_from(["U1", "U2", "U3", "W9", None])
REACTIONS = st.one_of(
    st.none(),
    st.lists(
        st.one_of(
            st.none(),
            st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["+1", "eyes", None]), st.one_of(st.none(), st.lists(IDS, max_size=3))),
        ),
        max_size=3,
    ),
)
ROW = st.tuples(
    st.one_of(st.none(), st.sampled_from(["m1", "m2", "m3"])),
    IDS,
    st.one_of(st.none(), st.sampled_from(["thread_broadcast", "channel_join", "bot_message"])),
    IDS,
    st.one_of(st.none(), st.sampled_from(["1643673599.999999", "abc", "1643673600.5"])),
    REACTIONS,
    st.sampled_from(["general", "random"]),
)
SCHEMA = T.StructType(
    [
        T.StructField("client_msg_id", T.StringType()),
        T.StructField("parent_user_id", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("reactions", T.ArrayType(REACTION_TYPE)),
        T.StructField("channel_name", T.StringType()),
    ]
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(ROW, max_size=12))
def test_roots_and_replies_partition_kept_rows(spark, rows):
    kept = kept_messages(spark.createDataFrame(rows, SCHEMA))
    total = kept.count()
    assert kept.where(is_root()).count() + kept.where(~is_root()).count() == total


@SETTINGS
@given(st.lists(ROW, max_size=12))
def test_reaction_rows_equal_listed_users(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    want = sum(len(e[2] or []) for row in rows for e in (row[5] or []) if e is not None)
    assert reaction_events(df).count() == want


@SETTINGS
@given(st.lists(ROW, max_size=12), st.integers(1, 5))
def test_edge_weights_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    for kind in (REPLY, REACTION):
        a = directed_edges(df, kind)
        b = directed_edges(df.repartition(parts), kind)
        assert sorted(a.collect()) == sorted(b.collect())
        assert a.where(F.col("source") == F.col("target")).count() == 0
