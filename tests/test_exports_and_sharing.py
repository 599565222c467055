"""Month-by-month loads of a raw export, shared copies, and two reports.  All messages written here are made up for the test."""

import json
import re
import secrets

import pytest
from oracle import assert_same, duck

from murmur.plans import emoji, sharing, terms
from murmur.sources import tables


@pytest.mark.parametrize("root", ["data_root", "data_root_mid", "odd_root"])
@pytest.mark.parametrize(
    ("report", "sql"),
    [(emoji.emoji_reaction_latency, emoji.EMOJI_REACTION_LATENCY_SQL), (terms.topic_experts, terms.TOPIC_EXPERTS_SQL)],
)
def test_reports_match_their_sql(spark, request, root, report, sql):
    folder = request.getfixturevalue(root)
    assert_same(report(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("block", [1, 7, 3600])
def test_quantiles_from_counts(spark, block):
    values = {"a": [5], "b": [3, 3, 9, 100], "c": list(range(20)), "d": [0] * 9 + [10_000]}
    counts = spark.createDataFrame([(k, v, values[k].count(v)) for k in values for v in set(values[k])], "name string, value bigint, n bigint")
    found = {r.name: (r.half, r.most) for r in emoji.least_reaching(counts, {"half": (1, 2), "most": (9, 10)}, block).collect()}
    assert found == {"a": (5, 5), "b": (3, 100), "c": (9, 17), "d": (0, 0)}


def write_files(folder, files):
    for name, rows in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(json.dumps(rows))


KEY = b"a made-up key for the test"


@pytest.mark.parametrize("root", ["data_root", "odd_root"])
def test_shared_copies_hide_members_and_keep_counts(spark, request, root, tmp_path):
    folder = request.getfixturevalue(root)
    messages, members = tables.chat_messages(spark, folder), tables.chat_members(spark, folder)
    sharing.share_export(messages, members, str(tmp_path), KEY)
    ids = {r.id for r in sharing.member_ids(messages, members).collect()}
    shared = spark.read.parquet(str(tmp_path / "messages"))
    sizes = lambda df: sorted(r["count"] for r in df.groupBy("user", "parent_user_id").count().collect())
    assert shared.count() == messages.count() and sizes(shared) == sizes(messages)
    left = {r.id for r in sharing.member_ids(shared, spark.read.parquet(str(tmp_path / "members"))).collect()}
    assert len(left) == len(ids) and not left & ids and all(re.fullmatch("[A-Z0-9]+", i) for i in left)
    assert not {"name", "real_name", "profile"} & set(spark.read.parquet(str(tmp_path / "members")).columns)
    for file in tmp_path.glob("*/*.parquet"):
        assert KEY not in file.read_bytes() and KEY.hex().encode() not in file.read_bytes()


def test_mentions_links_and_nulls(spark):
    one = lambda member: spark.range(1).select(sharing.pseudonym(sharing.F.lit(member), KEY)).first()[0]
    u1, u2 = one("U1"), one("U2")
    texts = ["hi <@U1> and <@U2|Bo>!", "<@U1>", None, "", "<@u1> <@U1", "mail <mailto:a@b.c|a@b.c> me", "<!here> <@U2|x><@U1>\n"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = [r[0] for r in table.orderBy("i").select(sharing.hide_members(sharing.F.col("text"), KEY)).collect()]
    assert found == [f"hi <@{u1}> and <@{u2}>!", f"<@{u1}>", None, "", "<@u1> <@U1", "mail  me", f"<!here> <@{u2}><@{u1}>\n"]


def test_clashing_pseudonyms_are_refused(spark):
    many = spark.range(40).selectExpr("concat('U', id) AS id")
    sharing.check_pseudonyms(many, KEY)
    with pytest.raises(ValueError, match="clash"):
        sharing.check_pseudonyms(many, KEY, length=1)
    taken = spark.createDataFrame([("U1",)], "id string")
    taken = taken.union(taken.select(sharing.pseudonym(sharing.F.col("id"), KEY)))
    with pytest.raises(ValueError, match="clash"):
        sharing.check_pseudonyms(taken, KEY)
