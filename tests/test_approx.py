"""Approximate reports against exact counts, within their stated error bounds."""


from murmur.operators.sketches import heavy_hitters
from murmur.plans import activity, emoji
from oracle import duck


def _exact(con, sql):
    return {tuple(r[:-1]): r[-1] for r in con.execute(sql).fetchall()}


def test_approx_top_emoji_bounds(spark, data_root_mid):
    con = duck(data_root_mid)
    exact = _exact(con, "WITH" + emoji.KEPT_CTE + "," + emoji.REACTION_EVENTS_CTE + """
        SELECT strftime(time, '%Y-%m'), name, count(*) FROM events
        WHERE time IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2""")
    totals = {}
    for (m, _), c in exact.items():
        totals[m] = totals.get(m, 0) + c
    got = {(r.month, r.name): r["count"] for r in emoji.approx_top_emoji(spark, data_root_mid).collect()}
    for (m, name), c in exact.items():
        if c >= 0.05 * totals[m]:
            assert (m, name) in got
        if c < 0.04 * totals[m]:
            assert (m, name) not in got
    for key, c in got.items():
        assert c <= exact[key] and exact[key] - c <= 0.01 * totals[key[0]]


def test_approx_monthly_active_members_bounds(spark, data_root_mid):
    con = duck(data_root_mid)
    exact = _exact(con, "WITH" + activity.KEPT_CTE + "," + activity.REACTION_EVENTS_CTE + """,
        a AS (SELECT channel_name, strftime(time, '%Y-%m') AS month, "user" AS id FROM kept
              WHERE "user" IS NOT NULL AND time IS NOT NULL
              UNION ALL SELECT channel_name, strftime(time, '%Y-%m'), msg_reactor FROM events
              WHERE msg_reactor IS NOT NULL AND time IS NOT NULL)
        SELECT channel_name, month, count(DISTINCT id) FROM a GROUP BY 1, 2""")
    got = {(r.channel_name, r.month): r.active for r in activity.approx_monthly_active_members(spark, data_root_mid).collect()}
    assert set(got) == set(exact)
    for k, c in exact.items():
        assert abs(got[k] - c) <= (2 if c < 40 else 0.05 * c), (k, got[k], c)


def test_heavy_hitters_over_many_partitions(spark):
    # Made-up rows: one item with half of all rows, the rest spread thin, over more partitions than one merge takes.
    rows = spark.range(0, 20_000, 1, 150).selectExpr("'g' AS grp", "if(id % 2 = 0, 'often', concat('x', id)) AS item")
    found = heavy_hitters(rows, "grp", "item", 20, 0.2).collect()
    assert [r.item for r in found] == ["often"]
    assert 10_000 - 20_000 / 21 <= found[0]["count"] <= 10_000
