from murmur.plans import emoji
from oracle import assert_same, duck


def test_top_reactions_matches_sql(spark, data_root):
    df = emoji.top_reactions(spark, data_root)
    assert df.columns == ["rank", "name", "count"]
    assert_same(df, duck(data_root), emoji.TOP_REACTIONS_SQL)


def test_top_reactions_odd(spark, odd_root):
    assert_same(emoji.top_reactions(spark, odd_root), duck(odd_root), emoji.TOP_REACTIONS_SQL)
