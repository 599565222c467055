"""Column functions on hand-made values, including odd ones."""

from murmur.functions import clean_text, epoch_seconds, epoch_to_string

# Made-up message bodies with chat markup, and the text each cleans to.
TEXT_CASES = [
    ("hi <@U1> there", "hi  there"),
    ("see <https://a.io|docs> now", "see  now"),
    ("a <https://a.io> b", "a  b"),
    ("<https://a.io> keep <https://b.io|b> end", "end"),
    ("a\n\nb", "a b"),
    ("a\n\n\nb", "a  b"),
    ("a\n'\nb", "a  b"),
    ("\u2022 it's\u00a0`x`", "- its x"),
    ("\t x \r", "x"),
    ("<@a\rb>x", "x"),
    ("<@U1>", ""),
    ("it\u2019s", "it\u2019s"),
    ("<#C1|general> <!here> &amp; :tada: <mailto:a@b.c|a>", "<#C1|general> <!here> &amp; :tada: <mailto:a@b.c|a>"),
    ("\u3000wide\u2028", "wide"),
    (None, None),
]


def test_clean_text(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXT_CASES)], "i int, text string")
    got = {r.i: r.c for r in df.select("i", clean_text("text").alias("c")).collect()}
    for i, (_, want) in enumerate(TEXT_CASES):
        assert got[i] == want, (TEXT_CASES[i][0], got[i], want)


TIME_CASES = [
    ("1643673599.999999", 1643673599, "2022-01-31 23:59:59"),
    ("1643723999.999900", 1643723999, "2022-02-01 13:59:59"),
    ("1643673600", 1643673600, "2022-02-01 00:00:00"),
    ("-0.5", -1, "1969-12-31 23:59:59"),
    ("1643673599.999999\n", None, None),
    ("abc", None, None),
    ("", None, None),
    ("1.6e9", None, None),
    ("-", None, None),
    (None, None, None),
]


def test_epochs(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TIME_CASES)], "i int, ts string")
    rows = {r.i: r for r in df.select("i", epoch_seconds("ts").alias("s"), epoch_to_string("ts").alias("t")).collect()}
    for i, (_, sec, text) in enumerate(TIME_CASES):
        assert rows[i].s == sec and rows[i].t == text, (TIME_CASES[i], rows[i])
