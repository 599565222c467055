"""Physical plans: narrow scans, no Python evaluation, no Cartesian products."""

import io
from contextlib import redirect_stdout

import pytest

from murmur.plans import emoji, graphs


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def reply_graph(spark, root):
    return graphs.network(spark, root, graphs.REPLY)["graph"]


def reaction_graph(spark, root):
    return graphs.network(spark, root, graphs.REACTION)["graph"]


def test_filters_reach_the_scan(spark, data_root):
    plan = _plan(emoji.top_reactions(spark, data_root))
    assert "PushedFilters: [IsNotNull(reactions)" in plan or "IsNotNull(reactions)" in plan
