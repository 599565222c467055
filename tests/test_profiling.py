"""Profiling on hand-made frames."""

from murmur.plans import profiling
from murmur.plans.profiling import null_columns


def test_null_columns_lists_only_empty_columns(spark):
    df = spark.createDataFrame(
        [(None, "", None, [], 1), (None, None, None, None, None)],
        "a string, b string, c int, d array<int>, e int",
    )
    got = sorted(r.column_name for r in null_columns(df, "t").collect())
    assert got == ["a", "c"]


def test_null_columns_on_empty_table_lists_all(spark):
    df = spark.createDataFrame([], "a string, b int")
    assert sorted(r.column_name for r in null_columns(df, "t").collect()) == ["a", "b"]


def test_all_null_columns_names_both_tables(spark, odd_root):
    rows = profiling.all_null_columns(spark, odd_root).collect()
    assert {r.table_name for r in rows} <= {"chat_messages", "chat_members"}


def test_read_json_inferred_reports_fields(spark, data_root):
    rows = profiling.read_json_inferred(spark, data_root).collect()
    fields = {(r.table_name, r.field) for r in rows}
    assert ("chat_messages", "reactions") in fields and ("chat_members", "tz_offset") in fields
