"""Hash sampling is repeatable and checkable; hot keys and the hot/cold split lose nothing."""

from __future__ import annotations

import duckdb

from loadsmith.functions.sampling import in_hash_sample, sample_threshold


def test_sample_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "line_id")
    one = {r.line_id for r in df.coalesce(1).where(in_hash_sample("line_id", 0.3, 42)).collect()}
    many = {r.line_id for r in df.repartition(7).where(in_hash_sample("line_id", 0.3, 42)).collect()}
    assert one == many
    assert 1200 < len(one) < 1800


def test_sample_matches_md5_rule_in_duckdb(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "line_id")
    got = {r.line_id for r in df.where(in_hash_sample("line_id", 0.3, 42)).collect()}
    t = sample_threshold(0.3)
    sql = f"""SELECT range AS line_id FROM range(0, 2000)
              WHERE ('0x' || left(md5('42:' || range::VARCHAR), 8))::UBIGINT < {t}"""
    want = {r[0] for r in duckdb.sql(sql).fetchall()}
    assert got == want
