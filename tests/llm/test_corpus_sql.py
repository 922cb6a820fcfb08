"""Queries whose result SQL can state, compared with that SQL in DuckDB."""

from __future__ import annotations

from collections import Counter
from importlib import resources

import duckdb

from statforge.llm.queries import exact_duplicate_groups


def test_exact_duplicates(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = con.execute((resources.files("statforge.llm") / "exact_duplicates.sql").read_text()).fetchall()
    assert Counter(map(tuple, exact_duplicate_groups(spark, folder).collect())) == Counter(want)
