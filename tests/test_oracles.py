"""Every query with a SQL statement of its result is compared with that SQL
run on DuckDB over the same tables (the ``odd`` copy: nulls, NaN, replays,
repeated keys, case and Unicode variants of merchants)."""

from __future__ import annotations

import pytest

from chargeguard.plans import build, profiles
from conftest import assert_frames_match, data_dir, duck


def test_train_profile_matches_sql_on_built_table(spark, tmp_path):
    """The profile of the built train table, restated in SQL on that table."""
    d = data_dir("sf0.001")
    train = build.build_features(spark, d).train().select(*build.BUILD_COLUMNS)
    path = str(tmp_path / "train.parquet")
    train.write.parquet(path)
    actual = profiles.P.column_profile(spark.read.parquet(path)).toPandas()
    sql = profiles.profile_sql(
        f"read_parquet('{path}/*.parquet')",
        [(c, c not in ("merchant", "split")) for c in build.BUILD_COLUMNS],
    )
    expected = duck(d, sql)
    assert_frames_match(actual, expected, ["column"], rtol=1e-7, atol=1e-6)
