"""Each job over a folder of raw tables equals its plain-SQL statement run by DuckDB."""

from __future__ import annotations

import pytest

from starforge.plans import  star

from .compare import assert_same
from .conftest import data_dir, duck_for


def test_fact_with_shuffled_lookups(spark, monkeypatch):
    """Without automatic broadcasts, every lookup but those of hot values is shuffled."""
    from starforge.operators import joins

    monkeypatch.setattr(joins, "HOT_SHARE", 0.05)
    folder = data_dir("sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same(star.run_build_star(spark, folder), duck_for(folder), star.BUILD_STAR_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
