"""Streams over a landing folder: final results equal the batch reads, across a stop and restart."""

from __future__ import annotations

import os
import shutil
import tempfile

from starforge.plans.cleaning import COMPANY_COLUMNS
from starforge.plans.deliveries import read_deliveries
from starforge.plans.history import company_history
from starforge.streaming import deliveries as streams

from .compare import assert_same
from .conftest import duck_for


def landing(spark, sf001, table="delivery_lines"):
    """Landed lines laid out as files: each delivery wholly inside one Parquet file."""
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "lines")
    lines = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
    lines.repartition(6, "delivery_id").write.parquet(folder)
    return folder, lines


def run_in_two_parts(start, spark, folder, out):
    """Process what has landed, stop, let the other half land, then restart from the same checkpoint and finish."""
    checkpoint, held = out + "-checkpoint", tempfile.mkdtemp(prefix="held-")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    for name in files[1::2]:
        shutil.move(os.path.join(folder, name), held)
    start(spark, folder, out, checkpoint, files_per_trigger=1).awaitTermination()
    for name in files[1::2]:
        shutil.move(os.path.join(held, name), folder)
    start(spark, folder, out, checkpoint, files_per_trigger=1).awaitTermination()


def test_stage_deliveries_once_each(spark, sf001):
    folder, lines = landing(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="staged-"), "table")
    run_in_two_parts(streams.stage_deliveries, spark, folder, out)
    # A rerun over the same checkpoint finds nothing new and stages nothing twice.
    streams.stage_deliveries(spark, folder, out, out + "-checkpoint").awaitTermination()
    got = streams.staged_rows(spark, out)
    want = read_deliveries(lines, keep=["delivery_id", "file_name"])
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_replayed_batch_replaces_its_own_output(spark, sf001):
    folder, lines = landing(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="states-"), "state")
    run_in_two_parts(streams.count_by_state, spark, folder, out)
    before = sorted(map(tuple, streams.state_counts(spark, out).collect()))
    # Simulate a crash after a batch wrote its output but before its commit:
    # dropping the last commit makes the restart replay that batch.
    commits = os.path.join(out + "-checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    streams.count_by_state(spark, folder, out, out + "-checkpoint").awaitTermination()
    assert sorted(map(tuple, streams.state_counts(spark, out).collect())) == before


def test_daily_counts_and_late_files(spark, sf001):
    folder, lines = landing(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="days-"), "days")
    run_in_two_parts(streams.count_by_day, spark, folder, out)
    files = streams.file_summaries(lines, 7).collect()
    on_time = [f for f in files if not f.late]
    got = {r.reference_day: (r.files, r.records) for r in streams.day_counts(spark, out).collect()}
    want = {}
    for f in on_time:
        n, rec = want.get(f.reference_day, (0, 0))
        want[f.reference_day] = (n + 1, rec + f.records)
    assert got == want
    assert {r.delivery_id for r in streams.late_files(spark, out).collect()} == {f.delivery_id for f in files if f.late}


def test_current_companies_in_any_order(spark, sf001, monkeypatch):
    """The files' names decide their order of arrival here, which has nothing to do with their days."""
    monkeypatch.setattr(streams, "MERGE_EVERY", 2)
    folder, _ = landing(spark, sf001, "update_lines")
    out = os.path.join(tempfile.mkdtemp(prefix="current-"), "state")
    run_in_two_parts(streams.keep_current_companies, spark, folder, out)
    assert len(streams._state_paths(spark, out)) <= 2 < len(os.listdir(f"{out}/batches"))
    con = duck_for(sf001)
    con.execute(f"CREATE VIEW update_lines AS SELECT * FROM read_parquet('{sf001}/update_lines.parquet')")
    companies = spark.read.parquet(f"{sf001}/companies.parquet")
    assert_same(streams.current_companies(spark, companies, out), con, streams.STREAM_CURRENT_COMPANIES_SQL)
    # The current version of each company's history says the same.
    current = company_history(companies, spark.read.parquet(f"{sf001}/update_lines.parquet")).where("is_current").select(*COMPANY_COLUMNS)
    kept = streams.current_companies(spark, companies, out).where("cd_cnpj is not null").select(*COMPANY_COLUMNS)
    assert current.exceptAll(kept).count() == 0 == kept.exceptAll(current).count()
