"""Streaming jobs end with the batch result whatever the arrival order, across a stop
and restart, and with replayed input."""

from __future__ import annotations

import pathlib
import tempfile

import duckdb
from pyspark.sql import functions as F

from dunning.plans import caps, contacts
from dunning.sources.schemas import SCHEMAS
from dunning.sources.tables import read_table
from dunning.streaming import jobs, notices, upsert
from tests.compare import assert_same


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _split(spark, sf_dir, name, target, parts):
    """Write the table as ``len(parts)`` files under ``target`` in the given order."""
    df = read_table(spark, sf_dir, name)
    n = len(parts)
    pieces = {k: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == k).coalesce(1) for k in range(n)}
    return [lambda k=k: pieces[k].write.mode("append").parquet(f"{target}/{name}.parquet") for k in parts]


def _duck(base: str, names: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet/*.parquet')")
    return con


CASES = [
    ("positions", jobs.positions_stream_latest, jobs.POSITIONS_STREAM_LATEST_SQL),
    ("positions", jobs.population_stream_counts, jobs.POPULATION_STREAM_COUNTS_SQL),
    ("phones", jobs.phone_stream_best, contacts.BEST_PHONE_SQL),
    ("contract_caps", jobs.contract_cap_stream_latest, caps.LATEST_CONTRACT_CAP_SQL),
    ("notary_ledger", jobs.ledger_stream_documents, jobs.LEDGER_STREAM_DOCUMENTS_SQL),
]


def test_streams_match_batch_after_restart(spark, sf_dir):
    for name, job, sql in CASES:
        source, out = _scratch(), _scratch()
        writes = _split(spark, sf_dir, name, source, [2, 0, 3, 1])
        for write in writes[:2]:
            write()
        job(spark, source, out_dir=out, files_per_batch=1)
        for write in writes[2:]:
            write()
        result = job(spark, source, out_dir=out, files_per_batch=1)
        assert_same(result, _duck(source, [name]), sql)


def test_replayed_ledger_entries_count_once(spark, sf_dir):
    source, out = _scratch(), _scratch()
    ledger = read_table(spark, sf_dir, "notary_ledger")
    ledger.write.mode("append").parquet(f"{source}/notary_ledger.parquet")
    before = {r.document: r.notices for r in jobs.ledger_stream_documents(spark, source, out_dir=out).collect()}
    ledger.orderBy("protocol_id").limit(50).write.mode("append").parquet(f"{source}/notary_ledger.parquet")
    after = {r.document: r.notices for r in jobs.ledger_stream_documents(spark, source, out_dir=out).collect()}
    assert after == before
    assert sum(before.values()) == ledger.count()


def test_empty_stream_gives_empty_table(spark):
    source, out = _scratch(), _scratch()
    spark.createDataFrame([], SCHEMAS["phones"]).write.parquet(f"{source}/phones.parquet")
    assert jobs.phone_stream_best(spark, source, out_dir=out).count() == 0


def test_streams_match_batch_on_dirty_tables(spark, odd_dir, duck_odd):
    for _, job, sql in CASES:
        out = _scratch()
        assert_same(job(spark, odd_dir, out_dir=out), duck_odd, sql)


def test_stop_inside_a_batch_loses_nothing(spark, sf_dir):
    """The last batch's output and its commit are taken back, as after a stop between the
    two; the replay gives the batch result."""
    source, out = _scratch(), _scratch()
    for write in _split(spark, sf_dir, "phones", source, [0, 1]):
        write()
    jobs.phone_stream_best(spark, source, out_dir=out, files_per_batch=1)
    last = max(int(p.name) for p in pathlib.Path(out, "checkpoint/commits").iterdir() if p.name.isdigit())
    for path in (f"checkpoint/commits/{last}", f"checkpoint/commits/.{last}.crc"):
        pathlib.Path(out, path).unlink(missing_ok=True)
    for part in pathlib.Path(out, f"batches/batch={last}").iterdir():
        part.unlink()
    result = jobs.phone_stream_best(spark, source, out_dir=out, files_per_batch=1)
    assert_same(result, _duck(source, ["phones"]), contacts.BEST_PHONE_SQL)


def test_old_batches_are_merged(spark, sf_dir, monkeypatch):
    """Batches come in over three runs; the second and third merge what the earlier ones left."""
    monkeypatch.setattr(upsert, "MERGE_AFTER", 2)
    source, out = _scratch(), _scratch()
    for i, write in enumerate(_split(spark, sf_dir, "phones", source, [3, 1, 4, 0, 5, 2, 6])):
        write()
        if i in (2, 3, 5):
            jobs.phone_stream_best(spark, source, out_dir=out, files_per_batch=1)
    result = jobs.phone_stream_best(spark, source, out_dir=out, files_per_batch=1)
    assert len(list(pathlib.Path(out, "merges").glob("upto=*"))) == 2
    assert_same(result, _duck(source, ["phones"]), contacts.BEST_PHONE_SQL)


FOLLOW_UPS = [
    (notices.stalled_notice_alerts, notices.STALLED_NOTICE_ALERTS_SQL, ["later_positions", "positions"], ["notice_actions", "notice_feed"]),
    (notices.contact_episodes, notices.CONTACT_EPISODES_SQL, ["notary_ledger", "notice_feed", "notice_actions"], ["positions"]),
]


def test_follow_ups_after_restarts(spark, sf_dir, odd_dir, duck_odd):
    """Parts of the tables arrive between runs, the latest snapshots first."""
    for job, sql, streamed, whole in FOLLOW_UPS:
        source, out = _scratch(), _scratch()
        for name in whole:
            spark.read.parquet(f"{sf_dir}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
        for name in streamed:
            rows = spark.read.parquet(f"{sf_dir}/{name}.parquet")
            for k in (1, 0):
                rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == k).coalesce(1).write.mode("append").parquet(f"{source}/{name}.parquet")
                for other in streamed:
                    spark.createDataFrame([], spark.read.parquet(f"{sf_dir}/{other}.parquet").schema).write.mode("append").parquet(f"{source}/{other}.parquet")
                result = job(spark, source, out_dir=out)
        assert_same(result, _duck(source, [*streamed, *whole]), sql)
        assert_same(job(spark, source, out_dir=out), _duck(source, [*streamed, *whole]), sql)
        assert_same(job(spark, odd_dir, out_dir=_scratch()), duck_odd, sql)


def test_each_alert_is_raised_once(spark, sf_dir):
    source, out = _scratch(), _scratch()
    for name in ("positions", "notice_actions", "notice_feed"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    later = spark.read.parquet(f"{sf_dir}/later_positions.parquet")
    for snapshot in sorted(r[0] for r in later.select("snapshot").distinct().collect()):
        later.where(F.col("snapshot") == snapshot).write.mode("append").parquet(f"{source}/later_positions.parquet")
        for _ in range(2):
            alerts = notices.stalled_notice_alerts(spark, source, out_dir=out)
    raised = [(r.account_no, r.notice_date) for r in spark.read.parquet(f"{out}/raised").collect()]
    assert len(raised) == len(set(raised)) and {(r.account_no, r.notice_date) for r in alerts.collect()} <= set(raised)
    assert len(list(pathlib.Path(out, "raised").glob("newest=*"))) == 2
