"""Daily landing runs and compaction against the landing of the whole topic at once."""

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from sluice.config import new_work_dir
from sluice.plans import daily_runs, landing
from sluice.sources.topics import read_table


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_daily_runs_build_the_table_of_one_landing(spark, folder):
    work = new_work_dir(spark, "daily")
    report = daily_runs.run_daily_landing_runs(spark, folder, work).orderBy("day").collect()
    topic = read_table(spark, folder, "trade_topic").where("topic = 'std_trade'")
    whole = landing.landed_view(topic, landing.TRADE_SPEC, landing.decode_trades)
    table = daily_runs.open_trades(spark, work)
    assert _same(table.read(), whole)
    rows = 0
    for r in report:
        rows += r.new_keys
        assert r.table_rows == rows and r.new_keys + r.replaced_keys <= r.landed <= r.messages
    assert rows == whole.count() and sum(r.messages for r in report) == topic.count()

    day, n, arrived = list(daily_runs.arrival_days(topic))[-1]
    last = landing.decode_trades(topic).where(arrived)
    again = daily_runs.land_day(table, day, n, last, f"{work}/quarantine")
    assert again[3] == 0 and again[5] == rows and _same(table.read(), whole)


def test_compaction_keeps_the_rows_and_survives_a_stop(spark, folder, monkeypatch):
    work = new_work_dir(spark, "compact")
    got = daily_runs.run_compact_trade_table(spark, folder, work).collect()
    table = daily_runs.open_trades(spark, work)
    topic = read_table(spark, folder, "trade_topic").where("topic = 'std_trade'")
    whole = landing.landed_view(topic, landing.TRADE_SPEC, landing.decode_trades)
    assert _same(table.read(), whole) and {r.files_after for r in got} == {1}
    assert max(r.files_before for r in got) > 1 and sum(r.rows for r in got) == whole.count()

    # a stop after the old files of a partition went and before the new ones came
    def stopped(rows, name, partition_by=()):
        spark.createDataFrame([], rows.schema).createOrReplaceTempView("nothing")
        columns = ", ".join(f"`{c}`" for c in rows.columns if c != "part")
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (part = '{got[0].part}') "
                  f"SELECT {columns} FROM nothing")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr("sluice.sinks.tables.overwrite_partitions", stopped)
        table.compact()
    table.refresh()
    assert _same(table.read(), whole)
    reopened = daily_runs.open_trades(spark, work)
    assert _same(reopened.read(), whole)
    raw = spark.table(reopened.name).where(F.col("part") == got[0].part)
    assert raw.count() == got[0].rows
    reopened.compact()
    assert _same(reopened.read(), whole) and {*reopened.files().values()} == {1}
