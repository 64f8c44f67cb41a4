"""Landing trades in one run per arrival day, as a scheduler starts them.

A run knows earlier ones only by the table they left in storage. It appends what it brings, so a
run costs as much as its day; repeating a run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.config import SHANGHAI, new_work_dir
from sluice.functions.times import local_text_from_ts
from sluice.plans.landing import MESSAGE_COLUMNS, TRADE_SPEC, decode_trades
from sluice.sinks.tables import TARGET_FILE_BYTES, LandingTable
from sluice.sources.topics import read_table
from sluice.streaming.landing import STATUS, write_quarantine

REPORT = ("day string, messages bigint, landed bigint, new_keys bigint, replaced_keys bigint, "
          "table_rows bigint")


def open_trades(spark: SparkSession, work_dir: str) -> LandingTable:
    """The trade table under ``work_dir``, created or found there."""
    namespace = "daily_" + hashlib.sha1(work_dir.encode()).hexdigest()[:12]
    return LandingTable(spark, namespace, TRADE_SPEC, f"{work_dir}/table").create_if_missing()


def arrival_days(topic: DataFrame, zone: str = SHANGHAI) -> Iterator[tuple[str, int, Column]]:
    """Each local day of arrival that has messages, in order, with their number and a filter."""
    day = local_text_from_ts(F.col("arrival_time"), zone, "yyyy-MM-dd")
    for text, n in topic.groupBy(day.alias("day")).count().orderBy("day").collect():
        start = dt.datetime.fromisoformat(text).replace(tzinfo=ZoneInfo(zone))
        end = start + dt.timedelta(days=1)
        # a plain range of arrival times reaches the file scan, the text of a day would not
        yield text, n, ((F.col("arrival_time") >= F.lit(start))
                        & (F.col("arrival_time") < F.lit(end)))


def land_day(table: LandingTable, day: str, n: int, decoded: DataFrame, quarantine: str) -> tuple:
    """Land one day's ``n`` messages, decoded, and return its row of the report."""
    decoded = decoded.persist()
    try:
        ok = decoded.where(F.col(STATUS) == "ok")
        changes = table.changes(ok)
        table.merge(ok)
        write_quarantine(decoded.where(F.col(STATUS) != "ok").select(*MESSAGE_COLUMNS, STATUS),
                         quarantine, day)
        return day, n, *changes
    finally:
        decoded.unpersist()


def run_daily_landing_runs(spark: SparkSession, base_dir: str, work_dir: str | None = None
                           ) -> DataFrame:
    """What each daily run changed in the trade table: its messages, those that landed, keys that
    were new, keys that were there before, and the table's rows afterwards."""
    work_dir = work_dir or new_work_dir(spark, "daily_runs")
    topic = read_table(spark, base_dir, "trade_topic").where("topic = 'std_trade'")
    decoded = decode_trades(topic, topic=None)
    report = [land_day(open_trades(spark, work_dir), day, n, decoded.where(arrived),
                       f"{work_dir}/quarantine") for day, n, arrived in arrival_days(topic)]
    return spark.createDataFrame(report, REPORT)


def run_compact_trade_table(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Land trades day by day, then merge the small files that leaves: rows of each partition and
    its data files before and after."""
    work_dir = work_dir or new_work_dir(spark, "compact_trades")
    topic = read_table(spark, base_dir, "trade_topic").where("topic = 'std_trade'")
    landed = decode_trades(topic, topic=None).where(F.col(STATUS) == "ok")
    for _, _, arrived in arrival_days(topic):
        open_trades(spark, work_dir).merge(landed.where(arrived))
    table = open_trades(spark, work_dir)
    before = table.files()
    table.compact(file_bytes=file_bytes)
    after = table.files()
    files = spark.createDataFrame([(*part, n, after.get(part, 0)) for part, n in before.items()],
                                  "part string, files_before bigint, files_after bigint")
    return (table.read().groupBy("part").agg(F.count("*").alias("rows"))
            .join(F.broadcast(files), "part").select("part", "rows", "files_before", "files_after"))
