"""The quarantine report counts exactly what the landing streams set aside."""

import os

from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.plans.landing import land_trades
from sluice.plans.quarantine import run_landing_quarantine_report
from sluice.sources.topics import table_path


def test_report_matches_trade_quarantine_folder(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    work = new_work_dir(spark, "q")
    land_trades(spark, table_path(base, "trade_topic"), work_dir=work)
    written = spark.read.parquet(f"{work}/quarantine").groupBy(F.col("_status").alias("reason")
                                                               ).count()
    report = (run_landing_quarantine_report(spark, base).where(F.col("topic") == "std_trade")
              .groupBy("reason").agg(F.sum("n").alias("count")))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, report.collect()))
    assert report.count() > 0
