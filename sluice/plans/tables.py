"""Table management jobs: create the landing tables and report their layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.config import new_work_dir
from sluice.plans.landing import ORDER_ITEM_SPEC, RECEIPT_SPEC, SEND_SPEC, TRADE_SPEC
from sluice.sinks.tables import LandingTable

LANDING_SPECS = [TRADE_SPEC, ORDER_ITEM_SPEC, SEND_SPEC, RECEIPT_SPEC]


def ensure_landing_tables(spark: SparkSession, namespace: str, location: str) -> DataFrame:
    """Create the namespace and the four landing tables, with their properties, when missing, and
    report one row per table and declared column from the catalog. Existing tables stay as they
    are."""
    rows = []
    for spec in LANDING_SPECS:
        table = LandingTable(spark, namespace, spec, f"{location}/{spec.name}")
        table.create_if_missing()
        catalog_cols = {c.name: c for c in spark.catalog.listColumns(f"{namespace}.{spec.name}")}
        for name in spec.columns:
            col = catalog_cols[name]
            rows.append((spec.name, name, col.dataType, bool(col.isPartition),
                         name in spec.keys))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, is_partition boolean, "
              "is_key boolean")


def run_ensure_landing_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing tables created (twice, to show it is idempotent) and their layout."""
    work = new_work_dir(spark, "landing_tables")
    namespace = "ods_" + work.rsplit("-", 1)[-1]
    ensure_landing_tables(spark, namespace, work)
    return ensure_landing_tables(spark, namespace, work)
