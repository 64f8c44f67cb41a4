"""Tables stored as folders of part files, and landing tables opened again."""

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from sluice.functions.json import is_json_object, is_parsed_object, parse_object
from sluice.functions.times import digits_only
from sluice.operators.records import coerce_map_records, decode_events, decode_tracking_logs
from sluice.plans import landing, orders, text
from sluice.schemas import TOPIC_DDL
from sluice.sinks.tables import LandingTable

STREAMED = {
    "trade_topic": landing.run_land_trades,
    "text_lines": text.run_sliding_word_count,
    "purchase_orders": orders.run_insert_select,
}


@pytest.mark.parametrize("table", STREAMED)
def test_folder_of_parts_gives_the_rows_of_one_file(spark, tmp_path, table):
    base = data_dir("sf0.001")
    spark.read.parquet(f"{base}/{table}.parquet").repartition(2).write.parquet(
        str(tmp_path / f"{table}.parquet"))
    whole, parts = STREAMED[table](spark, base), STREAMED[table](spark, str(tmp_path))
    assert whole.count() == parts.count() > 0
    assert whole.exceptAll(parts.select(*whole.columns)).count() == 0


def test_table_opened_without_catalog_entries_keeps_its_rows(spark, tmp_path):
    """A second catalog entry on the same folder stands for a new process."""
    dump = spark.read.parquet(f"{data_dir('sf0.001')}/trade_topic.parquet")
    first, second = (landing.decode_trades(dump.where(F.col("message_id") % 2 == k))
                     for k in (0, 1))
    rows = []
    for run, names in enumerate((("one", "one"), ("two", "three"))):
        for name, batch in zip(names, (first, second)):
            table = LandingTable(spark, f"reopened_{name}", landing.TRADE_SPEC,
                                 str(tmp_path / str(run))).create_if_missing()
            table.merge(batch)
        rows.append(table.read())
    assert rows[0].count() == rows[1].count() > 0
    assert rows[0].exceptAll(rows[1]).count() == 0


def test_exactly_one_json_object_is_a_record(spark):
    # made-up payloads, most of them broken on purpose
    good = ['{"a":"1"}', ' {"a":1} ', '{"a":{"b":[1]}}', "{}"]
    bad = ['{"a":"1"}]', '{"a":"1"}] xyz', '{"a":"1"} xyz', '{"a":"1"}{"a":"2"}', '{"a":"1"},{"a":"2"}', "{'a':'1'}",
           '{"a":NaN}', "[{}]", "null", "", " ", "{bad", '{"a":1', "1", None]
    rows = spark.createDataFrame([(v, v in good) for v in good + bad], "v string, want boolean")
    both = rows.select("v", "want", F.coalesce(is_json_object(F.col("v")), F.lit(False)).alias("x"),
                       is_parsed_object(parse_object(F.col("v"), [("a", "string")])).alias("y"))
    assert [r for r in both.collect() if not r.want == r.x == r.y] == []


def test_all_decoders_take_exactly_one_object(spark):
    # made-up payloads: only the first is one object
    values = ['{"primary_key":"k"}', '{"primary_key":"k"}{"primary_key":"l"}',
              '{"primary_key":"k"} xyz', '{"primary_key":"k"}]', "[]"]
    rows = spark.createDataFrame(
        [(k, "note_send", 0, k, None, v) for k, v in enumerate(values)], TOPIC_DDL)
    sends = landing.decode_sends(rows, F.current_timestamp()).where("_status = 'ok'")
    receipts = coerce_map_records(rows)
    assert [r.message_id for r in sends.collect()] == [0]
    assert [r.message_id for r in receipts.collect()] == [0]
    assert [r.message_id for r in decode_events(rows, "value").collect()] == [0]
    assert [r.message_id for r in decode_tracking_logs(rows).collect()] == [0]


def test_digits_end_with_the_text(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("-5",), ("",)], "v string")
    assert [r[0] for r in rows.select(digits_only(F.col("v"))).collect()] == [
        True, False, False, False]
