"""The clean click feed against a loop over arrivals. All events are made up."""

import datetime as dt
import json
import random

from sluice.config import new_work_dir
from sluice.plans import clicks
from sluice.schemas import TOPIC_DDL

START = dt.datetime(2024, 3, 1)
DAY = dt.timedelta(hours=24)


def _messages():
    pick, rows = random.Random(5), []
    for k in range(240):
        ids = [pick.choice(["a", "b", "B", f"u{k % 60}", " ", None]) for _ in range(pick.choice([1, 1, 2]))]
        lines = [json.dumps({"uuid": i, "server_time": k, "header": {"visitor_id": "v"},
                             "body": {"event_name": "e"}}) for i in ids] + ["{bad"]
        rows.append((k, "app_click_log", 0, k, START + dt.timedelta(minutes=37 * k),
                     "\n".join(lines)))
    # copies exactly one horizon after the first, and a moment later
    rows += [(1000 + k, "app_click_log", 0, 1000 + k, START + dt.timedelta(days=20) + late,
              '{"uuid": "edge"}') for k, late in enumerate(
                  [dt.timedelta(0), DAY, DAY + dt.timedelta(microseconds=1)])]
    return rows


def test_feed_does_not_depend_on_how_the_stream_is_cut(spark):
    rows, last, want = _messages(), {}, []
    for message_id, _, _, _, at, value in rows:
        for line_no, line in enumerate(value.split("\n"), 1):
            uuid = None if line == "{bad" else json.loads(line)["uuid"]
            if uuid and uuid.strip() and (uuid not in last or at > last[uuid] + DAY):
                last[uuid] = at
                want.append((message_id, line_no, uuid, line))
    for cuts in (1, 5):
        folder, step = new_work_dir(spark, "topic"), -(-len(rows) // cuts)
        for k in range(cuts):
            (spark.createDataFrame(rows[k * step:(k + 1) * step], TOPIC_DDL).coalesce(1)
             .write.mode("append").parquet(folder))
        got = clicks.clean_click_feed(spark, folder, DAY, max_files_per_trigger=1)
        assert sorted((r.message_id, r.line_no, r.uuid, r.value) for r in got.collect()) == want
        assert got.select("batch").distinct().count() == cuts
