"""Stateful stream operators with ``applyInPandasWithState``.

``delta_alerts_stream`` keeps, per key, the last emitted value. Each micro-batch brings the new
rows of a key; they are taken in time order and a row is emitted when it moved more than the
threshold from the last emitted value (the first row of a key is always emitted). Across
batches this equals the batch scan when rows arrive in time order; a row arriving after a later
one of its key is judged against the state as it stands.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

ALERT_DDL = "tag string, seq bigint, value bigint, previous bigint"


def delta_alerts_stream(stream: DataFrame, threshold: int, key: str = "tag",
                        order: Sequence[str] = ("raw_time", "seq")) -> DataFrame:
    """Streaming delta alerts over rows with ``key``, ``order`` columns, ``seq`` and ``value``."""
    order = list(order)

    def step(k: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        out = []
        for seq, value in zip(rows["seq"], rows["value"]):
            if pd.isna(value):
                continue
            value = int(value)
            if last is None or abs(value - last) > threshold:
                out.append((k[0], int(seq), value, last))
                last = value
        if last is not None:
            state.update((last,))
        yield pd.DataFrame(out, columns=["tag", "seq", "value", "previous"]).astype(
            {"seq": "int64", "value": "int64", "previous": "Int64"})

    return stream.groupBy(key).applyInPandasWithState(
        step, ALERT_DDL, "last bigint", "append", GroupStateTimeout.NoTimeout)


QUIET_DDL = "visitor_id string, last_seen bigint, resumed bigint"


def quiet_keys_stream(stream: DataFrame, key: str, ts: str, timeout_ms: int,
                      watermark: str) -> DataFrame:
    """Report keys that went quiet, as a stream of (key, last_seen ms, resumed ms) updates.

    State per key is its last event time. A new event more than ``timeout_ms`` after it emits
    the gap with its resume time. When the watermark passes last event + timeout without news,
    the event-time timeout emits the gap with ``resumed`` null; if the key comes back later,
    the same gap is emitted again with its resume time, so a table upserted on
    (key, last_seen) ends with the batch answer. Gaps still open at the end of the input stay
    unreported until the watermark passes them.
    """

    def step(k: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        out = []
        if state.hasTimedOut:
            if last is not None:
                out.append((k[0], last, None))
        else:
            times = pd.concat(list(batches), ignore_index=True)["_ms"].dropna()
            for t in sorted(set(int(x) for x in times)):
                if last is not None and t - last > timeout_ms:
                    out.append((k[0], last, t))
                last = t if last is None else max(last, t)
        if last is not None:
            state.update((last,))
            state.setTimeoutTimestamp(last + timeout_ms + 1)
        yield pd.DataFrame(out, columns=["visitor_id", "last_seen", "resumed"]).astype(
            {"last_seen": "int64", "resumed": "Int64"})

    from pyspark.sql import functions as F

    timed = (stream.withWatermark(ts, watermark)
             .withColumn("_ms", F.unix_millis(F.col(ts))).select(key, ts, "_ms"))
    return timed.groupBy(key).applyInPandasWithState(
        step, QUIET_DDL, "last bigint", "update", GroupStateTimeout.EventTimeTimeout)


def count_window_stream(stream: DataFrame, n: int, mode: str = "purge", key: str = "sku",
                        order: Sequence[str] = ("serverTime", "id"),
                        measure: str = "quantity") -> DataFrame:
    """Streaming count windows: a result every ``n`` rows per key.

    State per key is (rows so far, sum of the open group, sum of all rows). Each micro-batch's
    rows of a key are taken in ``order``; in purge mode every completed group is emitted with
    its own sum, in fire mode the running total after every ``n``-th row. Equals the batch job
    when rows arrive in order.
    """
    order = list(order)

    def step(k: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen, open_sum, total = state.get if state.exists else (0, 0, 0)
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        out = []
        for q in rows[measure]:
            q = 0 if pd.isna(q) else int(q)
            seen, open_sum, total = seen + 1, open_sum + q, total + q
            if seen % n == 0:
                group = seen // n - 1
                out.append((k[0], group, n if mode == "purge" else seen,
                            open_sum if mode == "purge" else total))
                open_sum = 0
        state.update((seen, open_sum, total))
        yield pd.DataFrame(out, columns=[key, "group_no", "n", "sum_quantity"]).astype(
            {"group_no": "int64", "n": "int64", "sum_quantity": "int64"})

    output = f"`{key}` string, group_no bigint, n bigint, sum_quantity bigint"
    return stream.groupBy(key).applyInPandasWithState(
        step, output, "seen bigint, open_sum bigint, total bigint", "append",
        GroupStateTimeout.NoTimeout)
