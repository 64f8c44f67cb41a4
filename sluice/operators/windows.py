"""Event-time windows, sessions, running totals and ordered scans.

Order-dependent work is split by time bucket wherever the semantics allow, so a hot key is
spread over many tasks instead of one: per-bucket partial results are small and are stitched
together with a window over the bucket summaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms``."""
    return F.floor(ms / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)


def tumbling_count(df: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int,
                   out: str = "n") -> DataFrame:
    """Rows per key and epoch-aligned window ``[s, s + size)``, with window bounds."""
    start = floor_to(F.col(time_ms), size_ms)
    return (
        df.groupBy(*keys, start.alias("_s")).agg(F.count(F.lit(1)).alias(out))
        .select(*keys,
                F.timestamp_millis(F.col("_s")).alias("window_start"),
                F.timestamp_millis(F.col("_s") + F.lit(size_ms)).alias("window_end"),
                out)
    )


def sliding_count(df: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int,
                  slide_ms: int, weight: Column | None = None, out: str = "n") -> DataFrame:
    """Counts (or sums of ``weight``) per key over windows ``[s, s + size)``, ``s`` a multiple
    of ``slide``.

    Rows are first counted per slide-sized pane; each pane then feeds the ``size / slide``
    windows that cover it. This keeps the row multiplication on the small pane table.
    """
    w = F.lit(1) if weight is None else weight
    panes = df.groupBy(*keys, floor_to(F.col(time_ms), slide_ms).alias("_p")).agg(
        F.sum(w).alias("_n"))
    return windows_from_panes(panes, keys, size_ms, slide_ms, out)


def windows_from_panes(panes: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int,
                       out: str = "n") -> DataFrame:
    """Sliding-window totals from pane totals (``_p`` pane start in epoch ms, ``_n`` total)."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    per = size_ms // slide_ms
    starts = F.transform(F.sequence(F.lit(0), F.lit(per - 1)),
                         lambda k: F.col("_p") - k * F.lit(slide_ms))
    return (
        panes.select(*keys, "_n", F.explode(starts).alias("_s"))
        .groupBy(*keys, "_s").agg(F.sum("_n").cast("bigint").alias(out))
        .select(*keys,
                F.timestamp_millis(F.col("_s")).alias("window_start"),
                F.timestamp_millis(F.col("_s") + F.lit(size_ms)).alias("window_end"),
                out)
    )


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: str) -> DataFrame:
    """Sessions per key: ``session_start``, ``session_end`` (the last row's time plus ``gap``), ``n``.

    Rows at most ``gap`` apart share a session; rows without a time are left out. Rows within one
    aligned stretch of ``gap`` always belong together, so each stretch is summed up first, before
    the shuffle where possible. A key then has at most one row per stretch, however many rows it
    has, and its sessions are formed from those.
    """
    width = F.expr(f"unix_micros(timestamp_micros(0) + INTERVAL '{gap}')")
    at = F.unix_micros(F.col(ts))
    stretches = (df.where(F.col(ts).isNotNull())
                 .groupBy(*keys, (at - F.pmod(at, width)).alias("_stretch"))
                 .agg(F.min(at).alias("_first"), F.max(at).alias("_last"),
                      F.count(F.lit(1)).alias("_n")))
    in_time = Window.partitionBy(*keys).orderBy("_stretch")
    joined = F.coalesce(F.col("_first") - F.lag("_last").over(in_time) <= width, F.lit(False))
    return (stretches.withColumn("_opens", F.when(joined, 0).otherwise(1))
            .withColumn("_session", F.sum("_opens").over(in_time))
            .groupBy(*keys, "_session")
            .agg(F.timestamp_micros(F.min("_first")).alias("session_start"),
                 F.timestamp_micros(F.max("_last") + width).alias("session_end"),
                 F.sum("_n").alias("n"))
            .drop("_session"))


def _bucketed(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_ms: str | None,
              bucket_ms: int | None) -> DataFrame:
    """Adds ``_b``: a bucket id non-decreasing in ``order`` within each key. Epoch-aligned time
    buckets when ``bucket_ms`` is given, else balanced ranges of (keys, order)."""
    if bucket_ms is not None:
        return df.withColumn("_b", floor_to(F.col(time_ms or order[0]), bucket_ms))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return range_buckets(df, [*keys, *order], n, out="_b")


def next_time_per_key(df: DataFrame, keys: Sequence[str], t: str,
                      bucket_ms: int | None = None) -> DataFrame:
    """Distinct ``(keys, t)`` with ``next_t``, the key's next greater time (null at the end).

    Times are cut into buckets (balanced ranges by default, or epoch-aligned time buckets);
    the next time is found inside the bucket, and for a bucket's last time from the first time
    of the key's next non-empty bucket. A hot key is spread over its buckets.
    """
    distinct = df.select(*keys, t).where(F.col(t).isNotNull()).distinct()
    distinct = _bucketed(distinct, keys, [t], t, bucket_ms)
    inner = Window.partitionBy(*keys, "_b").orderBy(t)
    with_next = distinct.withColumn("_in_next", F.lead(t).over(inner))
    buckets = distinct.groupBy(*keys, "_b").agg(F.min(t).alias("_bmin"))
    across = Window.partitionBy(*keys).orderBy("_b")
    buckets = buckets.withColumn("_next_bmin", F.lead("_bmin").over(across)).drop("_bmin")
    return (
        _with_summary(with_next, buckets, [*keys, "_b"])
        .select(*keys, t, F.coalesce(F.col("_in_next"), F.col("_next_bmin")).alias("next_t"))
    )


def prefix_max_before(df: DataFrame, value: str, order: Sequence[str],
                      bucket: Column | None = None, out: str = "max_before",
                      ranges: int | None = None) -> DataFrame:
    """Adds ``out``: the greatest ``value`` over all rows strictly earlier in ``order``.

    ``bucket`` must be non-decreasing in ``order``; by default rows are cut into balanced
    contiguous ranges of ``order`` (:func:`range_buckets`). The scan runs inside each bucket;
    maxima of earlier buckets come from a window over the small per-bucket summary (one row per
    bucket), so no single task sees every row.
    """
    if bucket is None:
        n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tagged = range_buckets(df, order, n)
    else:
        tagged = df.withColumn("_bk", bucket)
    summary = tagged.groupBy("_bk").agg(F.max(value).alias("_bmax"))
    summary = summary.withColumn(
        "_before_bucket",
        F.max("_bmax").over(Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_bmax")
    inside = Window.partitionBy("_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("_before_in", F.max(value).over(inside))
        .join(summary, "_bk", "left")
        .withColumn(out, F.greatest("_before_in", "_before_bucket"))
        .drop("_bk", "_before_in", "_before_bucket")
    )


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], measure: Column,
                  out: str = "running_total", split: bool = True, time_ms: str | None = None,
                  bucket_ms: int | None = None) -> DataFrame:
    """Cumulative sum of ``measure`` per key in ``order``; rows equal in ``order`` share the
    value, which includes all of them.

    Peers (rows equal in keys and order, such as redelivered copies) are summed first with a
    partial aggregate; the running sum then runs over one row per peer group and every input
    row takes its group's value back through a null-safe join, so a huge group of copies never
    lands in one task. With ``split`` the running sum over peer groups is itself cut into
    buckets (:func:`position_in_key`), so a key with many distinct rows is summed by many tasks;
    ``split=False`` uses one window per key.
    """
    cols = [*keys, *order]
    peers = df.groupBy(*cols).agg(F.sum(measure).alias("_m"))
    if not split:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        totals = peers.withColumn(out, F.sum("_m").over(w)).drop("_m")
    else:
        totals = position_in_key(peers.withColumn("_m", F.coalesce("_m", F.lit(0))), keys,
                                 order, time_ms, bucket_ms, out, weight="_m").drop("_m")
    t = totals.select(*[F.col(c).alias(f"_t_{c}") for c in cols], out)
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(t[f"_t_{c}"])
        cond = term if cond is None else cond & term
    return df.join(t, cond, "left").drop(*[f"_t_{c}" for c in cols])


def _with_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the other columns of the one ``summary`` row of the same keys; a null key
    equals a null key."""
    named = summary.withColumnsRenamed({k: f"_s_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys])
    return rows.join(named, same, "left").drop(*[f"_s_{k}" for k in keys])


def position_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    time_ms: str | None = None, bucket_ms: int | None = None,
                    out: str = "position", weight: str | None = None) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its key in ``order`` (with
    ``weight``, the running sum of weights including the row: the position of its last copy).

    Rows are numbered inside (key, bucket), buckets being balanced ranges of (keys, order) by
    default or epoch-aligned buckets of ``time_ms`` with ``bucket_ms``; the totals of the key's
    earlier buckets, from a window over the small per-bucket summary, are added, so a hot key is
    numbered by many tasks.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    tagged = _bucketed(df.withColumn("_w", w), keys, order, time_ms, bucket_ms)
    inside = (Window.partitionBy(*keys, "_b").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    counts = tagged.groupBy(*keys, "_b").agg(F.sum("_w").alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    return (_with_summary(tagged.withColumn("_in", F.sum("_w").over(inside)), counts,
                          [*keys, "_b"])
            .withColumn(out, (F.col("_in") + F.col("_off")).cast("bigint"))
            .drop("_b", "_w", "_in", "_off"))


def range_buckets(df: DataFrame, order: Sequence[str], n: int, out: str = "_bk") -> DataFrame:
    """Adds ``out``: the index of a contiguous range of ``order`` holding the row.

    Ranges come from sampling (``repartitionByRange``), so they stay balanced even when many
    rows share a time; the result is checkpointed so every later use sees the same ranges.
    """
    from sluice.config import ensure_reliable_checkpoint_dir

    ensure_reliable_checkpoint_dir(df.sparkSession)
    return (df.repartitionByRange(n, *order).withColumn(out, F.spark_partition_id())
            .checkpoint(eager=True))
