"""Text jobs over ``text_lines``: blank filtering, word splitting, dictionary terms and
windowed word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.config import new_work_dir
from sluice.functions.text import words
from sluice.operators.records import drop_blank
from sluice.operators.terms import segment
from sluice.operators.windows import running_total, sliding_count, windows_from_panes
from sluice.sources.topics import read_table, stream_parquet, table_path
from sluice.streaming.windows import event_time, run_window_counts


def run_drop_blank(spark: SparkSession, base_dir: str, column: str = "text") -> DataFrame:
    """Text lines whose text has a non-whitespace character."""
    return drop_blank(read_table(spark, base_dir, "text_lines"), column)


def run_tokenize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word of each line: line_id, 1-based position, word (case kept)."""
    lines = read_table(spark, base_dir, "text_lines")
    return (lines.select("line_id", F.posexplode(words(F.col("text"))).alias("p", "word"))
            .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "word"))


def line_terms(spark: SparkSession, base_dir: str, mode: str = "smart") -> DataFrame:
    """One row per term occurrence of each non-blank line: line_id, pos, term."""
    lines = drop_blank(read_table(spark, base_dir, "text_lines")).select("line_id", "text")
    cut = segment(lines, "text", read_table(spark, base_dir, "dictionary_terms"), mode)
    return (cut.select("line_id", F.posexplode("terms").alias("p", "term"))
            .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "term"))


def run_extract_terms(spark: SparkSession, base_dir: str, mode: str = "smart") -> DataFrame:
    """Terms of every non-blank line, segmented with the dictionary."""
    return line_terms(spark, base_dir, mode)


def run_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every term over all lines."""
    return line_terms(spark, base_dir).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def run_top_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms, ties broken by term (code-point order)."""
    counts = run_term_frequency(spark, base_dir)
    top = counts.orderBy(F.desc("n"), F.asc("term")).limit(k)
    # The window runs over the k rows left after the top-k, not over the counts.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("term"))).cast("int"))
    return ranked.select("rank", "term", "n")


def run_count_terms_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total term occurrences and distinct terms over all lines."""
    return line_terms(spark, base_dir).agg(
        F.count(F.lit(1)).alias("total"), F.count_distinct("term").alias("distinct_terms"))


def run_batch_term_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch job: read the lines, drop blanks, segment and count all terms."""
    return line_terms(spark, base_dir).agg(F.count(F.lit(1)).alias("total"))


def _line_words(lines: DataFrame) -> DataFrame:
    return lines.select("server_time", F.explode(words(F.col("text"))).alias("word"))


def sliding_word_count(lines: DataFrame, size_ms: int = 60_000, slide_ms: int = 5_000
                       ) -> DataFrame:
    """Batch form: words per window, counted per slide-sized pane first."""
    counts = sliding_count(_line_words(lines), ["word"], "server_time", size_ms, slide_ms)
    return counts.select("window_start", "window_end", "word", "n")


def _stream_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_parquet(spark, "line_id string, server_time bigint, text string",
                          table_path(base_dir, "text_lines"))


def _stream_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_words(_stream_lines(spark, base_dir)).withColumn(
        "event_ts", event_time(F.col("server_time")))


def run_sliding_word_count(spark: SparkSession, base_dir: str, watermark: str | None = None
                           ) -> DataFrame:
    """Text lines read as a stream; words per 60 s window sliding every 5 s.

    The stream keeps only 5 s pane counts in its state and in a keyed table (twelve times
    fewer rows than the sliding windows); the windows are summed from the panes when read.
    """
    panes = run_window_counts(spark, _stream_words(spark, base_dir), ["word"],
                              [("word", "string")], "event_ts", "5 seconds", None,
                              watermark, name="word_panes")
    pane_rows = panes.read().select("word", F.unix_millis("window_start").alias("_p"),
                                    F.col("n").alias("_n"))
    return windows_from_panes(pane_rows, ["word"], 60_000, 5_000).select(
        "window_start", "window_end", "word", "n")


def run_windowed_running_count(spark: SparkSession, base_dir: str,
                               watermark: str | None = None) -> DataFrame:
    """Text lines read as a stream; words per 10 s tumbling window kept in a table by the
    stream, then each word's running total over its windows from that table."""
    table = run_window_counts(spark, _stream_words(spark, base_dir), ["word"],
                              [("word", "string")], "event_ts", "10 seconds", None, watermark,
                              name="tumbling_words")
    counts = table.read()
    # A word has at most one row per 10 s window, so its rows are bounded by the time span,
    # not by the data volume: one window per word is enough here.
    return running_total(counts, ["word"], ["window_start"], F.col("n"), split=False).select(
        "word", "window_start", "window_end", "n", "running_total")


def run_read_line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines read as a stream, each stamped with a random uuid and its arrival time."""
    stamped = _stream_lines(spark, base_dir).select(
        F.expr("uuid()").alias("uuid"), F.unix_millis(F.current_timestamp()).alias("server_time"), "text")
    work = new_work_dir(spark, "read_line_stream")
    q = (stamped.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start(f"{work}/data"))
    q.awaitTermination()
    return spark.read.schema("uuid string, server_time bigint, text string").parquet(
        f"{work}/data")
