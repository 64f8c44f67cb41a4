"""Search-document indexing: compact JSON sources by id, sent in bounded bulk requests.

Indexing by id overwrites, so the documents are first reduced to one per id in Spark; what the
index ends with then does not depend on the order bulk requests arrive in. Each task packs its
documents into bulks of at most ``max_actions`` actions and ``max_bytes`` bytes and sends them
through ``send`` with exponential-backoff retries, yielding one status row per document.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from sluice.functions.json import to_compact_json

MAX_ACTIONS = 5000
MAX_BYTES = 10 * 1024 * 1024


def documents(df: DataFrame, index: str, id_col: str, prefer: list) -> DataFrame:
    """(index_name, doc_id, source): one document per id, the greatest in ``prefer`` winning."""
    docs = df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), to_compact_json(*df.columns).alias("source"), *prefer)
    best = docs.groupBy("doc_id").agg(
        F.max_by("source", F.struct(*[F.col(c) for c in prefer], F.col("source"))).alias("source"))
    return best.select(F.lit(index).alias("index_name"), "doc_id", "source")


def bulk_index(docs: DataFrame, send: Callable[[str, list], None], max_actions: int = MAX_ACTIONS,
               max_bytes: int = MAX_BYTES, retries: int = 3, backoff_s: float = 0.05
               ) -> DataFrame:
    """Send documents in bulks of at most ``max_bytes`` (UTF-8); a failed bulk is sent again up to
    ``retries`` times. Returns the status per document (ok or failed, with attempts)."""
    def bulks(pdf: pd.DataFrame):
        batch, size = [], 0
        for row in pdf.itertuples(index=False):
            action = json.dumps({"index": {"_index": row.index_name, "_id": row.doc_id}})
            n = len(action.encode()) + len(row.source.encode()) + 2
            if batch and (len(batch) >= max_actions or size + n > max_bytes):
                yield batch
                batch, size = [], 0
            batch.append(row)
            size += n
        if batch:
            yield batch

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            out = []
            for batch in bulks(pdf):
                status, attempts = "failed", 0
                for attempt in range(1, retries + 2):
                    attempts = attempt
                    try:
                        send(batch[0].index_name, [(r.doc_id, r.source) for r in batch])
                        status = "ok"
                        break
                    except Exception:
                        time.sleep(backoff_s * 2 ** (attempt - 1))
                out.extend((r.index_name, r.doc_id, status, attempts) for r in batch)
            yield pd.DataFrame(out, columns=["index_name", "doc_id", "status", "attempts"])

    return docs.mapInPandas(run, "index_name string, doc_id string, status string, attempts int")
