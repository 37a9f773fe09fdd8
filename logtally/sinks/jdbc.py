"""Appending rows to a database table whose key the database assigns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> None:
    """Append rows with one connection and batched inserts per partition.

    Leave the key column out of ``df`` so the database assigns it. Appends are
    not idempotent under task retry; deduplicate the input on a natural key and
    let the table enforce uniqueness on it when retries must not duplicate rows.
    """
    (
        df.write.mode("append")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )
