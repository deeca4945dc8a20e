"""Writers at the end of the jobs: topics, routed topics, statistics tables, archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_topic_rows(df: DataFrame) -> DataFrame:
    """Rows as JSON strings (null fields omitted), the payload of a topic."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))


def write_topic(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows as compressed JSON lines to a directory-backed topic."""
    to_topic_rows(df).write.mode(mode).text(path, compression="gzip")


def write_routed(df: DataFrame, path: str, topic: Column | str = "sink_table", payload: Column | str = "data",
                 mode: str = "append") -> None:
    """Write each row's ``payload`` to the topic named by its ``topic`` column.

    Topics become ``<path>/topic=<name>`` folders of compressed text, one JSON text per line.
    """
    topic = F.col(topic) if isinstance(topic, str) else topic
    payload = F.col(payload) if isinstance(payload, str) else payload
    df.select(topic.alias("topic"), payload.alias("value")).write.mode(mode).partitionBy("topic").text(
        path, compression="gzip")


def stats_rows(df: DataFrame, columns: list[str], transient: tuple[str, ...] = ()) -> DataFrame:
    """The rows a statistics table receives: declared column order, working columns left out."""
    return df.select(*[c for c in columns if c not in transient])


def write_stats(df: DataFrame, columns: list[str], path: str | None = None, transient: tuple[str, ...] = (),
                jdbc_url: str | None = None, table: str | None = None, batch_size: int = 1000,
                properties: dict[str, str] | None = None) -> None:
    """Append summary rows in declared column order to Parquet at ``path`` or a JDBC table."""
    rows = stats_rows(df, columns, transient)
    if jdbc_url:
        (rows.write.mode("append").option("batchsize", batch_size)
         .jdbc(jdbc_url, table, properties=properties or {}))
    else:
        rows.write.mode("append").parquet(path)


def archive_logs(archive: DataFrame, path: str, mode: str = "append") -> None:
    """Keep raw lines as daily text files: ``<path>/dt=<day>/``, one line per message."""
    archive.select("dt", "line").write.mode(mode).partitionBy("dt").text(path)
