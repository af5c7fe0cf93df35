"""Continuous loading of CSV exports.

Export files are read as a file stream; each micro-batch is parsed with the
same Spark expressions as the batch loader and appended to the typed table,
with rejected records going to a quarantine side table. Progress lives in the
checkpoint folder. A third table lists the files that are loaded: a file that
is delivered again with the same ``drop_id`` adds nothing, whatever it holds.
It is written last, so a batch that is replayed after a restart is completed:
rows whose ``(drop_id, line_no)`` is already stored are skipped. Stored rows are only looked
at if a batch was cut off before the stream started, so batches do not slow down as the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentscope.sources.csv_exports import DROPS_SCHEMA, parsed_once
from rentscope.sources.tables import read_if_written

KEY = ["drop_id", "line_no"]


def not_stored(rows: DataFrame, path: str, key: list[str], files: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in the table at ``path`` yet; ``files`` has the ``drop_id`` of all of them."""
    stored = read_if_written(rows.sparkSession, path)
    if stored is None:
        return rows
    # A batch has few files, and no more of their keys are stored than it has rows.
    again = stored.select(*key).join(F.broadcast(files), "drop_id", "left_semi")
    return rows.join(F.broadcast(again), key, "left_anti")


def cut_off(spark: SparkSession, path: str, loaded: str) -> bool:
    """Whether the table at ``path`` has rows of files that are not listed in ``loaded``, as a batch that was cut off leaves them."""
    stored, known = read_if_written(spark, path), read_if_written(spark, loaded)
    return stored is not None and (known is None or not stored.dropna(subset="drop_id").join(known, "drop_id", "left_anti").isEmpty())


def first_deliveries(batch: DataFrame, known: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The files of ``batch`` that are not in ``known``, each once, and their ``drop_id`` alone."""
    # A batch is a fixed list of files, so its rows have the same numbers each time they are read.
    numbered = batch.withColumn("_row", F.monotonically_increasing_id())
    ids = numbered.select("drop_id", "_row")
    new = ids if known is None else ids.join(known, "drop_id", "left_anti")
    first = new.groupBy("drop_id").agg(F.min("_row").alias("_row"))
    # Two numbers a file are sent to the bodies, which are thousands of times larger.
    return numbered.join(F.broadcast(first.select("_row")), "_row", "left_semi").drop("_row"), first.select("drop_id")


def start_export_stream(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the export stream from ``source`` (a folder or glob of Parquet export files).

    The loaded files are listed beside ``table``, in ``<table>_files``.
    """
    loaded = f"{table.rstrip('/')}_files"
    resumed = cut_off(spark, table, loaded) or cut_off(spark, quarantine, loaded)
    drops = spark.readStream.schema(DROPS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new, files = first_deliveries(batch, read_if_written(batch.sparkSession, loaded))
        with parsed_once(new) as (good, bad):
            for rows, path in ((good, table), (bad, quarantine)):
                (not_stored(rows, path, KEY, files) if resumed else rows).write.mode("append").parquet(path)
        # Files that are listed have been left out above.
        files.write.mode("append").parquet(loaded)

    writer = drops.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
