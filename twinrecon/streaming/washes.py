"""Structured Streaming jobs over a right-side extract whose rows keep arriving.

The right extract lands as files in a folder (oldest first); the left extract
is a fixed table.  Every job keeps its progress in a checkpoint folder, so a
restart after a stop or a lost executor neither loses nor repeats output.

* :func:`start_right_only` appends arriving right rows whose key the left
  lacks to a Parquet table (a stateless stream-static anti join).
* :func:`start_daily_counts` keeps running per-day row counts and the latest
  load time.  No watermark drops late rows: the state holds one row per
  calendar day, which the time span bounds, not the data volume.
* :func:`start_near_matches` pairs each arriving right-only row with left
  rows of its group under ``days`` apart that no right row has matched yet.
* :func:`start_presence_counts` keeps one-sided rows of both sides counted per
  day; a left row stops counting once a right row of its key arrives.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .._compat import to_col
from ..functions import parse_day
from ..operators.presence import distinct_keys, near_matches, one_sided

KEYS = ("esn", "wash_date")
GROUP = ("esn", "wash_type")


def read_landing(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream, oldest files first.

    ``file_glob`` restricts the files considered (for a folder shared with
    other tables); ``files_per_batch`` bounds each micro-batch.  With
    ``bytes_per_batch`` their total size bounds it instead, so that a backlog
    of many files takes few batches: each one reads the static side again.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def materialize_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once as Parquet at ``path`` and read from there; an existing complete copy is reused.

    The static side of a stream-static job is otherwise recomputed from its
    source in every micro-batch; a restart finds the copy and reuses it.
    """
    spark = df.sparkSession
    try:
        # This file ends a write; without it, part of the copy may be missing.
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException:
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def right_only_rows(right_stream: DataFrame, left: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Arriving right rows whose key no left row has (NULL keys always pass)."""
    keys = list(keys)
    joined = right_stream.join(left.select(*[to_col(k) for k in keys]).dropna().distinct(), keys, "left_anti")
    return joined.select(*[to_col(c) for c in right_stream.columns])


def start_right_only(
    right_stream: DataFrame,
    left: DataFrame,
    output: str,
    checkpoint: str,
    keys: Sequence[str] = KEYS,
    available_now: bool = True,
) -> StreamingQuery:
    """Append right-only rows to the Parquet table at ``output``, exactly once per arriving row.

    The left keys are materialized once under the checkpoint folder, so a
    micro-batch reads a narrow key table instead of the whole left extract.
    """
    left_keys = materialize_once(
        left.select(*[to_col(k) for k in keys]).dropna().distinct(), os.path.join(checkpoint, "left_keys")
    )
    writer = (
        right_only_rows(right_stream, left_keys, keys)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_counts(right_stream: DataFrame, date: str = "wash_date", loaded_at: str = "loaded_at") -> DataFrame:
    """Running per-day rows and latest load time of a stream; rows without a day form one NULL group."""
    return right_stream.groupBy(parse_day(date).alias("wash_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.max(loaded_at).alias("last_loaded_at"),
    )


def start_daily_counts(
    right_stream: DataFrame,
    output: str,
    checkpoint: str,
    date: str = "wash_date",
    loaded_at: str = "loaded_at",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-day counts table at ``output`` current as rows arrive.

    Each micro-batch rewrites the whole (small, span-bounded) count table;
    rewriting is idempotent, so a replayed batch after a failure leaves the
    same table and the state store never counts a file twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (
        daily_counts(right_stream, date, loaded_at)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_near_matches(
    right_stream: DataFrame,
    left: DataFrame,
    output: str,
    checkpoint: str,
    keys: Sequence[str] = KEYS,
    group: Sequence[str] = GROUP,
    date: str = "wash_date",
    days: int = 7,
    attrs: Sequence[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Pair arriving right-only rows with still-unmatched left rows of their group under ``days`` apart.

    Each micro-batch records its right keys under ``<output>/seen_keys`` and
    its pairs under ``<output>/pairs``, each in a folder named after the
    batch, written with overwrite so a replayed batch replaces its own
    output.  A left row is still unmatched when no right key seen so far
    (this batch included) equals its key.  :func:`read_near_matches` gives
    the current result.  The distinct left rows are materialized once under
    the checkpoint folder; each micro-batch reads that narrow copy and the
    keys seen so far.
    """
    keys = list(keys)
    spark = left.sparkSession
    seen_path = os.path.join(output, "seen_keys")
    pairs_path = os.path.join(output, "pairs")
    if attrs is None:
        attrs = [date, *[c for c in left.columns if c not in set(group) and c != date]]
    attrs = list(attrs)
    # The pairs are distinct, so the left side is needed only as distinct rows
    # over the group and the pair attributes (the keys are among them).
    needed = list(dict.fromkeys([*group, *attrs, *keys]))
    left = materialize_once(left.select(*[to_col(c) for c in needed]).distinct(), os.path.join(checkpoint, "left_rows"))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.select(*[to_col(k) for k in keys]).dropna().distinct().write.mode("overwrite").parquet(
            os.path.join(seen_path, f"batch={batch_id}")
        )
        seen = spark.read.parquet(seen_path).select(*keys)
        open_left = left.join(seen, keys, "left_anti")
        _, arrived_only = one_sided(left, batch, keys)
        pairs = near_matches(open_left, arrived_only, group, date, days, attrs)
        pairs.write.mode("overwrite").parquet(os.path.join(pairs_path, f"batch={batch_id}"))

    writer = right_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_near_matches(spark: SparkSession, output: str, keys: Sequence[str] = KEYS, date: str = "wash_date") -> DataFrame:
    """Distinct pairs emitted so far whose left row is still unmatched by every right key seen."""
    pairs = spark.read.parquet(os.path.join(output, "pairs")).drop("batch")
    seen = spark.read.parquet(os.path.join(output, "seen_keys")).drop("batch")
    left_key = {k: (k if k != date else f"{date}_left") for k in keys}
    seen = seen.select(*[F.col(k).alias(left_key[k]) for k in keys])
    return pairs.join(seen, list(left_key.values()), "left_anti").select(*pairs.columns).distinct()


def start_presence_counts(
    right_stream: DataFrame,
    left: DataFrame,
    output: str,
    checkpoint: str,
    keys: Sequence[str] = KEYS,
    date: str = "wash_date",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one-sided rows of both sides counted per day as right rows arrive.

    ``<output>/changes`` holds what each micro-batch changes in the counts: arriving rows
    whose key the left lacks, and left rows whose first partner arrives.  ``<output>/matched``
    holds the left keys that partners arrived for.  Both are written per batch with overwrite, so a
    replayed batch replaces its own part.  :func:`read_presence_counts` adds the changes up.
    """
    keys = list(keys)
    spark = left.sparkSession
    changes, matched = os.path.join(output, "changes"), os.path.join(output, "matched")
    none = F.lit(0).cast("bigint")
    day = parse_day(date).alias("wash_day")
    # All left rows are one-sided before the first batch.
    start = left.groupBy(day).agg(F.count(F.lit(1)).alias("left_only")).withColumn("right_only", none)
    materialize_once(start, os.path.join(changes, "batch=-1"))
    left_counts = left.select(*[to_col(k) for k in keys]).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("left_rows"))
    left_counts = materialize_once(left_counts, os.path.join(checkpoint, "left_counts"))

    def step(batch: DataFrame, batch_id: int) -> None:
        own = os.path.join(matched, f"batch={batch_id}")
        left_counts.join(distinct_keys(batch, keys), keys, "left_semi").write.mode("overwrite").parquet(own)
        earlier = spark.read.parquet(matched).where(F.col("batch") < batch_id).select(*keys)
        partnered = spark.read.parquet(own).join(earlier, keys, "left_anti").select(day, (-F.col("left_rows")).alias("left_only"), none.alias("right_only"))
        arrived = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).join(left_counts, keys, "left")
        unmatched = arrived.select(day, none.alias("left_only"), F.when(F.col("left_rows").isNull(), F.col("rows")).otherwise(none).alias("right_only"))
        _sum_by_day(partnered.unionByName(unmatched)).write.mode("overwrite").parquet(os.path.join(changes, f"batch={batch_id}"))

    writer = right_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _sum_by_day(changes: DataFrame) -> DataFrame:
    return changes.groupBy("wash_day").agg(F.sum("left_only").alias("left_only"), F.sum("right_only").alias("right_only"))


def read_presence_counts(spark: SparkSession, output: str) -> DataFrame:
    """``wash_day``, ``left_only``, ``right_only`` as of the last finished micro-batch, for every day of either side."""
    return _sum_by_day(spark.read.parquet(os.path.join(output, "changes")))
