"""Operators over readings in order, safe for very hot devices and bursts.

A window partitioned by device alone sends all readings of a device to one
task; with one device sending a large share of all traffic, that task
dominates the job, and cutting time into fixed buckets does not help when a
burst fills one bucket.  These operators instead range-partition the rows on
the sort key itself (keys, then order, then a random tie-break that splits
runs of identical rows, which are interchangeable).  Spark samples the key to
find range bounds, so every range holds about the same number of rows however
skewed the keys or times are.  The range index is the ``_bucket``; rows are
ordered only within their (key, bucket).  What a bucket needs from earlier
buckets of the same key (the last row, the last few rows, the smoothed value,
a running count) comes from small per-bucket tables, at most one row per key
and range, joined back on (key, bucket).

``ranges`` defaults to the session's shuffle partition count, which is sized
to the data; the result does not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermostream.operators.stats import seconds_between
from thermostream.session import work_root

# Weights of old readings never reach zero, so an infinite reading stays infinite.
SMALLEST_WEIGHT = float(np.finfo(np.float64).tiny)


def _ranged(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], ranges: int | None = None
) -> DataFrame:
    """Rows with ``_bucket``, the index of their range of (keys, order).

    The rows are then hashed by (keys, bucket) and checkpointed in the shared
    checkpoint folder: later steps read them twice (per-bucket summaries and
    the rows themselves), so the input (decoding, enriching) is computed once,
    windows and joins on (keys, bucket) need no further shuffle, and a lost
    executor never forces the input to be recomputed.
    """
    spark = df.sparkSession
    work_root(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = df.withColumn("_tiebreak", F.rand(seed=17)).repartitionByRange(
        n, *keys, *order, "_tiebreak"
    )
    bucketed = split.withColumn("_bucket", F.spark_partition_id().cast("bigint")).drop("_tiebreak")
    return bucketed.repartition(*keys, "_bucket").checkpoint(eager=True)


def _per_bucket(table: DataFrame) -> DataFrame:
    """Mark a per-bucket table as the build side of a shuffled hash join.

    Joined back to the bucketed rows on (keys, bucket), it is hashed by those
    keys like the rows already are, so the rows move no further and are never
    the broadcast side.
    """
    return table.hint("shuffle_hash")


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], ranges: int | None = None
) -> DataFrame:
    """Add ``_prev``: the ``order`` columns of the preceding row of the same key.

    ``_prev`` is null for a key's first row.  Rows equal in ``order`` are
    interchangeable.  Adds ``_bucket`` as well.
    """
    keys, order = list(keys), list(order)
    b = _ranged(df, keys, order, ranges)
    row = F.struct(*[F.col(c) for c in order])
    last = b.groupBy(*keys, "_bucket").agg(F.max(row).alias("_last"))
    carry = last.select(
        *keys,
        "_bucket",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_carry"),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        b.join(_per_bucket(carry), [*keys, "_bucket"])
        .withColumn("_prev", F.coalesce(F.lag(row).over(within), F.col("_carry")))
        .drop("_carry")
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], ranges: int | None = None
) -> DataFrame:
    """Add ``_position``, a row's place (from 1) among those of its key, and ``_total``, their number.

    ``order`` should leave no ties.  Adds ``_bucket`` as well.
    """
    keys = list(keys)
    b = _ranged(df, keys, order, ranges)
    sizes = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
        F.sum("_size").over(whole).alias("_total"),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        b.join(_per_bucket(offsets), [*keys, "_bucket"])
        .withColumn("_position", F.col("_before") + F.row_number().over(within))
        .drop("_before")
    )


def _valid_readings(bronze: DataFrame) -> DataFrame:
    t = F.col("temperature")
    return bronze.where(
        F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & ~F.isnan(t)
    ).select("deviceId", "timestamp", "temperature")


def reading_deltas(bronze: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each reading with the previous reading's temperature and the time since it."""
    prev = with_previous(_valid_readings(bronze), ["deviceId"], ["timestamp", "temperature"], ranges)
    return prev.select(
        "deviceId",
        "timestamp",
        "temperature",
        F.col("_prev.temperature").alias("prev_temperature"),
        (F.col("temperature") - F.col("_prev.temperature")).alias("delta"),
        seconds_between(F.col("timestamp"), F.col("_prev.timestamp")).alias("seconds_since_prev"),
    )


def rolling_mean(bronze: DataFrame, n: int = 10, ranges: int | None = None) -> DataFrame:
    """Mean of each reading and up to ``n - 1`` readings before it, per device.

    A bucket's first rows need the last ``n - 1`` readings before the bucket.
    Those are among the last ``n - 1`` rows ("tail") of earlier buckets.  Tail
    rows are numbered per device (at most ``n - 1`` per bucket, so the
    numbering is bounded by the number of ranges), and each tail row is sent
    to the next buckets for which it is among the ``n - 1`` latest earlier
    tail rows.
    """
    keys, order = ["deviceId"], ["timestamp", "temperature"]
    b = _ranged(_valid_readings(bronze), keys, order, ranges)
    newest_first = Window.partitionBy(*keys, "_bucket").orderBy(*[F.desc(c) for c in order])
    tails = b.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") < n)
    tails = tails.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*keys).orderBy("_bucket", *order))
    )
    first_tail = tails.groupBy(*keys, "_bucket").agg(F.min("_r").alias("_target_r"))
    context = (
        tails.withColumn("_target_r", F.explode(F.sequence(F.col("_r") + 1, F.col("_r") + (n - 1))))
        .join(first_tail.withColumnRenamed("_bucket", "_target_bucket"), [*keys, "_target_r"])
        .select(*keys, F.col("_target_bucket").alias("_bucket"), *order, F.lit(False).alias("_own"))
    )
    rows = b.select(*keys, "_bucket", *order, F.lit(True).alias("_own")).unionByName(context)
    # Context rows come from earlier ranges, so on equal (time, temperature)
    # they sort before the range's own rows (identical copies can be split
    # across ranges by the tie-break).
    frame = Window.partitionBy(*keys, "_bucket").orderBy(*order, "_own").rowsBetween(-(n - 1), 0)
    return rows.select(
        "deviceId",
        "timestamp",
        "temperature",
        F.avg("temperature").over(frame).alias("rolling_mean"),
        F.count("temperature").over(frame).cast("int").alias("rolling_count"),
        "_own",
    ).where("_own").drop("_own")


def ewma(bronze: DataFrame, alpha: float = 0.2, ranges: int | None = None) -> DataFrame:
    """Exponentially smoothed temperature per device, reading by reading.

    ``s_1 = x_1`` and ``s_i = alpha * x_i + (1 - alpha) * s_(i-1)``.  The
    recurrence is affine, so a bucket is summarised by the value it would
    produce from a zero start, ``L = sum(alpha * (1-alpha)^(m-j) * x_j)``, and
    its length ``m``: the value leaving it is ``L + (1-alpha)^m * s_in``.

    1. Summaries per (device, bucket) are plain Spark aggregates.
    2. The value entering each bucket is carried along a device's buckets
       (one row per bucket) in a sorted pass.
    3. Readings, hash-partitioned by (device, bucket) and sorted, run the
       exact recurrence from that entering value in one sequential pass per
       task partition, without a Python call per group.

    From an infinite reading on, a device's values are infinite; after one of the other
    sign they are NaN.
    """
    keys, order = ["deviceId"], ["timestamp", "temperature"]
    decay = 1.0 - alpha
    b = _ranged(_valid_readings(bronze), keys, order, ranges)
    from_end = F.row_number().over(
        Window.partitionBy(*keys, "_bucket").orderBy(*[F.desc(c) for c in order])
    ) - 1
    weight = F.greatest(F.lit(alpha) * F.pow(F.lit(decay), F.col("_from_end")), F.lit(SMALLEST_WEIGHT))
    summary = (
        b.withColumn("_from_end", from_end)
        .groupBy(*keys, "_bucket")
        .agg(
            F.sum(weight * F.col("temperature")).alias("_local"),
            F.count(F.lit(1)).alias("_m"),
            F.min(F.struct(*order)).alias("_first"),
        )
        .select("deviceId", "_bucket", "_local", "_m", F.col("_first.temperature").alias("_first_temperature"))
    )

    def carry(batches):
        device, s = None, 0.0
        for batch in batches:
            devices, local, lengths, firsts = (
                batch[name].to_pylist() for name in ("deviceId", "_local", "_m", "_first_temperature")
            )
            carried = np.empty(len(devices))
            first_bucket = np.zeros(len(devices), dtype=bool)
            for i in range(len(devices)):
                if devices[i] != device:
                    device, s = devices[i], firsts[i]
                    first_bucket[i] = True
                carried[i] = s
                s = local[i] + max(decay ** lengths[i], SMALLEST_WEIGHT) * s
            yield pa.RecordBatch.from_arrays(
                [batch["deviceId"], batch["_bucket"], pa.array(carried), pa.array(first_bucket)],
                ["deviceId", "_bucket", "_carry_in", "_first_bucket"],
            )

    carries = (
        summary.repartition("deviceId")
        .sortWithinPartitions("deviceId", "_bucket")
        .mapInArrow(carry, "deviceId int, _bucket bigint, _carry_in double, _first_bucket boolean")
    )

    def smooth(batches):
        key, s = None, 0.0
        for batch in batches:
            out = []
            columns = ("deviceId", "_bucket", "temperature", "_carry_in", "_first_bucket")
            for device, bucket, x, carry_in, first in zip(*(batch[name].to_pylist() for name in columns)):
                if (device, bucket) == key:
                    s = alpha * x + decay * s
                else:
                    key = (device, bucket)
                    s = x if first else alpha * x + decay * carry_in
                out.append(s)
            yield pa.RecordBatch.from_arrays(
                [batch["deviceId"], batch["timestamp"], batch["temperature"], pa.array(out, pa.float64())],
                ["deviceId", "timestamp", "temperature", "smoothed"],
            )

    return (
        b.join(_per_bucket(carries), ["deviceId", "_bucket"])
        .repartition("deviceId", "_bucket")
        .sortWithinPartitions("deviceId", "_bucket", *order)
        .mapInArrow(smooth, "deviceId int, timestamp timestamp, temperature double, smoothed double")
    )


def device_outages(
    bronze: DataFrame, min_gap_seconds: float = 1800.0, ranges: int | None = None
) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between a device's readings."""
    times = (
        bronze.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        .select("deviceId", "timestamp")
        .distinct()
    )
    prev = with_previous(times, ["deviceId"], ["timestamp"], ranges)
    gap = seconds_between(F.col("timestamp"), F.col("_prev.timestamp"))
    return prev.where(gap > F.lit(min_gap_seconds)).select(
        "deviceId",
        F.col("_prev.timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def alarm_episodes(
    alarms: DataFrame, max_gap_seconds: float = 600.0, ranges: int | None = None
) -> DataFrame:
    """Runs of a device's alarms with no more than ``max_gap_seconds`` between them.

    An alarm starts an episode when the previous alarm is more than the gap
    before it.  Episodes are numbered by a running count of starts: within a
    bucket by a window, across buckets by adding the starts of earlier buckets
    from the per-bucket table.
    """
    rows = alarms.where(F.col("timestamp").isNotNull()).select("deviceId", "timestamp")
    prev = with_previous(rows, ["deviceId"], ["timestamp"], ranges)
    starts = (
        F.col("_prev").isNull()
        | (seconds_between(F.col("timestamp"), F.col("_prev.timestamp")) > F.lit(max_gap_seconds))
    ).cast("int")
    # A range frame gives alarms at the same instant the same running count:
    # they always belong to one episode, whichever of them the previous-row
    # step happened to order first.
    within = (
        Window.partitionBy("deviceId", "_bucket")
        .orderBy("timestamp")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flagged = prev.withColumn("_start", starts).withColumn("_local", F.sum("_start").over(within))
    earlier = (
        Window.partitionBy("deviceId")
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        flagged.groupBy("deviceId", "_bucket")
        .agg(F.sum("_start").alias("_starts"))
        .select("deviceId", "_bucket", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_offset"))
    )
    numbered = flagged.join(_per_bucket(offsets), ["deviceId", "_bucket"]).withColumn(
        "_episode", F.col("_offset") + F.col("_local")
    )
    return (
        numbered.groupBy("deviceId", "_episode")
        .agg(
            F.min("timestamp").alias("first_alarm"),
            F.max("timestamp").alias("last_alarm"),
            F.count(F.lit(1)).alias("alarms"),
        )
        .select(
            "deviceId",
            "first_alarm",
            "last_alarm",
            "alarms",
            seconds_between(F.col("last_alarm"), F.col("first_alarm")).alias("duration_seconds"),
        )
    )


def late_arrivals(
    readings: DataFrame, lateness_seconds: float = 1800.0, ranges: int | None = None
) -> DataFrame:
    """Readings more than ``lateness_seconds`` behind the event time seen so far.

    The high-water mark of a reading is the greatest event time among
    readings strictly earlier in arrival order (``enqueued_time``, then
    ``partition_id``, then ``sequence_number``).  Arrival order is cut into
    ranges; the mark inside a range comes from a window over that range, the
    mark of all earlier ranges from a running maximum over the per-range
    maxima (one row per range).
    """
    arrival = ["enqueued_time", "partition_id", "sequence_number"]
    r = _ranged(readings.where(F.col("timestamp").isNotNull()), [], arrival, ranges)
    before = (
        Window.partitionBy("_bucket")
        .orderBy(*arrival)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = r.withColumn("_local_mark", F.max("timestamp").over(before))
    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        r.groupBy("_bucket")
        .agg(F.max("timestamp").alias("_bucket_max"))
        .select("_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_carry_mark"))
    )
    marked = local.join(_per_bucket(marks), "_bucket").withColumn(
        "high_water", F.greatest("_local_mark", "_carry_mark")
    )
    behind = seconds_between(F.col("high_water"), F.col("timestamp"))
    return marked.where(behind > F.lit(lateness_seconds)).select(
        "partition_id",
        "sequence_number",
        "deviceId",
        F.col("timestamp").alias("event_time"),
        "high_water",
        behind.alias("behind_seconds"),
    )


def sequence_gaps(messages: DataFrame, ranges: int | None = None) -> DataFrame:
    """Runs of missing sequence numbers per hub partition.

    A hub has few partitions, each holding a large share of all messages, so
    the distinct sequence numbers are ordered within ranges of a partition,
    and the number before a range's first one comes from the per-range table.
    """
    seqs = messages.select("partition_id", "sequence_number").distinct()
    prev = with_previous(seqs, ["partition_id"], ["sequence_number"], ranges)
    after = F.col("_prev.sequence_number")
    return prev.where(F.col("sequence_number") > after + 1).select(
        "partition_id",
        after.alias("after_sequence"),
        F.col("sequence_number").alias("next_sequence"),
        (F.col("sequence_number") - after - 1).alias("missing"),
    )
