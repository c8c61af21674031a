"""Per-entity sequence operators: previous row, gap-based sessions and periods of equal values.

Both are window computations over each entity's rows in time order. A window
partitioned by entity would put a very active one into a single task, so the
rows are range-partitioned on ``(entity, time, key)``. That spreads even a
single entity over many partitions. After a reliable checkpoint pins the
partitioning, each partition is processed on its own, and the first rows of
every partition are patched from the last row of the partition before it.
Only one boundary row per partition reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import sum_money
from agora.session import checkpoint_dir

ROWS_PER_PARTITION = 1_000_000
_POS_BITS = 33


def _ranged(df: DataFrame, entity: str, order: Sequence[str], rows_per_partition: int) -> DataFrame:
    """Range-partitioned and sorted copy with a position column, pinned by a reliable checkpoint."""
    checkpoint_dir(df.sparkSession)
    total = df.count()
    parts = max(1, math.ceil(total / max(1, rows_per_partition)))
    keys = [entity, *order]
    return (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_pos", _POS_BITS))
        .checkpoint(eager=True)
    )


def _boundaries(ranged: DataFrame, entity: str, cols: Sequence[str]) -> list:
    """Per partition, in order: first row's entity and ``cols``, and the last row's."""
    rows = ranged.groupBy("_pid").agg(
        F.min(F.struct("_pos", entity, *cols)).alias("first"),
        F.max(F.struct("_pos", entity, *cols)).alias("last"),
    ).collect()
    return sorted(rows, key=lambda r: r["_pid"])


def previous_in_sequence(df: DataFrame, entity: str, order: Sequence[str], values: Sequence[str],
                         prefix: str = "prev_", *,
                         rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Add ``prev_<value>`` columns holding the previous row's values within the entity."""
    ranged = _ranged(df, entity, order, rows_per_partition)
    w = Window.partitionBy("_pid", entity).orderBy("_pos")
    local = ranged.select("*", *[F.lag(v).over(w).alias(f"{prefix}{v}") for v in values])
    patches, previous = [], None
    for b in _boundaries(ranged, entity, values):
        if previous is not None and previous[entity] == b["first"][entity]:
            patches.append((b["_pid"], b["first"]["_pos"], *[previous[v] for v in values]))
        previous = b["last"]
    out = local
    if patches:
        schema = ", ".join(["_pid long", "_first long"] + [f"_p_{v} {df.schema[v].dataType.simpleString()}"
                                                           for v in values])
        # One row per partition boundary: a bounded table, safe to broadcast.
        fix = F.broadcast(df.sparkSession.createDataFrame(patches, schema))
        out = local.join(fix, (local["_pid"] == fix["_pid"]) & (local["_pos"] == fix["_first"]), "left").select(
            *[local[c] for c in df.columns],
            *[F.coalesce(local[f"{prefix}{v}"], fix[f"_p_{v}"]).alias(f"{prefix}{v}") for v in values],
        )
    return out.select(*df.columns, *[f"{prefix}{v}" for v in values])


def gap_sessions(df: DataFrame, entity: str, ts: str, key: str, value: str, gap_seconds: int, *,
                 rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Sessions per entity: a new session starts when the gap to the previous event exceeds ``gap_seconds``.

    Returns ``entity, session_start, session_end, order_count, revenue``. A gap
    of exactly ``gap_seconds`` continues the session. Every row is labelled
    with its session's start time, and the sessions are then a partially
    aggregated group-by, so even one very long session is combined map-side.
    """
    limit = F.lit(gap_seconds * 1_000_000)
    ranged = _ranged(df, entity, [ts, key], rows_per_partition)
    w = Window.partitionBy("_pid", entity).orderBy("_pos")
    gap = F.timestamp_diff("MICROSECOND", F.lag(ts).over(w), F.col(ts))
    flagged = ranged.withColumn("_start", F.when(gap.isNull() | (gap > limit), F.col(ts)))
    local = flagged.withColumn(
        "_session", F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last_session = local.groupBy("_pid").agg(F.max(F.struct("_pos", entity, "_session")).alias("s")).collect()
    open_session = {r["_pid"]: r["s"]["_session"] for r in last_session}
    patches, previous, carried = [], None, None
    for b in _boundaries(ranged, entity, [ts]):
        first, pid = b["first"], b["_pid"]
        continues = (previous is not None and previous[entity] == first[entity]
                     and (first[ts] - previous[ts]).total_seconds() <= gap_seconds)
        if continues:
            patches.append((pid, first[entity], first[ts], carried))
        # The session open at this partition's end, resolved through earlier partitions.
        last_open = open_session[pid]
        only_initial = b["last"][entity] == first[entity] and last_open == first[ts]
        carried = carried if (continues and only_initial) else last_open
        previous = b["last"]
    labelled = local
    if patches:
        schema = f"_pid long, _entity {df.schema[entity].dataType.simpleString()}, _initial timestamp_ntz, " \
                 f"_carried timestamp_ntz"
        # One row per partition boundary: a bounded table, safe to broadcast.
        fix = F.broadcast(df.sparkSession.createDataFrame(patches, schema))
        cond = (local["_pid"] == fix["_pid"]) & (local[entity] == fix["_entity"]) & \
               (local["_session"] == fix["_initial"])
        labelled = local.join(fix, cond, "left").select(
            *[local[c] for c in local.columns if c != "_session"],
            F.coalesce(fix["_carried"], local["_session"]).alias("_session"))
    return labelled.groupBy(entity, "_session").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("order_count"),
        sum_money(value).alias("revenue"),
    ).drop("_session")


def value_periods(df: DataFrame, entity: str, order: Sequence[str], values: Sequence[str], *,
                  rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Runs of equal ``values`` in every entity's sequence.

    Returns ``entity, period_no, *values, valid_from, valid_to, rows``. A period
    starts with the entity's first row and wherever a value differs from the
    row before (NULL equals NULL), so returning to earlier values starts a new
    one. ``valid_from`` is the first ``order`` column of its first row and
    ``valid_to`` that of the next period, NULL for the last.

    Periods are numbered over all entities at once. Rows are then grouped by
    period, which combines before the shuffle, however long one is.
    """
    held = [entity, *values]
    ranged = _ranged(df, entity, order, rows_per_partition)
    w = Window.partitionBy("_pid").orderBy("_pos")
    row = F.struct(*held)
    starts = (~row.eqNullSafe(F.lag(row).over(w))).cast("long")
    local = ranged.withColumn("_start", starts).withColumn(
        "_period", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    counts = {r["_pid"]: r["n"] for r in local.groupBy("_pid").agg(F.max("_period").alias("n")).collect()}
    before, offsets, previous = 0, [], None
    for b in _boundaries(ranged, entity, values):
        # The first row of a partition counted as a start; it is none if the last row before is equal.
        if previous is not None and all(previous[name] == b["first"][name] for name in held):
            before -= 1
        offsets.append((b["_pid"], before))
        before, previous = before + counts[b["_pid"]], b["last"]
    # One row per partition: a bounded table, safe to broadcast.
    offset = F.broadcast(df.sparkSession.createDataFrame(offsets, "_pid long, _before long"))
    periods = (local.join(offset, "_pid").groupBy(*held, (F.col("_period") + F.col("_before")).alias("_period"))
               .agg(F.min(order[0]).alias("valid_from"), F.count("*").alias("rows")).checkpoint())
    first = periods.groupBy(entity).agg(F.min("_period").alias("_first"))
    following = periods.select(entity, (F.col("_period") - 1).alias("_period"), F.col("valid_from").alias("valid_to"))
    return periods.join(first, entity).join(following, [entity, "_period"], "left").select(
        entity, (F.col("_period") - F.col("_first") + 1).alias("period_no"), *values, "valid_from", "valid_to", "rows")
