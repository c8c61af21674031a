"""Ranking operators: exact n-tiles without a global sort, latest row per key, top-k.

SQL's ``ntile(n) OVER (ORDER BY …)`` has no partition, so Spark would sort all
rows in a single task. Only ``n - 1`` rows matter, though: those that start a
tile. ``exact_ntiles`` selects them by their rank and then compares every row
with them, which is a plain expression.

``distributed_row_number`` numbers all rows: it range-partitions on the sort
key, pins the partitions by a reliable checkpoint and adds the number of rows in
all partitions before. One small row per partition reaches the driver.

Selection of tiles keeps a range of keys around each wanted rank. As long as a range
has too many rows to be looked at together, a sample of it gives a narrower
range and a count tells how many rows lie before it. A few such rounds are
enough for any number of rows, and a small table needs none.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from agora.session import checkpoint_dir, saved

# Keys of a range that are sorted together, in one array.
HELD_KEYS = 50_000
# Keys sampled to narrow a range, on average.
SAMPLED_KEYS = 10_000
# Target rows per range partition when rows are numbered.
ROWS_PER_PARTITION = 1_000_000

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


@dataclass
class _Cut:
    """A wanted row: the one with ``rank`` (from 0) by ``key``, known to lie from ``low`` to before ``high``."""

    key: str
    rank: int
    inside: int
    below: int = 0
    low: Row | None = None
    high: Row | None = None


def _literal(rows: DataFrame, key: str, value: Row) -> Column:
    """The value of a key as a constant of the same type."""
    return F.struct(*(F.lit(part).cast(field.dataType).alias(field.name)
                      for part, field in zip(value, rows.schema[key].dataType.fields, strict=True)))


def _within(rows: DataFrame, cut: _Cut) -> Column:
    held = F.lit(True)
    if cut.low is not None:
        held = held & (F.col(cut.key) >= _literal(rows, cut.key, cut.low))
    if cut.high is not None:
        held = held & (F.col(cut.key) < _literal(rows, cut.key, cut.high))
    return held


def _narrow(rows: DataFrame, cuts: list[_Cut], sampled: int, round_number: int) -> None:
    """Give every cut a narrower range, from a sample of its present one."""
    grain = 1 << 30
    drawn = F.pmod(F.xxhash64(cuts[0].key, F.lit(round_number)), F.lit(grain))
    samples = rows.agg(*(
        F.array_sort(F.collect_list(F.when(
            _within(rows, cut) & (drawn < F.lit(grain * min(1.0, sampled / cut.inside))), F.col(cut.key)))).alias(str(n))
        for n, cut in enumerate(cuts))).first()
    ranges = []
    for cut, sample in zip(cuts, samples, strict=True):
        # The rank is farther from its place in the sample with a probability below one in ten thousand.
        margin = 2 * (len(sample) * (1 - len(sample) / cut.inside)) ** 0.5
        place = (cut.rank - cut.below) / cut.inside * len(sample)
        first, last = math.floor(place - margin), math.floor(place + margin) + 1
        ranges.append((sample[first] if first >= 0 and sample else cut.low,
                       sample[last] if last < len(sample) else cut.high))

    def before(cut: _Cut, value: Row | None, otherwise: int) -> Column:
        return F.lit(otherwise) if value is None else F.count_if(F.col(cut.key) < _literal(rows, cut.key, value))

    counts = rows.agg(*(count.alias(f"{n}{side}") for n, (cut, (low, high)) in enumerate(zip(cuts, ranges, strict=True))
                        for side, count in (("low", before(cut, low, 0)),
                                            ("high", before(cut, high, cut.below + cut.inside))))).first()
    for n, (cut, (low, high)) in enumerate(zip(cuts, ranges, strict=True)):
        below_low, below_high, end = counts[f"{n}low"], counts[f"{n}high"], cut.below + cut.inside
        if cut.rank < below_low:
            cut.high, end = low, below_low
        elif cut.rank >= below_high:
            cut.low, cut.below = high, below_high
        else:
            cut.low, cut.below, cut.high, end = low, below_low, high, below_high
        cut.inside = end - cut.below


def tile_starts(ranked: DataFrame, keys: dict[str, Column], n: int, *, held: int = HELD_KEYS,
                sampled: int = SAMPLED_KEYS) -> dict[str, list[Row]]:
    """The first row's key of every tile but the first, for each of the structs ``keys`` of the columns of ``ranked``.

    Keys are unique. Tiles without rows have no start.
    """
    rows = ranked.select(*(key.alias(out) for out, key in keys.items()))

    def start(total: Column | int, tile: int) -> Column | int:
        if isinstance(total, int):
            return tile * (total // n) + min(tile, total % n)
        return tile * F.floor(total / n) + F.least(F.lit(tile), total % n)

    tiles = range(1, n)
    ordered = rows.select(*keys).limit(held + 1).agg(
        F.count(F.lit(1)).alias("total"), *(F.array_sort(F.collect_list(key)).alias(key) for key in keys))
    few = ordered.select("total", *(F.get(key, start(F.col("total"), tile).cast("int")).alias(f"{key} {tile}")
                                    for key in keys for tile in tiles)).first()
    if few.total <= held:
        return {key: [few[f"{key} {tile}"] for tile in tiles if few[f"{key} {tile}"] is not None] for key in keys}

    # The plain columns are narrower than the keys, which can have a column in common.
    rows = saved(ranked, "ranked").select(*(key.alias(out) for out, key in keys.items()))
    total, round_number, idle = rows.count(), 0, 0
    cuts = [_Cut(key, start(total, tile), total) for key in keys for tile in tiles if start(total, tile) < total]
    while wide := [cut for cut in cuts if cut.inside > held]:
        before = [cut.inside for cut in wide]
        _narrow(rows, wide, sampled, round_number := round_number + 1)
        idle = idle + 1 if before == [cut.inside for cut in wide] else 0
        if idle == 5:
            raise ValueError("rows can't be told apart by their order; end it with a unique column")
    found = rows.agg(*(F.get(F.array_sort(F.collect_list(F.when(_within(rows, cut), F.col(cut.key)))),
                             F.lit(cut.rank - cut.below)).alias(str(at)) for at, cut in enumerate(cuts))).first()
    return {key: [value for cut, value in zip(cuts, found, strict=True) if cut.key == key] for key in keys}


def exact_ntiles(df: DataFrame, specs: Sequence[tuple[str, Sequence[str]]], n: int, *, where: Column | None = None,
                 held: int = HELD_KEYS, sampled: int = SAMPLED_KEYS) -> DataFrame:
    """Add one ``ntile(n)`` column per ``(out, order_by)`` spec.

    Each order ends with a column that is unique per row; NULLs come first.
    With ``where``, tiles are computed over the rows meeting it and are NULL
    elsewhere. The rows that start a tile are selected at once, and the returned
    plan holds them as constants. At most ``held`` keys of a range are sorted
    together; more rows need a checkpoint folder (``spark.checkpoint.dir``).
    """
    ranked = df if where is None else df.where(where)
    keys = {out: F.struct(*(F.col(column).alias(f"k{at}") for at, column in enumerate(order_by)))
            for out, order_by in specs}
    columns = dict.fromkeys(column for _, order_by in specs for column in order_by)
    rows = ranked.select(*(key.alias(out) for out, key in keys.items()))
    starts = tile_starts(ranked.select(*columns), keys, n, held=held, sampled=sampled)

    def tile(out: str) -> Column:
        passed = ((keys[out] >= _literal(rows, out, value)).cast("long") for value in starts[out])
        number = reduce(lambda one, other: one + other, passed, F.lit(1).cast("long"))
        return number if where is None else F.when(where, number)

    return df.select("*", *(tile(out).alias(out) for out in keys))


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def distributed_row_number(df: DataFrame, order_by: Sequence[str | Column], out: str = "row_index", *,
                           rows_per_partition: int = ROWS_PER_PARTITION,
                           total_rows: int | None = None) -> tuple[DataFrame, int]:
    """Zero-based global position of each row in ``order_by`` order, without a single-partition exchange.

    ``order_by`` must end with a column that is unique per row. Returns the
    DataFrame with ``out`` added and the total row count. Requires a
    checkpoint folder (``spark.checkpoint.dir``).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if total_rows is None:
        total_rows = df.count()
    parts = max(1, math.ceil(total_rows / max(1, rows_per_partition)))
    cols = _order_cols(order_by)
    ranged = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = (
        ranged.groupBy(F.shiftright("_pos", _POS_BITS).alias("_pid"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .collect()
    )
    running, offsets = 0, []
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(row["_pid"]), running))
        running += int(row["_n"])
    # One row per partition: a bounded table, safe to broadcast.
    offsets_df = F.broadcast(spark.createDataFrame(offsets, "_pid long, _offset long"))
    ranked = ranged.join(offsets_df, F.shiftright(ranged["_pos"], _POS_BITS) == offsets_df["_pid"], "inner")
    position = F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_POS_MASK))
    return ranked.withColumn(out, position).drop("_pos", "_pid", "_offset"), running


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as one aggregate.

    ``max(struct(order…, values…))`` aggregates partially on the map side, so a
    key with very many rows costs no more than any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in a total order (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order_by).limit(n)
