"""Range aggregations over integer time that avoid self-joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aeromart.functions.numbers import floor_to_multiple, coalesce_zero
from aeromart.operators.parallel import ROWS_PER_TASK

# Number of hash buckets for slot totals. The largest bucket total is an upper bound for any single slot.
BUCKET_TOTALS = 1 << 16


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sum_cols: Mapping[str, str],
    range_length: int,
    slot: int,
) -> DataFrame:
    """Add rolling sums over the ``range_length`` time units before each row.

    ``sum_cols`` maps output columns to source columns. Requires one row per key and time. Each time bucket
    of width ``slot`` is summed independently, with overlapping rows replicated from the previous bucket,
    so no window partition holds more than ``slot + range_length`` rows.
    """
    if slot < range_length:
        raise ValueError("a slot must be at least as long as the trailing range")
    row_slot = floor_to_multiple(F.col(time_col), slot)
    last_slot = floor_to_multiple(F.col(time_col) + range_length, slot)
    replicated_df = df.withColumn(
        "_slot", F.explode(F.sequence(row_slot, last_slot, F.lit(slot)))
    )
    window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(time_col)
        .rangeBetween(-range_length, -1)
    )
    totals = replicated_df.withColumns(
        {
            name: coalesce_zero(F.sum(source).over(window))
            for name, source in sum_cols.items()
        }
    )
    return totals.filter(F.col("_slot") == row_slot).drop("_slot")


def count_pairs(df: DataFrame, keys: Sequence[str], range_length: int) -> DataFrame:
    """Count weighted (probe, point) pairs per key without materializing them.

    Each row has the keys, integer coordinates ``x`` and ``y``, and the number of ``probes`` and ``points``
    at those coordinates. A pair is ``in_range`` if ``probe.x <= point.x < probe.x + range_length``;
    it is also ``below`` if ``point.y < probe.y``.

    Uses square-root decomposition: the ``x`` axis is bucketed into slots, and each slot into a square grid of
    bands and steps. In ``y`` order, running sums per band count the points below a probe in complete bands,
    and running sums per step count those in the band where its range ends. The totals of the same sums count
    the points at any ``y``. A range count is the difference of two such prefix sums. This costs two sorts
    regardless of the number of pairs, and no window partition spans more than one slot of one key. Duplicate
    coordinates are allowed, and are pre-aggregated if a slot is too large for one task. The input is read twice.
    """
    grid_size = isqrt(range_length - 1) + 1
    slot = grid_size * grid_size
    x, weight = F.col("x"), F.col("probes")
    by_bucket = df.groupBy(
        F.pmod(F.hash(*keys, floor_to_multiple(x, slot)), F.lit(BUCKET_TOTALS))
    )
    totals = by_bucket.agg(F.sum("points").alias("points"), F.count("*").alias("cells"))
    max_points, max_rows = totals.agg(
        coalesce_zero(F.max("points")), coalesce_zero(F.max("cells"))
    ).first()
    if max_rows > ROWS_PER_TASK:
        df = df.groupBy(*keys, "x", "y").agg(
            *(F.sum(name).alias(name) for name in ("probes", "points"))
        )
    counters = _PackedCounters(grid_size, bits=max(max_points.bit_length(), 1))

    def make_event(
        position: Column,
        point: Column | int = 0,
        prefix: Column | int = 0,
        whole: Column | int = 0,
    ) -> Column:
        """Build a ``point`` event, or a weighted query for the slot's preceding (``prefix``) or total (``whole``) points."""
        fields = {"x": position, "point": point, "prefix": prefix, "whole": whole}
        return F.struct(
            *(F.lit(value).cast("bigint").alias(name) for name, value in fields.items())
        )

    crosses_slot = floor_to_multiple(x + range_length, slot) > floor_to_multiple(
        x, slot
    )
    endpoints = make_event(
        x, prefix=-weight, whole=weight * crosses_slot.cast("int")
    ), make_event(x + range_length, prefix=weight)
    events = df.select(
        *keys, "y", F.inline(F.array(make_event(x, point=F.col("points")), *endpoints))
    )
    events = events.filter((F.col("point") != 0) | (F.col("prefix") != 0))
    offset = F.pmod(x, F.lit(slot)).cast("int")
    grid_cols = {
        "slot": floor_to_multiple(x, slot),
        "band": (offset / grid_size).cast("int"),
        "step": offset % grid_size,
    }
    counts = events.withColumns(grid_cols).drop("x").repartition(*keys, "slot")

    frame_ends = {"in_range": Window.unboundedFollowing, "below": Window.currentRow}
    for partition_cols, digit_col in ((["slot"], "band"), (["slot", "band"], "step")):
        # Sorting is fast when the leading key resolves comparisons. This key also keeps a slot's bands adjacent.
        sort_key = (
            F.shiftright(F.xxhash64("slot", *keys), 1)
            if digit_col == "band"
            else F.col("_lead") + F.col("band")
        )
        # Probes sort before points with the same y, so ties do not count as below.
        y_window = Window.partitionBy("_lead", *partition_cols, *keys).orderBy(
            "y", "point"
        )
        counts = counts.withColumn("_lead", sort_key).withColumns(
            {
                f"_{name}": counters.summed(
                    F.col(digit_col),
                    F.col("point"),
                    y_window.rowsBetween(Window.unboundedPreceding, end),
                )
                for name, end in frame_ends.items()
            }
        )
        for name in frame_ends:
            packed_sums = F.col(f"_{name}")
            subtotal = (
                F.col("whole") * counters.before(packed_sums, F.lit(grid_size))
                if digit_col == "band"
                else F.col(name)
            )
            counts = counts.withColumn(
                name,
                subtotal
                + F.col("prefix") * counters.before(packed_sums, F.col(digit_col)),
            )
    return counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in frame_ends))


@dataclass(frozen=True)
class _PackedCounters:
    """Cumulative counters holding, for each digit below ``base``, the total weight of rows up to and including it.

    Each window aggregate adds cost, so counters of at most ``bits`` bits are packed into 64-bit integers.
    """

    base: int
    bits: int

    @property
    def per_word(self) -> int:
        return 63 // self.bits

    def summed(self, digit: Column, weight: Column, window: WindowSpec) -> Column:
        """Sum the counters over a window and return them as an array of packed integers."""
        words = []
        for start in range(0, self.base, self.per_word):
            word_digits = range(start, min(start + self.per_word, self.base))
            increments = [
                sum(
                    1 << self.bits * (upper - start)
                    for upper in word_digits
                    if value <= upper
                )
                for value in range(self.base)
            ]
            words.append(
                F.sum(
                    F.get(F.lit(increments).cast("array<bigint>"), digit) * weight
                ).over(window)
            )
        return F.array(*words)

    def before(self, packed_sums: Column, digit: Column) -> Column:
        """Unpack the total weight of rows with a smaller digit from the output of :meth:`summed`."""
        word_index = F.floor((digit - 1) / self.per_word).cast("int")
        counter_index = (digit - 1) % self.per_word
        shifted = F.call_function(
            "shiftright", F.get(packed_sums, word_index), counter_index * self.bits
        )
        return coalesce_zero(shifted.bitwiseAND((1 << self.bits) - 1))
