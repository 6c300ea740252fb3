"""Collect the input statistics that a load needs before writing, in a single pass.

The pass finds the flight dates, counts the rows each filter will reject, sizes the blocks used to
assign fact keys, and computes a fingerprint to identify the same input later.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.errors import ConstraintError
from aeromart.functions.numbers import coalesce_zero
from aeromart.functions.predicates import all_not_null
from aeromart.operators.keys import block_index
from aeromart.plans.dimensions import flight_date_or_null
from aeromart.plans.facts import MEASURES, has_oversized_value, is_loadable
from aeromart.schema import D_TIME, F_FLIGHTS
from aeromart.sources.inputs import REQUIRED_COLUMNS
from aeromart.sources.scratch import materialize


@dataclass(frozen=True)
class InputStats:
    """Input totals, with a breakdown by line ``block`` and ``flight_date`` in ``cells``.

    ``measured`` counts rows that pass the first filter (no null measures); ``loadable`` counts rows that pass both.
    """

    cells: DataFrame
    block_bits: int
    rows: int
    measured: int
    loadable: int
    first_line: int
    last_line: int
    checksum: int

    @property
    def fingerprint(self) -> str:
        """Content fingerprint that is independent of row order and file layout."""
        return f"{self.rows}:{self.checksum}"

    @property
    def is_dense(self) -> bool:
        """Whether at least a quarter of the line numbers are present, which limits skew between ranges."""
        return 4 * self.rows > self.last_line - self.first_line

    def line_ranges(self, num_slices: int) -> list[list[int]]:
        """Split the input into up to ``num_slices`` inclusive, block-aligned ``line_no`` ranges of similar size."""
        upper_bounds = {self.last_line}
        if num_slices > 1 and self.rows:
            quantiles = [index / num_slices for index in range(1, num_slices)]
            boundary_blocks = self.cells.agg(
                F.percentile_approx("block", quantiles)
            ).first()[0]
            upper_bounds.update(
                min(((block + 1) << self.block_bits) - 1, self.last_line)
                for block in boundary_blocks
            )
        upper_bounds = sorted(upper_bounds)
        return [
            [first, last]
            for first, last in zip(
                [self.first_line, *(end + 1 for end in upper_bounds)], upper_bounds
            )
        ]

    def block_sizes(self, first_line: int, last_line: int) -> DataFrame:
        """Count the loadable ``rows`` per ``block`` in one of the :meth:`line_ranges`."""
        in_range = F.col("block").between(
            first_line >> self.block_bits, last_line >> self.block_bits
        )
        return (
            self.cells.filter(in_range)
            .groupBy("block")
            .agg(F.sum("loadable").alias("rows"))
        )

    def loadable_between(self, first_line: int, last_line: int) -> int:
        """Count the loadable rows in one of the :meth:`line_ranges`."""
        if (first_line, last_line) == (self.first_line, self.last_line):
            return self.loadable
        return (
            self.block_sizes(first_line, last_line)
            .agg(coalesce_zero(F.sum("rows")))
            .first()[0]
        )


def collect_input_stats(keyed_flights: DataFrame, block_bits: int) -> InputStats:
    """Compute statistics for raw flights whose airline and airport keys have been looked up.

    Raises ``ConstraintError`` if a row has no valid date, or a loadable row has a value too large for the fact table.
    """
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(
        "line_no", *REQUIRED_COLUMNS, *map(F.isnull, REQUIRED_COLUMNS)
    )
    stats_df = materialize(
        keyed_flights.groupBy(
            block_index("line_no", block_bits), flight_date_or_null()
        ).agg(
            F.count("*").alias("rows"),
            F.count_if(all_not_null(*MEASURES)).alias("measured"),
            F.count_if(is_loadable()).alias("loadable"),
            F.count_if(is_loadable() & has_oversized_value()).alias("oversized"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.bit_xor(row_hash).alias("checksum"),
        )
    )
    aggregates = {
        "rows": F.sum("rows"),
        "measured": F.sum("measured"),
        "loadable": F.sum("loadable"),
        "first_line": F.min("first_line"),
        "last_line": F.max("last_line"),
        "checksum": F.bit_xor("checksum"),
        "oversized": F.sum("oversized"),
        "undated": F.sum(F.when(F.isnull("flight_date"), F.col("rows"))),
    }
    totals = (
        stats_df.agg(
            *(coalesce_zero(expr).alias(name) for name, expr in aggregates.items())
        )
        .first()
        .asDict()
    )
    if invalid_date_count := totals.pop("undated"):
        raise ConstraintError(
            f"{D_TIME.name}: missing or impossible date in {invalid_date_count} flight row(s)"
        )
    if oversized_count := totals.pop("oversized"):
        raise ConstraintError(
            f"{F_FLIGHTS.name}: oversized value in {oversized_count} flight row(s)"
        )
    return InputStats(stats_df, block_bits, **totals)
