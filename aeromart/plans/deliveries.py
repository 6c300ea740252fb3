"""Incremental ingestion of flight CSV deliveries, which may have varying layouts and malformed lines.

The jobs take unparsed ``lines``, as returned by ``read_lines`` for a directory. Unlike the initial load,
which fails fast on bad data, a delivery is validated line by line.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.numbers import coalesce_zero
from aeromart.functions.predicates import all_not_null, any_of, first_matching_condition
from aeromart.operators.constraints import out_of_bounds
from aeromart.operators.parallel import run_in_parallel
from aeromart.plans.dimensions import (
    extend_time_dimension,
    flight_date_or_null,
    store_code_dimensions,
)
from aeromart.plans.facts import LOADED, MEASURES, outcome, truncate_delays
from aeromart.plans.star import StarTransaction, with_lineage, with_stored_keys
from aeromart.schema import Table
from aeromart.sources.csv import file_layouts, parse_lines, with_line_numbers
from aeromart.sources.inputs import (
    AIRLINES,
    AIRPORTS,
    FLIGHT_LINES,
    REQUIRED_COLUMNS,
    read_input,
)
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse

_TOTALS = ("loaded_rows", "quarantined_rows", "arrival_delay_sum")
_INTEGER_MEASURES = Table("whole_minutes", dict.fromkeys(MEASURES, "int"))

DELIVERED_FILES = Table(
    "delivered_files",
    {
        "file_name": "string",
        "fingerprint": "string",
        "resend": "boolean",
        **dict.fromkeys(_TOTALS, "bigint"),
        "write_no": "bigint",
    },
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "reason": "string",
        "write_no": "bigint",
    },
)


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Count each file's missing columns and rows with an invalid date or number; ``accepted`` if there are none.

    Unknown codes and missing measures do not fail validation, since they occur in every load.
    """
    layouts = file_layouts(lines, REQUIRED_COLUMNS)
    error_counts = (
        _parse_delivery_lines(lines, layouts)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_rows"),
            F.count_if(F.isnull(flight_date_or_null())).alias("bad_dates"),
            F.count_if("malformed").alias("bad_numbers"),
        )
    )
    file_stats = layouts.join(error_counts, "file_name", "left").select(
        "file_name",
        coalesce_zero("data_rows").alias("data_rows"),
        F.size(F.filter("positions", lambda position: position == 0)).alias(
            "missing_columns"
        ),
        coalesce_zero("bad_dates").alias("bad_dates"),
        coalesce_zero("bad_numbers").alias("bad_numbers"),
    )
    return file_stats.withColumn(
        "accepted", F.greatest("missing_columns", "bad_dates", "bad_numbers") == 0
    )


def load_deliveries(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append valid lines to the star schema, quarantine the rest, and record the processed files.

    Files are deduplicated by content. A duplicate of an earlier file, from this run or a previous one, is
    recorded as a resend and skipped, so reprocessing a whole input directory is idempotent.
    """
    transaction = StarTransaction(
        warehouse, "delivery", DELIVERED_FILES, QUARANTINED_LINES
    )
    layouts = file_layouts(lines, REQUIRED_COLUMNS)
    numbered_lines = with_line_numbers(lines, layouts)
    warehouse.create(DELIVERED_FILES, QUARANTINED_LINES)
    files = materialize(
        _find_unrecorded_files(numbered_lines, warehouse.read(DELIVERED_FILES))
    )
    new_file_layouts = materialize(
        layouts.join(files.filter(~F.col("resend")), "file_name", "left_semi")
    )
    classified_df = materialize(
        _classify_lines(
            with_stored_keys(
                warehouse, _parse_delivery_lines(numbered_lines, new_file_layouts)
            )
        )
    )
    transaction.begin()
    write_actions = [
        partial(_append_lines, transaction, classified_df),
        partial(
            warehouse.append,
            QUARANTINED_LINES,
            transaction.stamp(classified_df.filter(F.col("reason") != LOADED)),
        ),
        partial(
            warehouse.append,
            DELIVERED_FILES,
            transaction.stamp(_with_totals(files, classified_df)),
        ),
    ]
    run_in_parallel(warehouse.spark, write_actions)
    transaction.finish()


def delivered_files(warehouse: Warehouse) -> DataFrame:
    """Return the audit log of processed files, with each file's resend flag and load totals."""
    return warehouse.read(DELIVERED_FILES).drop("fingerprint", "write_no")


def csv_delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for required columns, valid dates and parseable numbers before loading."""
    return validate_deliveries(read_input(spark, data_dir, FLIGHT_LINES))


def csv_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a star schema, skipping duplicates, and return the file audit log."""
    warehouse = Warehouse.temporary(spark)
    store_code_dimensions(
        warehouse,
        read_input(spark, data_dir, AIRLINES),
        read_input(spark, data_dir, AIRPORTS),
    )
    load_deliveries(warehouse, read_input(spark, data_dir, FLIGHT_LINES))
    return delivered_files(warehouse)


def _parse_delivery_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse lines, also flagging them ``malformed`` if a measure in whole minutes would overflow its fact column."""
    is_oversized = F.coalesce(
        any_of(out_of_bounds(_INTEGER_MEASURES).values()), F.lit(False)
    )
    return parse_lines(lines, REQUIRED_COLUMNS, layouts).withColumn(
        "malformed", F.col("malformed") | is_oversized
    )


def _find_unrecorded_files(
    numbered_lines: DataFrame, recorded_files: DataFrame
) -> DataFrame:
    # Hashing each line with its line number makes the 128-bit fingerprint sensitive to line order,
    # while XOR lets the hashes be aggregated in any order across any number of tasks.
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in (1, 2)
    ]
    files = numbered_lines.groupBy("file_name").agg(
        F.format_string("%d:%016x%016x", F.count("*"), *checksums).alias("fingerprint"),
        F.min("line_id").alias("start"),
    )
    first_occurrences = files.groupBy("fingerprint").agg(F.min("start").alias("start"))
    new_files = first_occurrences.join(
        recorded_files, "fingerprint", "left_anti"
    ).withColumn("resend", F.lit(False))
    flagged_files = files.join(new_files, ["fingerprint", "start"], "left").fillna(
        {"resend": True}
    )
    return flagged_files.join(recorded_files, ["file_name", "fingerprint"], "left_anti")


def _classify_lines(keyed_lines: DataFrame) -> DataFrame:
    parse_error = first_matching_condition(
        {"bad_number": F.col("malformed"), "bad_date": ~all_not_null("flight_date")}
    )
    classified_df = keyed_lines.withColumn("reason", F.coalesce(parse_error, outcome()))
    return classified_df.withColumn(
        "line", F.when(F.col("reason") != LOADED, F.col("line"))
    )


def _append_lines(change: StarTransaction, assessed: DataFrame) -> None:
    extend_time_dimension(change.warehouse, assessed)
    valid_df = truncate_delays(assessed.filter(F.col("reason") == LOADED))
    numbered_df = change.with_new_flight_ids(valid_df, position="line_id")
    change.append_facts(with_lineage(numbered_df, F.col("file_name")), valid_df.count())


def _with_totals(files: DataFrame, assessed: DataFrame) -> DataFrame:
    is_loaded = F.col("reason") == LOADED
    totals = assessed.groupBy("file_name").agg(
        F.count_if(is_loaded).alias("loaded_rows"),
        F.count_if(~is_loaded).alias("quarantined_rows"),
        F.sum(F.when(is_loaded, F.col("arrival_delay")).cast("int")).alias(
            "arrival_delay_sum"
        ),
    )
    return files.join(totals, "file_name", "left").fillna(0, list(_TOTALS))
