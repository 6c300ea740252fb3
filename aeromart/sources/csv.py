"""CSV readers that select columns by header name, cast them to declared types and preserve line order.

Header names are upper case. Columns are given as a mapping from name to Spark
type; other columns in a file are ignored.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aeromart.errors import InputError
from aeromart.functions.predicates import any_of
from aeromart.functions.text import (
    MISSING_TOKENS,
    has_only_numeric_chars,
    parse_number,
    split_csv_fields,
)
from aeromart.operators.joins import MAX_BROADCAST_ROWS
from aeromart.operators.keys import (
    ROW_COUNT,
    add_dimension_key,
    add_row_number_by_position,
)
from aeromart.sources.files import existing_input
from aeromart.sources.scratch import materialize

_SPLIT_KEYS = ["file_name", "_split_start"]


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    optional: Collection[str] = (),
    missing_tokens: Collection[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Lazily read files that share a layout into typed columns, adding the scan position and a ``malformed`` flag.

    For duplicate header names, the first column is used. Raises :class:`InputError` for a missing path,
    or a missing column that is not ``optional``.
    """
    with existing_input(path):
        raw_df = _read_by_header(
            spark, path, {name.upper() for name in columns}, multi_line
        )
    missing_cols = [name for name in columns if name.upper() not in raw_df.columns]
    if missing_required := [
        name.upper() for name in missing_cols if name not in optional
    ]:
        raise InputError(f"{path} lacks the column(s) {', '.join(missing_required)}")
    string_cols = [
        (F.lit(None) if name in missing_cols else F.col(name.upper()))
        .cast("string")
        .alias(name)
        for name in columns
    ]
    return _cast_columns(
        raw_df.select(*_scan_position(), *string_cols), columns, missing_tokens
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    optional: Collection[str] = (),
    missing_tokens: Collection[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a large file, or a directory of files that share a layout, in parallel.

    ``line_no`` numbers the data lines from 1, with files ordered by name. The CSV is parsed once,
    eagerly; the result reads a materialized, typed copy. Raises :class:`InputError` as :func:`scan_csv`
    does, and for an unparseable number. With ``multi_line``, quoted fields may contain line breaks, but
    files are no longer splittable across tasks.
    """
    scanned_df = materialize(
        scan_csv(spark, path, columns, optional, missing_tokens, multi_line)
    )
    return _number_in_file_order(
        scanned_df, "line_no", path, F.col("malformed")
    ).select("line_no", *columns)


def read_code_list(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    optional: Collection[str] = (),
    missing_tokens: Collection[str] = MISSING_TOKENS,
) -> DataFrame:
    """Like :func:`read_csv`, for a dimension-sized lookup file whose quoted fields may contain line breaks."""
    scanned_df = scan_csv(
        spark, path, columns, optional, missing_tokens, multi_line=True
    )
    _raise_if_malformed(scanned_df.filter("malformed").count(), path)
    return add_dimension_key(scanned_df, [*_SPLIT_KEYS, "_scan_id"], "line_no").select(
        F.col("line_no").cast("bigint"), *columns
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files at ``path`` as raw lines: ``line_id, file_name, line``.

    ``line_id`` numbers the lines from 1, with files ordered by name.
    """
    with existing_input(path):
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    scanned_df = materialize(text_df.select(*_scan_position(), line.alias("line")))
    return _number_in_file_order(scanned_df, "line_id", path, F.lit(False)).select(
        "line_id", "file_name", "line"
    )


def file_layouts(lines_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return, per ``file_name``, the ``header_id`` of its first line and the column ``positions`` in that header.

    Positions are 1-based, and 0 means the column is missing. For duplicate names, the first is used.
    The result is materialized, so Spark knows its size and broadcasts it when there are few files.
    """
    headers_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        F.min_by("line", "line_id").alias("header"),
        (F.max("line_id") - F.count("*") >= F.min("line_id")).alias("has_gaps"),
    )
    parsed_headers_df = headers_df.withColumn(
        "names", split_csv_fields(F.col("header"))
    )
    positions = F.array(
        *(F.array_position("names", name.upper()).cast("int") for name in columns)
    )
    return materialize(
        parsed_headers_df.select(
            "file_name", "header_id", "has_gaps", positions.alias("positions")
        )
    )


def with_line_numbers(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file. Text is shuffled only if line IDs have gaps."""
    if not layouts_df.filter("has_gaps").isEmpty():
        return materialize(
            add_row_number_by_position(
                lines_df, "line_id", "line_no", within=["file_name"]
            )
        )
    joined_df = lines_df.join(layouts_df.select("file_name", "header_id"), "file_name")
    return joined_df.withColumn(
        "line_no", F.col("line_id") - F.col("header_id") + 1
    ).drop("header_id")


def parse_lines(
    lines_df: DataFrame,
    columns: Mapping[str, str],
    layouts_df: DataFrame | None = None,
    missing_tokens: Collection[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse non-empty data lines into typed columns using each file's own header, so layouts may differ.

    Adds the columns and ``malformed`` to ``line_id, file_name, line``. Missing fields are null and
    extra fields are ignored. An unparseable number is also null and marks its line as malformed. If
    ``layouts_df`` holds a subset of :func:`file_layouts`, only those files are parsed.
    """
    if layouts_df is None:
        layouts_df = file_layouts(lines_df, columns)
    data_df = lines_df.join(layouts_df, "file_name").filter(
        (F.col("line_id") > F.col("header_id")) & (F.col("line") != "")
    )
    field_cols = [
        F.get("_fields", F.get("positions", index) - 1).alias(name)
        for index, name in enumerate(columns)
    ]
    raw_df = data_df.withColumn("_fields", split_csv_fields(F.col("line"))).select(
        *lines_df.columns, *field_cols
    )
    return _cast_columns(raw_df, columns, missing_tokens)


def _read_by_header(
    spark: SparkSession, path: str, expected_cols: set[str], multi_line: bool
) -> DataFrame:
    # Without enforceSchema=False, a file with a different column order would be silently misread.
    options = {"escape": '"', "multiLine": multi_line, "enforceSchema": False}
    raw_df = spark.read.options(**options).csv(path, header=True)
    # Spark disambiguates duplicate header names by appending the column index.
    duplicate_indices = [
        i
        for i, name in enumerate(raw_df.columns)
        if name in {f"{base_name}{i}" for base_name in expected_cols}
    ]
    if not duplicate_indices:
        return raw_df
    header = list(spark.read.options(**options).csv(path).first())
    names = list(raw_df.columns)
    for i in duplicate_indices:
        names[header.index(header[i])] = header[i]
    schema = StructType([StructField(name, StringType()) for name in names])
    return spark.read.options(**options, columnPruning=True).csv(
        path, schema, header=True
    )


def _cast_columns(
    raw_df: DataFrame, columns: Mapping[str, str], missing_tokens: Collection[str]
) -> DataFrame:
    tokens = [F.lit(token) for token in missing_tokens]
    cleaned_df = raw_df.withColumns(
        {name: F.when(~F.col(name).isin(tokens), F.col(name)) for name in columns}
    )
    numeric_cols = {name: dtype for name, dtype in columns.items() if dtype != "string"}
    prechecked_df = cleaned_df.withColumn(
        "_screened", has_only_numeric_chars(F.concat_ws("", *numeric_cols))
    )
    parsed_df = prechecked_df.withColumns(
        {
            f"_{name}": parse_number(F.col(name), dtype, F.col("_screened"))
            for name, dtype in numeric_cols.items()
        }
    )
    is_malformed = any_of(
        F.col(name).isNotNull() & F.col(f"_{name}").isNull() for name in numeric_cols
    )
    output_cols = [
        F.col(f"_{name}").alias(name) if name in numeric_cols else name
        for name in raw_df.columns
    ]
    return parsed_df.select(*output_cols, is_malformed.alias("malformed"))


def _raise_if_malformed(count: int, path: str) -> None:
    if count:
        raise InputError(
            f"{path} has {count} line(s) with an unreadable or oversized number"
        )


def _scan_position() -> list[Column]:
    """Return columns for a row's scan position: its file, its split offset and an ID that is consecutive per split."""
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_scan_id"),
    ]


def _number_in_file_order(
    scanned_df: DataFrame, output_col: str, path: str, is_malformed: Column
) -> DataFrame:
    """Number materialized rows by scan position, sorting one row per split instead of the full dataset.

    The same pass raises on malformed rows and stores the row count in the new column's metadata.
    """
    agg_exprs = (
        F.count("*").alias("_rows"),
        F.max("_scan_id").alias("_last_id"),
        F.count_if(is_malformed).alias("_faults"),
    )
    splits = materialize(scanned_df.groupBy(*_SPLIT_KEYS).agg(*agg_exprs))
    n_splits, n_rows, n_malformed = (
        splits.coalesce(1).agg(F.count("*"), F.sum("_rows"), F.sum("_faults")).first()
    )
    _raise_if_malformed(n_malformed, path)
    offsets = splits.select(
        *_SPLIT_KEYS,
        (F.sum("_rows").over(Window.orderBy(*_SPLIT_KEYS)) - F.col("_last_id")).alias(
            "_shift"
        ),
    )
    if n_splits <= MAX_BROADCAST_ROWS:
        offsets = F.broadcast(
            scanned_df.sparkSession.createDataFrame(offsets.toArrow())
        )
    row_number = (F.col("_scan_id") + F.col("_shift")).alias(
        output_col, metadata={ROW_COUNT: n_rows or 0}
    )
    return scanned_df.join(offsets, _SPLIT_KEYS).select("*", row_number)
