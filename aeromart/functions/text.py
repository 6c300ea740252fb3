"""String helpers for CSV parsing and database-style comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and DataFrame libraries. These apply to every column.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching iterative, so long quoted fields cannot overflow the stack.
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def has_only_numeric_chars(text: Column) -> Column:
    """Return whether a string contains only digits, signs, decimal points, exponent markers and spaces."""
    return text.rlike(r"\A[0-9+\-.eE ]*+\z")


def parse_number(
    text: Column, data_type: str, prevalidated: Column | bool = False
) -> Column:
    """Parse a finite decimal number as the Spark type ``data_type``; return null if invalid or out of range.

    Integer types truncate toward zero, so ``11.0`` is 11. A plain cast would reject that, and would
    accept ``Infinity``, ``0x1p3`` and ``5d``. Where ``prevalidated`` is true, the caller has already checked
    :func:`has_only_numeric_chars`, which is much cheaper once per line than once per field.
    """
    number = F.when(F.lit(prevalidated) | has_only_numeric_chars(text), text).try_cast(
        "double"
    )
    if data_type == "double":
        # Adding number * 0 converts an overflow to infinity into NaN and leaves finite values unchanged.
        return F.nanvl(number + number * 0, F.lit(None))
    return number.try_cast(data_type)


def collate_case_accent_insensitive(text: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation. Whitespace remains significant."""
    return F.collate(text, "UNICODE_CI_AI")


def sql_literal(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal, for clauses that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
