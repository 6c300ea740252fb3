import gzip

import pytest

from aeromart.errors import InputError
from aeromart.sources.csv import (
    parse_lines,
    read_code_list,
    read_csv,
    read_lines,
    scan_csv,
)
from aeromart.sources.inputs import read_airports_csv
from tests.support import rows

COLUMNS = {"code": "string", "delay": "double", "miles": "int"}


@pytest.fixture
def write(tmp_path):
    def write_file(text: str, name: str = "input.csv") -> str:
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_file


def test_columns_resolve_by_name_and_raw_codes_are_preserved(spark, write):
    path = write(
        'EXTRA,MILES,CODE,DELAY\nx,11.0,00123,-2.5\n\nx,NA,"a, ""b""",NULL\nx,3, ZZ \nx,4,N/A,1,surplus\n'
    )
    expected = [
        (1, "00123", -2.5, 11),
        (2, 'a, "b"', None, None),
        (3, " ZZ ", None, 3),
        (4, None, 1.0, 4),
    ]
    assert rows(read_csv(spark, path, COLUMNS)) == expected


@pytest.mark.parametrize("multi_line", [False, True])
def test_duplicate_header_name_resolves_to_first_column(spark, write, multi_line):
    path = write("MILES,CODE,DELAY,MILES,NOTE,NOTE\n1,A,2,9,x,y\n")
    assert rows(read_csv(spark, path, COLUMNS, multi_line=multi_line)) == [
        (1, "A", 2.0, 1)
    ]


def test_missing_value_tokens_are_configurable(spark, write):
    path = write("CODE,DELAY,MILES\nNA,-999,1\n")
    assert rows(read_csv(spark, path, COLUMNS, missing_tokens=["-999"])) == [
        (1, "NA", None, 1)
    ]


def test_line_numbers_follow_file_order_regardless_of_partitioning(
    spark, write, tmp_path
):
    for name, numbers in {"b.csv": range(3001, 4001), "a.csv": range(1, 3001)}.items():
        write("MILES\n" + "".join(f"{number}\n" for number in numbers), name)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    assert (
        scan_csv(
            session, str(tmp_path / "a.csv"), {"miles": "int"}
        ).rdd.getNumPartitions()
        > 5
    )
    assert rows(read_csv(session, str(tmp_path), {"miles": "int"})) == [
        (n, n) for n in range(1, 4001)
    ]


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "input.csv.gz").write_bytes(gzip.compress(b"MILES\n7\n5\n"))
    assert rows(read_csv(spark, str(tmp_path), {"miles": "int"})) == [(1, 7), (2, 5)]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("CODE,MILES\nA,1\n", "lacks the column.* DELAY"),
        ("CODE,DELAY,MILES\nA,late,1\n", "1 line.* unreadable"),
        ("CODE,DELAY,MILES\nA,1,3000000000\n", "1 line.* oversized"),
    ],
)
def test_invalid_files_raise_input_error(spark, write, text, complaint):
    with pytest.raises(InputError, match=complaint):
        read_csv(spark, write(text), COLUMNS)


def test_missing_path_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no input"):
        read_csv(spark, str(tmp_path / "absent.csv"), COLUMNS)
    with pytest.raises(InputError, match="no input"):
        read_lines(spark, str(tmp_path / "absent"))


def test_quoted_fields_can_span_lines_in_code_lists_or_multi_line_mode(spark, write):
    path = write('CODE\n"two\nlines"\nlast\n')
    expected = [(1, "two\nlines"), (2, "last")]
    assert rows(read_code_list(spark, path, {"code": "string"})) == expected
    assert rows(read_csv(spark, path, {"code": "string"}, multi_line=True)) == expected


def test_airports_csv_requires_only_code_and_name_columns(spark, write):
    path = write("IATA_CODE,AIRPORT\nNOR,North Field\n")
    assert rows(read_airports_csv(spark, path)) == [
        (1, "NOR", "North Field", *[None] * 5)
    ]


def test_each_file_is_parsed_with_its_own_header(spark, write, tmp_path):
    write("\ufeffCODE,DELAY,MILES\r\nA,1,2\r\n\r\nB,late,3\r\n", "first.csv")
    write('"MILES",NOTE,CODE,CODE\n4,"x, y",C,ignored\n5', "second.csv")
    parsed_df = parse_lines(read_lines(spark, str(tmp_path)), COLUMNS)
    expected = [
        (2, "A", 1.0, 2, False),
        (4, "B", None, 3, True),
        (6, "C", None, 4, False),
        (7, None, None, 5, False),
    ]
    assert rows(parsed_df, "line_id", *COLUMNS, "malformed") == expected
