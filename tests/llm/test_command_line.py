import pyarrow.parquet as pq

from aeromart.llm.__main__ import main
from tests.llm.support import DOCUMENTS_SCHEMA, prose
from tests.support import create_arrow_table


def test_writes_full_query_result_and_reports_missing_table(spark, tmp_path, capsys):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, enumerate([prose(0), "too short"])),
        tmp_path / "documents.parquet",
    )
    assert main(["quality_verdicts", str(tmp_path), str(tmp_path / "verdicts")]) == 0
    assert pq.read_table(tmp_path / "verdicts")["kept"].to_pylist() == [True, False]
    assert main(["toxicity_scores", str(tmp_path), str(tmp_path / "scores")]) == 1
    assert "labels.parquet" in capsys.readouterr().err
