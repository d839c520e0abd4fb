import pytest
from pyspark.errors import AnalysisException

from hirelake.llm import __main__ as command_line
from tests.llm.corpus import write_corpus
from tests.support import assert_rows


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    pages = [(1, "https://example.net/fr/a", None), (2, None, None)]
    args = [
        "url-verdicts",
        write_corpus(tmp_path, pages=pages),
        str(tmp_path / "verdicts"),
    ]
    command_line.main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        command_line.main(args)
    output_df = spark.read.parquet(args[2])
    assert_rows(output_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")])
