"""Tests for the corpus query CLI."""

import pytest
from pyspark.errors import AnalysisException

from moodmill.llm.__main__ import main
from tests.llm.support import documents


def test_writes_output_and_fails_if_path_exists(spark, tmp_path):
    documents(spark, ["two words", None]).write.parquet(f"{tmp_path}/documents.parquet")
    args = ["token_counts", "--data", str(tmp_path), "--out", f"{tmp_path}/counts"]
    main(args)
    output_df = spark.read.parquet(f"{tmp_path}/counts")
    assert sorted(output_df.collect()) == [(0, 9, 2, False), (1, 0, 0, False)]
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
