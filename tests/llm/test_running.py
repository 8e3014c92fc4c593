"""Tests for the CLI and for the operators' intermediate staging tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from marketlake.llm.__main__ import main
from marketlake.llm.staging import materialize_result, working_tables
from marketlake.sources.scratch import CHECKPOINT_DIR


def test_cli_runs_job_by_name_and_saves_output(spark, data_dir, tmp_path):
    main(["url_verdicts", "--data", data_dir, "--save", f"{tmp_path}/verdicts"], spark)
    verdicts_df = (
        spark.read.parquet(f"{tmp_path}/verdicts").select("verdict").distinct()
    )
    assert sorted(verdicts_df.collect()) == [("allow",), ("block",)]


def test_failure_cleans_up_staging_tables_and_preserves_results(spark):
    with pytest.raises(InterruptedError), working_tables(spark) as stage:
        staged_df = stage(spark.range(9).repartition(2))
        result_df = materialize_result(staged_df.groupBy().sum())
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert all(
            file.is_relative_to(spark.conf.get(CHECKPOINT_DIR)) for file in files
        )
        raise InterruptedError
    assert files and not any(file.exists() for file in files)
    assert result_df.collect() == [(36,)]
