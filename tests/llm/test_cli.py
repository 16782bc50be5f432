"""Tests for the corpus jobs CLI."""

import pytest

from bistrolake.llm.__main__ import JOBS, main
from tests.support import assert_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_options_are_passed_to_job(spark, tmp_path, capsys):
    (tmp_path / "tokens.bin").write_bytes(bytes([5, 5, 0, 7, 0]))
    path_args = ["--source", f"{tmp_path}/*.bin", "--output", f"{tmp_path}/counts"]
    with pytest.raises(SystemExit):
        main(["count_document_tokens", *path_args], spark)
    assert "--separator" in capsys.readouterr().err
    main(
        ["count_document_tokens", *path_args, "--separator", "0", "--id-type", "u1"],
        spark,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/counts")["doc_no", "n_tokens"], [(0, 2), (1, 1)]
    )
