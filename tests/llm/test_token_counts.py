"""Tests for per-document token counts against a sequential scan of the same files."""

from pathlib import Path

import numpy as np
import pytest

from bistrolake.llm.token_counts import count_document_tokens
from tests.support import assert_rows

EOS_TOKEN_ID = 9


def scan_token_files(files: dict[str, list[int]], across_files: bool) -> list[tuple]:
    doc_rows, position, start = [], 0, 0
    non_empty_files = [name for name in sorted(files) if files[name]]
    for name in non_empty_files:
        for token in files[name]:
            position += 1
            if token == EOS_TOKEN_ID:
                doc_rows.append(
                    (len(doc_rows), name, start, position - start - 1, True)
                )
                start = position
        if position > start and (name == non_empty_files[-1] or not across_files):
            doc_rows.append((len(doc_rows), name, start, position - start, False))
            start = position
    return doc_rows


@pytest.mark.parametrize(
    ("id_type", "block_tokens", "across_files"),
    [("<u2", 1, False), ("<u2", 7, True), (">u4", 64, False), ("<u2", 2**22, True)],
)
def test_counts_are_independent_of_block_size(
    shuffling_spark, tmp_path, id_type, block_tokens, across_files
):
    files = {
        "a 100%.bin": [EOS_TOKEN_ID, EOS_TOKEN_ID, 1, 2, EOS_TOKEN_ID, 3],
        "b.bin": [4] * 500,
        "c.bin": [],
        # The EOS byte pattern spans the boundary between the first two token IDs.
        "d.bin": [
            EOS_TOKEN_ID << 8,
            1 << 8,
            *np.random.default_rng(0).integers(20, size=400).tolist(),
            EOS_TOKEN_ID,
        ],
        "e.bin": [5, EOS_TOKEN_ID, 5, 5],
        "f.bin": [],
    }
    for name, tokens in files.items():
        truncated_id = b"\x09" if name >= "e" else b""
        Path(tmp_path, name).write_bytes(
            np.array(tokens, id_type).tobytes() + truncated_id
        )
    result = count_document_tokens(
        shuffling_spark,
        str(tmp_path),
        EOS_TOKEN_ID,
        id_type,
        across_files,
        block_tokens,
    )
    actual = result.selectExpr(
        "doc_no", "split_part(path, '/', -1)", *result.columns[2:]
    )
    assert_rows(actual, scan_token_files(files, across_files))


def test_empty_directory(spark, tmp_path):
    assert (
        count_document_tokens(
            spark, str(tmp_path), EOS_TOKEN_ID, across_files=True
        ).count()
        == 0
    )
