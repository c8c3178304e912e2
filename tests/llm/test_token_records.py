"""Tests that token records round-trip exactly, using the tokenizers library as the reference."""

import os
import string
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayline.llm import queries
from quayline.llm.token_encoder import TokenEncoder
from quayline.llm.token_records import (
    frame_record,
    read_token_records,
    unframe,
    write_token_records,
)
from tests.llm.corpora import random_words, table


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(chance, name, by_word):
    special_chars = "ÀßÿµªİıΣςǅ×😀字\u0301\u030c\u00a0\u2003\u0085\x1c\0"
    parts = [*string.printable, *special_chars, "'s", "'LL", "<|endoftext|>", *" " * 30]
    texts = [
        "".join(
            chance.choices(parts + random_words(chance, 30), k=chance.randrange(60))
        )
        for _ in range(3000)
    ]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = TokenEncoder(Path(path).read_text(encoding="utf-8"))
    assert encoder.by_word == by_word
    encoded = encoder.encode(pa.record_batch({"text": texts}), "<u4")
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded
    ] == reference_token_ids(path, texts)


def test_unframe_detects_corruption_and_truncation():
    content = frame_record(b"first") + frame_record(b"")
    assert [bytes(data) for data in unframe(content)] == [b"first", b""]
    bit_flipped = [
        content[:pos] + bytes([content[pos] ^ 1]) + content[pos + 1 :]
        for pos in range(len(content))
    ]
    for corrupted in [*bit_flipped, content[:-1], content[:5]]:
        with pytest.raises(ValueError, match="damaged"):
            list(unframe(corrupted))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_with_and_without_shuffling(
    spark, chance, tmp_path, tokenizer_file, end_id
):
    rows = [
        (-5, None),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, " ".join(random_words(chance, 100_000))),
        (4, "z" * 3000),
    ]
    rows += [(doc_id, " ".join(random_words(chance, 9))) for doc_id in range(10, 90)]
    folder = tmp_path / "token records"
    write_token_records(
        table(spark, [*rows, (None, "a")]),
        str(folder),
        tokenizer_file,
        end_id,
        file_bytes=700,
    )

    sequences = [
        ids + [end_id]
        for ids in reference_token_ids(tokenizer_file, [text for _, text in rows])
    ]
    starts = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, ids, start in zip(rows, sequences, starts, strict=False)
    ]
    assert (
        sorted(map(tuple, read_token_records(spark, str(folder)).collect())) == expected
    )
    shuffled = list(
        map(tuple, read_token_records(spark, str(folder), shuffle_seed=1).collect())
    )
    assert shuffled != sorted(shuffled) == expected

    files = sorted(folder.glob("records/*.rec"))
    stored_doc_ids = [
        int.from_bytes(data[:8], "little", signed=True)
        for file in files
        for data in unframe(file.read_bytes())
    ]
    assert len(files) > 5
    assert stored_doc_ids == [doc_id for doc_id, _ in rows]


def test_reader_ignores_failed_attempt_files_and_rejects_corruption(
    spark, tmp_path, tokenizer_file
):
    folder = tmp_path / "records"
    write_token_records(
        table(spark, [(1, "one"), (2, "two")]),
        str(folder),
        tokenizer_file,
        2,
        [-F.col("doc_id")],
    )
    file = min(folder.glob("records/*.rec"))
    file.with_name("part-000000-0000-lost.rec").write_bytes(b"half a record")
    assert [
        row.doc_id
        for row in read_token_records(spark, str(folder)).orderBy("start").collect()
    ] == [2, 1]
    file.write_bytes(b"\xff" + file.read_bytes()[1:])
    with pytest.raises(PythonException, match="damaged"):
        read_token_records(spark, str(folder)).collect()


def test_handles_empty_table(spark):
    assert queries.write_and_summarize_token_records(table(spark, [])).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_dir, tokenizer_file):
    documents = queries.read(spark, sample_dir, "documents").orderBy("doc_id").collect()
    sequences = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(tokenizer_file, [row.text for row in documents])
    ]
    assert sorted(map(tuple, queries.token_records(spark, sample_dir).collect())) == [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, ids, start in zip(
            documents,
            sequences,
            accumulate(map(len, sequences), initial=0),
            strict=False,
        )
    ]
