"""Elias-Fano codes and token-id files, by exact round trips."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from stratum.llm import token_files
from stratum.llm.elias_fano import EliasFano

PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def test_offsets_come_back():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 63, 64, 65, 3000):
        for most in (1, 2, 50, 100_000):
            values = np.cumsum(rng.integers(0, most, n))
            code = EliasFano.encode(values)
            assert code.decode().tolist() == values.tolist()
            for k in {0, n // 2, n - 1} & set(range(n)):
                assert code.select(k) == values[k]


def test_code_is_small():
    values = np.cumsum(np.full(10_000, 600))
    code = EliasFano.encode(values)
    assert len(code.low) + len(code.high) + len(code.samples) < 10_000 * 12 / 8


def test_documents_come_back(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    rows = [(rng.randrange(10**9), "word " * rng.randint(0, 40) + str(k), 1) for k in range(300)]
    rows += [(-5, None, None), (None, "x", None), (-4, "", None), (-3, "long text " * 20_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(6)
    token_files.write_token_files(docs, str(tmp_path / "ids"), PATH)
    got = {r["id"]: tuple(r)[1:] for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    whole, start = Tokenizer.from_file(PATH), 0
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[key] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_single_documents_are_read_by_their_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 50)
    rows = [(k // 2, "word " * (k % 7)) for k in range(60)] + [(None, "none")]  # every id twice
    path = str(tmp_path / "ids")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, PATH)
    whole = Tokenizer.from_file(PATH)
    for key in (0, 17, 29, None):
        expected = [[*whole.encode(text, add_special_tokens=False).ids, 0] for k, text in rows if k == key]
        assert sorted(token_files.read_document(spark, path, key)) == sorted(expected)
    assert token_files.read_document(spark, path, 99) == []


def test_empty_table(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"), PATH)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
