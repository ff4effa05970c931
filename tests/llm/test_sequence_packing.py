"""Packing: every token placed once, without gaps, in few sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from stratum.llm.sequence_packing import pack_documents, pack_lengths

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_fill_sequences(spark):
    rng = random.Random(1)
    path = f"{FOLDER}/word_bpe_49k.json"
    rows = [(k, " ".join(rng.choice(["dog", "cat", "Tree"]) for _ in range(rng.randint(0, 90))), k) for k in range(300)]
    rows += [(None, None, 1), (900, "dog " * 200, 1), rows[3], rows[3]]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(7), path, capacity=64).collect()
    whole = Tokenizer.from_file(path)
    expected = []
    for key, text, _ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        for n in range(0, len(ids), 64):
            part = np.array(ids[n : n + 64], "<u4")
            expected.append((key, n // 64, n, len(part), zlib.crc32(part.tobytes())))
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(r["length"] for r in got) / 64 + 1


def test_patterns_use_up_the_histogram():
    rng = random.Random(2)
    for _ in range(200):
        histogram = dict(Counter(rng.randint(1, 30) for _ in range(rng.randint(0, 60))))
        used = Counter()
        for times, parts in pack_lengths(histogram, 30):
            assert times > 0 and sum(a * n for a, n in parts) <= 30
            for length, n in parts:
                used[length] += times * n
        assert used == Counter(histogram)


def test_dominance_finds_the_optimum_of_pairs():
    # 6+4 and 5+5 fill their sequences; taking 5+4 first would need one more.
    assert sum(times for times, _ in pack_lengths({6: 2, 5: 2, 4: 2}, 10)) == 3


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, f"{FOLDER}/word_bpe_49k.json").count() == 0
