"""SimHash near-duplicates against all pairs compared directly."""

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratum.llm import golay_simhash
from stratum.llm.golay_simhash import near_duplicates

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("fingerprint", StringType())])


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, values):
    label = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 3 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [min((i for i, y in zip(ids, label) if y == x and i is not None), default=None) for x in label]


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["Ab", "cd", "ef", "gh", "ij", "kl"]) for _ in range(rng.choice([2, 4, 80, 300]))) for _ in range(60)]
    for text in texts[:40]:
        words = text.split()
        words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    texts += [None, "", " \n", texts[0], texts[0].upper()]
    ids = [7 * k % 997 for k in range(len(texts))]
    ids[-1] = None
    rows = [(i, t, None) for i, t in zip(ids, texts)] + [(ids[0], texts[0], None)]
    values = [fingerprint(r[1]) for r in rows]
    expected = list(zip([r[0] for r in rows], values, components([r[0] for r in rows], values)))
    got = [(r[0], r[1] % 2**64, r[2]) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_every_pair_within_three_bits_shares_a_key():
    rng = random.Random(5)
    for _ in range(400):
        x = rng.getrandbits(64)
        y = x
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            y ^= 1 << bit
        batch = pa.RecordBatch.from_arrays([pa.array(np.array([x, y], np.uint64).view(np.int64))], names=["fingerprint"])
        keys = {0: set(), 1: set()}
        for out in golay_simhash._keys([batch]):
            for key, value in zip(out["key"].to_pylist(), out["fingerprint"].to_pylist()):
                keys[int(value % 2**64 == y)].add(key)
        assert keys[0] & keys[1]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
