"""Alignment of two tokenizers, against a plain search for overlapping tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratum.llm import token_alignment
from stratum.llm.token_alignment import align_tokenizers, merge_path, overlaps

WORDS, PIECES = (f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(tokens):
    """Id, start and end of every token, given as pairs of an id and its bytes."""
    found, end = [], 0
    for k, own in tokens:
        found.append((k, end, end + len(own)))
        end += len(own)
    return found


def by_hand(texts):
    """What ``align_tokenizers`` returns per text, found by comparing all tokens with each other."""
    words, pieces = Tokenizer.from_file(WORDS), SentencePieceProcessor(model_file=PIECES)
    words.encode_special_tokens = True
    aligned = []
    for text in texts:
        full = (" " + text).encode() if text else b""
        a, b = [], []
        if text:
            encoded = words.encode(" " + text, add_special_tokens=False)
            # Offsets count characters; a token within a character has its bytes by decoding the tokens before it.
            shown = {c: k for k, c in enumerate(bytes_as_letters())}
            a = [(k, bytes(shown[c] for c in words.id_to_token(k))) for k in encoded.ids]
            b = [(k, bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode()) for k in pieces.encode(text) for p in [pieces.id_to_piece(k)]]
        if b"".join(x for _, x in a) != full or b"".join(x for _, x in b) != full:
            a, b = [], []
        a, b = spans(a), spans(b)
        links = [(x, y) for x, p, q in a for y, s, t in b if p < t and s < q]
        groups, both = [], sorted({q for _, _, q in a} & {t for _, _, t in b})
        for start, end in zip([0, *both], both):
            groups.append("|".join(",".join(str(x) for x, _, q in side if start < q <= end) for side in (a, b)))
        aligned.append((a, b, links, groups))
    counts = Counter(pair for _, _, links, _ in aligned for pair in set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for a, b, links, groups in aligned
    ]


def bytes_as_letters():
    """The letter that byte-level vocabularies write for each byte."""
    printable = set(range(0x21, 0x7F)) | set(range(0xA1, 0xAD)) | set(range(0xAE, 0x100))
    others = iter(range(0x100, 0x200))
    return [chr(k) if k in printable else chr(next(others)) for k in range(256)]


@pytest.mark.parametrize("shared_pairs", [10**6, 40, 0])
def test_equals_plain_search(spark, shared_pairs, monkeypatch):
    rng = random.Random(3)
    parts = ["It's", " the", "  two", "\n\n", "naïve", "zß", "12.5", "<|endoftext|>", "</s>", "日本", "\t", "…", "unbelievably", " \n ", "ﬁ", "\r"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(150)] + [None, "", " ", "a▁b", "the the", "the the"]
    rows = [(k, x, 5) for k, x in enumerate(texts)]
    got = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, links int").repartition(3), WORDS, PIECES, shared_pairs=shared_pairs)
    assert [tuple(r)[1:] for r in sorted(got.collect())] == by_hand(texts)


def test_long_texts_and_repeated_ids(spark):
    rows = [(1, "é word and " * 500_000), (1, "é word and " * 500_001), (2, "é word and"), (None, "word")]
    got = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), WORDS, PIECES).collect()
    assert sorted(r["n_groups"] for r in got) == [1, 3, 1_500_001, 1_500_004]


def test_pieces_meet_where_ends_are_equal():
    rng = np.random.default_rng(4)
    for _ in range(300):
        last = int(rng.integers(1, 60))
        a, b = (np.union1d(rng.integers(1, last + 1, rng.integers(0, last)), [last]) for _ in range(2))
        i, j = merge_path(a, b, 4)
        assert (i[0], j[0], i[-1], j[-1]) == (0, 0, len(a), len(b))
        whole, cut = overlaps(a, b), overlaps(a, b, 4)
        assert all((x == y).all() for x, y in zip(whole, cut))
        expected = [(x, y) for x in range(len(a)) for y in range(len(b)) if max([0, *a][x], [0, *b][y]) < min(a[x], b[y])]
        assert list(zip(*cut[:2])) == expected


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), WORDS, PIECES).count() == 0
    assert len(token_alignment.overlaps(np.zeros(0, int), np.zeros(0, int))[0]) == 0
