"""Ids of texts encoded unit by unit, against the tokenizers on whole texts."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratum.llm.token_ids import PieceTokenizer, WordTokenizer, with_end

FOLDER = os.environ["TOKENIZER_DIR"]
# Texts made up for the test: runs of spaces, other white space, letters whose lower case grows, special tokens.
TEXTS = [
    "It's a  test", "one two\nthree", " lead and trail ", "x y z's 12 345", "\n\n", "é´ ́a ΑΣ ς", "a \n b", "word." * 9, "\x00 a b", "\x1c a",
    "Ab\r\ncd e", "TARİHİ. YENİ,", "a <|endoftext|>b", "<|startoftext|>", "", None, " ", "long text " * 30_000, "x" * 50_000,
]


def odd_texts(n):
    rng = random.Random(1)
    letters = "aAbß éèİıſΣςÅ \n\t\r.,'’”-!<|>0 1\u2003\u3000\u0301\u0085\x1c\x00\u0958\u093cﬁ中\xa0_  "
    return ["".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(n)]


def parts(ids, stops):
    return [ids[a:b].tolist() for a, b in zip(stops, stops[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("as_text", [False, True])
def test_words_equal_the_tokenizer(name, as_text, sf001, spark):
    texts = TEXTS + odd_texts(20_000) + [r[0] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    whole = Tokenizer.from_file(f"{FOLDER}/{name}")
    whole.encode_special_tokens = as_text
    got = WordTokenizer(f"{FOLDER}/{name}", as_text).encode(pa.array(texts))
    expected = [whole.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert parts(*got) == expected
    assert parts(*with_end(*got, 7)) == [[*x, 7] for x in expected]


def test_pieces_equal_the_model(sf001, spark):
    texts = [x for x in TEXTS if x] + odd_texts(20_000) + [r[0] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    texts = [x for x in texts if x]
    got = PieceTokenizer(f"{FOLDER}/piece_bpe_32k.model").encode(pa.array([" " + x for x in texts]))
    assert parts(*got) == SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model").encode(texts)
