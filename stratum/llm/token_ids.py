"""Token ids of whole texts, found by encoding each distinct unit of a slice once.

Tokenizers split a text into words before they merge characters, so a text can be cut where
such a split always falls without changing its ids. All texts of a slice are cut at once,
each distinct unit is encoded once, and its ids are copied to every place where it stands.
Nothing is remembered from slice to slice: a worker needs memory for one slice only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: Texts encoded together, in bytes; more of them share more units, but need more memory.
SLICE_BYTES = 12_000_000
#: Words that one call of a tokenizer encodes as one text.
CALL_WORDS = 1000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.array([c < 128 and chr(c).isalpha() for c in range(256)])
_MARK = np.array([32 < c < 127 and not chr(c).isalnum() for c in range(256)])


class WordTokenizer:
    """A tokenizer file of the tokenizers library that splits at white space and punctuation."""

    def __init__(self, path: str, special_as_text: bool = False):
        """With ``special_as_text`` the strings of special tokens are ordinary text, else they become these tokens."""
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        self._special = [] if special_as_text else [x.content for x in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.vocabulary()
        self._word_ends = any(token.endswith("</w>") for token in vocabulary)
        # Marks the token that ends a word or, without such tokens, the one that holds the space before it.
        self._edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self._edge[[k for token, k in vocabulary.items() if (token.endswith("</w>") if self._word_ends else token[0] == "Ġ")]] = True

    def vocabulary(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids start, followed by the end; NULL counts as empty."""
        data, stops = text_bytes(texts)
        cuts = _word_cuts(data)
        for token in self._special:
            for k in np.flatnonzero(pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)):
                cuts[stops[k] : stops[k + 1]] = False
        return _encode_distinct(data, stops, cuts, self._encode_units)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        word = np.fromiter((u[0] == " " and u[1:].isalpha() for u in units), bool, len(units))
        words, others = np.flatnonzero(word), np.flatnonzero(~word)
        found = [self._encode_words([units[k] for k in words[at : at + CALL_WORDS]]) for at in range(0, len(words), CALL_WORDS)]
        found.append(self._encode_each([units[k] for k in others]))
        ids, sizes = (np.concatenate(x) for x in zip(*found))
        # Back into the order of the units.
        order = np.argsort(np.concatenate([words, others]), kind="stable")
        return gather(ids, np.concatenate(([0], np.cumsum(sizes))), order), sizes[order]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of letters, each after a space, as one text and cut the ids between words."""
        ids = np.array(self._tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        edges = np.flatnonzero(self._edge[ids])
        if len(edges) != len(words):  # a letter whose lower case is more than letters
            return self._encode_each(words)
        return ids, np.diff(edges, prepend=-1) if self._word_ends else np.diff(edges, append=len(ids))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flat([x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


class PieceTokenizer:
    """A sentencepiece model whose pieces hold spaces only at their start, and line breaks never."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self._space = [self.model.piece_to_id("\u2581")]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``WordTokenizer.encode``; every text must start with the space that the model would add."""
        data, stops = text_bytes(texts)
        cuts = data == 10
        cuts[1:] |= (data[1:] == 32) & (data[:-1] != 32)
        return _encode_distinct(data, stops, cuts, self._encode_units)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The model adds a space to each unit: in place of the unit's own, or as a piece before a line break.
        found = self.model.encode([u[1:] if u[0] == " " else u for u in units], num_threads=1)
        return _flat([(ids or self._space) if u[0] == " " else ids[1:] for u, ids in zip(units, found)])


@lru_cache(maxsize=1)
def word_tokenizer(path: str, special_as_text: bool = False) -> WordTokenizer:
    """The worker's tokenizer for a file, kept from task to task."""
    return WordTokenizer(path, special_as_text)


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def with_end(ids: np.ndarray, stops: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after every text."""
    return np.insert(ids, stops[1:], end_id).astype("<u4"), stops + np.arange(len(stops))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each starts, followed by the end; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    stops = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[stops[0] : stops[-1]]
    return data, stops - stops[0]


def _word_cuts(data: np.ndarray) -> np.ndarray:
    """Marks white space after something else, and punctuation after a letter.

    Only ASCII characters are told apart. After a character that may be white space of
    another kind there is no cut, since runs of white space stay together.
    """
    cuts = np.zeros(len(data), bool)
    if len(data) < 2:
        return cuts
    before, here = data[:-1], data[1:]
    at = np.flatnonzero(_SPACE[here] & ~_SPACE[before]) + 1
    last, second, third = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    odd = (last < 32) | ((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
    odd |= (third >= 0xE1) & (third <= 0xE3) & ((second == 0x80) | (second == 0x81) | (second == 0x9A))
    cuts[at[~odd]] = True
    cuts[1:] |= _MARK[here] & _LETTER[before]
    return cuts


def _encode_distinct(
    data: np.ndarray, stops: np.ndarray, cuts: np.ndarray, encode_units: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(stops), np.int64)
    cuts[stops[:-1][np.diff(stops) > 0]] = True
    starts = np.flatnonzero(cuts)
    kind = np.int32 if len(data) < 1 << 31 else np.int64
    array = pa.StringArray if kind is np.int32 else pa.LargeStringArray
    edges = np.append(starts, len(data)).astype(kind)
    units = array.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
    ids, sizes = encode_units(units.dictionary.to_pylist())
    unit = units.indices.to_numpy()
    ends = np.concatenate(([0], np.cumsum(sizes[unit])))
    return gather(ids, np.concatenate(([0], np.cumsum(sizes))), unit), ends[np.searchsorted(starts, stops)]


def gather(values: np.ndarray, stops: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The stretches ``values[stops[k]:stops[k + 1]]`` of all chosen ``k``, one after the other."""
    sizes = np.diff(stops)[chosen]
    ends = np.cumsum(sizes)
    if not len(ends):
        return values[:0]
    return values[np.repeat(stops[chosen] - ends + sizes, sizes) + np.arange(ends[-1])]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), sizes
