"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

A word is encoded with a priority queue of merge ranks over a doubly linked
list of symbols: the lowest rank is merged first, and queue entries whose
symbols have changed since they were queued are skipped. Corpora repeat their
words, so each Python worker remembers the words it has met, up to a fixed
number. Decoding looks every id up in the vocabulary and joins the strings.

The vocabulary file is read once where the job is started and travels with the
tasks, so executors need no copy of it.
"""

from __future__ import annotations

import heapq
import json
import os
import string
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words, and pieces of words, that one Python worker remembers before it starts afresh.
REMEMBERED_WORDS, REMEMBERED_PIECES = 300_000, 600_000
#: Texts that are turned into one Arrow array at a time inside a task.
TEXTS_PER_SLICE = 512


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a vocabulary file; by default the word-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


#: Ids of symbols are below this, so that a pair of them makes one whole number.
SYMBOLS = 1 << 20


def merge_symbols(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Apply the merges, lowest rank first and leftmost first among equals, until none is left.

    ``ranks`` gives the rank of a pair of symbols that can merge, by left *
    ``SYMBOLS`` + right, and ``merged`` the resulting symbol by rank.
    """
    end, rank_of = len(symbols), ranks.get
    symbols = [*symbols, -1]  # merges with nothing, so that the last symbol needs no special case
    before, after = [*range(-1, end)], [*range(1, end + 2)]
    # A queue entry is rank * end + place of the left symbol, which orders as the pair of the two would.
    queue = []
    left = symbols[0]
    for i in range(1, end):
        right = symbols[i]
        rank = rank_of(left * SYMBOLS + right)
        if rank is not None:
            queue.append(rank * end + i - 1)
        left = right
    heapq.heapify(queue)
    pop, push = heapq.heappop, heapq.heappush
    while queue:
        rank, left = divmod(pop(queue), end)
        right = after[left]
        if rank_of(symbols[left] * SYMBOLS + symbols[right]) != rank:
            continue  # one of the two has been merged since
        symbols[left] = new = merged[rank]
        symbols[right] = -1
        following = after[left] = after[right]
        before[following] = left
        rank = rank_of(new * SYMBOLS + symbols[following])
        if rank is not None:
            push(queue, rank * end + left)
        previous = before[left]
        if previous >= 0:
            rank = rank_of(symbols[previous] * SYMBOLS + new)
            if rank is not None:
                push(queue, rank * end + previous)
    return [s for s in symbols if s >= 0]


class WordMemory(dict):
    """Results by word, worked out when a word is first asked for."""

    def __init__(self, work_out: Callable[[str], object], limit: int):
        super().__init__()
        self.work_out, self.limit = work_out, limit

    def __missing__(self, word: str):
        found = self[word] = self.work_out(word)
        return found

    def trim(self) -> None:
        """Forget all words once there are more than the limit, so that memory stays bounded."""
        if len(self) > self.limit:
            self.clear()


#: Separators to str.split() which Unicode does not count as white space.
_NOT_SPACE = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


def split_words(text: str) -> list[str]:
    """The runs between white space."""
    return [w for w in _SPACE.split(text) if w] if _NOT_SPACE.search(text) else text.split()


class Vocabulary:
    """A vocabulary of the kind with word ends, lower case and byte-level symbols."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merged = [vocab[a + b] for a, b in pairs]
        self.ranks = {vocab[a] * SYMBOLS + vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: s for s, i in (vocab | self.special).items()}
        self.strings = pa.array([strings.get(i, "") for i in range(max(strings) + 1)])
        self.library = Tokenizer.from_str(source)  # for characters that this Python does not know yet
        characters = self.characters = byte_characters()
        self.byte_of = {c: b for b, c in enumerate(characters)}
        self.inner, self.last = [vocab[c] for c in characters], [vocab[c + suffix] for c in characters]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.of_piece = WordMemory(self.encode_piece, REMEMBERED_PIECES)
        self.of_word = WordMemory(self.encode_word, REMEMBERED_WORDS)

    def encode_piece(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        symbols = [*(self.inner[b] for b in raw[:-1]), self.last[raw[-1]]]
        return array("I", merge_symbols(symbols, self.ranks, self.merged)).tobytes()

    def encode_word(self, word: str) -> bytes:
        if not word.isascii() and "Cn" in map(unicodedata.category, word):
            return self.encode_newer(word)
        plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()  # lower() alone would make a final Σ a ς
        stem = plain.rstrip(string.punctuation)
        if stem.isalpha():  # most words: letters are one piece, signs after them another
            return self.of_piece[stem] + (self.of_piece[plain[len(stem) :]] if len(stem) < len(plain) else b"")
        return b"".join([self.of_piece[p] for p in self.pieces.findall(plain)])

    def encode_newer(self, word: str) -> bytes:
        """A word with characters that Python's tables lack: the library, whose tables are newer, cuts it into pieces."""
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
        return b"".join([self.of_piece[bytes(map(self.byte_of.__getitem__, p)).decode("utf-8")] for p, _ in pieces])

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, as little-endian unsigned 32-bit integers."""
        if self.marks and self.marks.search(text):
            parts = self.marks.split(text)
            return b"".join(self.special[p].to_bytes(4, "little") if i % 2 else self.encode(p) for i, p in enumerate(parts))
        return b"".join(map(self.of_word.__getitem__, split_words(text)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The vocabulary's strings of each list of ids, with a space between them as this kind of vocabulary has no decoder."""
        starts = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(starts, self.strings.take(ids.flatten())), " ")

    def trim(self) -> None:
        self.of_piece.trim()
        self.of_word.trim()


class LibraryVocabulary(Vocabulary):
    """The same vocabulary with the merges left to the tokenizers library, for jobs that only need the ids soon."""

    def encode_piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() and piece.isprintable() else "".join(map(self.characters.__getitem__, piece.encode("utf-8")))
        return array("I", [t.id for t in self.library.model.tokenize(shown)]).tobytes()


@lru_cache(maxsize=2)
def library_vocabulary(source: str) -> LibraryVocabulary:
    """The vocabulary made from a file's text, kept by the Python worker from task to task."""
    return LibraryVocabulary(source)


@lru_cache(maxsize=2)
def vocabulary(source: str) -> Vocabulary:
    """The vocabulary made from a file's text, kept by the Python worker from task to task."""
    return Vocabulary(source)


def encode(text: Column, source: str) -> Column:
    """The ids of a whole text as ``array<int>``; a null text counts as empty and gives an empty array."""

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        vocab, parts = vocabulary(source), []
        for start in range(0, len(texts), TEXTS_PER_SLICE):
            ids = [vocab.encode(t or "") for t in texts.slice(start, TEXTS_PER_SLICE).to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
            vocab.trim()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode_texts(text)


def decode(ids: Column, source: str) -> Column:
    """The text of an array of ids; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def decode_ids(arrays: pa.Array) -> pa.Array:
        vocab, texts = vocabulary(source), [pa.array([], pa.string())]
        for start in range(0, len(arrays), TEXTS_PER_SLICE):
            texts.append(vocab.decode(arrays.slice(start, TEXTS_PER_SLICE).fill_null([])))
        return pa.concat_arrays(texts)

    return decode_ids(ids)
