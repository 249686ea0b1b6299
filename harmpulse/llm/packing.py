"""Packing of tokenised documents into training sequences of a fixed length.

Sequences are planned from the number of pieces of each length alone, a table
of at most as many rows as a sequence has tokens. The longest pieces come
first, and an index of the lengths that are still available, and of the sums
of two of them, tells which one, two or three pieces fill the rest of a
sequence exactly. Such a combination is used as often as the counts allow.
Where no combination fits exactly, the longest pieces that fit follow one
another (best fit). Spark then deals the planned places out to the pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmpulse.llm.bpe import TEXTS_PER_SLICE, library_vocabulary
from harmpulse.operators.positions import with_position
from harmpulse.sources.tables import store_table

SEQUENCE_TOKENS = 4096
#: The id that ends every document.
END_OF_DOCUMENT = 1


class AvailableLengths:
    """How many pieces of each length are left, with an index of the sums of two available lengths."""

    def __init__(self, counts: np.ndarray):
        self.left = np.zeros(len(counts), np.int64)
        self.pairs = np.zeros(len(counts), np.int64)  # unordered pairs of available lengths by sum
        for length in np.flatnonzero(counts):
            self.change(int(length), int(counts[length]))

    def change(self, length: int, by: int) -> None:
        """Add or take pieces of one length and bring the index of sums up to date."""
        before, after = self.left[length], self.left[length] + by
        self.left[length] = after
        if (before > 0) != (after > 0):
            others = np.flatnonzero(self.left[: len(self.pairs) - length])
            self.pairs[others[others != length] + length] += 1 if after else -1
        if (before > 1) != (after > 1) and 2 * length < len(self.pairs):
            self.pairs[2 * length] += 1 if after > 1 else -1

    def two(self, total: int) -> list[int] | None:
        """The most unequal two available lengths with this sum."""
        if not self.pairs[total]:
            return None
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (self.left[longer] > 0) & (self.left[total - longer] > (2 * longer == total))
        first = int(longer[np.argmax(fits)])
        return [first, total - first]

    def exact(self, gap: int) -> list[int] | None:
        """One, two or three available lengths that fill the gap."""
        if gap == 0 or self.left[gap]:
            return [gap] * (gap > 0)
        if found := self.two(gap):
            return found
        lengths = np.flatnonzero(self.left[:gap])[::-1]
        for length in map(int, lengths[self.pairs[gap - lengths] > 0]):
            self.change(length, -1)
            found = self.two(gap - length)
            self.change(length, 1)
            if found:
                return [length, *found]
        return None

    def best_fit(self, gap: int) -> list[int]:
        """The longest available pieces that fit, one after another."""
        used: Counter[int] = Counter()
        for length in map(int, np.flatnonzero(self.left[: gap + 1])[::-1]):
            if length <= gap:
                used[length] = min(int(self.left[length]), gap // length)
                gap -= length * used[length]
        return [*used.elements()]


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """The places of the packed pieces, from ``counts[length]``, the pieces there are of each length.

    The last index of ``counts`` is the sequence length. Returns rows (length,
    repeats, copies, first sequence, offset): in each of ``copies`` sequences,
    ``repeats`` pieces of ``length`` follow one another from ``offset``.
    """
    capacity = len(counts) - 1
    available, places, sequences = AvailableLengths(counts), [], 0
    for longest in range(capacity, 0, -1):
        while available.left[longest]:
            available.change(longest, -1)
            rest = available.exact(capacity - longest)
            if rest is None:
                rest = available.best_fit(capacity - longest)
            available.change(longest, 1)
            used = Counter([longest, *rest])
            copies = min(int(available.left[length]) // n for length, n in used.items())
            offset = 0
            for length, n in used.items():
                places.append((length, n, copies, sequences, offset))
                available.change(length, -n * copies)
                offset += length * n
            sequences += copies
    return np.array(places, np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, source: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts, end each with the end mark, and cut those that exceed a sequence.

    One row per piece: the document's id, ``piece`` from 0, ``start``,
    ``length`` and ``ids_crc32``; ``part`` and ``row`` tell the task that made it
    and its turn there, so that no two rows are alike.
    """
    kind = docs.schema[id_col].dataType
    fields = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType()), ("part", T.LongType()), ("row", T.LongType())]
    schema = T.StructType([T.StructField(id_col, kind), *(T.StructField(n, t) for n, t in fields)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, part, made = library_vocabulary(source), TaskContext.get().partitionId(), 0
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, len(batch), TEXTS_PER_SLICE):
                some, rows = batch.slice(first, TEXTS_PER_SLICE), []
                for i, text in enumerate(some.column(1).to_pylist()):
                    ids = vocab.encode(text or "") + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((i, piece, at // 4, len(own) // 4, zlib.crc32(own), part, made))
                        made += 1
                vocab.trim()
                which, *values = zip(*rows)
                columns = [some.column(0).take(pa.array(which)), pa.array(values[0], pa.int32()), *(pa.array(v, pa.int64()) for v in values[1:])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, source: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    ``source`` is the text of a vocabulary file. Returns a row per piece: id,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Null and empty texts are documents of the end mark alone.
    Repeated rows are packed as often as they occur, an empty table gives no
    rows, and other columns are left out, whatever their names.
    """
    pieces = store_table(cut_documents(docs, source, id_col, text_col, capacity), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("pieces")).collect():  # at most `capacity` rows
        counts[row["length"]] = row["pieces"]
    places = plan_sequences(counts)
    places = places[np.argsort(places[:, 0], kind="stable")]
    pieces_at = places[:, 1] * places[:, 2]
    firsts = np.cumsum(pieces_at) - pieces_at  # pieces in order of length, numbered through

    named = [id_col, "piece", "start", "length", "ids_crc32"]
    schema = T.StructType([*(pieces.schema[c] for c in named), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy() - 1
            at = np.searchsorted(firsts, number, side="right") - 1
            _, repeats, _, first, offset = places[at].T
            copy, turn = np.divmod(number - firsts[at], repeats)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(first + copy), pa.array(offset + turn * length)], names=schema.names)

    return with_position(pieces, ["length", "part", "row"], "_number").select(*named, "_number").mapInArrow(place, schema)
