"""Align the tokens of two tokenizers over whole texts.

Both vocabularies spell out the bytes of a text, so the places where a token of
each ends cut the text into groups of tokens that cover the same bytes. No token
of either spans the place between a character and a space after it, so a text is
tokenised and aligned word by word with the same result as in one piece. The
same words return all the time, so each worker remembers their alignments, up to
a fixed number.

How well two ids belong together is told by the number of documents that link
them anywhere.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmpulse.llm.bpe import TEXTS_PER_SLICE, byte_characters
from harmpulse.llm.frequent import add_up_rest, first_row_number, most_frequent
from harmpulse.sources.tables import store_table

#: Words, and characters in them, whose alignments one Python worker remembers before it starts afresh.
REMEMBERED_WORDS, REMEMBERED_CHARACTERS = 500_000, 8_000_000
#: Pairs of ids whose counts are sent to all tasks.
PAIRS_SENT = 1 << 20
#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Where texts are cut into words: at a space after a character that is not white space, unless the text ends there.
CUT = re.compile(r"(?<=\S) (?!\Z)")


class Words(dict):
    """Alignments by word, each worked out when it is first asked for."""

    def __init__(self, work_out: Callable[[str], tuple[int, int, int, str, bytes] | None]):
        super().__init__()
        self.work_out, self.characters = work_out, 0

    def __missing__(self, word: str) -> tuple[int, int, int, str, bytes] | None:
        found = self[word] = self.work_out(word)
        self.characters += len(word)
        return found

    def trim(self) -> None:
        """Forget all words once there are more than the limit, so that memory stays bounded."""
        if len(self) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
            self.clear()
            self.characters = 0


class Aligner:
    """A byte-level vocabulary (A), from its JSON text, and a piece vocabulary (B), from its model file's bytes."""

    def __init__(self, byte_level: str, pieces: bytes):
        spec, byte_of = json.loads(byte_level), {c: b for b, c in enumerate(byte_characters())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_size = self.b.get_piece_size()
        strings = {i: token for token, i in ranks.items()}
        self.a_bytes = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode("utf-8") for i, p in enumerate(map(self.b.id_to_piece, range(self.b_size)))]
        self.a_sizes, self.b_sizes = [*map(len, self.a_bytes)], [*map(len, self.b_bytes)]
        # With pieces that go on after a space, texts are aligned in one piece.
        self.cut = re.compile(r"(?!)") if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes) else CUT
        self.words = Words(self.align_word)

    def align_tokens(self, a: list[int], b: list[int]) -> tuple[int, str, bytes]:
        """The number of groups, the groups as text, and all linked pairs of ids as whole numbers."""
        size, a_sizes, b_sizes = self.b_size, [*map(self.a_sizes.__getitem__, a)], [*map(self.b_sizes.__getitem__, b)]
        if a_sizes == b_sizes:  # the most common case: every token has its counterpart
            return len(a), ";".join([f"{x}|{y}" for x, y in zip(a, b)]), array("q", [x * size + y for x, y in zip(a, b)]).tobytes()
        a_names, b_names = [*map(str, a)], [*map(str, b)]
        b_at = dict(zip(accumulate(b_sizes), range(1, len(b) + 1)))
        texts, pairs, i, j = [], [], 0, 0
        for i_next, end in enumerate(accumulate(a_sizes), 1):
            j_next = b_at.get(end)
            if j_next is None:
                continue
            if i_next - i == j_next - j == 1:
                texts.append(a_names[i] + "|" + b_names[j])
                pairs.append(a[i] * size + b[j])
            else:
                texts.append(",".join(a_names[i:i_next]) + "|" + ",".join(b_names[j:j_next]))
                pairs += [x * size + y for x in a[i:i_next] for y in b[j:j_next]]
            i, j = i_next, j_next
        return len(texts), ";".join(texts), array("q", pairs).tobytes()

    def align_word(self, word: str) -> tuple[int, int, int, str, bytes] | None:
        """Numbers of A tokens, B tokens and groups, the groups as text, and all linked pairs, of a word after a space.

        None if the tokens of either do not give back its bytes.
        """
        a, b, raw = self.a.encode_ordinary(" " + word), self.b.encode(word), b" " + word.encode("utf-8")
        if any(b"".join(map(strings.__getitem__, ids)) != raw for strings, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return None
        return len(a), len(b), *self.align_tokens(a, b)

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray] | None:
        """The same of a whole text, with the pairs as an array; None without tokens."""
        found = [*map(self.words.__getitem__, self.cut.split(text))] if text else [None]
        self.words.trim()
        if None in found:
            return None
        n_a, n_b, n_groups, texts, pairs = zip(*found)
        return sum(n_a), sum(n_b), sum(n_groups), ";".join(texts), np.frombuffer(b"".join(pairs), np.int64)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner of two vocabularies, kept by the Python worker from task to task."""
    return Aligner(byte_level, pieces)


def read_vocabularies(folder: str) -> tuple[str, bytes]:
    """The byte-level and the piece vocabulary of a folder of public tokenizers."""
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def align_texts(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text", groups: bool = False) -> DataFrame:
    """Both tokenisations of every whole text, aligned.

    One row per document: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256``, each different linked pair of ids as ``a * size of B + b``
    in ``pairs`` with its number of links in ``times``, and ``row``, which tells
    rows of one id apart. With ``groups`` the groups themselves come too, as
    ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that one of the
    vocabularies does not give back byte by byte, have no tokens.
    """
    columns = "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>" + ", groups string" * groups
    schema = docs.select(id_col).schema
    for field in docs.sparkSession.createDataFrame([], columns).schema:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, row = aligner(byte_level, pieces), first_row_number()
        for batch in batches:
            for first in range(0, len(batch), TEXTS_PER_SLICE):
                some = batch.slice(first, TEXTS_PER_SLICE)
                rows = []
                for text in some.column(1).to_pylist():
                    found = align.align(text or "")
                    n_a, n_b, n_groups, shown, pairs = found or (0, 0, 0, "", np.zeros(0, np.int64))
                    digest = hashlib.sha256(shown.encode()).hexdigest() if found else ""
                    rows.append((row, n_a, n_b, n_groups, len(pairs), digest, *np.unique(pairs, return_counts=True), shown)[: len(schema) - 1])
                    row += 1
                yield pa.RecordBatch.from_arrays([some.column(0), *map(pa.array, zip(*rows))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def link_strengths(aligned: DataFrame, b_size: int) -> DataFrame:
    """Rows (pair, docs, best) for every pair of ids linked anywhere.

    ``docs`` is the number of documents that link the pair, and ``best`` tells
    whether no other pair with the same A id has more.
    """
    counts = store_table(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")), "pair-counts")
    a = F.floor(F.col("pair") / b_size)
    highest = counts.groupBy(a.alias("a")).agg(F.max("docs").alias("most"))  # at most as many rows as vocabulary A
    return counts.join(F.broadcast(highest), a == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def align_and_weigh(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text", pairs_sent: int = PAIRS_SENT) -> DataFrame:
    """Every document's alignment with what the corpus says about its links.

    Beside the columns of ``align_texts`` (without the pairs): ``n_best``, the
    links whose pair is linked in as many documents as any of the same A id, and
    ``count_sum``, the document counts of all links added up. Repeated rows are
    documents of their own, an empty table gives no rows, and other columns are
    left out, whatever their names.
    """
    aligned = store_table(align_texts(docs, byte_level, pieces, id_col, text_col), "aligned-texts")
    b_size = aligner(byte_level, pieces).b_size
    strengths = store_table(link_strengths(aligned, b_size), "link-strengths")
    sent = strengths.where(most_frequent(strengths, pairs_sent, "docs")).orderBy("pair").toArrow()  # at most pairs_sent rows
    known, strength, best = (sent[c].to_numpy() for c in ("pair", "docs", "best"))
    kept = [id_col, "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"), "pairs", "times").schema

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            ends = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
            pairs = pairs.flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            here = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
            found = [total(np.where(here, v[at] * times, 0)) if len(known) else total(np.zeros(len(pairs), np.int64)) for v in (best, strength)]
            rest = np.concatenate([[0], np.cumsum(~here)])[ends].astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(rest), pa.array(v[~here])) for v in (pairs, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(f.astype(np.int64)) for f in found), *lists], names=schema.names)

    scored = store_table(aligned.select(*kept, "pairs", "times").mapInArrow(weigh, schema), "weighed-texts")
    rest = scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", "p.*").withColumnRenamed("pairs", "pair").join(strengths, "pair")
    sums = {"n_best": F.col("times") * F.col("best").cast("long"), "count_sum": F.col("times") * F.col("docs")}
    return add_up_rest(scored.drop("pairs", "times"), rest, sums)
