"""Document fingerprints by order MinHash, which follow the edit distance of texts.

A text's runs of bytes (k-mers) are numbered by occurrence, so that repeats
differ, and hashed. In each of 64 ranges of the hash the smallest two are
selected and kept in the order in which they stand in the text; a hash of the
two is one part of the fingerprint. Two texts agree in a part if they share the
k-mers and their order, so moved passages count as changes.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KMER_BYTES = 8
PARTS = 64
_LEAST = -(1 << 63)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def order_minhash(text: str) -> np.ndarray:
    """The fingerprint of a text as 64 numbers of 16 bits; 0 where a range has no k-mer.

    A text shorter than a k-mer is one k-mer, an empty text has none.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").ljust(KMER_BYTES, b"\0") if text else b"", np.uint8)
    if not len(raw):
        return np.zeros(PARTS, np.uint16)
    hashes = _mix(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(raw, KMER_BYTES)).view("<u8").ravel())
    # Places ride in the lowest bits, so that plain sorting keeps them with their hashes.
    own = np.arange(len(hashes), dtype=np.uint64)
    bits = np.uint64(max(1, len(hashes).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    ordered = np.sort((hashes & ~low) | own)
    places = ordered & low
    first = np.append(True, (ordered[1:] >> bits) != (ordered[:-1] >> bits))
    occurrence = own - np.maximum.accumulate(np.where(first, own, np.uint64(0)))
    numbered = _mix(hashes[places] + occurrence)
    ordered = np.sort((numbered & ~low) | own)
    chosen = ordered & low
    edges = np.searchsorted(ordered, np.arange(PARTS, dtype=np.uint64) << np.uint64(58))
    ends = np.append(edges[1:], len(ordered))
    filled = np.flatnonzero(ends > edges)
    a = chosen[edges[filled]]
    b = chosen[np.minimum(edges[filled] + 1, ends[filled] - 1)]  # the same again where a range has but one
    earlier, later = np.where(places[a] <= places[b], a, b), np.where(places[a] <= places[b], b, a)
    parts = np.zeros(PARTS, np.uint16)
    parts[filled] = np.maximum(_mix(numbered[earlier] * np.uint64(3) + _mix(numbered[later])) >> np.uint64(48), np.uint64(1))
    return parts


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of agreeing parts among those that either text fills; 1 for two empty texts."""
    filled = (a != 0) | (b != 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def edit_half(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of another one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited copy that ends in the next document's start.

    The next document is that with the next smaller id; after the smallest
    comes the largest. Returns id, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (hexadecimal), and the likeness
    to the edited copy (``near_edited``) and to the next document
    (``near_next``). Ids are whole numbers; null ids come last, repeated ones in
    the order of a hash of their texts. Null texts are empty. An empty table
    gives no rows.

    The texts are dealt out once, by ranges of ids and, for an id that fills
    more than one range, of that hash. What follows the last text of a range is
    the first text of the next one, so just these are sent twice.
    """
    spark = docs.sparkSession
    schema = T.StructType(
        [docs.schema[id_col], T.StructField("n_chars", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [T.StructField(n, T.DoubleType()) for n in ("near_edited", "near_next")]
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.struct(F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LEAST)).alias("id"), F.xxhash64(text).alias("hash"))
    placed = docs.select(F.col(id_col).alias("id"), text.alias("text"), place.alias("place"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = placed.select(F.percentile_approx("place.id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    # An id that is met several times here fills as many ranges, which share its hashes evenly.
    at = lambda i, h: F.struct(F.lit(i).cast("bigint").alias("id"), F.lit(h).cast("bigint").alias("hash"))
    cuts = [at(i, _LEAST + (part << 64) // n) for i, n in Counter(found).items() for part in range(n)]
    number = F.size(F.filter(F.array(*cuts), lambda cut: cut > F.col("place"))) if cuts else F.lit(0)  # 0 has the largest ids
    firsts = sorted(placed.groupBy(number.alias("n")).agg(F.max("place").alias("place")).collect())  # a row per range
    home = F.struct(number.alias("n"), F.lit(False).alias("guest"))
    hosts = [F.struct(at(*row["place"]).alias("first"), F.lit(firsts[i - 1]["n"]).alias("n")) for i, row in enumerate(firsts)]
    guest = F.get(F.filter(F.array(*hosts), lambda host: host["first"] == F.col("place")), 0)["n"] if hosts else F.lit(None).cast("int")
    rows = F.explode(F.when(guest.isNotNull(), F.array(home, F.struct(guest.alias("n"), F.lit(True).alias("guest")))).otherwise(F.array(home)))
    dealt = (
        placed.select("*", rows.alias("range"))
        .repartitionById(ranges, F.col("range.n"))
        .sortWithinPartitions("range.guest", F.desc("place"))
        .select("id", "text", "range.guest")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ended = None, False
        for batch in batches:
            ids, rows = [], []
            for doc_id, text, guest in zip(*batch.columns):
                if ended:
                    break
                text = text.as_py()
                print_ = order_minhash(text)
                if last:
                    own_id, own, own_print = last
                    edited = edit_half(own, text)
                    edited_print = order_minhash(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    ids.append(own_id)
                    rows.append((len(own), digest, own_print.tobytes().hex(), edited_print.tobytes().hex(), likeness(own_print, edited_print), likeness(own_print, print_)))
                last, ended = (doc_id, text, print_), guest.as_py()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([i.as_py() for i in ids], batch.schema.field(0).type), *map(pa.array, zip(*rows))], names=schema.names)

    return dealt.mapInArrow(compare, schema)
