"""Near-duplicates by SimHash fingerprints.

Fingerprints are 64 bits over shingles of words. Documents with one fingerprint
are taken together first. Two fingerprints that differ in few bits agree on at
least some of the blocks that the bits are cut into, so only fingerprints that
agree on two of five blocks meet. Where too many do, their other bits are cut
into seven blocks, of which close ones agree on four; at most 18 bits are then
left in which the members of a group can differ, so no group exceeds 2**18.
Groups are compared exactly, tile by tile, with numpy's exclusive or and bit
counts; tiles whose numbers of set bits are too far apart are skipped, as no
pair in them can be close. Links within a group are reduced to one per
fingerprint, and connected components join the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmpulse.llm.components import connected_components
from harmpulse.sources.tables import store_table

SHINGLE_WORDS = 3
MOST_BITS = 3
#: Fingerprints per side of a tile.
TILE = 512
#: Groups of more fingerprints than this are cut into finer ones.
LARGEST_GROUP = 100_000
_SEPARATORS = r"[\x20\x09-\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """XXH64 of every shingle of a text, repeats included; of all words where they are fewer than a shingle."""
    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS), lambda w: w != "")

    def hashes(w: Column) -> Column:
        shingles = F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - width + 1, F.lit(0))),
            lambda first, i: F.xxhash64(F.concat_ws(" ", first, *(w[i + k] for k in range(1, width)))),
        )
        return F.when(F.size(w) >= width, shingles).when(F.size(w) > 0, F.array(F.xxhash64(F.concat_ws(" ", w)))).otherwise(F.array().cast("array<bigint>"))

    return F.transform(F.array(words), hashes)[0]


def majority_bits(hashes: pa.Array) -> pa.Array:
    """The bits that are set in more than half of each array's numbers."""
    out = np.zeros(len(hashes), np.int64)
    values, ends = hashes.values.to_numpy(), hashes.offsets.to_numpy()
    for i, (start, end) in enumerate(zip(ends, ends[1:])):
        if end > start:
            own, ones = values[start:end], np.zeros(64, np.int64)
            for at in range(0, len(own), 1 << 16):
                bits = np.unpackbits(own[at : at + (1 << 16)].astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
                ones += bits.sum(axis=0, dtype=np.int64)
            out[i] = np.packbits(2 * ones > len(own)).view(">i8")[0]
    return pa.array(out)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (id, fingerprint) with the SimHash of every text; 0 for null texts and those without words."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), majority_bits(batch.column(1))], names=[id_col, "fingerprint"])

    schema = T.StructType([docs.schema[id_col], T.StructField("fingerprint", T.LongType())])
    return docs.select(id_col, shingle_hashes(F.col(text_col), width).alias("hashes")).mapInArrow(summarise, schema)


def _masks(bits: int, blocks: int, shared: int) -> list[int]:
    """Cut the set bits of ``bits`` into blocks; one mask per choice of ``shared`` of them."""
    own = [1 << b for b in range(64) if bits >> b & 1]
    cuts = [sum(int(b) for b in block) for block in np.array_split(np.array(own, object), blocks)]
    return [sum(chosen) for chosen in combinations(cuts, shared)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def group_links(codes: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is close within one group; at most one per fingerprint.

    ``codes`` are different fingerprints in order of their numbers of set bits.
    Tiles whose fingerprints are all connected already need no comparison.
    """
    ones, root = np.bitwise_count(codes).astype(int), np.arange(len(codes))

    def roots(of: np.ndarray) -> np.ndarray:
        found = root[of]
        while (further := root[found]).tobytes() != found.tobytes():
            found = further
        root[of] = found
        return found

    for a in range(0, len(codes), TILE):
        rows = np.arange(a, min(a + TILE, len(codes)))
        for b in range(a, len(codes), TILE):
            if ones[b] - ones[rows[-1]] > most_bits:
                break  # this tile and all later ones have too many bits set
            columns = np.arange(b, min(b + TILE, len(codes)))
            apart = roots(rows)[:, None] != roots(columns)
            if not apart.any():
                continue
            close = np.bitwise_count(codes[rows, None] ^ codes[columns]) <= most_bits
            left, right = np.nonzero(close & apart)
            left, right = left + a, right + b
            while len(left):
                left, right = roots(left), roots(right)
                apart = left != right
                left, right = left[apart], right[apart]
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
    top = roots(np.arange(len(codes)))
    linked = np.flatnonzero(top != np.arange(len(codes)))
    return codes[linked], codes[top[linked]]


def _grouped(codes: DataFrame, most_bits: int, largest_group: int) -> DataFrame:
    """Rows (group, code) in which all close fingerprints meet in some group of bounded size."""
    masks = _masks((1 << 64) - 1, most_bits + 2, 2)
    finer = [[_signed(f | m) for f in _masks(~m & ((1 << 64) - 1), most_bits + 4, 4)] for m in masks]
    key = lambda mask: F.xxhash64(mask, F.col("code").bitwiseAND(mask))
    wide = codes.select("code", F.posexplode(F.lit([*map(_signed, masks)])).alias("choice", "mask")).select("code", "choice", key(F.col("mask")).alias("group"))
    large = wide.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > largest_group)
    split = F.transform(F.lit(finer)[F.col("choice")], key)
    groups = F.when(F.col("size").isNull(), F.array("group")).otherwise(split)
    return wide.join(large, "group", "left").select(F.explode(groups).alias("group"), "code")


def close_fingerprints(codes: DataFrame, most_bits: int = MOST_BITS, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Links (a, b) that connect all of the different fingerprints ``code`` within reach of one another."""

    def linked(group: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.array([], int)
        ends = np.append(starts[1:], len(code))
        several = np.flatnonzero(ends - starts > 1)
        found = [group_links(code[starts[g] : ends[g]], most_bits) for g in several] or [(np.array([], np.uint64),) * 2]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, code = np.array([], np.int64), np.array([], np.uint64)
        for batch in batches:
            group = np.append(group, batch.column(0).to_numpy())
            code = np.append(code, batch.column(1).to_numpy().view(np.uint64))
            if len(group):
                last = np.searchsorted(group, group[-1])  # the last group may go on in the next batch
                yield linked(group[:last], code[:last])
                group, code = group[last:], code[last:]
        yield linked(group, code)

    grouped = _grouped(codes, most_bits, largest_group).repartition("group").sortWithinPartitions("group", F.bit_count("code"))
    return grouped.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """A row per document: id, ``fingerprint`` (a number) and ``component_id``.

    Documents link where their fingerprints differ in at most ``most_bits``
    bits; ``component_id`` is the smallest id that links reach, its own
    included. Null and empty texts have fingerprint 0 and link like others.
    Repeated rows come back as often as they occur, an empty table gives no
    rows, null ids never name a component unless all of it lack one.
    """
    printed = store_table(fingerprints(docs, id_col, text_col, width), "fingerprints")
    codes = store_table(printed.groupBy(F.col("fingerprint").alias("code")).agg(F.min(id_col).alias("first")), "fingerprint-codes")
    links = store_table(close_fingerprints(codes.select("code"), most_bits), "fingerprint-links")
    roots = connected_components(links).withColumnRenamed("node", "code")
    joined = codes.join(roots, "code", "left").withColumn("root", F.coalesce("component", "code"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = store_table(joined.select("code", "root").join(smallest, "root").select(F.col("code").alias("fingerprint"), "component_id"), "fingerprint-components")
    return printed.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of every group of near-duplicates: that of the smallest id, then of the smallest hash of its text.

    Rows are told apart by id and text together, so different texts may share an
    id. Null ids come last. Of rows that agree in both, one stays. An empty
    table gives no rows.
    """
    text = F.xxhash64(text_col)
    row = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), text.alias("text"))
    found = near_duplicates(docs.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", width, most_bits)
    first = F.col("row") == F.col("component_id")
    dropped = found.where(~first).select(F.col("row.id").alias("_dropped_id"), F.col("row.text").alias("_dropped_text"))
    rows = docs.withColumn("_text_hash", text)
    if not found.where(first).groupBy("row").count().where("count > 1").isEmpty():
        rows = rows.dropDuplicates([id_col, "_text_hash"])
    same = F.col(id_col).eqNullSafe(F.col("_dropped_id")) & (F.col("_text_hash") == F.col("_dropped_text"))
    return rows.join(dropped, same, "left_anti").drop("_text_hash")
