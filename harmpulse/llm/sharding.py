"""Sharding by extendible hashing.

A directory maps prefixes of a 64-bit hash to shards. It starts with few bits;
only shards that exceed the byte limit are split, on one more bit each, until
all fit. Documents that share all 64 bits cannot be told apart by more of them
and are cut into shards by their running size instead, in parts of a bounded
size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmpulse.sources.tables import store_table

SHARD_BYTES = 16 * 1024 * 1024
_BITS = 64
#: A hash too large for one shard is cut in parts of about so many shards, each in a task of its own.
_SHARDS_PER_PART = 16


def prefix(code: Column, depth: Column | int) -> Column:
    """The first bits of a 64-bit hash, as a number; of no bits, 0."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftrightunsigned", code, (_BITS - depth).cast("int")))


def split_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """The shards as rows (depth, prefix, bytes), from the size of every hash (code, bytes).

    Each round adds up the buckets that are still open and closes those that
    fit. The hashes below an open bucket are all that a round reads.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, (max(total, 1) // limit).bit_length() - 1)
    shards, rest = None, sizes
    while True:
        buckets = store_table(
            rest.groupBy(prefix(F.col("code"), depth).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("codes")), "shard-buckets"
        )
        fits = (F.col("bytes") <= limit) | (F.col("codes") == 1)
        closed = buckets.where(fits).select(F.lit(depth).alias("depth"), "prefix", "bytes")
        shards = closed if shards is None else shards.unionByName(closed)
        open_ones = buckets.where(~fits).select(F.col("prefix").alias("_open"))
        if depth == _BITS or open_ones.isEmpty():
            return shards
        rest = rest.join(open_ones, prefix(F.col("code"), depth) == F.col("_open"), "left_semi")
        depth += 1


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """A row per document: id, ``doc_bytes``, ``shard``, ``depth`` and ``shard_bytes``.

    Sizes are those of the texts in UTF-8; null and empty texts have none, but
    belong to a shard. ``shard`` is the hash prefix in binary digits, with
    numbers after dots where equal hashes had to be cut. No shard exceeds
    ``limit``, save those of one document that does so alone. Repeated rows
    share a hash; null ids are hashed with the text. An empty table has no
    shards. Other columns are left out, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    code = F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_col))
    rows = store_table(docs.select(F.col(id_col), F.octet_length(text).cast("bigint").alias("doc_bytes"), code.alias("code"), F.monotonically_increasing_id().alias("row")), "shard-sizes")
    sizes = store_table(rows.groupBy("code").agg(F.sum("doc_bytes").alias("bytes"), F.max("doc_bytes").alias("largest")), "hash-sizes")
    shards = store_table(split_directory(sizes.select("code", "bytes"), limit), "shards")
    # A hash finds its shard at the only depth at which the directory has its prefix.
    depths = [r["depth"] for r in shards.select("depth").distinct().collect()]  # at most 65 rows
    places = sizes.select("code", F.explode(F.array(*map(F.lit, depths)) if depths else F.array().cast("array<int>")).alias("depth"))
    directory = places.withColumn("prefix", prefix(F.col("code"), F.col("depth"))).join(shards, ["depth", "prefix"]).select("code", "depth", "prefix", F.col("bytes").alias("shard_bytes"))
    placed = rows.join(store_table(directory, "directory"), "code")
    name = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    placed = placed.withColumn("shard", name)
    fitting = placed.where(F.col("shard_bytes") <= limit).select(id_col, "doc_bytes", "shard", "depth", "shard_bytes")
    # What remains is a single hash that is too large: repeated rows, or one very large document.
    # The stored row numbers deal them out evenly, equal rows too.
    parts = F.ceil(F.col("shard_bytes") / (_SHARDS_PER_PART * limit))
    large = placed.where(F.col("shard_bytes") > limit).withColumn("part", F.pmod(F.xxhash64("row"), parts))
    within = Window.partitionBy("code", "part").orderBy("doc_bytes", "row")
    running = F.sum("doc_bytes").over(within.rowsBetween(Window.unboundedPreceding, 0))
    half = max(limit // 2, 1)
    piece = F.when(F.col("doc_bytes") > half, F.concat(F.lit("a"), F.row_number().over(within))).otherwise(F.floor((running - 1) / half).cast("string"))
    cut = large.withColumn("shard", F.concat_ws(".", "shard", "part", piece))
    cut = cut.withColumn("shard_bytes", F.sum("doc_bytes").over(Window.partitionBy("code", "shard")))
    return fitting.unionByName(cut.select(*fitting.columns))
