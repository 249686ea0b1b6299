"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own. The index lists
the captures by URL key, in which the host's labels are reversed so that a site
stays together. Sorted keys are stored in compressed blocks, and a sparse
directory keeps the first key of each block. A lookup searches the directory
and then one block, both by bisection, and reads just the record's range of
bytes from its archive.

Archives lie in the session's shared folder. Tasks write files of their own
name, and only files named in a finished table are read, so a task may fail and
run again.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmpulse.sources.tables import shared_root, store_table

#: Payloads of fewer bytes are always written in full.
LEAST_SHARED_BYTES = 100
BLOCK_CAPTURES = 2000
_END = b"\r\n\r\n"


def url_key(url: str) -> str:
    """The URL with its host reversed, as in ``com,example)/path?query``; what is no URL is kept in lower case."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def make_record(page: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit that refers to another one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + body + _END, 6, mtime=0)


def read_record(raw: bytes) -> dict:
    """The fields of a compressed record; a response's payload is checked against its digest."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    page = lambda name: fields[name][len("<urn:page:") : -1] if name in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    whole = fields["WARC-Type"] == "response"
    if whole and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the record of page {page('WARC-Record-ID')} is damaged")
    return {"page": page("WARC-Record-ID"), "payload_bytes": length, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": payload if whole else None}


def _open(path: str):
    store, inner = FileSystem.from_uri(path)
    return store.open_input_file(inner)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per page and return the captures: ``key``, ``file``, ``offset`` and ``length``.

    Of equal payloads of at least 100 bytes, that with the smallest id is
    written in full. Null pages have an empty payload, null URLs an empty key.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = F.octet_length("html") >= LEAST_SHARED_BYTES
    shared = rows.where(large).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("pages"))
    # Stored, so that the join sees its size and can split digests that very many pages share.
    shared = store_table(shared.where("pages > 1").select("digest", "first"), "shared-payloads")
    marked = rows.join(shared, "digest", "left").select("page", "url", "html", "digest", F.when(F.col("id") != F.col("first"), F.col("first").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file = f"{folder}/pages-{task.partitionId():05}-{task.taskAttemptId()}.warc.gz"
        store, inner = FileSystem.from_uri(file)
        offset = 0
        with store.open_output_stream(inner, compression=None) as out:
            for batch in batches:
                captures = []
                for page, url, text, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    record = make_record(page or "", url, text.encode("utf-8"), digest, refers_to)
                    out.write(record)
                    captures.append((f"{url_key(url)} {page or ''}", file, offset, len(record)))
                    offset += len(record)
                if captures:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*captures))], names=["key", "file", "offset", "length"])

    return marked.mapInArrow(write, "key string, file string, offset bigint, length bigint")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write sorted captures as compressed blocks with a directory per file.

    Returns the first key and the directory of every file, in order; there is
    one for each range that Spark sorts the keys into.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder}/captures-{task.partitionId():05}-{task.taskAttemptId()}"
        store, inner = FileSystem.from_uri(name)
        directory, held, offset = [], [], 0
        with store.open_output_stream(f"{inner}.idx", compression=None) as out:

            def close_block(captures: list) -> int:
                block = gzip.compress(json.dumps(captures).encode(), 6, mtime=0)
                out.write(block)
                directory.append((captures[0][0], offset, len(block)))
                return offset + len(block)

            for batch in batches:
                held += zip(*(c.to_pylist() for c in batch.columns))
                while len(held) >= BLOCK_CAPTURES:
                    offset, held = close_block(held[:BLOCK_CAPTURES]), held[BLOCK_CAPTURES:]
            if held:
                close_block(held)
        if directory:
            with store.open_output_stream(f"{inner}.dir", compression=None) as out:
                out.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], names=["first", "name"])

    files = captures.select("key", "file", "offset", "length").orderBy("key").mapInArrow(write, "first string, name string")
    return sorted((row["first"], row["name"]) for row in store_table(files, "index-files").collect())


def read_captures(requests: DataFrame, index: list[tuple[str, str]], payloads: bool = False) -> DataFrame:
    """Look up every requested ``key`` in the index and read its record.

    Requests are sorted into the ranges of the index files, so a task needs one
    directory and reads each block once. Keys without a capture give no row.
    ``payloads`` adds the payload of responses.
    """
    firsts, columns = [first for first, _ in index], ["page", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    number = F.greatest(F.size(F.filter(F.array(*map(F.lit, firsts)), lambda f: f <= F.col("key"))) - 1, F.lit(0)) if firsts else F.lit(0)
    sorted_requests = requests.select("key", number.alias("n")).repartitionById(max(1, len(index)), F.col("n")).sortWithinPartitions("key")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = lru_cache(maxsize=64)(_open)
        directory, blocks = None, None
        at, captures, keys = -1, [], []
        for batch in batches:
            records = []
            for key, n in zip(*(c.to_pylist() for c in batch.columns)):
                if not index:
                    break
                if directory is None:
                    directory, blocks = json.loads(_open(f"{index[n][1]}.dir").readall()), _open(f"{index[n][1]}.idx")
                    block_keys = [first for first, _, _ in directory]
                # Equal keys may span blocks; all of them name the same page, so any capture will do.
                block = bisect_right(block_keys, key) - 1
                if block < 0:
                    continue
                if block != at:
                    at, (_, offset, length) = block, directory[block]
                    captures = json.loads(gzip.decompress(blocks.read_at(length, offset)))
                    keys = [c[0] for c in captures]
                found = bisect_right(keys, key) - 1
                if keys[found] == key:
                    _, file, offset, length = captures[found]
                    records.append(read_record(archive(file).read_at(length, offset)))
            if records:
                kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()] + [pa.binary()] * payloads
                names = columns + ["payload"] * payloads
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in records], k) for c, k in zip(names, kinds)], names=names)

    return sorted_requests.mapInArrow(read, "page string, payload_bytes bigint, payload_digest string, record_type string, refers_to string" + ", payload binary" * payloads)


def archive_and_read_back(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", payloads: bool = False) -> DataFrame:
    """Write all pages to archives, index them, and read every page's record back through the index.

    Returns a row per page: id, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``. Repeated rows are archived and read as
    often as they occur. An empty table gives no rows.
    """
    spark, kind = pages.sparkSession, pages.schema[id_col].dataType
    folder = f"{shared_root(spark)}/harmpulse-archives/{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    captures = store_table(write_archives(pages, folder, id_col, url_col, html_col), "captures")
    found = read_captures(captures.select("key"), write_index(captures, folder), payloads)
    given = lambda c: F.when(F.col(c) != "", F.col(c)).cast(kind)
    return found.select(given("page").alias(id_col), "payload_bytes", "payload_digest", "record_type", given("refers_to").alias("refers_to"), *["payload"] * payloads)
