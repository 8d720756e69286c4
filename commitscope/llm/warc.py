"""Deterministic sharded writer and reader of WARC archives.

Records are dealt into shards by ranges of their key and written in key order
as one gzip member each, so the same table always gives the same files.  The
range boundaries come from a sample chosen by a hash of the key.  A file is
rolled when its compressed size passes a limit.  Tasks write under temporary
names and rename complete files; the manifest, written last, says which files
make up the archive, so a lost task or a broken run leaves no half archive.

Of records with equal payloads one holds the content and the others are
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.session import checkpoint_root

# Compressed bytes after which a file is closed, and payload bytes of the
# smallest and largest shard; in between a table gets about SHARDS of them.
FILE_BYTES = 1 << 30
SHARD_BYTES = (1 << 20, 1 << 32)
SHARDS = 1000
SAMPLE_ROWS = 100_000
# Payloads from this size on are stored once.
REVISIT_BYTES = 1000
ID = "urn:warc-record:"
MANIFEST = "file string, records bigint, bytes bigint, sha256 string"


def payload_digests(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Per page its `key`, and the `digest` and `size` of its payload in UTF-8, null as empty."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    return pages.select(F.col(key).cast("bigint").alias("key"), F.sha1(body).alias("digest"), F.octet_length(body).cast("bigint").alias("size"))


def revisits(digests: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """The pages (key, refers_to) whose payload of at least `least` bytes another page with a larger key has too.

    `refers_to` is the largest of the keys with that payload.
    """
    large = digests.where(F.col("size") >= least)
    groups = large.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return large.join(groups, "digest").where("key <> refers_to").select("key", "refers_to")


def _boundaries(rows: DataFrame, key: str, shards: int, count: int) -> np.ndarray:
    """Keys that cut the table into `shards` ranges of about equal size."""
    draw = F.pmod(F.xxhash64(F.lit("shard"), F.col(key)), F.lit(1 << 30))
    share = int((1 << 30) * min(1.0, SAMPLE_ROWS / max(count, 1)))
    keys = np.sort(np.array([r[0] for r in rows.select(key).where(draw < share).collect()], np.int64))
    return np.unique(keys[np.arange(1, shards) * len(keys) // shards]) if len(keys) else keys


def record(key: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response or revisit record; a revisit keeps the HTTP header and leaves out the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    block_digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{ID}{key}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39)) if url else f'{ID}{key}'}",
            "Content-Type: application/http;msgtype=response",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            f"WARC-Block-Digest: sha1:{block_digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{ID}{refers_to}>"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Roller:
    """Writes records to files of one folder and yields a manifest row for each complete file."""

    def __init__(self, root: str, file_bytes: int):
        self.files, self.root = fs.FileSystem.from_uri(root)
        self.file_bytes, self.shard, self.out = file_bytes, None, None

    def add(self, shard: int, raw: bytes):
        if self.out and (shard != self.shard or self.size >= self.file_bytes):
            yield self.close()
        if not self.out:
            self.part = self.part + 1 if shard == self.shard else 0
            self.shard, self.size, self.records, self.sum = shard, 0, 0, hashlib.sha256()
            self.name = f"{shard:06d}-{self.part:04d}.warc.gz"
            self.temporary = posixpath.join(self.root, f".{self.name}.{uuid.uuid4().hex}")
            self.out = self.files.open_output_stream(self.temporary, compression=None)
        member = gzip.compress(raw, 6, mtime=0)
        self.out.write(member)
        self.sum.update(member)
        self.size += len(member)
        self.records += 1

    def close(self):
        self.out.close()
        self.out = None
        self.files.move(self.temporary, posixpath.join(self.root, self.name))
        return self.name, self.records, self.size, self.sum.hexdigest()


def write(pages: DataFrame, root: str, key: str, url: str, payload: str, date: str = "1970-01-01T00:00:00Z",
          file_bytes: int = FILE_BYTES) -> None:
    """Write all pages as an archive in the new folder `root`.

    Which pages are revisits is found from digests and keys alone.  These few
    rows then go to the shards beside the pages, so that a payload moves once.

    `root` is an absolute path or URI that the driver and all executors
    reach.  Keys are distinct integers.  An empty table gives an empty manifest.
    """
    files, path = fs.FileSystem.from_uri(root)
    files.create_dir(posixpath.join(path, "data"))
    checkpoint_root(pages.sparkSession)
    digests = payload_digests(pages, key, payload).checkpoint()
    count, total = digests.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    size = min(max(total // SHARDS, SHARD_BYTES[0]), SHARD_BYTES[1])
    cuts = _boundaries(digests, "key", int(total // size) + 1, count)

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right").astype(np.int32))

    def save(batches):
        roller = _Roller(f"{root.rstrip('/')}/data", file_bytes)
        done, revisit = [], None
        for batch in batches:
            for shard, key, refers_to, url, payload in zip(*[c.to_pylist() for c in batch.columns]):
                if refers_to is not None:  # comes right before the page itself
                    revisit = key, refers_to
                    continue
                payload = payload or b""
                done += roller.add(shard, record(key, url, payload, len(payload), hashlib.sha1(payload).hexdigest(),
                                                 revisit[1] if revisit and revisit[0] == key else None, date))
        if roller.out:
            done.append(roller.close())
        columns = list(zip(*done)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["file", "records", "bytes", "sha256"])

    none = lambda kind: F.lit(None).cast(kind)
    stored = pages.select(F.col(key).cast("bigint").alias("key"), none("bigint").alias("refers_to"), F.col(url).alias("url"),
                          F.col(payload).cast("binary").alias("payload")) \
        .unionByName(revisits(digests).withColumns({"url": none("string"), "payload": none("binary")}))
    stored.select(shard_of("key").alias("shard"), "*").repartition(len(cuts) + 1, "shard") \
        .sortWithinPartitions("shard", "key", F.col("refers_to").asc_nulls_last()) \
        .mapInArrow(save, MANIFEST).write.parquet(f"{root.rstrip('/')}/manifest")


def _records(stream):
    """Header fields and block of each record of an open, decompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read(spark: SparkSession, root: str) -> DataFrame:
    """Records of an archive: key, url, record_type, payload_bytes, payload_digest, refers_to and payload.

    Only files named in the manifest are read.  A payload that does not match
    its digest is an error.  Revisits have a null payload.
    """
    schema = ("key bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
              "refers_to bigint, payload binary")
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in schema.split(", ")]

    def load(batches):
        files, path = fs.FileSystem.from_uri(f"{root.rstrip('/')}/data")
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with gzip.open(files.open_input_stream(posixpath.join(path, name), compression=None)) as stream:
                    for head, block in _records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
                        revisit = head["warc-type"] == "revisit"
                        if not revisit and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"{name}: {head['warc-record-id']} does not match its digest")
                        refers = re.search(r"\d+(?=>$)", head.get("warc-refers-to", ""))
                        rows.append((int(re.search(r"-?\d+(?=>$)", head["warc-record-id"])[0]), head["warc-target-uri"],
                                     head["warc-type"], int(re.search(rb"Content-Length: (\d+)", http)[1]), digest.hex(),
                                     int(refers[0]) if refers else None, None if revisit else payload))
                        held += len(block)
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    manifest = spark.read.parquet(f"{root.rstrip('/')}/manifest").select("file")
    # by number, since the names are too small for Spark to see the work behind them
    return manifest.repartition(max(1, manifest.count())).mapInArrow(load, schema)
