"""Write web pages as sharded WARC archives and read them back.

Pages are laid out in key order.  Each shard takes an equal stretch of payload
bytes of that order, whatever partitions Spark chose, so a second run writes
the same files.  A task sorts its shards, writes every record as its own gzip
member and starts a new file when the compressed size is reached.

A file is written under a temporary name and then moved to its final one, so a
repeated task attempt replaces equal bytes.  The manifest, a table written by
Spark after all tasks ended, lists the files that count: readers use nothing
else, so an interrupted run leaves no half archive in sight.

Null payloads are empty, null urls are left out, and rows that repeat a key
and its payload are written once for each row.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Payloads below this size are always stored whole.
REVISIT_BYTES = 1000
SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20
#: Tasks that read archives.
MOST_READERS = 10_000
#: Records carry the capture date given by the caller, never the time of writing.
CAPTURE_DATE = "2020-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_KEY = (1 << 48) - 1

MANIFEST = "shard bigint, path string, records bigint, compressed_bytes bigint"
RECORDS = (
    "key bigint, url string, record_type string, refers_to bigint,"
    " payload_bytes bigint, payload_digest string, payload binary"
)


def record_id(key: int | None) -> str:
    """A version 8 UUID that holds a 64-bit key, so ids are stable and can be read back."""
    number = (key or 0) & ((1 << 64) - 1)
    flag = NO_KEY if key is None else 0
    return str(uuid.UUID(int=flag << 80 | 8 << 76 | (number >> 62) << 64 | 2 << 62 | number & ((1 << 62) - 1)))


def record_key(identifier: str) -> int | None:
    """The key inside an id made by ``record_id``."""
    bits = uuid.UUID(identifier).int
    if bits >> 80 == NO_KEY:
        return None
    number = (bits >> 64 & 3) << 62 | bits & ((1 << 62) - 1)
    return number - (1 << 64) if number >> 63 else number


def _header_value(text: str) -> str:
    return "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in text)


def record_bytes(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record with fresh headers; a revisit holds the HTTP headers but no payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if not revisit:
        block += payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{record_id(key)}>",
        f"WARC-Date: {CAPTURE_DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:uuid:{record_id(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@F.arrow_udf(T.BinaryType())
def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Payloads compressed for their way through the shuffles."""
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        yield pa.array([compressor.compress(payload.as_py()) for payload in batch], pa.binary())


def plan_layout(pages: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(key, digest, original, shard): where each page goes and which page it repeats.

    Works on keys and digests only.  The position of a page is the sum of all
    payload bytes before it: a running sum inside each range partition plus the
    totals of the partitions before, one number per partition.
    """
    spark = pages.sparkSession
    light = pages.select("key", "digest", F.octet_length("payload").alias("bytes")).distinct()
    originals = (
        light.filter(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("key").alias("original"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    ordered = (
        light.join(originals, "digest", "left")
        .repartitionByRange("key", "digest")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    before, totals = 0, []
    for part, total in sorted(ordered.groupBy("part").agg(F.sum("bytes")).collect()):
        totals.append((part, before))
        before += total
    offsets = spark.createDataFrame(totals, "part int, before bigint")
    running = F.sum("bytes").over(Window.partitionBy("part").orderBy("key", "digest"))
    return (
        ordered.withColumn("running", running - F.col("bytes"))
        .join(F.broadcast(offsets), "part")
        .select("key", "digest", "original", F.floor((F.col("before") + F.col("running")) / shard_bytes).alias("shard"))
    )


class ShardWriter:
    """Writes one shard's records to files of bounded compressed size."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.files, self.out = shard, file_bytes, [], None

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.folder}/temporary/{uuid.uuid4().hex}"
            self.store.create_dir(f"{self.folder}/temporary", recursive=True)
            self.out, self.records, self.bytes = self.store.open_output_stream(self.temporary, compression=None), 0, 0
        member = zlib.compress(record, 6, 31)
        self.out.write(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)
        if self.bytes >= self.file_bytes:
            self.finish()

    def finish(self) -> None:
        if self.out is None:
            return
        self.out.close()
        self.out = None
        path = f"{self.folder}/shard-{self.shard:08d}-{len(self.files):05d}.warc.gz"
        self.store.move(self.temporary, path)
        self.files.append((self.shard, path, self.records, self.bytes))


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write pages (key bigint, url string, payload binary) below a new folder; return the manifest.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the
    largest key is stored and the others refer to it.
    """
    pages = pages.select("key", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    layout = plan_layout(pages, shard_bytes).alias("l")
    rows = (
        pages.withColumn("payload", packed("payload")).alias("p")
        .join(layout, F.col("p.key").eqNullSafe(F.col("l.key")) & (F.col("p.digest") == F.col("l.digest")))
        .select("l.shard", "p.key", "p.url", "p.payload", "p.digest", "l.original")
        .repartition("shard")
        .sortWithinPartitions("shard", "key", "digest", "url")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        writer, files = None, []
        for batch in batches:
            for shard, key, url, payload, digest, original in zip(*(column for column in batch.columns)):
                shard, key, original, payload = shard.as_py(), key.as_py(), original.as_py(), unpack(payload.as_py())
                if writer is None or writer.shard != shard:
                    if writer is not None:
                        writer.finish()
                        files += writer.files
                    writer = ShardWriter(folder, shard, file_bytes)
                revisit = original is not None and original != key
                writer.write(record_bytes(key, url.as_py(), payload, digest.as_py(), original, revisit))
        if writer is not None:
            writer.finish()
            files += writer.files
        if files:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*files)], ["shard", "path", "records", "compressed_bytes"]
            )

    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse_records(stream) -> Iterator[tuple]:
    """The records of an open archive, with payload size and digest taken from the payload itself.

    A revisit has no payload; its size and digest come from the headers that
    describe the full one.
    """
    with gzip.GzipFile(fileobj=stream) as archive:
        while archive.readline():
            headers = {}
            while line := archive.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name.lower()] = value
            block = archive.read(int(headers["content-length"]))
            archive.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            revisit = headers["warc-type"] == "revisit"
            if revisit:
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest = headers["warc-payload-digest"].partition(":")[2]
            else:
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            refers_to = record_key(headers["warc-refers-to"][10:-1]) if revisit else None
            yield (
                record_key(headers["warc-record-id"][10:-1]), headers.get("warc-target-uri"),
                headers["warc-type"], refers_to, size, digest, None if revisit else payload,
            )


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed files, read record by record; up to ``MOST_READERS`` files are read side by side."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        store, _ = fs.FileSystem.from_uri(folder)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for record in parse_records(stream):
                        rows.append(record)
                        held += len(record[-1] or b"") + 100
                        if held > 4 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    # File names are so few bytes that adaptive execution would give them all to one task; a stated number of tasks stays.
    files = manifest.select("path")
    return files.repartition(max(1, min(files.count(), MOST_READERS))).mapInArrow(read, RECORDS)
