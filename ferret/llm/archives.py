"""Write pages as WARC archives and read them back in splits.

Every record is a gzip member of its own, so a reader can start anywhere: a task takes a
byte range of a file, looks for the gzip magic in it, accepts a place only if the member
there decodes to a WARC header, and owns the records that start inside its range (the last
one may end beyond it).

Payloads are stored once: of equal payloads that are long enough, the one with the
smallest page id is a response and the others are revisits that name it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import new_output_dir, persist_table, ship_package

LEAST_SHARED = 100  # bytes from which equal payloads are stored once
FILE_BYTES = 256 << 20  # size at which a task starts the next archive
RANGE_BYTES = 8 << 20  # bytes of an archive that one task reads
BROADCAST_ROWS = 500_000  # repeated payloads up to which their table goes to every task
MAGIC = b"\x1f\x8b\x08"
READ = 1 << 20


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit has no payload of its own."""
    header = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}", "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: text/html; charset=utf-8",
        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {len(payload)}",
    ]
    body = payload if refers_to is None else b""
    if refers_to is not None:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head = "\r\n".join([*header, f"Content-Length: {len(body)}", "", ""]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + body + b"\r\n\r\n") + packer.flush()


def with_originals(pages: DataFrame) -> DataFrame:
    """Adds ``refers_to``: for repeated payloads the page that holds the payload, else null.

    Only digests and ids are grouped.  The table of repeated payloads is broadcast while it is
    small; beyond that, Spark joins it by shuffle.
    """
    digests = pages.select("page_id", "digest").where(F.octet_length("html") >= LEAST_SHARED)
    repeated = persist_table(
        digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"),
        new_output_dir(pages.sparkSession, "repeated_payloads"))
    side = F.broadcast(repeated) if repeated.count() <= BROADCAST_ROWS else repeated
    again = (F.octet_length("html") >= LEAST_SHARED) & (F.col("original") != F.col("page_id"))
    return pages.join(side, "digest", "left").withColumn("refers_to", F.when(again, F.col("original"))).drop("original")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Write one record per page below ``folder``; returns (``path``, ``bytes``) of the archives.

    A task that runs twice writes files of new names, and only those of the run that counted are
    returned, so repeated or lost tasks leave no record twice.  Null payloads are empty; pages
    without an id are written and read back without one.
    """
    spark = pages.sparkSession
    ship_package(spark)
    store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, out = [], None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                page_id, address, payload, digest, refers_to = row
                if out is None or written[-1][1] > FILE_BYTES:
                    if out:
                        out.close()
                    written.append([f"{root}/{uuid.uuid4().hex}.warc.gz", 0])
                    out = store.open_output_stream(written[-1][0], compression=None)
                member = record(page_id, address, payload or b"", digest, refers_to)
                out.write(member)
                written[-1][1] += len(member)
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([w[0] for w in written], pa.string()), pa.array([w[1] for w in written], pa.int64())], ["path", "bytes"])

    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.encode(F.coalesce(source, F.lit("")), "UTF-8").alias("html"))
    placed = with_originals(rows.withColumn("digest", F.sha2("html", 256)))
    files = placed.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "path string, bytes long")
    return persist_table(files, new_output_dir(spark, "archive_files"))


def unpack(data: bytes, file: pa.NativeFile) -> tuple[bytes | None, bytes]:
    """The WARC record that starts with ``data`` and goes on in the file, and the bytes read after it.

    Without a record there (the magic also turns up within compressed data) it is None, and all
    bytes read so far come back.
    """
    unpacker, read, parts = zlib.decompressobj(31), [data], []
    try:
        parts.append(unpacker.decompress(data))
        while not unpacker.eof and b"WARC/".startswith(parts[0][:5]) and (more := file.read(READ)):
            read.append(more)
            parts.append(unpacker.decompress(more))
    except zlib.error:
        parts = []
    whole = b"".join(parts)
    found = unpacker.eof and whole.startswith(b"WARC/")
    return (whole, unpacker.unused_data) if found else (None, b"".join(read))


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The WARC records whose gzip member starts in [start, end) of a file."""
    file.seek(start)
    data = file.read(READ)
    while data and (at := file.tell() - len(data)) < end:
        found = data.find(MAGIC)
        if found < 0:
            # The magic may lie across the end of what was read.
            more = file.read(READ)
            data = data[-2:] + more if more else b""
        elif at + found >= end:
            return
        else:
            whole, rest = unpack(data[found:], file)
            if whole is None:
                rest = rest[1:]
            else:
                yield whole
            data = rest or file.read(READ)


def read_archives(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records: page_id, url, record_type, refers_to, payload, payload_bytes and payload_digest.

    Length and digest of responses come from the payload read; revisits carry those of the page they name.
    """
    spark: SparkSession = files.sparkSession
    ship_package(spark)
    store, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    number = lambda urn: None if urn == "<urn:page:None>" else int(urn.strip("<>").rpartition(":")[2])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(path) as file:
                    for whole in members(file, start, min(size, start + range_bytes)):
                        head, _, rest = whole.partition(b"\r\n\r\n")
                        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
                        payload = rest[: int(fields["Content-Length"])]
                        kind = fields["WARC-Type"]
                        own = kind == "response"
                        yield pa.RecordBatch.from_pylist([{
                            "page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": kind,
                            "refers_to": None if own else number(fields["WARC-Refers-To"]), "payload": payload if own else None,
                            "payload_bytes": len(payload) if own else int(fields["WARC-Payload-Length"]),
                            "payload_digest": hashlib.sha256(payload).hexdigest() if own else fields["WARC-Payload-Digest"].partition(":")[2],
                        }], schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    ranges = files.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"), "bytes")
    spread = ranges.repartition(max(1, ranges.count()), "path", "start")
    return spread.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
