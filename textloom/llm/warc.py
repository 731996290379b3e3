"""Web archives: WARC records packaged in ZIP files.

An archive holds one member with WARC records, each compressed on its own, and
one with an index of their places.  Both members are stored as they are, so a
reader finds them through the ZIP directory and reads any range of records
without unpacking the archive.

Archives lie in a folder that all nodes reach, such as one under
``spark.checkpoint.dir``.  A task gives each archive a new name and reports it
only when it is complete, so archives of failed or repeated tasks are never
read.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from textloom.llm.staging import rows_with, rows_without, staged
from textloom.llm.zipdir import members

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 256 << 20  # an archive is closed once its records take so much
RANGE_BYTES = 4 << 20  # records that are read together
TASK_BYTES = 64 << 20  # archive bytes that a task reads in all
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_COLUMNS = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def with_revisits(pages: DataFrame, least_bytes: int = 100, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, url, payload, digest, refers_to) of every page.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the
    smallest key is stored and the others refer to it; ``refers_to`` is null for
    a stored one.  A null payload is empty.
    """
    body = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    digested = staged(pages.select(key, F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("size")), "warc")
    large = digested.where(F.col("size") >= least_bytes)
    firsts = staged(large.groupBy("digest").agg(F.min(key).alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc")
    repeats = staged(large.join(firsts, "digest").where(F.col(key) != F.col("refers_to")).select(key, "refers_to"), "warc")
    payloads = pages.select(key, "url", body.alias("payload"), F.sha2(body, 256).alias("digest"))
    first = rows_without(payloads, repeats, key).withColumn("refers_to", F.lit(None).cast(repeats.schema["refers_to"].dataType))
    return first.unionByName(rows_with(payloads, repeats, key))


def warc_record(record_id: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record with an HTTP response; a revisit keeps only the response's head."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:{refers_to}>"}
    else:
        body += payload
    lines = "".join(f"{name}: {value}\r\n" for name, value in {**head, "Content-Length": len(body)}.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of :data:`RECORD_COLUMNS` of one record.

    A revisit has no payload, but the digest and size of what it refers to.  A
    payload that does not match its digest is an error.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    name = lambda value: value and value.removeprefix("<urn:").removesuffix(">")
    return {
        "record_id": name(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "refers_to": name(fields.get("WARC-Refers-To")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": None if revisit else payload,
    }


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", key: str = "page_id") -> DataFrame:
    """Write the rows of :func:`with_revisits` into archives under ``folder``.

    ``date`` is the time of the crawl.  Returns (path, records) of every
    complete archive, as a stored table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            path, index, position = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
            system, place = _open(path)
            system.create_dir(place.rpartition("/")[0])
            with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and position < ARCHIVE_BYTES:
                        refers_to = None if row["refers_to"] is None else str(row["refers_to"])
                        packed = _gzip(warc_record(str(row[key]), row["url"] or "", row["payload"], row["digest"], refers_to, date))
                        member.write(packed)
                        index.append(json.dumps({"id": str(row[key]), "offset": position, "length": len(packed)}))
                        position += len(packed)
                        row = next(rows, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([len(index)], pa.int64())})

    return staged(pages.select(key, "url", "payload", "digest", "refers_to").mapInArrow(run, "path string, records long"), "warc")


def locate_records(archives: DataFrame) -> DataFrame:
    """(path, start, lengths): ranges of neighbouring records in every archive,
    from its ZIP directory and index alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, place = _open(path)
            with system.open_input_file(place) as file:
                found = {m.name: m for m in members(lambda at, n: file.read_at(n, at), file.size())}
                records, index = found[RECORDS], found[INDEX]
                if not (records.stored and index.stored):
                    raise ValueError(f"{path}: records must be stored without compression")
                entries = [json.loads(line) for line in file.read_at(index.length, index.start).splitlines()]
            starts, lengths = [], []
            for entry in entries:
                if not lengths or sum(lengths[-1]) >= RANGE_BYTES:
                    starts.append(records.start + entry["offset"])
                    lengths.append([])
                lengths[-1].append(entry["length"])
            yield pa.RecordBatch.from_pydict({
                "path": [path] * len(starts),
                "start": pa.array(starts, pa.int64()),
                "lengths": pa.array(lengths, pa.list_(pa.int64())),
            })

    return archives.select("path").mapInArrow(run, "path string, start long, lengths array<long>")


def read_records(ranges: DataFrame) -> DataFrame:
    """Every record of the given ranges, with the columns of :data:`RECORD_COLUMNS`."""
    schema = to_arrow_schema(T.StructType.fromDDL(RECORD_COLUMNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (r for batch in batches for r in batch.to_pylist()):
            system, place = _open(part["path"])
            with system.open_input_file(place) as file:
                data = memoryview(file.read_at(sum(part["lengths"]), part["start"]))
            records, at = [], 0
            for length in part["lengths"]:
                records.append(parse_record(zlib.decompress(data[at : at + length], wbits=31)))
                at += length
            yield pa.RecordBatch.from_pylist(records, schema=schema)

    # Ranges are small rows, which adaptive execution would merge into few tasks:
    # the number of tasks follows the bytes that they point to.
    ranges = staged(ranges, "warc")
    n = ranges.count()
    tasks = max(1, min(n, ranges.sparkSession.sparkContext.defaultParallelism), n * RANGE_BYTES // TASK_BYTES)
    return ranges.repartition(tasks).mapInArrow(run, RECORD_COLUMNS)
