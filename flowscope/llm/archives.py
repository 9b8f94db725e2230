"""Writing web pages to WARC archives compressed with Zstandard, and reading them.

An archive begins with a skippable frame that holds the compression dictionary.
Each record after it is a frame of its own, so readers can skip from record to
record. A page whose content another page already has is stored as a revisit,
which names that page and repeats only the headers.

Tasks may fail or run twice, so each attempt writes archives of its own. A list
beside them, which Spark commits once for each task, says which ones count.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.session import path_exists, work_dir
from flowscope.sources.tables import read_table

# Magic number of the frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages that the dictionary is trained on, its size, and the size at which an archive is closed.
SAMPLE, DICTIONARY_BYTES, ARCHIVE_BYTES = 400, 64 << 10, 64 << 20

# Name of the list of complete archives in their folder, and bytes of an archive that are read at once.
LIST = "complete"
STEP = 1 << 14

RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, record_id string, refers_to_id string, payload binary, problem string")


def record_of(page: int, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; the payload is left out if it refers to another page."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n"
    block = head.encode() + (html if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, dictionary, date: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to archives that carry the attempt's number, and name them when they are complete."""
    store, path = fs.FileSystem.from_uri(folder)
    trained = zstandard.ZstdCompressionDict(dictionary.value) if dictionary.value else None
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_content_size=True)
    task = TaskContext.get()
    number, out, size, count = 0, None, 0, 0

    def close() -> pa.RecordBatch:
        out.close()
        return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["archive", "records"])

    for batch in batches:
        for row in batch.to_pylist():
            if out is None:
                name = f"pages-{task.partitionId():05d}-{number:04d}-{task.taskAttemptId()}.warc.zst"
                out, size, count = store.open_output_stream(f"{path}/{name}", compression=None), 0, 0
                content = dictionary.value
                out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
            record = record_of(row["page_id"], row["url"], row["html"], row["digest"], row["refers_to"], date)
            frame = packer.compress(record)
            out.write(frame)
            size, count = size + len(frame), count + 1
            if size >= ARCHIVE_BYTES:
                yield close()
                number, out = number + 1, None
    if out is not None:
        yield close()


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    """The dictionary in a leading frame, which may itself be compressed."""
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content) if content else None


def frames(source: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each record frame, using the dictionary at the front if there is one.

    Holds one record at a time, so archives can be of any size.
    """
    at, left, trained = 0, source.read(8), None
    if left[:4] == DICTIONARY_FRAME.to_bytes(4, "little"):
        size = int.from_bytes(left[4:], "little")
        content = source.read(size)
        if len(content) < size:
            raise ValueError("dictionary is cut off")
        at, left, trained = 8 + size, b"", _dictionary(content)
    unpacker = zstandard.ZstdDecompressor(dict_data=trained)
    while left := left or source.read(STEP):
        begin, parts, reader = at, [], unpacker.decompressobj()
        while not reader.eof:
            left = left or source.read(STEP)
            if not left:
                raise ValueError(f"frame at {begin} is cut off")
            parts.append(reader.decompress(left))
            at += len(left) - len(reader.unused_data)
            left = reader.unused_data
        yield begin, b"".join(parts)


def header_fields(lines: list[str]) -> dict[str, str]:
    """Header fields by lower-case name; a line that begins with white space continues the one before it."""
    fields, name = {}, None
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        else:
            name, colon, value = line.partition(":")
            if not colon:
                raise ValueError(f"header line without a colon: {line[:40]!r}")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def hex_digest(stated: str) -> tuple[str, str]:
    """Algorithm and lower-case hex value of a digest that is written in hex or base 32."""
    algorithm, _, value = stated.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    size = hashlib.new(algorithm).digest_size if algorithm in hashlib.algorithms_guaranteed else 0
    if size and len(value) != 2 * size:
        value = base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()
    return algorithm, value.lower()


def _verify(stated: str | None, content: bytes, what: str) -> None:
    if stated:
        algorithm, value = hex_digest(stated)
        if algorithm in ("md5", "sha1", "sha256", "sha512") and hashlib.new(algorithm, content).hexdigest() != value:
            raise ValueError(f"{what} doesn't match its digest")


def parse_record(record: bytes) -> dict:
    """Fields of a record; raises ValueError where headers, lengths or digests don't agree.

    Takes all record types of WARC 1.0 and 1.1. The payload of an HTTP message is
    its body as sent; that of any other record is its whole block. ``page_id`` and
    ``refers_to`` are the page numbers in ids that :func:`write_archives` gave, and
    null for other ids. A body sent in chunks is not compared with its payload
    digest, because writers disagree on what that covers.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"unknown version {version[:20]!r}")
    fields = header_fields(lines)
    for name in ("warc-type", "warc-record-id", "content-length"):
        if name not in fields:
            raise ValueError(f"no {name}")
    size, kind = int(fields["content-length"]), fields["warc-type"]
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(rest) - 4} bytes states {size}")
    payload, http, complete = rest[:size], {}, "warc-truncated" not in fields
    if complete:
        _verify(fields.get("warc-block-digest"), payload, "block")
    if fields.get("content-type", "").replace(" ", "").startswith("application/http"):
        start, _, payload = payload.partition(b"\r\n\r\n")
        http = header_fields(start.decode("latin-1").split("\r\n")[1:])
    stated, digest = http.get("content-length"), fields.get("warc-payload-digest")
    if kind == "revisit":
        length, payload = int(stated) if stated else None, None
        digest = hex_digest(digest)[1] if digest else None
    else:
        length = len(payload)
        if complete and "transfer-encoding" not in http:
            if stated and kind == "response" and int(stated) != length:
                raise ValueError(f"payload of {length} bytes states {stated}")
            _verify(digest, payload, "payload")
        digest = hashlib.sha1(payload).hexdigest()

    def page(name: str) -> int | None:
        number = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(number[1]) if number else None

    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "payload_bytes": length,
            "payload_digest": digest, "record_type": kind, "refers_to": page("warc-refers-to"),
            "record_id": fields["warc-record-id"], "refers_to_id": fields.get("warc-refers-to"),
            "payload": payload, "problem": None}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("record_id", pa.string()), ("refers_to_id", pa.string()), ("payload", pa.binary()),
                        ("problem", pa.string())])
    for batch in batches:
        for name in batch.column("archive").to_pylist():
            store, path = fs.FileSystem.from_uri(name)
            rows, size, at = [], 0, 0
            with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as source:
                try:
                    for at, record in frames(source):
                        try:
                            rows.append(parse_record(record))
                        except ValueError as error:
                            rows.append({"problem": f"{name} at {at}: {error}"})
                        size += len(record)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                except (ValueError, zstandard.ZstdError) as error:
                    rows.append({"problem": f"{name} after {at}: {error}"})
            yield pa.RecordBatch.from_pylist(rows, schema)


def write_archives(pages: DataFrame, folder: str, shortest: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of all pages to archives in ``folder``.

    Of pages with equal content of at least ``shortest`` bytes, that with the
    largest id keeps it and the others refer to it. A null page is empty. Rows
    with a null id are left out; repeated rows are each written. Use a new folder
    for each call. Returns the archives' names and numbers of records, after they
    have been written. Archives that a failed task left in the folder are not among
    them, and :func:`read_archives` ignores them.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html")).filter(
        "page_id is not null").withColumn("digest", F.sha1("html"))
    long = pages.filter(F.octet_length("html") >= shortest).select("digest", "page_id")
    holders = long.groupBy("digest").agg(F.max("page_id").alias("holder"), F.min("page_id").alias("least"))
    revisits = long.join(holders.filter("least < holder"), "digest").filter("page_id < holder").select(
        "page_id", "digest", F.col("holder").alias("refers_to")).distinct()
    sample = [bytes(r.html) for r in pages.select("html").limit(SAMPLE).collect() if r.html]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too few pages to learn from
        dictionary = b""
    session = pages.sparkSession
    hadoop = session._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop.getFileSystem(session._jsc.hadoopConfiguration()).mkdirs(hadoop)
    written = pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(
        partial(_write, folder=folder, dictionary=session.sparkContext.broadcast(dictionary), date=date),
        "archive string, records long")
    written.write.parquet(f"{folder}/{LIST}")
    return session.read.schema(written.schema).parquet(f"{folder}/{LIST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``; ``problem`` says what is wrong with one.

    Where :func:`write_archives` left its list, only the archives on it are read;
    in any other folder, all files whose names end in ``.warc.zst``.
    """
    if path_exists(spark, f"{folder}/{LIST}"):
        archives = spark.read.parquet(f"{folder}/{LIST}").select("archive")
    else:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
        archives = files.select(F.col("_metadata.file_path").alias("archive"))
    # One task for each archive or few, as each takes much longer to read than to name.
    tasks = max(1, min(archives.count(), 10_000))
    return archives.repartitionByRange(tasks, "archive").mapInArrow(_read, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives in the shared work folder and list what these hold."""
    folder = f"{work_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
