"""WARC archives of web pages, compressed record by record with a shared Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import create, new_folder, open_file
from marketlens.session import materialize

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: The dictionary is built from at most so many pages, so much of each, and gets at most so many bytes.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 2000, 16_384, 112_640
#: A new file begins after so many compressed bytes.
FILE_BYTES = 64 << 20
LEVEL = 3
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 4 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    digest = payload_digest(payload)
    own = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {digest}')}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{own}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of what the records have in common; empty if there are too few to build one."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    if len(samples) < 8 or size < 1024:
        return b""
    return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()


def _write(words, folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = words.value
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(shared) if shared else None, write_checksum=True)
        number, file, uri, rows, size = 0, None, "", 0, 0
        for batch in batches:
            for page, url, html, other in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None:
                    uri, file = create(folder, number, "warc.zst")
                    file.write(struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared)
                    number, rows, size = number + 1, 0, 0
                data = press.compress(record(page, url, (html or "").encode(), other, date))
                file.write(data)
                size += len(data)
                rows += 1
                if size >= FILE_BYTES:
                    file.close()
                    file = None
                    yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([rows])], ["path", "records"])
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([rows])], ["path", "records"])

    return run


def write_archives(pages: DataFrame, date: str = "2024-01-01T00:00:00Z", folder: str | None = None, min_bytes: int = 0) -> DataFrame:
    """Write a record for every page (``page_id``, ``url``, ``html``); returns the list of files (``path``, ``records``).

    Of the pages whose payloads are equal and have ``min_bytes`` or more, that with the largest id is
    the response and the others revisit it. A null payload is empty. Pages without an id are always
    responses; so are repeated rows of the largest id. Other columns are not read.

    Every file begins with a skippable frame with the dictionary, then has a frame for each
    record, so a record can be read from its offset alone.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    ids = materialize(rows.select("page_id").where("page_id is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES), "sample")
    some = rows.join(F.broadcast(ids.distinct()), "page_id").select("page_id", "url", F.substring("html", 1, SAMPLE_CHARS).alias("html")).limit(SAMPLE_PAGES).collect()
    words = spark.sparkContext.broadcast(train_dictionary([record(r.page_id, r.url, (r.html or "").encode(), None, date) for r in some]))
    keyed = rows.withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    repeated = keyed.where((F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes) & F.col("page_id").isNotNull()) \
        .groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").select("digest", "response")
    linked = keyed.join(materialize(repeated, "payloads"), "digest", "left") \
        .select("page_id", "url", "html", F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("refers_to"))
    return materialize(linked.mapInArrow(_write(words, folder or new_folder(spark, "archives"), date), "path string, records long"), "archive-files")


def records(source: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive file, one after the other."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no leading dictionary frame")
    shared = source.read(size)
    unpress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
    with unpress.stream_reader(source, read_size=_READ_BYTES, read_across_frames=True, closefd=False) as plain:
        lines = io.BufferedReader(plain, _READ_BYTES)
        while first := lines.readline():
            if first != b"WARC/1.1\r\n":
                raise ValueError("a record doesn't begin where the last one ended")
            headers = {}
            while (line := lines.readline()) != b"\r\n":
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            block = lines.read(int(headers["Content-Length"]))
            lines.read(4)
            yield headers, block


def _page(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows, size = [], 0
            with open_file(path) as file:
                for headers, block in records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    full = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
                    revisit = headers["WARC-Type"] == "revisit"
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not revisit and (len(payload) != full or payload_digest(payload) != digest):
                        raise ValueError(f"a payload in {path} is damaged")
                    rows.append((_page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"], digest, full,
                                 _page(headers.get("WARC-Refers-To")), None if revisit else payload))
                    size += len(block)
                    if size > _READ_BYTES or len(rows) >= 5000:
                        yield table(rows)
                        rows, size = [], 0
            if rows:
                yield table(rows)


def read_archives(files: DataFrame) -> DataFrame:
    """The records of the listed files; every payload is checked against its digest.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload also for revisits, whose ``payload`` is null.
    """
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(n, "path").mapInArrow(
        _read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")
