"""Writing web pages to WARC archives, and reading archives in parallel.

Each record is a gzip member of its own.  A reading task gets a byte range of a
file, looks for gzip's magic bytes, and accepts a place if what it decodes there
starts a WARC record; it owns the records that start within its range, so large
archives are shared out without an index.  Files are opened through pyarrow's
file systems (local or shared folders, HDFS, object stores).
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.llm.tables import keep, read_corpus
from streamflat.session import work_path

RANGE_BYTES = 32 << 20
CHUNK_BYTES = 32 << 10
LEAST_REVISITED = 1000  # bytes; smaller payloads are stored again
MAGIC = b"\x1f\x8b\x08"
RECORD_ID = "urn:page:"
RECORD_FIELDS = ("path string, offset long, warc_type string, record_id string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages as `page_id`, `url`, `payload`, `payload_bytes`, `payload_digest` (SHA-1)
    and `refers_to`: of pages with the same payload of LEAST_REVISITED bytes or
    more, all but that with the largest id refer to it and keep no payload.  A null
    html is an empty payload.  Rows that repeat a page are treated alike."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = (pages.select("page_id", "url", payload.alias("payload"))
              .withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")}))
    repeated = (hashed.where(F.col("payload_bytes") >= LEAST_REVISITED).groupBy("payload_digest")
                .agg(F.max("page_id").alias("first"), F.min("page_id").alias("least")).where("first != least").drop("least"))
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return (hashed.join(repeated, "payload_digest", "left").withColumn("refers_to", refers_to).drop("first")
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))))


def record(page, date: str) -> bytes:
    """One page as a WARC response or revisit record, compressed."""
    size, revisit = int(page.payload_bytes), not pd.isna(page.refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if revisit else page.payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{int(page.page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c.group()):02X}", page.url) if page.url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page.payload_digest)).decode(),
        "WARC-Refers-To": f"<{RECORD_ID}{int(page.refers_to)}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages, as `with_revisits` returns them, to archives below `folder`.

    Returns `path` and `length` of every archive.  A task that is run again
    writes a new file, and only files of tasks that succeeded are listed.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, length = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            batch["refers_to"] = batch["refers_to"].astype("Int64")
            for page in batch.itertuples(index=False):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                length += out.write(record(page, date))
        if out:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "length": [length]})

    ids = pages.withColumn("refers_to", F.col("refers_to").cast("string"))
    return keep(ids.mapInPandas(write, "path string, length long"), "archives")


class RangeReader:
    """The records of one archive that start within a byte range."""

    def __init__(self, file, start: int, stop: int):
        self.file, self.start, self.stop = file, start, stop
        self.data = memoryview(file.read_at(stop - start + len(MAGIC) - 1, start))

    def decode(self, at: int) -> tuple[bytes, int] | None:
        """Content and end of the gzip member at a place, if it is a WARC record's."""
        decoder, parts, head = zlib.decompressobj(31), [], b""
        while not decoder.eof:
            chunk = self.data[at:at + CHUNK_BYTES] or self.file.read_at(CHUNK_BYTES, self.start + at)
            try:
                parts.append(decoder.decompress(chunk))
            except zlib.error:
                return None
            if not len(chunk) or not b"WARC/".startswith((head + parts[-1])[:5]):
                return None
            head = (head + parts[-1])[:5]
            at += len(chunk)
        return b"".join(parts), at - len(decoder.unused_data)

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        content, at = self.data.obj, 0
        while (at := bytes.find(content, MAGIC, at)) >= 0 and self.start + at < self.stop:
            if found := self.decode(at):
                yield self.start + at, found[0]
                at = found[1]
            else:
                at += 1


def parse(content: bytes) -> tuple:
    """Fields of a record, in the order of RECORD_FIELDS after the offset."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if algorithm == "sha1" and len(digest) == 32:
        digest = base64.b32decode(digest.upper()).hex()
    revisit = fields.get("warc-type") == "revisit"
    return (fields.get("warc-type"), fields.get("warc-record-id", "").strip("<>") or None, fields.get("warc-target-uri"),
            fields.get("warc-refers-to", "").strip("<>") or None, digest or None,
            int(size[1]) if size and revisit else len(payload), None if revisit else payload)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives, given by `path` and `length`, in RECORD_FIELDS.

    Revisits have no payload; their size is that of the page they stand for.
    Damaged records are skipped, and the next whole one is found again.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes))
    ranges = archives.select("path", "length", F.explode(starts).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
        for batch in batches:
            for part in batch.itertuples(index=False):
                store, path = fs.FileSystem.from_uri(part.path)
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for offset, content in RangeReader(file, part.start, min(part.start + range_bytes, part.length)):
                        rows.append((part.path, offset, *parse(content)))
                        held += len(content)
                        if held > range_bytes:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=columns)

    # A number of partitions keeps adaptive execution from reading all ranges in one task.
    return ranges.repartition(max(ranges.count(), 1)).mapInPandas(read, RECORD_FIELDS)


def page_of(record_id: str | Column) -> Column:
    """The page's id within a record id written by `write_archives`."""
    return F.substring_index(record_id, ":", -1).cast("long")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to archives, storing equal payloads once, and read them back."""
    archives = write_archives(with_revisits(read_corpus(spark, base, "pages")), work_path(spark, "warc"))
    return read_archives(archives).select(
        page_of("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        F.col("warc_type").alias("record_type"), page_of("refers_to").alias("refers_to"), "target_uri")
