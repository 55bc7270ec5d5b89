"""Write web pages to WARC archives and read archives back, damaged ones too.

Archives are gzip files with one member for each record. Pages with equal content are
stored once, as a response; the others are revisit records that refer to it.

The reader cuts archives into byte ranges that tasks read on their own. A record that
fails a check (gzip checksum, header, length or payload digest) is left out, and the
search goes on at the next gzip member or version line that holds a valid record.
``damaged_ranges`` lists the bytes that no record covers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.storage import write_table

FILE_BYTES = 64 << 20
RANGE_BYTES = 32 << 20
_READ = 1 << 16
_RECORD_ID = "<urn:page:{}>"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
# An empty line, or a line without a colon that doesn't go on from the one before.
_HEADER_END = re.compile(rb"\n[^:\n \t][^:\n]*\n")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("type", pa.string()),
                    ("record_id", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                    ("payload_digest", pa.string()), ("payload", pa.binary())])


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One WARC record: a response with ``payload``, or a revisit of another record."""
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {record_id}",
             f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
             f"WARC-Target-URI: {quote(uri, safe=''.join(map(chr, range(33, 127))))}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to:
        lines += [f"WARC-Refers-To: {refers_to}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = _HTTP + (b"" if refers_to else payload)
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, payload and length of the record at the start of ``data``, if it is valid."""
    head, mark, _ = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not mark or not lines[0].startswith("WARC/1."):
        return None
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()) or "warc-type" not in headers:
        return None
    start, end = len(head) + 4, len(head) + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    payload = data[start:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    declared = headers.get("warc-payload-digest", "")
    if headers["warc-type"] != "revisit" and declared.startswith("sha1:") and declared[5:] != payload_digest(payload):
        return None
    return headers, payload, end + 4


def _write_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        written, out, number = [], None, 0
        name = f"{TaskContext.get().partitionId():06d}-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    path = f"{root}/pages-{name}-{number}.warc.gz"
                    out, number = store.open_output_stream(path, compression=None), number + 1
                other = None if page["refers_to"] is None else _RECORD_ID.format(page["refers_to"])
                out.write(gzip.compress(build_record(_RECORD_ID.format(page["page_id"]), page["url"] or "",
                                                     page["payload"], other), 1))
                if out.tell() >= FILE_BYTES:
                    written.append((path, out.tell()))
                    out = out.close()
        if out is not None:
            written.append((path, out.tell()))
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in written], pa.string()),
                                          pa.array([s for _, s in written], pa.int64())], ["path", "size"])
    return run


def _uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system, Spark's default one if it names none."""
    if "://" in folder or folder.startswith("file:"):
        return folder
    store = spark._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return f"file://{folder}" if store.startswith("file:") else store.rstrip("/") + folder


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives under ``folder``.

    Returns the list of archives, ``path`` and ``size``. Of pages with equal ``html`` the
    one with the largest id is the response. NULL counts as empty. Only files in the
    list belong to the result; a task that is repeated after a failure writes new ones.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    newest = rows.groupBy("digest").agg(F.max("page_id").alias("newest"))
    rows = rows.join(newest, "digest").select(
        "page_id", "url", "payload", F.when(F.col("page_id") < F.col("newest"), F.col("newest")).alias("refers_to"))
    return write_table(rows.mapInArrow(_write_files(_uri(pages.sparkSession, folder)), "path string, size long"), f"{folder}/list")


class _Bytes:
    """A file's bytes from ``low`` on, read when they are needed."""

    def __init__(self, file: pa.NativeFile, low: int, size: int) -> None:
        self.file, self.low, self.size, self.data = file, low, size, bytearray()
        file.seek(low)

    def upto(self, end: int) -> bool:
        """Make bytes up to ``end`` available; False if the file is shorter."""
        while len(self.data) < end - self.low and self.low + len(self.data) < self.size:
            self.data += self.file.read(max(_READ, end - self.low - len(self.data)))
        return end <= self.low + len(self.data)

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The content and length of the gzip member at ``at``."""
        unzip, parts, pos = zlib.decompressobj(31), [], at
        while not unzip.eof:
            self.upto(pos + _READ)
            piece = bytes(self.data[pos - self.low:pos - self.low + _READ])
            if not piece:
                return None
            try:
                parts.append(unzip.decompress(piece))
            except zlib.error:
                return None
            pos += len(piece)
        return b"".join(parts), pos - len(unzip.unused_data) - at

    def plain(self, at: int) -> bytes:
        """The uncompressed record at ``at``, as far as its header says. A header may have any
        length; it ends at an empty line, or, being damaged, at one that isn't like a field."""
        start, size, end = at - self.low, 0, None
        while end is None:
            size += _READ
            more = self.upto(at + size)
            line = self.data.find(b"\n", start, start + size)
            end = _HEADER_END.search(self.data, line, start + size) if line >= 0 else None
            if end is None and not more:
                return b""
        head = bytes(self.data[start:end.end()])
        if not head.endswith(b"\r\n\r\n"):
            return b""
        length = re.search(rb"(?i)\r\ncontent-length: *(\d{1,15})\r\n", head.partition(b"\r\n\r\n")[0] + b"\r\n")
        end = at + head.find(b"\r\n\r\n") + 8 + (int(length[1]) if length else 0)
        return bytes(self.data[at - self.low:end - self.low]) if end <= self.size and self.upto(end) else b""


def records_in_range(source: _Bytes, low: int, high: int) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Valid records that start in ``low:high``: offset, length, headers, payload."""
    at = low
    while at < high:
        source.upto(high + 7)
        found = _START.search(source.data, at - source.low)
        if not found or found.start() + source.low >= high:
            return
        at = found.start() + source.low
        if found[0][0] == 0x1F:
            content = source.member(at)
            record = parse_record(content[0]) if content else None
            length = content[1] if content else 0
        else:
            record = parse_record(source.plain(at))
            length = record[2] if record else 0
        if record:
            yield at, length, record[0], record[1]
        at += length if record else 1


def _read_ranges(folder: str, with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(part["path"]) as file:
                    rows, held = [], 0
                    for at, length, headers, payload in records_in_range(
                            _Bytes(file, part["low"], part["size"]), part["low"], part["high"]):
                        revisit = headers["warc-type"] == "revisit"
                        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload)
                        rows.append({"path": part["path"], "offset": at, "length": length, "type": headers["warc-type"],
                                     "record_id": headers.get("warc-record-id"), "uri": headers.get("warc-target-uri"),
                                     "refers_to": headers.get("warc-refers-to"), "payload_digest": digest,
                                     "payload": payload if with_payload else None, "payload_bytes": None if revisit else len(payload)})
                        held += len(payload)
                        if held > _READ * 64:
                            yield pa.RecordBatch.from_pylist(rows, RECORD.append(pa.field("payload_bytes", pa.int64())))
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORD.append(pa.field("payload_bytes", pa.int64())))
    return run


def read_archives(spark: SparkSession, archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All valid records of ``archives`` (``path``, ``size``) in the store of ``folder``.

    Returns ``path``, ``offset``, ``length``, ``type``, ``record_id``, ``uri``, ``refers_to``,
    ``payload_digest``, ``payload`` (NULL unless ``with_payload``) and ``payload_bytes``
    (NULL for revisits). Gzip members and uncompressed records may be mixed. An empty
    file has no records. A record that is part of a large one's payload can be among them;
    see :func:`outermost`.
    """
    step = F.lit(RANGE_BYTES)
    ranges = archives.where("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, step)).alias("low"))
    ranges = ranges.withColumn("high", F.least(F.col("low") + step, F.col("size")))
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ranges.repartition(tasks, "path", "low").mapInArrow(
        _read_ranges(_uri(spark, folder), with_payload),
        "path string, offset long, length long, type string, record_id string, uri string, refers_to string, "
        "payload_digest string, payload binary, payload_bytes long")


def outermost(records: DataFrame) -> DataFrame:
    """``records`` less those whose bytes lie inside another record of the same archive. Reads
    them twice, so write them first."""
    earlier = Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.col("offset") + F.col("length")).over(earlier)
    inside = records.select("path", "offset", "length").withColumn("reached", reached).where("offset < reached")
    return records.join(inside.select("path", "offset"), ["path", "offset"], "left_anti")


def damaged_ranges(records: DataFrame, archives: DataFrame) -> DataFrame:
    """Bytes of the archives that no valid record covers: ``path``, ``start``, ``end``."""
    spans = records.select("path", F.col("offset").alias("start"), (F.col("offset") + F.col("length")).alias("end")).union(
        archives.select("path", "size", "size"))
    earlier = Window.partitionBy("path").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.select("path", F.coalesce(F.max("end").over(earlier), F.lit(0)).alias("from"), F.col("start").alias("to"))
            .where("`from` < `to`").select("path", F.col("from").alias("start"), F.col("to").alias("end")))


def page_records(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """For each page in the archives its ``record_type``, digest, size and ``refers_to``.

    The size of a revisited payload is that of the response it refers to. Bytes that no valid
    record covers are logged in the table ``damaged`` under ``folder``.
    """
    page = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")
    records = write_table(read_archives(spark, archives, folder, with_payload=False).select(
        "path", "offset", "length", page("record_id").alias("page_id"), "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"), "payload_bytes"), f"{folder}/records")
    damaged_ranges(records, archives).write.parquet(f"{folder}/damaged")
    records = outermost(records)
    sizes = records.where("record_type = 'response'").select(
        F.col("payload_digest"), F.col("payload_bytes").alias("full_bytes")).distinct()
    return records.join(sizes, "payload_digest", "left").select(
        "page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
