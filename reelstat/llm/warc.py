"""WARC web archives as a Spark data source, for reading and writing.

Writing makes one file of gzip members, a record each, per partition; files count only once the
whole job has committed them to a manifest, so retried tasks leave no repeats. Each member
states its own length in the gzip header (the ``SL`` field that archive tools use).

Reading plans a partition per file. Conditions on record headers are pushed down: a record's
headers are parsed first, and an unwanted record is skipped without inflating its payload.
Archives of other tools are read as well, compressed or not; members without a stated length
are inflated to find where they end.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_length bigint, payload binary"
MIN_REVISIT_BYTES = 100
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_BYTES = 2048
_READ_BYTES = 1 << 18
_BATCH_BYTES = 1 << 23
_FILE = re.compile(r"\.warc(\.gz)?$")
_BREAK = b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """One gzip member whose header holds its compressed and plain length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 24 + len(body) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"SL", 8, size, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _record(row: dict, date: str) -> bytes:
    """A response, or a revisit that repeats the HTTP headers but not the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    block = http + (payload if row["record_type"] == "response" else b"")
    fields = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", date)]
    if row["target_uri"] is not None:
        fields.append(("WARC-Target-URI", quote(row["target_uri"], safe="%/:=&?~#+!$,;'@()*[]")))
    fields.append(("WARC-Payload-Digest", f"sha256:{row['payload_digest']}"))
    if row["refers_to"] is not None:
        fields += [("WARC-Refers-To", f"<{row['refers_to']}>"), ("WARC-Profile", _REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + _BREAK


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _header_row(head: bytes) -> dict[str, str | None]:
    fields = _fields(head)
    row = {column: fields.get(name) for column, name in _HEADERS.items()}
    for column in ("record_id", "refers_to"):
        row[column] = row[column] and row[column].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha256:")
    return row


def read_records(file: pa.NativeFile, wanted, with_payload: bool = True) -> Iterator[dict]:
    """The records of an open archive whose header row satisfies ``wanted``."""
    while True:
        start = file.tell()
        data = file.read(_HEAD_BYTES)
        if not data:
            return
        inflate, size = None, None
        if data[:2] == b"\x1f\x8b":
            if data[3] & 4 and data[12:14] == b"SL":
                size = struct.unpack("<I", data[16:20])[0]
            inflate = zlib.decompressobj(31)
        text = bytearray(inflate.decompress(data) if inflate else data)

        def more() -> bool:
            if inflate and inflate.eof:
                return False
            chunk = file.read(_READ_BYTES)
            text.extend(inflate.decompress(chunk) if inflate else chunk)
            return bool(chunk)

        while (cut := text.find(_BREAK)) < 0 and more():
            pass
        if cut < 0:
            return  # what is left is no whole record: the archive was cut short
        head = bytes(text[:cut])
        row, length = _header_row(head), int(_fields(head).get("content-length", 0))
        end = cut + 4 + length
        keep = wanted(row)
        if keep:
            while (http := text.find(_BREAK, cut + 4)) < 0 and len(text) < end and more():
                pass
            is_http = text[cut + 4 : cut + 9] == b"HTTP/" and 0 <= http < end
            body = http + 4 if is_http else cut + 4
            stated = _fields(bytes(text[cut + 4 : http])).get("content-length") if is_http else None
            row["payload_length"] = int(stated) if stated and stated.isdigit() else end - body
            row["payload"] = None
            if with_payload:
                while len(text) < end and more():
                    pass
                if len(text) < end:
                    return
                row["payload"] = bytes(text[body:end])
            yield row
        if size:
            file.seek(start + size)
        elif inflate:
            while more():
                text.clear()
            file.seek(file.tell() - len(inflate.unused_data))
        else:
            file.seek(start + end + 4)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, with_payload: bool):
        self.path, self.schema, self.with_payload = path, schema, with_payload
        self.allowed: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                self.allowed.append((f.attribute[0], frozenset(f.value if isinstance(f, In) else [f.value])))
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        system, path = _opened(self.path)
        files = [f.path for f in system.get_file_info(fs.FileSelector(path))] if system.get_file_info(path).type == fs.FileType.Directory else [path]
        listed = [f for f in files if f.rpartition("/")[2].startswith("_committed-")]
        if listed:
            names = [n for f in listed for n in system.open_input_stream(f).read().decode().splitlines()]
            files = [f"{path}/{n}" for n in names]
        return [_File(f) for f in sorted(files) if _FILE.search(f)] or [_File("")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        names = self.schema.names
        types = {"payload_length": pa.int64(), "payload": pa.binary()}
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names)
        if not partition.path:
            return
        rows, size = [], 0
        with _opened(self.path)[0].open_input_file(partition.path) as file:
            for row in read_records(file, lambda r: all(r[c] in v for c, v in self.allowed), self.with_payload):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > _BATCH_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
        if rows:
            yield batch(rows)


@dataclass
class _Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, path = _opened(self.path)
        system.create_dir(path, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(_member(_record(row, self.date)))
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, path = _opened(self.path)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/_committed-{uuid.uuid4().hex}", compression=None) as out:
            out.write("".join(f"{m.name}\n" for m in messages if m).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, path = _opened(self.path)
        for message in messages:
            if message:
                system.delete_file(f"{path}/{message.name}")


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema, self.options.get("payload", "true").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write in append mode")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let conditions reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def write_pages(pages: DataFrame, folder: str, least_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive ``(page_id, url, html)`` rows; repeated payloads become revisits.

    Of pages with equal payloads of at least ``least_bytes``, the one with the least page_id is the
    response that the others refer to. Null html is an empty payload; a null url is left out; a
    row without a page_id is never a revisit. Rows that repeat a page_id are archived each.
    """
    register(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    prints = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("n")).where(f"n >= {least_bytes}").drop("n")
    first = prints.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    revisits = prints.join(first, "digest").where("page_id > first").select("page_id", "first").distinct()
    rows = pages.select("page_id", "url", html.alias("html")).join(revisits, "page_id", "left")
    rows.select(
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("urn:page:"), F.col("first").cast("string")).alias("refers_to"),
        F.sha2("html", 256).alias("payload_digest"),
        F.octet_length("html").cast("long").alias("payload_length"),
        F.encode("html", "UTF-8").alias("payload"),
    ).write.format("warc").mode("append").save(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Responses are measured by their payload as read; revisits, which have none, by their headers.
    """
    register(spark)
    page = lambda c: F.expr(f"try_cast(substring({c}, {len('urn:page:') + 1}) as bigint)")
    read = spark.read.format("warc")
    full = read.load(folder).where("record_type = 'response'")
    bare = read.option("payload", "false").load(folder).where("record_type = 'revisit'")
    full = full.withColumn("payload_length", F.octet_length("payload").cast("long")).withColumn("payload_digest", F.sha2("payload", 256))
    columns = ["record_id", "payload_length", "payload_digest", "record_type", "refers_to"]
    return full.select(*columns).unionByName(bare.select(*columns)).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
