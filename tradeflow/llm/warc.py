"""WARC archives as a Spark data source, ``format("warc")``.

Reading plans partitions from the archives' sizes, decides on each record by its
headers and steps over payloads that nobody asked for.  Filters on header columns
(equality and IN) are pushed down.  Option ``payload`` set to ``false`` leaves all
payloads unread.

Writing gives each task archives of its own and moves them into place when the
whole job has succeeded.  Rows with a null payload and a ``refers_to`` become
revisit records, which hold the HTTP headers only.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "refers_to string, payload_bytes long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
PARTITION_BYTES = 128 << 20
ARCHIVE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20


def headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty line, names in lower case."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


@dataclass
class Archives(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[Archives]:
        store, folder = pafs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(pafs.FileSelector(folder))
                 if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))]
        parts, held = [], PARTITION_BYTES
        for f in sorted(files, key=lambda f: f.path):
            if held + f.size > PARTITION_BYTES:
                parts.append(Archives([]))
                held = 0
            parts[-1].paths.append(f.path)
            held += f.size
        return parts or [Archives([])]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(self.path)
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(k, pa.string()))
                            for n, k in (c.split() for c in SCHEMA.split(", "))])
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                packed = path.endswith(".gz")
                stream = gzip.GzipFile(fileobj=file) if packed else io.BufferedReader(file, 1 << 16)
                for row in self.records(stream):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        while line := stream.readline():
            if not line.strip():
                continue  # the empty lines after a record
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:60]!r}")
            head = headers(stream)
            left = int(head["content-length"])
            row = {column: head.get(name) for column, name in HEADERS.items()}
            if any(row[c] not in values for c, values in self.wanted.items()):
                stream.seek(left, io.SEEK_CUR)
                continue
            row |= {"payload_bytes": left, "payload": None}
            if head.get("content-type", "").startswith("application/http"):
                begin = stream.tell()
                row["payload_bytes"] = int(headers(stream).get("content-length", 0))
                left -= stream.tell() - begin
            if self.with_payload and row["record_type"] != "revisit":
                row["payload"] = stream.read(left)
            else:
                stream.seek(left, io.SEEK_CUR)
            yield row


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.packed = options.get("compression", "none") == "gzip"
        self.date = options.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def record(self, row) -> bytes:
        http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
        block = http + bytes(row["payload"] or b"")
        head = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"] or self.date,
                "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": row["payload_digest"],
                "WARC-Refers-To": row["refers_to"], "Content-Type": "application/http; msgtype=response",
                "Content-Length": len(block)}
        if row["record_type"] == "revisit":
            head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        # A line break within a value would end the header.
        lines = [f"{k}: {' '.join(str(v).split())}\r\n" for k, v in head.items() if v is not None]
        record = b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"
        return gzip.compress(record, 6, mtime=0) if self.packed else record

    def write(self, rows: Iterator) -> Written:
        store, folder = pafs.FileSystem.from_uri(self.path)
        names, out, held = [], None, 0
        for row in rows:
            if out is None or held > ARCHIVE_BYTES:
                if out:
                    out.close()
                names.append(f"part-{uuid.uuid4().hex}.warc" + ".gz" * self.packed)
                store.create_dir(f"{folder}/{self.staging}", recursive=True)
                out, held = store.open_output_stream(f"{folder}/{self.staging}/{names[-1]}", compression=None), 0
            record = self.record(row)
            out.write(record)
            held += len(record)
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = pafs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        for name in [n for m in messages if m for n in m.names]:
            store.move(f"{folder}/{self.staging}/{name}", f"{folder}/{name}")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; write to a new folder or with mode append")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _base32(sha1_hex: pa.Array) -> pa.Array:
    return pa.array([x and base64.b32encode(bytes.fromhex(x)).decode() for x in sha1_hex.to_pylist()], pa.string())


def base32(sha1_hex: Column) -> Column:
    """A hexadecimal digest in base 32, as WARC headers have it; null for null."""
    return F.arrow_udf(_base32, "string")(sha1_hex)


def page_records(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """WARC records of ``pages`` (columns page_id, url and html).

    The payload is the page in UTF-8; null counts as empty.  Of pages with equal
    payloads of at least ``least_revisit_bytes`` the one with the largest page_id
    is the response, and the others become revisits that refer to it.  Repeated
    rows give repeated records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    # Only page numbers and digests meet by digest; pages move by their own id.
    latest = hashed.where(F.col("size") >= least_revisit_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("latest"), F.min("page_id").alias("earliest")).where("latest <> earliest")
    revisits = (hashed.join(latest, "sha1").where("page_id <> latest").select("page_id", "sha1", "latest").distinct())
    record = lambda page_id: F.format_string("<urn:page:%d>", page_id)
    return (pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
            .join(revisits, ["page_id", "sha1"], "left")
            .select(record(F.col("page_id")).alias("record_id"),
                    F.when(F.col("latest").isNull(), "response").otherwise("revisit").alias("record_type"),
                    F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
                    F.concat(F.lit("sha1:"), base32(F.col("sha1"))).alias("payload_digest"),
                    F.when(F.col("latest").isNotNull(), record(F.col("latest"))).alias("refers_to"),
                    F.octet_length("payload").cast("long").alias("payload_bytes"),
                    F.when(F.col("latest").isNull(), F.col("payload")).alias("payload")))


def page_number(record_id: Column) -> Column:
    """The page_id that a record's id names; null for null."""
    return F.regexp_extract(record_id, r"page:(-?\d+)", 1).cast("long")
