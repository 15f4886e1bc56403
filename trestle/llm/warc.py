"""WARC archives as a Spark data source, and archives in which equal payloads are stored once.

Reading plans one partition per file. Conditions on header fields are pushed into the reader, which parses a record's
header first and passes over the payloads of other records without reading them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from trestle.session import checkpoint_root

#: Columns and the header fields that they come from. payload_bytes is the length that the HTTP header states.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in FIELDS) + ", payload_bytes long, payload binary"
#: Rows and payload bytes handed to Spark at once.
ROWS, BYTES = 1000, 16 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_files.json"


def _store(path: str):
    """The file system of a path or URI, and the path in it."""
    from pyarrow import fs

    # Spark's name for S3.
    return fs.FileSystem.from_uri(f"s3://{path[6:]}" if path.startswith("s3a://") else path)


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcSource(DataSource):
    """format("warc"): options path, and payload ("false" skips payloads, "check" reads them for their digest only)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true"))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: str):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = (f.value,) if isinstance(f, EqualTo) else f.value if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] not in FIELDS:
                yield f
            else:
                name = f.attribute[0]
                self.wanted[name] = self.wanted.get(name, set(values)) & set(values)

    def partitions(self) -> list[Archive]:
        from pyarrow import fs

        store, root = _store(self.path)
        if store.get_file_info(f"{root}/{MANIFEST}").type == fs.FileType.File:
            with store.open_input_stream(f"{root}/{MANIFEST}") as f:
                return [Archive(f"{root}/{name}") for name in json.loads(f.read())]
        found = store.get_file_info(fs.FileSelector(root)) if store.get_file_info(root).type == fs.FileType.Directory else [store.get_file_info(root)]
        return [Archive(x.path) for x in sorted(found, key=lambda x: x.path) if x.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.path) as raw:
            for row in self._records(gzip.GzipFile(fileobj=io.BufferedReader(raw)) if partition.path.endswith(".gz") else io.BufferedReader(raw)):
                rows.append(row)
                size += len(row[-1] or b"")
                if len(rows) == ROWS or size >= BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    def _records(self, file) -> Iterator[tuple]:
        while version := file.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
            head = _headers(file)
            length, start = int(head.get("content-length", 0)), file.tell()
            values = {c: head.get(h.lower()) for c, h in FIELDS.items()}
            if all(values[c] in wanted for c, wanted in self.wanted.items()):
                stated, payload = length, None
                if head.get("content-type", "").startswith("application/http"):
                    file.readline()
                    stated = int(_headers(file).get("content-length", length))
                if self.payload != "false" and values["record_type"] != "revisit":
                    payload = file.read(start + length - file.tell())
                    stated = len(payload)
                    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
                    if (values["payload_digest"] or "").startswith("sha1:") and values["payload_digest"] != digest:
                        raise ValueError(f"the payload of {values['record_id']} is damaged: {digest} instead of {values['payload_digest']}")
                    payload = payload if self.payload == "true" else None
                yield (*values.values(), stated, payload)
            file.seek(start + length)


def _headers(file) -> dict[str, str]:
    found = {}
    while line := file.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [*[pa.string()] * len(FIELDS), pa.int64(), pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [*FIELDS, "payload_bytes", "payload"])


class WarcWriter(DataSourceArrowWriter):
    """Writes records as page_records() returns them, one file per task.

    The list of files is written last, so files of failed attempts are never read.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    payload = row["payload"] or b""
                    row["payload_digest"] = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
                    head = [f"{h}: {' '.join(row[c].split())}" for c, h in FIELDS.items() if row[c] is not None]
                    if row["record_type"] == "revisit":
                        head.append(f"WARC-Profile: {SAME_PAYLOAD}")
                    head += [f"WARC-Date: {now}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
                    # Each record is compressed alone, as readers of archives expect.
                    out.write(gzip.compress("\r\n".join(["WARC/1.1", *head, "\r\n"]).encode() + http + payload + b"\r\n\r\n", 4))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{MANIFEST}") as f:
            f.write(json.dumps(sorted(m.name for m in messages if m)).encode())


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """A record per page. Of pages with equal payloads, the one with the least id is stored and the others refer to it.

    payload_digest is the SHA-1 in hexadecimal digits. A null page has an empty payload; a null id comes last. Of rows repeated with their id, one is stored.
    """
    checkpoint_root(pages.sparkSession)
    html = F.encode(F.coalesce(pages[html_col], F.lit("")), "UTF-8")
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("target_uri"), html.alias("payload"), F.sha1(html).alias("sha1"))
    counted = rows.groupBy("sha1", "id").agg(F.count(F.lit(1)).alias("n"))
    first = counted.groupBy("sha1").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "n")).alias("first")).checkpoint()
    met = rows.join(first, "sha1").withColumn("stored", F.col("id").eqNullSafe(F.col("first.id")))
    if not first.where("first.n > 1").isEmpty():
        alone = F.when(~F.col("stored") | (F.col("first.n") == 1), F.monotonically_increasing_id())
        turn = F.row_number().over(Window.partitionBy("sha1", "_alone").orderBy("target_uri"))
        met = met.withColumn("_alone", alone).withColumn("stored", F.col("stored") & (turn == 1))
    name = lambda i: F.concat(F.lit("<urn:page:"), F.coalesce(i.cast("string"), F.lit("")), F.lit(">"))
    return met.select(
        name(F.col("id")).alias("record_id"),
        F.when(F.col("stored"), "response").otherwise("revisit").alias("record_type"),
        "target_uri",
        F.col("sha1").alias("payload_digest"),
        F.when(~F.col("stored"), name(F.col("first.id"))).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("stored"), F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: str = "true") -> DataFrame:
    """The records under path. Conditions on header columns reach the reader.

    payload: "true" returns payloads, "check" reads them without returning them, "false" reads headers only. A payload
    that is read has to have the SHA-1 that its header states.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", payload).load(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives hold of each page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Stored payloads are read and measured. A revisit has none; its size and digest are those that its header states.
    """
    number = lambda c: F.nullif(F.regexp_extract(c, "<urn:page:(.*)>", 1), F.lit("")).cast("long")
    records = read_archives(spark, path, payload="check")
    digest = F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", digest, "record_type", number("refers_to").alias("refers_to"))
