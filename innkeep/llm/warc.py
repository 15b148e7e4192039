"""Web archives (WARC) as a Spark data source, and web pages stored in them without repeats.

``spark.read.format("warc").load(folder)`` gives a row for each record of the archives
below a folder.  Whole files are dealt out to tasks by size.  Of each record the
headers are parsed first, and the payload is passed over unless the schema that is
read holds it.  With the option ``push_filters``, the query's filters on headers decide
right there whether the rest of a record is looked at.  Spark 4.1 keeps such filters
with the loaded table and applies them to its other uses too, so set the option only
on a table that is loaded for one query.

``df.write.format("warc").mode("append").save(folder)`` writes archives.  A write ends
with one list of its files, and a folder with such lists is read by them alone, so the
files of failed or repeated tasks are never seen.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    Not,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)

from innkeep.llm.graph import join_ids
from innkeep.session import fresh_folder

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, refers_to string,"
    " headers map<string,string>, payload_bytes long, payload binary"
)
# Columns known from a record's own headers, by the header that holds them.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
# Bytes of archives that one task reads, and at which a writer begins another file.
PARTITION_BYTES = 128 << 20
# Payloads from this size on are stored once.
REVISIT_BYTES = 1000
_LISTS = "_files-"
_PAGE = "urn:page:"


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS or object store), and the path in it."""
    return pa.fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


def _shown(header: str, value: str | None) -> str | None:
    """A header as its column shows it: ids without brackets, SHA-1 digests in hexadecimal digits."""
    if value is None:
        return None
    if header == "warc-payload-digest":
        kind, _, digest = value.partition(":")
        return base64.b32decode(digest).hex() if kind == "sha1" and len(digest) == 32 else digest.lower()
    return value.strip("<>") if header in ("warc-record-id", "warc-refers-to") else value


_TESTS: dict[type, Callable] = {
    EqualTo: lambda f: lambda v: v is not None and v == f.value,
    EqualNullSafe: lambda f: lambda v: v == f.value,
    In: lambda f: lambda v: v is not None and v in f.value,
    IsNull: lambda f: lambda v: v is None,
    IsNotNull: lambda f: lambda v: v is not None,
    StringStartsWith: lambda f: lambda v: v is not None and v.startswith(f.value),
    StringEndsWith: lambda f: lambda v: v is not None and v.endswith(f.value),
    StringContains: lambda f: lambda v: v is not None and f.value in v,
}


def _test(wanted: Filter) -> tuple[str, Callable] | None:
    """The header that a filter is about and its test; None for filters that need more than one header."""
    if isinstance(wanted, Not):
        # A null value passes neither a test nor its negation, except for tests of null itself.
        inner = _test(wanted.child)
        of_null = isinstance(wanted.child, (IsNull, IsNotNull, EqualNullSafe))
        return inner and (inner[0], lambda v: (of_null or v is not None) and not inner[1](v))
    if type(wanted) in _TESTS and len(wanted.attribute) == 1 and wanted.attribute[0] in HEADERS:
        return HEADERS[wanted.attribute[0]], _TESTS[type(wanted)](wanted)
    return None


def _head(file: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header lines up to the next empty one, by their names in lower case, and how many bytes they take."""
    found, size, name = {}, 0, None
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in " \t" and name:  # a long value goes on in the next line
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found, size + len(line)


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.columns = schema.names
        self.path = options["path"]
        self.partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self.tests: list[tuple[str, Callable]] = []

    def partitions(self) -> list[Files]:
        store, root = _store(self.path)
        files = [f for f in store.get_file_info(pa.fs.FileSelector(root, recursive=True)) if f.is_file]
        lists = [f.path for f in files if f.base_name.startswith(_LISTS)]
        listed = None
        if lists:
            listed = set()
            for path in lists:
                with store.open_input_stream(path) as file:
                    listed.update(json.loads(file.read()))
        archives = [f for f in files if f.base_name.endswith((".warc", ".warc.gz")) and (listed is None or f.base_name in listed)]
        out, size = [Files([])], 0
        for f in sorted(archives, key=lambda f: -f.size):
            if out[-1].paths and size + f.size > self.partition_bytes:
                out.append(Files([]))
                size = 0
            out[-1].paths.append(f.path)
            size += f.size
        return out

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = _store(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                file = io.BufferedReader(raw, 1 << 18)
                yield from self._records(gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file)

    def _records(self, file: io.BufferedIOBase) -> Iterator[tuple]:
        while line := file.readline():
            if not line.startswith(b"WARC/"):  # the empty lines that end a record
                continue
            headers, _ = _head(file)
            size = int(headers.get("content-length", 0))
            end = file.tell() + size
            if all(test(_shown(header, headers.get(header))) for header, test in self.tests):
                yield self._row(file, headers, size)
            file.seek(end)

    def _row(self, file: io.BufferedIOBase, headers: dict[str, str], size: int) -> tuple:
        row = {column: _shown(header, headers.get(header)) for column, header in HEADERS.items()} | {"headers": headers}
        if {"payload", "payload_bytes"} & set(self.columns):
            revisit = headers.get("warc-type") == "revisit"
            if headers.get("content-type", "").startswith("application/http"):
                answer, head = _head(file)
                size -= head
                full = answer.get("content-length", "")
                row["payload_bytes"] = (int(full) if full.isdigit() else None) if revisit else size
            else:
                row["payload_bytes"] = None if revisit else size
            if "payload" in self.columns:
                row["payload"] = None if revisit else file.read(size)
        return tuple(row.get(column) for column in self.columns)


class FilteringWarcReader(WarcReader):
    """Takes over the query's filters on single headers, and leaves the others to Spark."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for wanted in filters:
            test = _test(wanted)
            if test is None:
                yield wanted
            else:
                self.tests.append(test)


@dataclass
class Written(WriterCommitMessage):
    """Names of the archives that one task has written."""

    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows with the columns of the source; ``headers`` and columns it lacks are left out."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", PARTITION_BYTES))
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _store(self.path)
        names, file = [], None
        for batch in iterator:
            for k in range(len(batch)):
                if file is None or file.tell() > self.file_bytes:
                    if file:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc")
                    store.create_dir(root, recursive=True)
                    file = store.open_output_stream(f"{root}/{names[-1]}")
                file.write(self._record({name: batch.column(name)[k].as_py() for name in batch.schema.names if name != "headers"}))
        if file:
            file.close()
        return Written(names)

    def _record(self, row: dict) -> bytes:
        payload = row.get("payload") or b""
        size = len(payload) if row.get("payload_bytes") is None else row["payload_bytes"]
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n".encode() + payload
        digest, target, original = row.get("payload_digest"), row.get("target_uri"), row.get("refers_to")
        lines = {
            "WARC-Type": row.get("record_type") or "response",
            "WARC-Record-ID": f"<{row.get('record_id') or uuid.uuid4().urn}>",
            "WARC-Date": self.date,
            # Blanks and control characters would end or bend a header line.
            "WARC-Target-URI": target and "".join(quote(c) if c <= " " or "\x7f" <= c <= "\xa0" else c for c in target),
            "WARC-Payload-Digest": digest and "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "WARC-Refers-To": original and f"<{original}>",
            "WARC-Profile": original and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(block),
        }
        head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None)
        return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{_LISTS}{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps([name for m in messages if m for name in m.names]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed write stay unlisted, and so unread."""


class Warc(DataSource):
    """Records of web archives below ``path``; options are ``push_filters``, ``partition_bytes`` and ``file_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> WarcReader:
        filtering = self.options.get("push_filters", "false").lower() == "true"
        return (FilteringWarcReader if filtering else WarcReader)(schema, self.options)

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode('append')")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, and let Python data sources take over filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(Warc)


def page_records(pages: DataFrame) -> DataFrame:
    """An archive record for each row of ``pages`` (``page_id``, ``url``, ``html``), in the columns of the source.

    Of rows with equal payloads of at least ``REVISIT_BYTES``, the one with the
    largest ``page_id`` holds it and the others refer to it.  A null html is an
    empty payload.  Rows that repeat an id are records of their own, and rows with
    a null id refer to others but nothing refers to them.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("string").alias("page"), F.col("page_id").alias("order"), F.col("url").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    # SHA-1 alone can be made to collide.
    rows = rows.withColumn("content", F.when(F.col("payload_bytes") >= REVISIT_BYTES, F.concat("payload_digest", F.hex(F.xxhash64("payload")))))
    shared = rows.where("content is not null").groupBy("content").agg(F.max("order").alias("latest"), F.count(F.lit(1)).alias("copies"))
    found = join_ids(rows, shared.where("copies > 1").drop("copies"), "content", "left")
    revisit = F.col("latest").isNotNull() & ~F.col("order").eqNullSafe(F.col("latest"))
    return found.select(
        F.concat(F.lit(_PAGE), F.coalesce("page", F.lit(""))).alias("record_id"),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")).alias("record_type"),
        "target_uri",
        "payload_digest",
        F.when(revisit, F.concat(F.lit(_PAGE), F.col("latest").cast("string"))).alias("refers_to"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``pages`` table written to archives and read back: what each page's record says of its payload."""
    register(spark)
    folder = fresh_folder(spark, "archives")
    page_records(spark.read.parquet(f"{sf_dir}/pages.parquet")).write.format("warc").mode("append").save(folder)
    headers = "record_id string, record_type string, payload_digest string, refers_to string, payload_bytes long"
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    return spark.read.format("warc").schema(headers).load(folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
