"""WARC archives as a Spark data source.

Register it with ``spark.dataSource.register(WarcSource)``.

*Writing* (``df.write.format("warc").mode("append").save(folder)``) makes one
``.warc.gz`` file per task, one gzip member per record.  A commit then writes a
manifest of the files that belong to the archive, so what a lost or repeated task
left behind is never read.  The columns are those of ``SCHEMA``.

*Reading* plans partitions of up to ``split_bytes`` (an option) within each file: a
reader starts at the first record that begins in its range.  Filters on
``record_type``, ``record_id``, ``target_uri``, ``refers_to`` and ``payload_digest`` are applied to
the header of a record; its block is then skipped without being kept, as are
all blocks when the read schema has no ``payload`` column.  Filters reach the source
if ``spark.sql.python.filterPushdown.enabled`` is true.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualNullSafe,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
#: Header of a record for each column; the length of a revisit's payload has no standard name.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length",
}
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
MAGIC = b"\x1f\x8b\x08"
READ = 1 << 20
PROBE = 1 << 12  # bytes that surely unpack to the first few of a record
SALTS = 16


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path or URI, and the path in it."""
    if "://" not in path and not re.match(r"[a-z][a-z0-9+]+:/", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^([a-z][a-z0-9+]+):/(?!/)", r"\1:///", path))


def encode_record(row: dict) -> bytes:
    """One record as a gzip member.  Only a response has its payload in the block."""
    payload = bytes(row["payload"] or b"")
    block = b""
    if row["record_type"] == "response":
        block = HTTP % len(payload) + payload
    head = ["WARC/1.1"]
    for column, name in HEADERS.items():
        if row.get(column) is not None:
            value = re.sub(r"[\r\n]+", " ", str(row[column]))
            head.append(f"{name}: {value}")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def decode_records(stream, start: int, stop: int, wanted=lambda head: True, payload: bool = True) -> Iterator[dict]:
    """Records whose gzip member begins in bytes ``start`` to ``stop`` of ``stream``.

    ``wanted`` sees the header first.  The block of an unwanted record is unpacked piece by piece to find
    its end, and dropped.
    """
    stream.seek(start)
    at, data = start, stream.read(READ)
    while True:
        found = data.find(MAGIC)
        if found < 0:  # the last two bytes may still begin a record
            if at + len(data) - 2 >= stop or not (more := stream.read(READ)):
                return
            at, data = at + max(0, len(data) - 2), data[-2:] + more
            continue
        at, data = at + found, data[found:]
        if at >= stop:
            return
        while len(data) < PROBE and (more := stream.read(READ)):
            data += more
        try:
            probe = zlib.decompressobj(31).decompress(data, 5)
        except zlib.error:
            probe = b""
        if probe != b"WARC/":  # the three bytes stood inside a record
            at, data = at + 1, data[1:]
            continue
        unpacker, text, head, body = zlib.decompressobj(31), b"", None, []
        used = 0
        while not unpacker.eof:
            piece = unpacker.decompress(data)
            used += len(data) - len(unpacker.unused_data)
            if head is None:
                text += piece
                end = text.find(b"\r\n\r\n")
                if end >= 0:
                    head = dict(line.split(": ", 1) for line in text[:end].decode().split("\r\n")[1:] if ": " in line)
                    keep = payload and head.get("WARC-Type") == "response" and wanted(head)
                    piece = text[end + 4 :]
            if head is not None and keep:
                body.append(piece)
            if not unpacker.eof:
                data = stream.read(READ)
                if not data:
                    raise ValueError("the archive ends inside a record")
        at, data = at + used, unpacker.unused_data
        if head is not None and wanted(head):
            row = {column: head.get(name) for column, name in HEADERS.items()}
            row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
            row["payload"] = None
            if keep:
                block = b"".join(body)[: int(head["Content-Length"])]
                row["payload"] = block[block.find(b"\r\n\r\n") + 4 :]
            yield row
        if not data:
            data = stream.read(READ)
            if not data:
                return


@dataclass
class Range(InputPartition):
    path: str
    start: int
    stop: int


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options, schema)

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("write to a folder of its own, in append mode")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, options, schema):
        self.path, self.columns = options["path"], [f.name for f in schema.fields]
        self.split_bytes = int(options.get("split_bytes", 128 << 20))
        self.equal: dict[str, set] = {}
        self.present: set[str] = set()

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, EqualNullSafe, In, IsNotNull)) and len(f.attribute) == 1 else None
            if column in HEADERS and isinstance(f, IsNotNull):
                self.present.add(column)
            elif column in HEADERS and column != "payload_length":
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.equal[column] = self.equal.get(column, values) & values
            else:
                yield f

    def partitions(self):
        store, folder = file_system(self.path)
        names = store.get_file_info(fs.FileSelector(folder))
        manifests = [i.path for i in names if i.base_name.startswith("_manifest-")]
        listed = set()
        for m in manifests:
            with store.open_input_stream(m) as f:
                listed |= set(json.loads(f.read()))
        files = [i for i in names if i.base_name.endswith(".warc.gz") and (i.base_name in listed or not manifests)]
        ranges = [Range(i.base_name, at, at + self.split_bytes) for i in sorted(files, key=lambda i: i.base_name) for at in range(0, i.size, self.split_bytes)]
        return ranges or [Range("", 0, 0)]

    def read(self, partition):
        if not partition.path:
            return
        store, folder = file_system(self.path)
        tests = [(HEADERS[c], values) for c, values in self.equal.items()]
        present = [HEADERS[c] for c in self.present]

        def wanted(head: dict) -> bool:
            return all(head.get(n) in v for n, v in tests) and all(n in head for n in present)

        with store.open_input_file(f"{folder}/{partition.path}") as stream:
            for row in decode_records(stream, partition.start, partition.stop, wanted, "payload" in self.columns):
                yield tuple(row[c] for c in self.columns)


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator) -> Written:
        store, folder = file_system(self.path)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        for row in iterator:
            if out is None:
                store.create_dir(folder)
                out = store.open_output_stream(f"{folder}/{name}", compression=None)
            out.write(encode_record(row.asDict()))
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages) -> None:
        store, folder = file_system(self.path)
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/_manifest-{uuid.uuid4().hex}.json") as f:
            f.write(json.dumps([m.name for m in messages if m and m.name]).encode())

    def abort(self, messages) -> None:
        """Files of an aborted write are in no manifest, so no reader sees them."""


def read_archive(spark, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records of an archive folder; leave out ``payload`` to read headers only."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).load(path)


def write_archive(records: DataFrame, path: str) -> None:
    """Append ``records`` (columns of ``SCHEMA``) to an archive folder."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)




def page_records(pages: DataFrame, least: int) -> DataFrame:
    """An archive record for each row of ``page_id``, ``url`` and ``html``.

    Of pages with one payload of ``least`` bytes or more, that with the greatest id is the response and the
    others revisit it; rows that share that id are all responses.  Null html is an empty payload.  Pages
    without an id revisit like others, and get a record id without a number.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # a payload that very many pages share is spread over SALTS tasks, each with its own copy of the response's id
    groups = rows.where(F.length("payload") >= least).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(groups, ["digest", "salt"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def record_id(page):
        return F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))

    return rows.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), record_id(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"), F.when(revisit, record_id(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), F.length("payload").cast("long").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"))
