"""Web archives packed in ZIP files: writing WARC records and reading them back.

Every record is compressed by itself and the package stores the WARC member as
it is, beside a CDXJ index with the place and length of each record in it. A
reader therefore needs the end of the file (the central directory, in its ZIP64
form for large packages), the index and the ranges of the records it wants, and
extracts nothing. Packages of other writers are read the same way. Payloads that
repeat are written once; later records only refer to the first one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.llm.tables import saved
from fleetstats.session import arrow_uri, local_path, new_work_dir, ship_package
from fleetstats.sources.tables import read_table

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
#: Fixed date of all records and members, so that equal pages give equal files.
RECORD_DATE = "2020-01-01T00:00:00Z"
BIG = 0xFFFFFFFF


def _open(uri: str, mode: str) -> BinaryIO:
    """A file on local or shared storage, for writing or for random reads."""
    if "://" not in uri or uri.startswith("file:"):
        return open(local_path(uri), mode)
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(arrow_uri(uri))
    return filesystem.open_output_stream(path) if "w" in mode else filesystem.open_input_file(path)


def record_bytes(url: str, page: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: a response, or a revisit that has no payload of its own."""
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {RECORD_DATE}",
        f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {len(payload)}", "Content-Type: text/html",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def index_key(url: str) -> str:
    """The URL as an index sorts it: host parts from the last to the first, then the path."""
    match = re.match(r"[a-z]+://(?:www\.)?([^/?#]*)([^#]*)", url.lower())
    host, path = match.groups() if match else ("", url)
    return re.sub(r"\s", "%20", ",".join(reversed(host.split("."))) + ")" + (path or "/"))


class PackageWriter:
    """Writes one ZIP package front to back, keeping only the index in memory."""

    def __init__(self, out: BinaryIO):
        self.out, self.at, self.members, self.index = out, 0, [], []
        self.begin(WARC_MEMBER)

    def put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def begin(self, name: str) -> None:
        self.members.append([name.encode(), self.at, 0, 0])
        # Sizes and checksum follow the member, as they are not known yet.
        self.put(struct.pack("<4s5H3L2H", b"PK\3\4", 45, 8, 0, 0, 33, 0, 0, 0, len(name), 0)
                 + name.encode())

    def add(self, data: bytes) -> None:
        member = self.members[-1]
        member[2] = zlib.crc32(data, member[2])
        member[3] += len(data)
        self.put(data)

    def end(self) -> None:
        _, _, checksum, size = self.members[-1]
        self.put(struct.pack("<4sLQQ", b"PK\7\x08", checksum, size, size))

    def record(self, key: str, data: bytes) -> None:
        """Add a record, listed in the index by its URL."""
        data = gzip.compress(data, 5, mtime=0)
        self.index.append((index_key(key), {
            "url": key, "length": str(len(data)), "offset": str(self.members[0][3]),
            "filename": WARC_MEMBER.rsplit("/", 1)[-1]}))
        self.add(data)

    def close(self) -> None:
        self.end()
        self.begin(INDEX_MEMBER)
        date = re.sub("[^0-9]", "", RECORD_DATE)
        for key, entry in sorted(self.index, key=lambda e: e[0]):
            self.add(f"{key} {date} {json.dumps(entry)}\n".encode())
        self.end()
        start = self.at
        for name, offset, checksum, size in self.members:
            extra = struct.pack("<2H3Q", 1, 24, size, size, offset)
            self.put(struct.pack("<4s6H3L5H2L", b"PK\1\2", 45, 45, 8, 0, 0, 33, checksum, BIG, BIG,
                                 len(name), len(extra), 0, 0, 0, 0, BIG) + name + extra)
        size, n, end = self.at - start, len(self.members), self.at
        self.put(struct.pack("<4sQ2H2L4Q", b"PK\6\6", 44, 45, 45, 0, 0, n, n, size, start))
        self.put(struct.pack("<4sLQL", b"PK\6\7", 0, end, 1))
        self.put(struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, BIG & 0xFFFF, BIG & 0xFFFF, BIG, BIG, 0))


@dataclass
class Member:
    offset: int
    size: int


def read_directory(source: BinaryIO) -> dict[str, Member]:
    """The stored members of a ZIP file and where their data lie.

    Reads the end of the file and the central directory, with or without the
    ZIP64 form, and the short header before each member.
    """
    size = source.seek(0, 2)
    tail_at = max(0, size - 65_557 - 20)
    source.seek(tail_at)
    tail = source.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack("<H2L", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        (place,) = struct.unpack("<Q", tail[end - 12:end - 4])
        source.seek(place)
        count, length, start = struct.unpack("<3Q", source.read(56)[32:56])
    source.seek(start)
    directory, at, members = source.read(length), 0, {}
    for _ in range(count):
        (method, packed, full, name_n, extra_n, comment_n, offset) = struct.unpack(
            "<10xH8x2L3H8xL", directory[at:at + 46])
        name = directory[at + 46:at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n:at + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack("<2H", extra[:4])
            if kind == 1:
                wide = list(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = wide.pop(0) if full == BIG else full
                packed = wide.pop(0) if packed == BIG else packed
                offset = wide.pop(0) if offset == BIG else offset
            extra = extra[4 + n:]
        if method == 0:
            source.seek(offset + 26)
            own_name, own_extra = struct.unpack("<2H", source.read(4))
            members[name] = Member(offset + 30 + own_name + own_extra, full)
        at += 46 + name_n + extra_n + comment_n
    return members


def _places(source: BinaryIO, members: dict[str, Member]) -> Iterator[tuple[int, int]]:
    """Where the records lie in the file and how long they are, by the stored indexes."""
    warcs = {name.rsplit("/", 1)[-1]: m for name, m in members.items()
             if name.endswith((".warc", ".warc.gz"))}
    for name, index in members.items():
        if name.endswith((".cdx", ".cdxj")):
            source.seek(index.offset)
            for line in source.read(index.size).splitlines():
                # Key and time stand before the fields; a header line has none.
                _, brace, fields = line.partition(b"{")
                if brace and not line.startswith(b"!"):
                    entry = json.loads(brace + fields)
                    file = warcs.get(entry.get("filename", "").rsplit("/", 1)[-1]) or next(iter(warcs.values()))
                    yield file.offset + int(entry["offset"]), int(entry["length"])


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record that an index of the package lists, in file order.

    Archives and indexes are found in the ZIP directory by the ends of their names.
    """
    for offset, length in sorted(set(_places(source, read_directory(source)))):
        source.seek(offset)
        record = source.read(length)
        record = gzip.decompress(record) if record.startswith(b"\x1f\x8b") else record
        head, _, content = record.partition(b"\r\n\r\n")
        fields = dict(h.split(": ", 1) for h in head.decode("utf-8", "replace").split("\r\n")[1:])
        yield fields, content[:int(fields["Content-Length"])]


def described_record(fields: dict[str, str], content: bytes) -> tuple:
    """Page, url, type, payload length, digest, page referred to and payload of a record.

    A record of an HTTP response holds its payload after the HTTP headers. Digests
    are given in hexadecimal, whether the record has them so or in base 32. Only
    payloads stored without HTTP are checked, as writers differ on encoded ones.
    """
    http = fields.get("Content-Type", "").startswith("application/http")
    payload = content.partition(b"\r\n\r\n")[2] if http else content
    refers_to = fields.get("WARC-Refers-To")
    found = hashlib.sha1(payload).hexdigest()
    digest = fields.get("WARC-Payload-Digest", found).removeprefix("sha1:")
    if len(digest) == 32:
        digest = base64.b32decode(digest).hex()
    if fields["WARC-Type"] != "revisit" and not http and digest != found:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            int(fields.get("WARC-Payload-Length", len(payload))), digest,
            refers_to and _page(refers_to), payload)


def link_revisits(pages: DataFrame, id_col: str, payload: Column, least_bytes: int) -> DataFrame:
    """Page, digest and length of each repeated payload, and what it ``refers_to``.

    Of the pages with the same payload of ``least_bytes`` or more, the one
    with the largest id is the response that the others refer to. Digests are
    counted before they are joined back, so many copies of one page meet only
    as one row per task.
    """
    keys = saved(pages.select(F.col(id_col).alias("page_id"), F.sha1(payload).alias("digest"),
                              F.octet_length(payload).alias("bytes")))
    first = saved(keys.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes").agg(
        F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    return keys.join(first, ["digest", "bytes"]).where("page_id <> first").select(
        F.col("page_id").alias("__page"), F.col("digest").alias("__digest"),
        F.col("bytes").alias("__bytes"), F.col("first").alias("__refers_to"))


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Write every page as a WARC record into ZIP packages under ``folder``.

    Returns the finished packages, ``path`` and ``records``. Each task writes
    packages of its own name, so what a failed task leaves is in no result.
    A null html is an empty payload, and a page without an id is always a
    response. An empty table gives no package.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    revisits = link_revisits(pages, id_col, payload, least_bytes).distinct()
    # An id may stand for several pages, of which only some are copies.
    same = ((F.col(id_col) == F.col("__page")) & (F.sha1(payload) == F.col("__digest"))
            & (F.octet_length(payload) == F.col("__bytes")))
    rows = pages.join(revisits, same, "left").select(
        F.col(id_col).cast("string").alias("page"), F.coalesce(url_col, F.lit("")).alias("url"),
        payload.alias("payload"), F.col("__refers_to").cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.wacz"
        out = writer = None
        for batch in batches:
            if writer is None:
                out = _open(path, "wb")
                writer = PackageWriter(out)
            for page, url, data, refers_to in batch.itertuples(index=False):
                data = bytes(data)
                # A page without an id is named by the empty text.
                url = url.replace("\r", "%0D").replace("\n", "%0A")
                writer.record(url, record_bytes(url, page or "", data, hashlib.sha1(data).hexdigest(),
                                                refers_to))
        if writer is not None:
            writer.close()
            out.close()
            yield pd.DataFrame({"path": [path], "records": [len(writer.index)]})

    return saved(rows.mapInPandas(write, "path string, records long"))


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages in column ``path``, without extracting them.

    Returns ``page_id`` (text), ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` and ``payload``; a revisit has the
    length and digest of the payload it refers to, and an empty payload. The
    digest of a response is computed from what was read, and a record that
    does not match its header fails the job.
    """
    ship_package(packages.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with _open(path, "rb") as source:
                    rows, size = [], 0
                    for fields, content in read_records(source):
                        try:
                            rows.append(described_record(fields, content))
                        except ValueError as exc:
                            raise ValueError(f"{path}: {exc}") from exc
                        size += len(content)
                        if size > 8 << 20:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=columns)

    schema = ("page_id string, url string, record_type string, payload_bytes long,"
              " payload_digest string, refers_to string, payload binary")
    columns = [c.split()[0] for c in schema.split(",")]
    # One package a task: the paths are few and each stands for much data.
    numbered = saved(packages.select("path", (F.row_number().over(Window.orderBy("path")) - 1).alias("task")))
    return (numbered.repartitionById(max(1, numbered.count()), "task").select("path")
            .mapInPandas(read, schema))


def _page(record_id: str) -> str | None:
    return record_id.removeprefix("<").removesuffix(">").removeprefix("urn:page:") or None


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into packages in the shared folder and read them back."""
    folder = new_work_dir(spark, "web-archives")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    packages = write_packages(read_table(spark, tables_dir, "pages"), folder)
    return read_packages(packages).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
