"""Write pages to WARC files with an index, and read selected records back by byte ranges.

Each task streams its records to archives of its own, every record a gzip member, and
returns an index row per record: file, offset, length, address and digest.  The index is a
Spark table; a file of a failed attempt is in no index row and so is never read.  Reading
sorts the wanted rows by place and joins neighbouring byte ranges into one request.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

LEAST_REVISIT_BYTES = 1_000
ARCHIVE_BYTES = 1 << 30
READ_BYTES, READ_GAP = 8 << 20, 64 << 10

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("length", T.LongType()),
    ]
)
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("refers_to", T.LongType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark folder and the path in it."""
    scheme, colon, path = folder.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (path if colon else folder).lstrip("/")
    return fs.FileSystem.from_uri(folder)


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit names the record that holds the payload and has no body."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "X-Payload-Length": len(payload),
        "Content-Type": "text/html",
        "Content-Length": len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields and the body of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def _page_number(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number not in ("", "None") else None


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write every page to archives in ``folder``, a new shared one, and return their index.

    ``pages`` has page_id, url and html; the payload is the html in UTF-8, null as empty.  Of
    equal payloads of 1,000 bytes or more the one with the largest page_id is a response and
    the others revisit it; smaller ones are all responses, and so are repeated rows of that
    page.  Only digests are grouped; payloads are never gathered.  Other columns are left out.
    """
    spark = pages.sparkSession
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    shared = F.when(F.octet_length("html") >= LEAST_REVISIT_BYTES, F.sha1(F.col("html").cast("binary")))
    digests = rows.select("page_id", shared.alias("digest")).where("digest is not null")
    holders = digests.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1")
    keyed = rows.withColumn("digest", F.coalesce(shared, F.xxhash64("page_id").cast("string")))  # spreads the small ones
    refers = F.when(F.col("holder") != F.coalesce("page_id", F.col("holder") - 1), F.col("holder"))
    ready = keyed.join(holders, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))
    schema = to_arrow_schema(INDEX_SCHEMA)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(f"{path}/archives")
        name, out, at = "", None, 0
        for batch in batches:
            index = []
            for page_id, url, text, refers_to in zip(*batch.columns):
                if out is None or at > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/archives/{name}", compression=None)
                payload, page, address, holder = text.as_py().encode(), page_id.as_py(), url.as_py(), refers_to.as_py()
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                member = packer.compress(build_record(page, address, payload, holder, stamp)) + packer.flush()
                out.write(member)
                kind = "response" if holder is None else "revisit"
                index.append((page, address, kind, hashlib.sha1(payload).hexdigest(), len(payload), name, at, len(member)))
                at += len(member)
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*index), schema)], schema=schema)
        if out:
            out.close()

    ready.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows, with payloads (empty for revisits).

    The digest of a response is computed from the payload that was read; that of a revisit is
    the one its record states.  An index without rows gives no records.
    """
    schema = to_arrow_schema(RECORD_SCHEMA)

    def fetch(system: fs.FileSystem, path: str, wanted: list[tuple[str, int, int]]) -> pa.RecordBatch:
        name, first = wanted[0][:2]
        with system.open_input_file(f"{path}/archives/{name}") as archive:
            raw = archive.read_at(wanted[-1][1] + wanted[-1][2] - first, first)
        rows = []
        for _, offset, length in wanted:
            fields, body = parse_record(zlib.decompress(raw[offset - first : offset - first + length], 31))
            stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            held = fields["WARC-Type"] == "response"
            rows.append((
                _page_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                _page_number(fields.get("WARC-Refers-To")), hashlib.sha1(body).hexdigest() if held else stated,
                len(body) if held else int(fields["X-Payload-Length"]), body,
            ))
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        wanted: list[tuple[str, int, int]] = []
        for batch in batches:
            for place in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted:
                    name, first, end = wanted[0][0], wanted[0][1], wanted[-1][1] + wanted[-1][2]
                    if place[0] != name or place[1] - end > READ_GAP or place[1] + place[2] - first > READ_BYTES:
                        yield fetch(system, path, wanted)
                        wanted = []
                wanted.append(place)
        if wanted:
            yield fetch(system, path, wanted)

    places = index.select("file", "offset", "length")
    stretch = (F.col("offset") / (8 * READ_BYTES)).cast("long")  # a large archive is read by several tasks
    return places.repartition("file", stretch).sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_SCHEMA)
