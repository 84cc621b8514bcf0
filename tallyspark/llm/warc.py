"""Web pages as WARC records in seekable Zstandard archives.

An archive is a row of independent Zstandard frames, each with some records,
and a seek table in a skippable frame at its end. Common tools read it as one
.warc.zst file; a reader that knows a record's frame decompresses that frame alone.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.text import steps, text_bytes
from tallyspark.session import checkpointed

#: Bytes of records in one frame, and of frames in one archive; a longer record has a frame of its own.
FRAME_BYTES, ARCHIVE_BYTES = 1 << 20, 1 << 30
#: Bytes of records that one task reads, about.
TASK_BYTES = 32 << 20
#: Numbers of the seekable format: a skippable frame, the end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: The profile of a revisit whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, archive string, frame int, offset long, length long"
RECORD = ("page_id long, record_type string, refers_to long, url string, payload binary, payload_bytes long, "
          "payload_digest string")


def record_id(page_id: int | None) -> str:
    """A page's record identifier: a UUID of the free form (version 8) around its number."""
    if page_id is None:
        return f"<{uuid.uuid4().urn}>"
    bits = page_id % (1 << 64)
    return f"<{uuid.UUID(int=(bits >> 16) << 80 | 8 << 76 | 2 << 62 | bits & 0xFFFF).urn}>"


def page_of(identifier: str) -> int | None:
    """The page number in a record identifier."""
    value = uuid.UUID(identifier.strip("<>")).int
    if value >> 76 & 15 != 8:
        return None
    bits = (value >> 80) << 16 | value & 0xFFFF
    return bits - (1 << 64) if bits >> 63 else bits


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, keeper: int | None, date: str) -> bytes:
    """One record; with a `keeper` a revisit of that page, which holds the HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if keeper is not None else http + payload
    fields = {"WARC-Type": "response" if keeper is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if keeper is not None:
        fields |= {"WARC-Refers-To": record_id(keeper), "WARC-Profile": SAME_PAYLOAD}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def fields_of(head: bytes) -> dict[str, str]:
    """The named fields of a record or HTTP header."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """A record's columns; payload_bytes and payload_digest of a revisit are those of the page it was written for."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = fields_of(head)
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    response = fields["WARC-Type"] == "response"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "refers_to": None if response else page_of(fields["WARC-Refers-To"]), "url": fields.get("WARC-Target-URI"),
            "payload": payload if response else None, "payload_bytes": int(fields_of(http)["Content-Length"]),
            "payload_digest": digest}


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The footer: compressed and full size of every frame."""
    body = b"".join(struct.pack("<II", *size) for size in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(archive) -> list[tuple[int, int]]:
    """Where each frame of an open archive starts, and its compressed size."""
    end = archive.size()
    archive.seek(end - 9)
    frames, _, magic = struct.unpack("<IBI", archive.read(9))
    if magic != SEEKABLE:
        raise ValueError("the archive has no seek table")
    archive.seek(end - 9 - 8 * frames)
    table, at = [], 0
    for size, _ in struct.iter_unpack("<II", archive.read(8 * frames)):
        table.append((at, size))
        at += size
    return table


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write a record for every page into archives in `folder` and return their index, kept in `folder`/index.

    `pages` has page_id, url and html; the payload is the html in UTF-8, null as
    empty. Of pages with equal payloads of `least_bytes` or more, the one with the
    largest page_id becomes a response and the others revisit it; shorter ones are
    all responses, and so are pages without page_id where no equal page has one.
    White space and non-ASCII letters in a url are percent-encoded, as the format asks.

    `folder` is new and on a file system that every executor reaches (file:, hdfs:,
    s3: or gs:). A task that is run again writes new archives; the index names those of
    the tasks that count, and others are left unused. The index has one row for each page:
    page_id, archive, frame, offset (in the frame's records) and length.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", text_bytes("html").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = checkpointed(rows.where(F.length("payload") >= least_bytes).groupBy("digest")
                          .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = rows.join(copies, "digest", "left").withColumn("keeper", F.when(
        ~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")))

    places = pa.schema([("page_id", pa.int64()), ("archive", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()),
                        ("length", pa.int64())])

    def write(batches):
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        packer, archive, name, sizes, frame, index = zstandard.ZstdCompressor(level=3), None, "", [], bytearray(), []

        def end_frame():
            packed = packer.compress(bytes(frame))
            archive.write(packed)
            sizes.append((len(packed), len(frame)))
            frame.clear()

        def end_archive():
            if frame:
                end_frame()
            archive.write(seek_table(sizes))
            archive.close()
            sizes.clear()

        for rows in steps(batches, "payload"):
            for page, url, payload, digest, keeper in zip(*(rows[c] for c in ("page_id", "url", "payload", "digest", "keeper"))):
                if archive is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    archive = files.open_output_stream(f"{base}/{name}", compression=None)
                record = build_record(page, url, payload, digest, keeper, date)
                if frame and len(frame) + len(record) > FRAME_BYTES:
                    end_frame()
                index.append({"page_id": page, "archive": name, "frame": len(sizes), "offset": len(frame), "length": len(record)})
                frame += record
                if archive.tell() > ARCHIVE_BYTES:
                    end_archive()
                    archive = None
            # These rows count only when the whole task has succeeded, its last frame included.
            yield pa.RecordBatch.from_pylist(index, places)
            index.clear()
        if archive is not None:
            end_archive()

    files, base = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    revisits.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of `index` point to: RECORD's columns, one row each.

    `index` may be any part of what write_archives() returned: only the frames that hold its
    records are read, each by one task and once.
    A revisit has no payload; refers_to names the page that holds it.
    """
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches):
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        name, number, archive, table, frame = None, None, None, [], b""
        for batch in batches:
            found, held = [], 0
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name, number = row["archive"], None
                    archive = files.open_input_file(f"{base}/{name}")
                    table = read_seek_table(archive)
                if row["frame"] != number:
                    number = row["frame"]
                    archive.seek(table[number][0])
                    frame = zstandard.ZstdDecompressor().decompress(archive.read(table[number][1]))
                found.append(parse_record(frame[row["offset"]:row["offset"] + row["length"]]))
                held += row["length"]
                if held > 16 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)

    held = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    return (index.repartition(held // TASK_BYTES + 1, "archive", "frame").sortWithinPartitions("archive", "frame", "offset")
            .mapInArrow(read, RECORD))
