"""Web pages as WARC records in seekable Zstandard bundles.

Each task writes one bundle: records are grouped into independent frames, and a
last, skippable frame lists the size of every frame.  An index maps each record to
its bundle, frame and place in the frame, so a reader decompresses one frame to get
one record.  A page whose payload another page already has becomes a revisit record,
which refers to that page instead of holding the payload.

Bundles get a new name in each attempt of a task, and the index names only those
of attempts that succeeded; a lost executor leaves at most a file that nothing reads.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from functools import partial

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.scratch import Scratch, broadcast_small

FRAME_BYTES = 1 << 20
LEAST_REVISIT = 100  # bytes of payload from which equal payloads are stored once
# The seekable format of Zstandard: a skippable frame, and the number that ends it.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, start int, length int"
RECORDS = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def record_id(page_id: int) -> str:
    """A UUID of version 8 that holds the page's id."""
    page_id &= (1 << 64) - 1
    return uuid.UUID(int=8 << 76 | (page_id >> 62) << 64 | 2 << 62 | page_id & (1 << 62) - 1).urn


def page_of(record: str) -> int:
    number = uuid.UUID(record.strip("<>")).int
    page_id = (number >> 64 & 3) << 62 | number & (1 << 62) - 1
    return page_id - (1 << 64) if page_id >> 63 else page_id


def make_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id(page_id)}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    head.append(f"WARC-Payload-Digest: sha-256:{digest}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{record_id(refers_to)}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORDS``; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    digest, refers_to = fields["WARC-Payload-Digest"].removeprefix("sha-256:"), fields.get("WARC-Refers-To")
    if refers_to is None and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    own = payload if refers_to is None else None
    return page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], own, size, digest, refers_to and page_of(refers_to)


def _write(batches, folder: str, date: str):
    files, root = pafs.FileSystem.from_uri(folder)
    name, out, sizes = f"{uuid.uuid4().hex}.warc.zst", None, []
    pack, frame, held = zstandard.ZstdCompressor(level=3), [], 0

    def close_frame():
        nonlocal frame, held
        if frame:
            data = pack.compress(b"".join(frame))
            out.write(data)
            sizes.append((len(data), held))
            frame, held = [], 0

    for batch in batches:
        rows = []
        for page in batch.to_pylist():
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            record = make_record(page["page_id"], page["url"], (page["html"] or "").encode(), page["digest"], page["refers_to"], date)
            if held + len(record) > FRAME_BYTES:
                close_frame()
            rows.append((page["page_id"], name, len(sizes), held, len(record)))
            frame.append(record)
            held += len(record)
        names = ["page_id", "bundle", "frame", "start", "length"]
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
    if out is not None:
        close_frame()
        table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
        out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        out.close()


def frame_places(file) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the table at the file's end."""
    end = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != SEEKABLE:
        raise ValueError("this bundle has no seek table")
    table, at, places = file.read_at(8 * count, end - 9 - 8 * count), 0, []
    for packed, _ in struct.iter_unpack("<II", table):
        places.append((at, packed))
        at += packed
    return places


def _read(batches, folder: str):
    files, root = pafs.FileSystem.from_uri(folder)
    unpack, now, file, places, data = zstandard.ZstdDecompressor(), None, None, [], b""
    for batch in batches:
        rows, held = [], 0
        for place in batch.to_pylist():
            if now is None or now[0] != place["bundle"]:
                if file is not None:
                    file.close()
                file = files.open_input_file(f"{root}/{place['bundle']}")
                places, now = frame_places(file), None
            if now != (place["bundle"], place["frame"]):
                at, size = places[place["frame"]]
                data, now = unpack.decompress(file.read_at(size, at)), (place["bundle"], place["frame"])
            rows.append(parse_record(data[place["start"] : place["start"] + place["length"]]))
            held += place["length"]
            if held > 16 * FRAME_BYTES:
                yield _records(rows)
                rows, held = [], 0
        yield _records(rows)
    if file is not None:
        file.close()


def _records(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write one record for each page into bundles in ``folder``, and return their index.

    ``folder`` is a path or URI that all executors share.  Of equal payloads of at least
    ``LEAST_REVISIT`` bytes, the page with the smallest id keeps the payload.  A null payload
    counts as empty, and a null address is left out.  Pages without an id are not written;
    rows that share an id give a record each.  The index has the columns of ``INDEX``.
    """
    scratch = Scratch(pages.sparkSession, "archives")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    rows = rows.where("page_id is not null")
    known = rows.where(F.octet_length("html") >= LEAST_REVISIT).select("page_id", "digest")
    first = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = scratch.store(known.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct())
    rows = rows.join(broadcast_small(revisits), ["page_id", "digest"], "left")
    index = scratch.store(rows.mapInArrow(partial(_write, folder=folder, date=date), INDEX))
    scratch.clear(keep=1)
    return index


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, with the columns of ``RECORDS``; a revisit has no payload."""
    placed = index.repartition("bundle").sortWithinPartitions("bundle", "frame", "start")
    return placed.mapInArrow(partial(_read, folder=folder), RECORDS)
