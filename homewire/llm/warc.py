"""Dictionary-compressed WARC archives.

An archive file starts with a skippable Zstandard frame that holds a dictionary.  Each record
follows as a frame of its own, compressed with that dictionary, so that small records compress
well and any record can be read alone.

Spark's text writer stores the frames, with its commit protocol and on any file system that
Spark can write.  It puts a separator after every row, for which an empty skippable frame is
used: readers of Zstandard skip it.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homewire.llm.common import pieces, read_table
from homewire.session import new_output_dir

# Frame types: the skippable frame that holds the dictionary, and an empty skippable frame.
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("latin-1")

# Records with equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 100
# An archive ends before it grows beyond this size.  Only a single larger record may exceed it.
ARCHIVE_BYTES = 128 << 20


def page_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response.

    Both carry the HTTP header with the full payload's length, and its digest.
    """
    def urn(page: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest}')}>"

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": urn(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        # A header is one line: control characters of odd addresses are percent-encoded.
        head["WARC-Target-URI"] = "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url)
    if page_id is not None:
        head["Page-ID"] = page_id
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = urn(refers_to)
        head["Refers-To-Page-ID"] = refers_to
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes], size: int = 1 << 16) -> bytes:
    """A Zstandard dictionary for records like ``samples``; empty if they are too few or too alike."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def stamped(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, size, digest and refers_to (null: a response) of every page.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, those with the smallest page_id
    are responses and the others refer to it.  Pages without an id are always responses.  A null
    html is an empty payload.  Only ids and digests are grouped; payloads join on the page's id,
    so a payload that very many pages share stays spread out.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    found = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest")
    )
    large = found.where(F.col("size") >= REVISIT_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = (
        large.join(first.where("n > 1"), "digest").where("page_id > refers_to")
        .select("page_id", "digest", "refers_to").distinct()
    )
    return found.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", samples: int = 400,
                   sample_bytes: int = 1 << 16, level: int = 6, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archive ``pages`` (page_id, url, html) under ``path``, in files of up to ``archive_bytes``.

    The dictionary is trained on at most ``samples`` records of up to ``sample_bytes``, those with
    the smallest hash of page_id, and starts every file.  An empty table gives no archives.
    """
    marked = stamped(pages).select("page_id", "url", "payload", "size", "digest", "refers_to")
    small = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).where(
        F.octet_length("html") <= sample_bytes
    )
    # The hashes alone say which records to take, so no task sends more than those.
    place = F.xxhash64("page_id", "url")
    last = [r.place for r in small.select(place.alias("place")).orderBy("place").limit(samples).collect()][-1:]
    rows = small.where(place <= F.lit(last[0])).orderBy(place, "html").limit(samples).collect() if last else []
    dictionary = train_dictionary([
        page_record(r.page_id, r.url, r.html.encode(), len(r.html), "0" * 64, None, date) for r in rows
    ])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=known)
        first = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else b""
        archive, size, n = 0, 0, 0
        for batch in pieces(batches):
            columns = (batch.column(name) for name in ("page_id", "url", "payload", "size", "digest", "refers_to"))
            packed, archives = [], []
            for row in zip(*columns):
                frame = compressor.compress(page_record(*(value.as_py() for value in row), date))
                if not size or size + len(frame) + len(SEPARATOR) > archive_bytes:
                    archive, size = archive + 1, len(SEPARATOR)
                    packed.append(first)
                    archives.append(archive)
                    size += len(first)
                packed.append(frame)
                archives.append(archive)
                size += len(frame) + len(SEPARATOR)
            yield pa.record_batch({
                "archive": pa.array(archives, pa.int32()), "n": pa.array(range(n, n + len(packed)), pa.int64()),
                "frame": pa.array(packed, pa.binary()),
            })
            n += len(packed)

    # The writer needs each task's frames in the order of their archives, which they already have.
    archived = marked.mapInArrow(frames, "archive int, n long, frame binary").sortWithinPartitions("archive", "n")
    archived.select("archive", F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).partitionBy(
        "archive"
    ).text(path)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of one archive file."""
    known = None
    if len(archive) >= 8:
        magic, size = struct.unpack_from("<II", archive)
        if magic == DICTIONARY_MAGIC:
            known = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    decompressor = zstandard.ZstdDecompressor(dict_data=known)
    with io.BufferedReader(decompressor.stream_reader(archive, read_across_frames=True), 1 << 16) as stream:
        while stream.readline():
            head = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                head[name] = value
            block = stream.read(int(head["Content-Length"]))
            stream.read(4)
            yield head, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: page_id, url, record_type, refers_to, payload, payload_bytes
    and payload_digest.

    The digest of a response is that of the payload as read.  A revisit has a null payload and
    states the length and digest of the one it refers to.
    """
    import hashlib

    schema = ("page_id long, url string, record_type string, refers_to long, payload binary, "
              "payload_bytes long, payload_digest string")
    arrow = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string())])

    def number(text: str | None) -> int | None:
        return None if text is None else int(text)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, held = [], 0
                for head, block in records(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    row = {"page_id": number(head.get("Page-ID")), "url": head.get("WARC-Target-URI"),
                           "record_type": head["WARC-Type"], "refers_to": number(head.get("Refers-To-Page-ID"))}
                    if row["record_type"] == "response":
                        row |= {"payload": payload, "payload_bytes": len(payload),
                                "payload_digest": hashlib.sha256(payload).hexdigest()}
                    else:
                        row |= {"payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                                "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:")}
                    rows.append(row)
                    held += len(block)
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    path = new_output_dir(spark, "page_archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
