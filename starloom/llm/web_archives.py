"""Web pages written to and read from Zstandard-compressed WARC archives.

An archive begins with a skippable frame that holds a compression dictionary,
followed by one frame per record, so any record can be decoded by itself.
Archives are rows (path, content), as Spark's ``binaryFile`` source gives them:
files from elsewhere are read the same way, on any storage that Spark reaches.
"""

from __future__ import annotations

import re
import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sinks.files import new_run_folder

#: Uncompressed bytes after which an archive is closed.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 32 << 10
#: Records of an archive that its dictionary is made from, and bytes of each.
SAMPLE_RECORDS, SAMPLE_BYTES = 200, 16 << 10
SKIPPABLE_DICTIONARY = 0x184D2A5D
FRAME = b"\x28\xb5\x2f\xfd"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN_AT = "2000-01-01T00:00:00Z"

RECORD_SCHEMA = ("path string, record_id string, record_type string, target_uri string, "
                 "payload_digest string, payload_bytes bigint, refers_to string, payload binary, problem string")


# --- writing --------------------------------------------------------------------------------

def _record(key: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{key}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        headers |= {"WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def compress_records(records: list[bytes]) -> bytes:
    """One archive of these records, with a dictionary if they are alike enough to make one."""
    out, dictionary = [], None
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, [record[:SAMPLE_BYTES] for record in records[:SAMPLE_RECORDS]])
        content = dictionary.as_bytes()
        out.append(struct.pack("<II", SKIPPABLE_DICTIONARY, len(content)) + content)
    except zstandard.ZstdError:  # too few or too small samples
        pass
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    out += map(compressor.compress, records)
    return b"".join(out)


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                   revisit_bytes: int = 0, date: str = WRITTEN_AT) -> DataFrame:
    """One WARC record per page, as archives (path, content) of bounded size.

    The payload is the html in UTF-8; NULL counts as empty. Of equal payloads of
    at least ``revisit_bytes`` the page with the largest key is a response and
    the others are revisits that refer to it and carry no payload. Rows that
    repeat that key with the same payload are responses as well.
    """
    folder = new_run_folder(pages.sparkSession, "payloads")
    same = ["digest", "size"]
    rows = pages.select(
        F.col(key).cast("string").alias("key"), F.col(key).alias("order"),
        F.coalesce(url, F.lit("")).alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload")
    ).withColumns({"digest": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")})
    # Only repeated payloads need a partner; stored, they join as a plain table whose
    # frequent keys Spark can split.
    (rows.filter(F.col("size") >= revisit_bytes).groupBy(*same)
     .agg(F.max("order").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
     .write.parquet(folder))
    repeated = pages.sparkSession.read.parquet(folder)
    refers = F.when(~F.col("order").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    linked = rows.join(repeated, same, "left").select("key", "url", "payload", "digest", refers.alias("refers_to"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        task = TaskContext.get().partitionId()

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([f"pages-{task:05}-{number:05}.warc.zst"]),
                 pa.array([compress_records(held)], pa.binary())], names=["path", "content"])

        for batch in batches:
            for row in zip(*batch.columns):
                name, address, payload, digest, refers_to = (value.as_py() for value in row)
                held.append(_record(name or "", address, payload, b32encode(digest).decode(), refers_to, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    held, size, number = [], 0, number + 1
        if held:
            yield closed()

    return linked.mapInArrow(archive, "path string, content binary")


# --- reading --------------------------------------------------------------------------------

def frames(content: bytes) -> Iterator[bytes]:
    """The decoded frames of an archive, read with the dictionary from its leading frame."""
    at, dictionary = 0, None
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == SKIPPABLE_DICTIONARY:
        at = 8 + struct.unpack_from("<I", content, 4)[0]
        raw = content[8:at]
        if raw.startswith(FRAME):  # the dictionary may be compressed itself
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary = zstandard.ZstdCompressionDict(raw)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(content):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the last frame is cut off")
            piece = content[at:at + (64 << 10)]
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _headers(block: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict[str, object]:
    """The fields of one record; ``problem`` says what is wrong with it, else None."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, warc = _headers(head)
    length = warc.get("content-length", "")
    out = {"record_id": warc.get("warc-record-id"), "record_type": warc.get("warc-type"),
           "target_uri": warc.get("warc-target-uri"), "refers_to": warc.get("warc-refers-to"),
           "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date") if name not in warc]
    if not version.startswith("WARC/1."):
        return out | {"problem": "not a WARC record"}
    if missing:
        return out | {"problem": f"no {missing[0]}"}
    if not re.fullmatch("[0-9]+", length) or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "the content is not as long as its header says"}
    block = rest[:-4]
    if not warc.get("content-type", "").startswith("application/http"):
        return out | {"payload": block, "payload_bytes": len(block)}
    http, _, payload = block.partition(b"\r\n\r\n")
    said = _headers(http)[1].get("content-length", "")
    size = int(said) if re.fullmatch("[0-9]+", said) else len(payload)
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": size}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if size != len(payload):
        return out | {"problem": "the payload is not as long as its header says"}
    if out["payload_digest"] and b32encode(sha1(payload).digest()).decode() != out["payload_digest"]:
        return out | {"problem": "the payload does not match its digest"}
    return out


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives (path, content): ``RECORD_SCHEMA``, payload NULL unless asked for.

    Records that break the format are rows with a ``problem``; what follows a
    frame that can't be decoded is one such row. ``payload_bytes`` of a revisit is
    the size of the payload it refers to.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}

        def packed(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([row.get(n) for row in rows], kinds.get(n, pa.string())) for n in names], names=names)

        for batch in batches:
            for path, content in zip(*batch.columns):
                rows, size = [], 0
                try:
                    for record in frames(content.as_py() or b""):
                        found = parse_record(record)
                        if not payloads:
                            found.pop("payload", None)
                        rows.append(found | {"path": path.as_py()})
                        size += len(found.get("payload") or b"")
                        if size >= ARCHIVE_BYTES:
                            yield packed(rows)
                            rows, size = [], 0
                except (ValueError, struct.error, zstandard.ZstdError) as error:
                    rows.append({"path": path.as_py(), "problem": f"broken frame: {error}"})
                if rows:
                    yield packed(rows)

    return archives.select("path", "content").mapInArrow(read, RECORD_SCHEMA)
