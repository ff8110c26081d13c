"""Web archives in Zstandard: one frame per record, with a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; each record
after it is a frame of its own, compressed with that dictionary. Payloads that
were archived before are kept as revisit records without a body.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
VERSION = b"WARC/1.1"
# An archive is closed once it has this many bytes, as a reader holds one whole.
ARCHIVE_BYTES = 16_000_000
# The dictionary is trained on at most this many payloads of each task.
DICTIONARY_SAMPLES = 500
DICTIONARY_BYTES = 32_768
# Frames are fed to the decoder in slices, so little is copied at a frame's end.
_SLICE = 16_384
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None,
                 date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response."""
    block = _HTTP_HEAD + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "X-Page-ID": page_id,
        "X-Payload-Length": len(payload),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "X-Refers-To-Page-ID": refers_to,
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = len(block)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(payloads: list[bytes]) -> bytes:
    """A trained dictionary, or an empty one where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except zstandard.ZstdError:
        return b""


def _writer(folder: str, date: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        sink, n_files, written, compressor, start = None, 0, 0, None, b""

        def close():
            # A rename makes the archive appear whole; a repeated task replaces it with the same.
            sink.close()
            store.move(f"{root}/_{attempt}", f"{root}/part-{part:06d}-{n_files:04d}.warc.zst")

        for batch in batches:
            payloads = [x or b"" for x in batch["payload"]]
            if compressor is None:
                learned = _dictionary([x for x in payloads if x][:DICTIONARY_SAMPLES])
                start = DICTIONARY_MAGIC.to_bytes(4, "little") + len(learned).to_bytes(4, "little") + learned
                compressor = zstandard.ZstdCompressor(
                    level=3, write_checksum=True,
                    dict_data=zstandard.ZstdCompressionDict(learned) if learned else None)
            for page_id, url, payload, refers_to in zip(
                    batch["page_id"], batch["url"], payloads, batch["refers_to"]):
                if sink is None:
                    sink, written = store.open_output_stream(f"{root}/_{attempt}"), len(start)
                    sink.write(start)
                other = None if pd.isna(refers_to) else int(refers_to)
                frame = compressor.compress(record_bytes(int(page_id), url, payload, other, date))
                sink.write(frame)
                written += len(frame)
                if written >= ARCHIVE_BYTES:
                    close()
                    sink, n_files = None, n_files + 1
            yield pd.DataFrame({"n_records": [len(batch)]})
        if sink is not None:
            close()

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> int:
    """Write a record per page (``page_id, url, html``) to archives under ``folder``; return their number.

    Of pages with equal payloads, also of those without html, the one with the
    largest page_id becomes the response and the others revisit it. Null html
    is an empty payload. Rows without a page_id are left out. Only digests
    are grouped; a page's html moves at most once, to meet its verdict.
    """
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = rows.select("page_id", F.unhex(F.sha1("payload")).alias("digest"))
    latest = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = digests.join(latest, "digest").where("page_id < refers_to").select(
        "page_id", F.col("refers_to").cast("string").alias("refers_to")).distinct()
    # An empty table has no task that would make the folder.
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    # In a fixed order a repeated task writes the same archives again.
    written = (rows.join(revisits, "page_id", "left").sortWithinPartitions("page_id")
               .mapInPandas(_writer(folder, date), "n_records long"))
    return written.agg(F.sum("n_records")).first()[0] or 0


def _frames(content: bytes) -> Iterator[bytes]:
    """The records of an archive; a damaged frame raises ``ValueError``."""
    view, at, learned = memoryview(content), 0, None
    if len(content) >= 8 and 0x184D2A50 <= int.from_bytes(content[:4], "little") <= 0x184D2A5F:
        at = 8 + int.from_bytes(content[4:8], "little")
        if at > len(content):
            raise ValueError("dictionary frame is cut short")
        learned = bytes(view[8:at])
        if learned.startswith(FRAME_MAGIC):  # the dictionary may be compressed itself
            learned = zstandard.ZstdDecompressor().decompressobj().decompress(learned)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(learned) if learned else None)
    while at < len(content):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("last frame is cut short")
            piece = view[at : at + _SLICE]
            try:
                parts.append(frame.decompress(piece))
            except zstandard.ZstdError as error:
                raise ValueError(f"frame can't be decoded: {error}") from error
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Header fields (lower-case names) and payload of a record, checked.

    Raises ``ValueError`` where the version, a required header, a length or
    the digest of the payload is wrong.
    """
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            raise ValueError("header line without a colon")
        fields[name.strip().lower()] = value.strip()
    if missing := [name for name in _REQUIRED if not fields.get(name)]:
        raise ValueError(f"no header {', '.join(missing)}")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4:
        raise ValueError("length of the block differs from Content-Length")
    if not rest.endswith(b"\r\n\r\n"):
        raise ValueError("record doesn't end with two line ends")
    payload = rest[:-4].partition(b"\r\n\r\n")[2]
    if fields["warc-type"] == "response":
        if fields.get("x-payload-length", str(len(payload))) != str(len(payload)):
            raise ValueError("length of the payload differs from its header")
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if stated and stated != payload_digest(payload):
            raise ValueError("digest of the payload differs from its header")
    return fields | {"payload": payload}


def _number(value: str | None) -> str | None:
    return value if value and value.lstrip("-").isdigit() else None


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def row(path, fields, error=None):
        return {"archive": path, "page_id": _number(fields.get("x-page-id")),
                "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"),
                "payload_bytes": _number(fields.get("x-payload-length")),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                "refers_to": _number(fields.get("x-refers-to-page-id")),
                "payload": fields.get("payload"), "error": error}

    columns = list(row("", {}))
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            try:
                for record in _frames(content):
                    try:
                        rows.append(row(path, parse_record(record)))
                    except ValueError as error:
                        rows.append(row(path, {}, str(error)))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            except ValueError as error:  # later frames can't be found
                rows.append(row(path, {}, str(error)))
            yield pd.DataFrame(rows, columns=columns)


def read_archives(spark, folder: str) -> DataFrame:
    """A row per record of the archives in ``folder``, with its payload.

    A record that fails a check has its reason in ``error`` and nulls elsewhere;
    after a damaged frame the rest of that archive can't be read, which is one
    such row. Revisits have no payload, but the length and digest it had.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
             .select("path", "content"))
    text = ("archive string, page_id string, url string, record_type string, payload_bytes string, "
            "payload_digest string, refers_to string, payload binary, error string")
    return files.mapInPandas(_read, text).withColumns(
        {name: F.col(name).cast("long") for name in ("page_id", "payload_bytes", "refers_to")})
