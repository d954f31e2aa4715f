"""Web archives (WARC 1.1) compressed record by record, with the dictionary in the file itself.

A file starts with a skippable frame that holds the Zstandard dictionary; each record is a frame
of its own. A payload that the crawl holds more than once is stored once: the other records are
revisits, which name the record that has it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.frames import read_files, skippable, skippable_content, write_frames
from playlake.llm.sample import sample_rows
from playlake.llm.tokenfiles import train_dictionary

#: The dictionary is built from the records of so many pages of at most so many characters.
DICTIONARY_PAGES, DICTIONARY_CHARS = 1000, 20_000
DICTIONARY_KIND = 13  # magic number 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD_SIZE = re.compile(rb"\r\nContent-Length: (\d+)\r\n")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    text = (record_id or "")[len("<urn:page:") : -1]
    return int(text) if text else None


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record; a revisit where ``first``, the page that holds the payload, is another one.

    Its block is the HTTP response, which a revisit ends after the headers; these always tell the
    payload's size. Line breaks in a URL are percent-encoded.
    """
    revisit = first is not None and first != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if url is not None:
        headers["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        headers |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": _record_id(first)}
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


class _Archive:
    """The frames of one task's file: the dictionary, then each record."""

    def __init__(self, dictionary: bytes, date: str):
        self.dictionary, self.date = dictionary, date

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(self.dictionary))
        header = [skippable(self.dictionary, DICTIONARY_KIND)]
        for batch in batches:
            frames, header = header, []
            for page_id, url, html, first in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
                payload = (html or "").encode("utf-8", "surrogatepass")
                frames.append(zstd.compress(record(page_id, url, payload, first, self.date)))
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})


def write_warc(pages: DataFrame, path: str, date: str, min_payload: int = 0) -> None:
    """Write a record for each row of ``pages(page_id, url, html)``, its payload the html in UTF-8.

    Of records with equal payloads of at least ``min_payload`` bytes, the one with the smallest
    page_id is a response and the others revisit it. A null html is an empty payload. Repeated
    rows with that smallest page_id are all responses, as is a row without a page_id when no
    other row has its payload. ``date`` is the time of the crawl (ISO 8601).
    """
    pages = pages.select("page_id", "url", "html")
    sample = sample_rows(pages, F.col("page_id"), DICTIONARY_PAGES, DICTIONARY_CHARS)
    dictionary = train_dictionary([record(page, url, html.encode(), None, date) for page, url, html in sample])
    large = F.octet_length("html") >= min_payload
    keyed = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("digest", F.when(large, F.sha1("html")))
    firsts = keyed.select("digest", "page_id").where("digest is not null").groupBy("digest")
    # Both sides are shuffled by the join alone, so that Spark can split a payload with very many pages.
    firsts = firsts.agg(F.min("page_id").alias("first")).checkpoint()
    rows = keyed.join(firsts, "digest", "left").select("page_id", "url", "html", "first")
    write_frames(rows.mapInArrow(_Archive(dictionary, date), "frame binary"), path, "warc.zst")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    for content in chain.from_iterable(batch.column("content") for batch in batches):
        data = memoryview(content.as_buffer())
        dictionary = zstandard.ZstdCompressionDict(bytes(skippable_content(data)))
        stream = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(data, read_across_frames=True)
        rows, size = [], 0
        with io.BufferedReader(stream, 1 << 16) as lines:
            while lines.readline():
                headers = {}
                while (line := lines.readline()) != b"\r\n":
                    name, _, value = line[:-2].decode("utf-8", "surrogatepass").partition(": ")
                    headers[name] = value
                block = lines.read(int(headers["Content-Length"]))
                lines.read(4)
                end = block.index(b"\r\n\r\n") + 4
                revisit = headers["WARC-Type"] == "revisit"
                rows.append(
                    (
                        _page_id(headers["WARC-Record-ID"]),
                        headers.get("WARC-Target-URI"),
                        headers["WARC-Type"],
                        _page_id(headers.get("WARC-Refers-To")),
                        headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                        int(_PAYLOAD_SIZE.search(block, 0, end)[1]),
                        None if revisit else block[end:],
                    )
                )
                size += len(block)
                if size > 1 << 22:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
                    rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload) of every record.

    ``payload_digest`` is the base32 SHA-1 of the full payload; a revisit's payload is null.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    return read_files(spark, path, "warc.zst").mapInArrow(_records, schema)
