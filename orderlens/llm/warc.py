"""WARC archives of web pages: writing, and a sequential reader.

Every record is one gzip member.  Pages with equal payloads are stored once: the first
(by page_id) is a response record, the others are revisit records that refer to it and
hold the HTTP headers only.  The reader goes through an archive as a stream, inflates
member by member, frames blocks by their content length and verifies their digests, so
it needs memory for one record, however large the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.shared_files import file_system, new_folder
from orderlens.llm.storage import split_by_keys, stored

FILE_BYTES = 1 << 28  # an archive is closed beyond this size
_READ = 1 << 16
_GROUP_BYTES = 1 << 22  # payloads handed on at a time


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]+', '%20', url or 'about:blank')}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _fields(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record of an archive, in order.

    Raises ValueError for a record that is cut off or doesn't match its length or digest.
    """
    rest = b""
    while rest := rest or file.read(_READ):
        member, data, size, fields, start = zlib.decompressobj(31), bytearray(), None, {}, 0
        while not member.eof:
            if not rest and not (rest := file.read(_READ)):
                raise ValueError("the archive ends inside a record")
            data += member.decompress(rest)
            rest = member.unused_data
            if size is None and (end := data.find(b"\r\n\r\n")) >= 0:
                fields, start = _fields(bytes(data[:end])), end + 4
                size = int(fields["content-length"])
        if size is None or bytes(data[start + size :]) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} doesn't match its content length")
        block = bytes(data[start : start + size])
        if fields.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
            raise ValueError(f"record {fields.get('warc-record-id')} doesn't match its digest")
        yield fields, block


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) as archives into a shared folder; returns path and records of each.

    A null html is an empty payload; rows without a page_id are left out.  Repeated rows of
    the first page_id of a payload are responses each.  A task that runs again writes files
    of new names, and only those of the attempt that ended well are in the result.
    """
    keyed = pages.filter("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"), F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("payload"),
    )
    repeated = stored(keyed.groupBy("payload").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")).filter("pages > 1").drop("pages"))
    some, rest = split_by_keys(keyed, "payload", repeated, "payload")
    referring = some.join(repeated, "payload", "left").select("page_id", "url", "html", F.nullif("first_id", "page_id").alias("refers_to"))
    rows = referring.union(rest.select("page_id", "url", "html", F.lit(None).cast("long").alias("refers_to")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)
        system.create_dir(path)
        out, name, done, count = None, "", [], 0
        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, count = system.open_output_stream(f"{path}/{name}"), 0
                out.write(record(page_id, url, html.encode(), None if pd.isna(refers_to) else int(refers_to), date))
                count += 1
                if out.tell() >= file_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", count))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", count))
        yield pd.DataFrame(done, columns=["path", "records"])

    return stored(rows.mapInPandas(write, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives in column `path`: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    `payload` is null for revisit records; their length is that of the page they stand for.
    Each archive is read by one task as a stream.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        page = lambda uri: int(uri[len("<urn:page:") : -1]) if uri else None
        frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
        for batch in batches:
            for path in batch["path"]:
                system, name = file_system(path)
                rows, size = [], 0
                with system.open_input_stream(name) as file:
                    for fields, block in read_records(file):
                        head, _, body = block.partition(b"\r\n\r\n")
                        payload, stated = (body if fields["warc-type"] == "response" else None), fields["warc-payload-digest"].removeprefix("sha1:")
                        if payload is not None and digest(payload) != stated:
                            raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
                        rows.append((
                            page(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], page(fields.get("warc-refers-to")),
                            stated, int(_fields(head)["content-length"]), payload,
                        ))
                        size += len(block)
                        if size >= _GROUP_BYTES:
                            yield frame(rows)
                            rows, size = [], 0
                yield frame(rows)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInPandas(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list the records."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_folder(spark))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
