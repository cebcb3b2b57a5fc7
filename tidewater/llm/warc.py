"""Web archives (WARC) with an index, read back by byte ranges.

Writing yields one row per record with its file, offset, length, URL and
digest.  Readers start from that index: they select records with ordinary
filters, sort them by place, and fetch neighbouring records with one read.
A payload that was archived before is written as a *revisit* that names the
first record instead of repeating the bytes.

Archives are written by the executors through the file system that the folder's
URI names, each task to files of its own.  A task that runs again writes new
files, and only files named in the index count.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import staged
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table

INDEX = ("file string, offset bigint, length bigint, page_id bigint, url string, "
         "digest string, record_type string")
RECORD_ID = "urn:x-page:"
END = b"\r\n\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None,
           date: str) -> bytes:
    """One archive record, compressed on its own; a revisit of page ``first`` if given.

    A revisit keeps the HTTP header, which tells the payload's length, and
    leaves out the payload.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}").encode() + END
    block = http if first is not None else http + payload
    name = uuid.uuid4().urn if page_id is None else f"{RECORD_ID}{page_id}"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    header = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
              f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}"]
    if first is not None:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <{RECORD_ID}{first}>"]
    header += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(header).encode() + END + block + END, 6)


def parsed(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """page_id, payload length and digest, record type and the page referred to."""
    head, rest = gzip.decompress(data).split(END, 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(END, 1)
    page = lambda name: int(name[1 + len(RECORD_ID):-1]) if name.startswith(f"<{RECORD_ID}") else None
    if fields["WARC-Type"] == "revisit":
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return (page(fields["WARC-Record-ID"]), length, fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                "revisit", page(fields["WARC-Refers-To"]))
    return page(fields["WARC-Record-ID"]), len(payload), hashlib.sha256(payload).hexdigest(), "response", None


def write_archives(pages: DataFrame, folder: str, min_revisit: int = 100, file_bytes: int = 1 << 30) -> DataFrame:
    """Archive page_id, url and html of every row under ``folder``; return the index.

    Of rows with equal payloads of at least ``min_revisit`` bytes, the smallest
    page_id is the response and the others are revisits; rows that repeat the
    smallest id are responses too, and a null id never is the one referred to.
    Null html is an empty payload.  Files close after ``file_bytes``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    payloads = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    repeated = (payloads.filter(F.octet_length("payload") >= min_revisit).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    rows = payloads.join(repeated.drop("n"), "digest", "left").withColumn(
        "first", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, payload, digest, first in zip(*(batch[c] for c in (
                    "page_id", "url", "payload", "digest", "first"))):
                if out is None or offset >= file_bytes:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                page_id = None if pd.isna(page_id) else int(page_id)
                first = None if pd.isna(first) else int(first)
                data = record(page_id, url, payload.encode(), digest, first, date)
                out.write(data)
                index.append((name, offset, len(data), page_id, url, digest,
                              "response" if first is None else "revisit"))
                offset += len(data)
            frame = pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])
            yield frame.astype({"page_id": "Int64"})
        if out is not None:
            out.close()

    return staged(rows.select("page_id", "url", "payload", "digest", "first").mapInPandas(write, INDEX), "warc_index")


def read_records(index: DataFrame, folder: str, gap: int = 1 << 16, read_bytes: int = 1 << 23,
                 task_bytes: int = 1 << 30) -> DataFrame:
    """The records that ``index`` selects, read from the archives under ``folder``.

    Records of a file that lie at most ``gap`` bytes apart are fetched together,
    up to ``read_bytes`` at once.  A task makes many reads, of ``task_bytes`` in
    all, or fewer where the cluster would otherwise have cores without work.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    tasks = 1 + max(total // task_bytes, min(total // read_bytes, cores))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            places = list(zip(batch["file"], batch["offset"], batch["length"]))
            at = 0
            while at < len(places):
                name, start, length = places[at]
                last, end = at + 1, start + length
                while (last < len(places) and places[last][0] == name and places[last][1] - end <= gap
                       and places[last][1] + places[last][2] - start <= read_bytes):
                    end = max(end, places[last][1] + places[last][2])
                    last += 1
                with store.open_input_file(f"{path}/{name}") as f:
                    data = f.read_at(end - start, start)
                found = [parsed(data[a - start:a - start + n]) for _, a, n in places[at:last]]
                frame = pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest",
                                                     "record_type", "refers_to"])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})
                at = last

    return (index.select("file", "offset", "length")
            .repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInPandas(read, "page_id bigint, payload_bytes bigint, payload_digest string, "
                               "record_type string, refers_to bigint"))


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive all pages, then read every record back from the archives."""
    folder = folder or scratch_path(spark, "warc")
    return read_records(write_archives(read_table(spark, root, "pages"), folder), folder)
