"""WARC archives of web pages, and one index over their captures.

Pages are written as WARC 1.1 records by Spark's text writer, so archives can lie in any
store that Spark writes to. Reading an archive gives a run of index entries in order of
URL key and time. The runs are merged range by range into one ordered history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.staging import new_folder, read_table, stage

FIRST_CAPTURE = datetime(2020, 1, 1, tzinfo=timezone.utc)
ENTRY = ("url_key string, captured string, page_id long, payload_bytes long, payload_digest string,"
         " record_type string, refers_to long, run string, place long")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str) -> str:
    """A URL with its host's labels in reverse, so that a domain's pages sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> str:
    """One WARC record, without the last line break, which the text writer adds.

    Pages have no capture time; they count as captured one a second in the order of ids.
    """
    payload = (html or "").encode()
    captured = FIRST_CAPTURE + timedelta(seconds=(page_id or 0) % 10 ** 9)
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = http + f"Content-Length: {len(payload)}\r\n\r\n" + ("" if refers_to is not None else html or "")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": captured.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": quote(url or "", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block.encode())),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + f"\r\n{block}\r\n\r"


def read_headers(file: io.BufferedIOBase) -> dict[str, str]:
    headers = {}
    while (line := file.readline().strip()):
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """(place in the archive, WARC headers, HTTP headers, payload) of each record."""
    place = 0
    while file.readline():
        headers = read_headers(file)
        block = io.BytesIO(file.read(int(headers["content-length"])))
        block.readline()
        http = read_headers(block)
        yield place, headers, http, block.read()
        file.read(4)
        place = file.tell()


def write_archives(pages: DataFrame, folder: str, least: int = 0, records: int = 5000) -> None:
    """Write a record for each row of page_id, url and html, at most `records` to an archive.

    Of pages with equal payloads of at least `least` bytes, the one with the smallest
    page_id is a response and the others are revisits of it.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    html = F.coalesce("html", F.lit(""))
    prints = pages.select("page_id", F.octet_length(html).alias("n"), F.sha1(html.cast("binary")).alias("sha"))
    prints = stage(prints.where(F.col("n") >= least), "payloads")
    firsts = prints.groupBy("n", "sha").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = (prints.join(firsts.where("copies > 1"), ["n", "sha"]).where("page_id <> refers_to")
                .select("page_id", "refers_to").distinct())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(record, *(c.to_pylist() for c in batch.columns)),
                                                       pa.string())], ["value"])

    (pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
     .mapInArrow(write, "value string").write.option("maxRecordsPerFile", records)
     .text(folder, compression="gzip", lineSep="\n"))


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all archives in a folder; each archive is one run in order."""
    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                with gzip.open(pa.BufferReader(content.as_buffer())) as file:
                    for place, headers, http, payload in read_records(file):
                        revisit = headers["warc-type"] == "revisit"
                        found = headers["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload)
                        rows.append((url_key(headers["warc-target-uri"]), headers["warc-date"],
                                     page(headers["warc-record-id"]),
                                     int(http["content-length"]) if revisit else len(payload), found,
                                     headers["warc-type"], page(headers.get("warc-refers-to")), run, place))
                yield entries(sorted(rows, key=in_order))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(index, ENTRY)


def in_order(entry: tuple) -> tuple:
    return entry[0], entry[1], -1 if entry[2] is None else entry[2]


def entries(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in ENTRY.split(", ")]
    types = [pa.int64() if field.split()[1] == "long" else pa.string() for field in ENTRY.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 9, types)], names)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge ordered runs with a loser tree: each step replays one path from a leaf to the root."""
    count = len(runs)
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    keys = [(head is None, in_order(head) if head else (), k) for k, head in enumerate(heads)]
    losers = [-1] * count
    winner = 0
    for leaf in reversed(range(count)):
        winner, node = leaf, (leaf + count) // 2
        while node and losers[node] >= 0:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        if node:
            losers[node] = winner
    while count and heads[winner] is not None:
        yield heads[winner]
        head = heads[winner] = next(sources[winner], None)
        keys[winner] = (head is None, in_order(head) if head else (), winner)
        node = (winner + count) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """All runs' entries in one order of URL key, time and page.

    Spark deals ranges of keys out to tasks; a key with many captures may span several.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_run: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                by_run.setdefault(row[7], []).append(row)
        # blocks of one run may arrive in any order
        merged, ready = merge_runs([sorted(run, key=in_order) for run in by_run.values()]), []
        for row in merged:
            ready.append(row)
            if len(ready) == 10_000:
                yield entries(ready)
                ready = []
        yield entries(ready)

    return runs.repartitionByRange("url_key", "captured", "page_id").mapInArrow(merge, ENTRY)


def archive_pages(pages: DataFrame, least: int = 0) -> DataFrame:
    """Write pages to WARC archives in the shared folder, read them back and index them.

    Returns for each row page_id, payload_bytes, payload_digest, record_type, refers_to,
    and the entry's url_key, captured, run (archive) and place (in its unpacked bytes). A
    null html is an empty payload, a null url an empty target.
    """
    folder = new_folder(pages.sparkSession, "warc")
    write_archives(pages, folder, least)
    merged = merge_index(stage(index_archives(pages.sparkSession, folder), "index"))
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                         "url_key", "captured", "run", "place")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The capture index of all pages, after a round trip through WARC archives."""
    return archive_pages(read_table(spark, folder, "pages"))
