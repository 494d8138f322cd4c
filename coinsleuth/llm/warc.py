"""Web archives: writing WARC files, reading them back and merging their index.

Spark's text writer lays the records down, so a lost task leaves no half-written file.
The index of each file is a run sorted by URL key and time. The runs are dealt out by
range, and a loser tree merges the pieces of all runs that meet in a range, which gives
the capture history of every URL in one global order.
"""

from __future__ import annotations

import gzip
import hashlib
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured string, page_id long, url string, record_type string, "
           "payload_digest string, payload_bytes long, refers_to long, run long, place long")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100,
                   records_per_file: int = 5000) -> None:
    """Write a WARC record per row of ``pages`` (page_id, url, html, captured) to a new folder.

    Of pages with equal payloads of ``least_bytes`` or more, that with the smallest page_id
    is a response and the others revisit it without repeating the payload. A null html or
    url is empty. Files are gzip-compressed as a whole. Other columns are ignored.
    """
    rows = pages.select(
        "page_id", F.coalesce("html", F.lit("")).alias("html"),
        F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        # White space and control characters cannot stand in a header.
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20").alias("url"))
    rows = rows.withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html")})
    repeated = (rows.where(F.col("size") >= least_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))
    rows = rows.join(repeated, "digest", "left").withColumn(
        "again", F.coalesce(F.col("first") != F.col("page_id"), F.lit(False)))

    def lines(*parts):
        return F.concat(*[F.coalesce(p, F.lit("")) if not isinstance(p, str) else F.lit(p) for p in parts])

    http = lines("HTTP/1.1 200 OK" + LINE + "Content-Type: text/html; charset=utf-8" + LINE
                 + "Content-Length: ", F.col("size").cast("string"), 2 * LINE)
    body = F.when(F.col("again"), http).otherwise(F.concat(http, "html"))
    of_kind = F.when(F.col("again"), lines(
        f"WARC-Type: revisit{LINE}WARC-Profile: {REVISIT}{LINE}WARC-Refers-To: <urn:page:",
        F.col("first").cast("string"), ">")).otherwise(F.lit("WARC-Type: response"))
    record = lines(
        "WARC/1.1" + LINE, of_kind, LINE + "WARC-Record-ID: <urn:page:", F.col("page_id").cast("string"),
        ">" + LINE + "WARC-Date: ", F.col("date"), LINE + "WARC-Target-URI: ", F.col("url"),
        LINE + "WARC-Payload-Digest: sha256:", F.col("digest"),
        LINE + "Content-Type: application/http;msgtype=response" + LINE + "Content-Length: ",
        F.octet_length("body").cast("string"), 2 * LINE, F.col("body"))
    (rows.withColumn("body", body).select(record.alias("value")).write
     .option("lineSep", 2 * LINE).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def url_key(url: str) -> str:
    """The URL with its host's labels reversed, so that a site's pages sort together."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")


def records(data: bytes):
    """(headers, block) of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split(LINE)[1:])
        at = end + 4 + int(headers["Content-Length"])
        yield headers, data[end + 4:at]
        at += 4


def page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``; each file is a sorted run."""
    def index(batches):
        for batch in batches:
            for name, content in zip(*[batch.column(c).to_pylist() for c in ("path", "content")]):
                run = int.from_bytes(hashlib.sha256(name.encode()).digest()[:7])
                rows = []
                for headers, block in records(gzip.decompress(content)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind = headers["WARC-Type"]
                    if kind == "response":
                        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                    else:
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        size = int(http.rpartition(b": ")[2])
                    url = headers["WARC-Target-URI"]
                    rows.append((url_key(url), headers["WARC-Date"], page_of(headers["WARC-Record-ID"]),
                                 url, kind, digest, size, page_of(headers.get("WARC-Refers-To")), run))
                rows.sort(key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))
                columns = [list(c) for c in zip(*rows)] + [list(range(len(rows)))]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.string() if k in (0, 1, 3, 4, 5) else pa.int64())
                         for k, c in enumerate(columns)], names=[c.split()[0] for c in CAPTURE.split(", ")])

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(index, CAPTURE)


def merge_runs(runs: list[list[tuple]]) -> list[tuple]:
    """Merge sorted runs with a loser tree: each item costs one match per level."""
    heads = [iter(r) for r in runs]
    current = [next(h, None) for h in heads]
    n = len(runs)
    if n < 2:
        return runs[0] if runs else []

    def beats(a: int, b: int) -> bool:
        return current[a] is not None and (current[b] is None or current[a] <= current[b])

    # Leaves n..2n-1 are the runs. Each inner node keeps the loser of its match.
    winner = [0] * n + list(range(n))
    loser = [0] * n
    for node in range(n - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (a, b) if beats(a, b) else (b, a)
    best, merged = winner[1], []
    while current[best] is not None:
        merged.append(current[best])
        current[best] = next(heads[best], None)
        node = (best + n) // 2
        while node:
            if beats(loser[node], best):
                loser[node], best = best, loser[node]
            node //= 2
    return merged


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures ordered by URL key, time and page, from the sorted runs of ``captures``.

    Partition after partition holds the next range of the order. A URL captured very often
    spreads over several ranges, since time and page are part of the key.
    """
    def merge(batches):
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        run, place = table["run"].to_numpy(), table["place"].to_numpy()
        order = np.lexsort((place, run))
        cuts = np.flatnonzero(np.diff(run[order])) + 1
        keys = list(zip(table["url_key"].to_pylist(), table["captured"].to_pylist(),
                        table["page_id"].fill_null(-1).to_pylist(), range(len(table))))
        merged = merge_runs([[keys[i] for i in part] for part in np.split(order, cuts)])
        yield from table.take(pa.array([k[3] for k in merged])).to_batches(max_chunksize=10_000)

    return captures.repartitionByRange("url_key", "captured", "page_id").mapInArrow(merge, CAPTURE)
