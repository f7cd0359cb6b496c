"""Web archives: records with revisits for repeated payloads, and a merged index of all captures."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.corpus import open_for_reading, open_for_writing
from regflow.workspace import new_workspace

#: Shorter payloads are always stored, since a revisit record saves nothing.
LEAST_REVISITED = 1000
#: Index lines of one sorted run, and the sampled lines that set the merge's ranges.
RUN_LINES, SAMPLED_LINES = 20_000, 4_000
CAPTURE_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """Sortable form of an address: host labels reversed, then path and query. Null gives ``-``."""
    if not url:
        return "-"
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:  # not an address; it still sorts by its text
        return quote(url, safe="/:?&=%")
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    # The key is one field of an index line, so no part of it may hold white space.
    return f"{quote(','.join(reversed(host.split('.'))), safe=',:%')}{port}){quote(rest, safe='/:?&=%')}"


def record(row, written: str) -> bytes:
    """One gzip member holding a response, or a revisit of the page whose payload is the same."""
    payload = (row.html or "").encode("utf-8", "surrogatepass")
    sha = hashlib.sha1(payload).hexdigest()
    revisit = row.refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{row.page_id}>", "WARC-Date": written,
        "WARC-Target-URI": quote(row.url or "", safe="/:?&=%#"), "WARC-Payload-Digest": f"sha1:{sha}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{row.refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's fields, its HTTP fields, and its payload."""
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class LoserTree:
    """Merges sorted lists. Each inner node keeps the loser of its match, so the next line costs one match a level."""

    def __init__(self, runs: list[list[str]]):
        self.runs = [iter(r) for r in runs]
        self.size = len(runs)
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [0] * self.size
        self.winner = self._play(1) if self.size > 1 else 0

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) <= (y, b))

    def _play(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self._beats(a, b) else (b, a)
        return winner

    def __iter__(self) -> Iterator[str]:
        while self.size and self.heads[self.winner] is not None:
            yield self.heads[self.winner]
            w = self.winner
            self.heads[w] = next(self.runs[w], None)
            node = (w + self.size) // 2
            while node:
                if self._beats(self.losers[node], w):
                    w, self.losers[node] = self.losers[node], w
                node //= 2
            self.winner = w


def with_revisits(pages: DataFrame, folder: str, least: int = LEAST_REVISITED) -> DataFrame:
    """Add ``refers_to``: the largest page id with the same payload, if the page isn't that one itself.

    Rows that share an id are told apart by their payloads, so that each payload is stored somewhere.
    Only digests are compared across pages. They are stored first, so that the join of a payload
    that very many pages share can be split.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha1(payload.cast("binary")).alias("digest")
    pages.select("page_id", digest, F.octet_length(payload).alias("n")).where(
        F.col("n") >= least).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    revisits = digests.drop("n").join(shared, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.select("*", digest).join(revisits, ["page_id", "digest"], "left").drop("digest").withColumn("refers_to", F.col("refers_to").cast("string"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record of gzipped archives and return the sorted index runs.

    ``pages`` has ``page_id, url, html`` and optionally ``captured_at`` (timestamp; where missing or
    null, the time of this call). Null html is an empty payload; other columns are ignored, and so are rows without an id.
    Each task writes archives and, for every ``RUN_LINES`` records, a locally sorted run of index lines, cut at the merge's range limits.
    """
    spark = pages.sparkSession
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    when = F.coalesce(F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(now)) if "captured_at" in pages.columns else F.lit(now)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", when.alias("written")).where("page_id is not null")
    sample = pages.select("page_id", "url", "written").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLED_LINES).collect()
    lines = sorted(index_key(r["url"], r["written"], r["page_id"]) for r in sample)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = [lines[len(lines) * i // ranges] for i in range(1, ranges)] if lines else []

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sink, offset, run = None, 0, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if sink is None:
                    sink, address = open_for_writing(f"{folder}/archives", ".warc.gz")
                member = record(row, row.written)
                sink.write(member)
                place = json.dumps({"file": address, "offset": offset, "length": len(member)})
                run.append(f"{index_key(row.url, row.written, row.page_id)} {place}")
                offset += len(member)
                if len(run) >= RUN_LINES:
                    sink.close()
                    yield cut_run(run, limits)
                    sink, offset, run = None, 0, []
        if sink:
            sink.close()
            yield cut_run(run, limits)

    with_revisits(pages, folder).mapInPandas(write, "range int, lines array<string>").write.parquet(f"{folder}/runs")
    return spark.read.parquet(f"{folder}/runs")


def index_key(url: str | None, written: str, page_id: int) -> str:
    return f"{url_key(url)} {re.sub('[^0-9]', '', written)} {page_id:020d}"


def cut_run(run: list[str], limits: list[str]) -> pd.DataFrame:
    """Sort a run and cut it where the merge's ranges begin."""
    parts: dict[int, list[str]] = {}
    for line in sorted(run):
        parts.setdefault(bisect_right(limits, line), []).append(line)
    return pd.DataFrame({"range": list(parts), "lines": list(parts.values())})


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge all runs into one order by address key, capture time and page id: ``range, nth`` number it.

    Each range of keys is merged by a task of its own.
    """

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for line in LoserTree([list(x) for x in group["lines"]]):
            key, time, page_id, place = line.split(" ", 3)
            rows.append((group["range"].iloc[0], len(rows), key, time, int(page_id), *json.loads(place).values()))
        return pd.DataFrame(rows, columns=["range", "nth", "url_key", "captured", "page_id", "file", "offset", "length"])

    return runs.groupBy("range").applyInPandas(
        merge, "range int, nth long, url_key string, captured string, page_id long, file string, offset long, length long")


def read_captures(index: DataFrame) -> DataFrame:
    """Read the records that an index lists, each archive from front to back."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, name = None, None
        for batch in batches:
            rows = []
            for page_id, file, offset, length in zip(batch["page_id"], batch["file"], batch["offset"], batch["length"]):
                if file != name:
                    source, name = open_for_reading(file), file
                source.seek(offset)
                fields, http, payload = parse_record(source.read(length))
                sha = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != sha:
                    raise ValueError(f"{file}, byte {offset}: the payload differs from its digest")
                to = fields.get("WARC-Refers-To")
                rows.append((page_id, int(http["Content-Length"]), sha, fields["WARC-Type"], int(to[10:-1]) if to else None))
            columns = list(zip(*rows)) or [()] * 5
            yield pd.DataFrame(dict(zip(["page_id", "payload_bytes", "payload_digest", "record_type"], columns)) | {"refers_to": pd.array(columns[4], dtype="Int64")})

    spread = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.select("page_id", "file", "offset", "length").repartition(spread, "file").sortWithinPartitions("file", "offset").mapInPandas(read, CAPTURE_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, merge the index of captures, and read every record back through it."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_captures(merge_runs(write_archives(pages, new_workspace(spark, "archives"))))
