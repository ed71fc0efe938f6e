"""Web archives: writing pages as WARC records and finding the records again.

Records are written by Spark's text writer, whose line end is the end mark of
a record. Reading has to find where records start. The magic ``WARC/1.0`` may
also stand inside a payload, so tasks only propose candidates: each with its
successor, the place where a record of its length would end. A record is real
if a chain of successors leads to it from the start of its file. Chains are
followed inside each block by the task that reads it; across blocks the
pointers are joined with themselves, doubling their reach each time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
# Payloads shorter than this are stored again rather than referred to.
MIN_SHARED_BYTES = 1000
BLOCK_BYTES = 8 << 20
# Read beyond a block at first, for the header of its last record; longer headers are read on.
AHEAD_BYTES = 64 << 10
# Tasks that read archives; with more blocks than that, a task reads several.
MAX_TASKS = 20_000

_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*(?=\r\n)", re.IGNORECASE)


def write_pages(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html", min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write one record per page below ``path``.

    Of pages with equal payloads of at least ``min_shared_bytes`` bytes, the
    one with the largest id is written as a response and the others as
    revisits of it, without the payload. A null page is an empty payload and a
    null URL an empty target. Rows repeated with the same id stay records of
    their own: all but the first response of a payload are alike.
    """
    html = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"),
                        F.coalesce(F.col(url_column).cast("string"), F.lit("")).alias("url"), html.alias("html"),
                        F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    spark = pages.sparkSession
    # Only digests that occur twice are joined back; written out, their true size decides how.
    shared = rows.where(F.col("size") >= min_shared_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "kept_id")
    shared.write.parquet(f"{path}/shared")
    marked = rows.join(spark.read.parquet(f"{path}/shared"), "digest", "left")
    is_revisit = F.coalesce(F.col("kept_id") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit("\r\n\r\n"), F.when(is_revisit, "").otherwise(F.col("html")))
    kind = F.when(is_revisit, F.concat(
        F.lit("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
              "\r\nWARC-Refers-To: <urn:page:"), F.col("kept_id"), F.lit(">"))).otherwise("response")
    # Line breaks in a URL would end its header line.
    target = F.translate("url", "\r\n", "")
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), kind,
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("http"), F.lit("\r\n\r\n"))
    records = marked.withColumn("http", http).select(F.concat(header, F.col("http")).alias("value"))
    records.write.option("lineSep", RECORD_END).text(f"{path}/records")


def _header_at(data: bytes, at: int) -> tuple[int, int] | None:
    """Where the content of a record that starts at ``at`` begins, and its length."""
    end = data.find(b"\r\n\r\n", at)
    length = _LENGTH.search(data, at, end + 2) if end >= 0 else None
    return (end + 4, int(length[1])) if length else None


def _open(path: str):
    files, name = pyarrow.fs.FileSystem.from_uri(path)
    return files.open_input_file(name)


def _read(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def _with_header(file, data: bytes, base: int, at: int) -> bytes:
    """``data``, read from ``base`` on, and as much more as holds the whole header that starts at ``at`` in it.

    The steps grow, so a header of any length is read in few of them. Without
    an end of the header, the file is read to its end.
    """
    step = AHEAD_BYTES
    while data.find(b"\r\n\r\n", at) < 0:
        more = _read(file, base + len(data), step)
        if not more:
            break
        data, at, step = data + more, max(at, len(data) - 3), 2 * step
    return data


def _spread(places: DataFrame, at: str) -> DataFrame:
    """Places in archives, each dealt to a task of its own while they are not too many.

    The rows are tiny, and Spark would merge partitions by their size, not by the bytes that are read for them.
    """
    return places.repartition(max(1, min(places.count(), MAX_TASKS)), F.col("path"), F.col(at))


def _blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """One row per block of every archive file; file contents are not read here."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{txt,warc}") \
        .option("recursiveFileLookup", "true").load(path).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    return _spread(files.where("length > 0").select("path", "length", starts.alias("start")), "start")


def _candidates(blocks: DataFrame, block_bytes: int) -> DataFrame:
    """Candidate records with their successor, and where their chain leaves the block."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, start in batch[["path", "length", "start"]].itertuples(index=False):
                stop = min(length, start + block_bytes)
                with _open(path) as file:
                    data = _read(file, start, stop - start + AHEAD_BYTES)
                    last = data.rfind(MAGIC, 0, stop - start + len(MAGIC) - 1)
                    if last >= 0:  # a header end behind the last candidate is one for those before it, too
                        data = _with_header(file, data, start, last)
                successor = {}
                for match in re.finditer(re.escape(MAGIC), data):
                    header = _header_at(data, match.start()) if match.start() < stop - start else None
                    if header:
                        successor[start + match.start()] = start + sum(header) + len(RECORD_END)
                leaves = {}
                for at in sorted(successor, reverse=True):
                    after = successor[at]
                    # Inside the block the chain goes on only if a candidate starts there.
                    leaves[at] = after if after >= stop else leaves.get(after, -1)
                yield pd.DataFrame({"path": path, "at": list(successor), "successor": list(successor.values()),
                                    "leaves": [leaves[at] for at in successor]})

    return blocks.mapInPandas(scan, "path string, at long, successor long, leaves long")


def _entries(candidates: DataFrame) -> DataFrame:
    """First real record of every block that has one: those that chains from the file start enter by."""
    heads = candidates.select("path", F.col("leaves").alias("at")).where("at >= 0").distinct()
    jumps = candidates.join(heads, ["path", "at"], "left_semi").union(candidates.where("at = 0")) \
        .select("path", "at", F.col("leaves").alias("to")).distinct().checkpoint()
    reached = jumps.where("at = 0").select("path", "at").checkpoint()
    count = reached.count()
    while True:
        # All places within twice as many blocks as before.
        ahead = reached.join(jumps, ["path", "at"]).select("path", F.col("to").alias("at"))
        reached = reached.union(ahead.join(jumps, ["path", "at"], "left_semi")).distinct().checkpoint()
        grown = reached.count()
        if grown == count:
            return reached
        count = grown
        further = jumps.select("path", F.col("at").alias("to"), F.col("to").alias("next"))
        jumps = jumps.join(further, ["path", "to"], "left") \
            .select("path", "at", F.coalesce("next", "to").alias("to")).checkpoint()


def read_records(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every record of the archive files below ``path``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` (hexadecimal SHA-1), ``payload_bytes`` and ``payload``
    (null for revisits). A stored payload is hashed again, and a record whose
    digest differs from its header's stops the job. Files without a record at
    their start, and an empty folder of files, give no records.
    """
    blocks = _blocks(spark, path, block_bytes)
    entries = _entries(_candidates(blocks, block_bytes).checkpoint())

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, at in batch[["path", "at"]].itertuples(index=False):
                stop = (at // block_bytes + 1) * block_bytes
                with _open(path) as file:
                    data, base, size = _read(file, at, stop - at + AHEAD_BYTES), at, file.size()
                    rows = []
                    while at < min(stop, size):
                        data = _with_header(file, data, base, at - base)
                        content, length = _header_at(data, at - base)
                        end = content + length
                        header = data[at - base:content]
                        if end > len(data):  # the last record may reach far into later blocks
                            data, content, end = _read(file, base + content, length), 0, length
                            base = -1
                        rows.append(_record(header, data[content:end]))
                        at += len(header) + length + len(RECORD_END)
                        if base < 0:
                            break
                        if len(rows) == 500:
                            yield pd.DataFrame(rows, columns=_COLUMNS)
                            rows = []
                    if rows:
                        yield pd.DataFrame(rows, columns=_COLUMNS)

    return _spread(entries, "at").mapInPandas(records, "page_id long, url string, record_type string, refers_to long, "
                                       "payload_digest string, payload_bytes long, payload binary")


_COLUMNS = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]


def _record(header: bytes, content: bytes) -> tuple:
    fields = {}
    for line in header.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip()
    http, _, payload = content.partition(b"\r\n\r\n")
    digest = fields[b"warc-payload-digest"].partition(b":")[2].decode()
    kind = fields[b"warc-type"].decode()
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields[b'warc-record-id']!r} does not match its digest")

    def page(name: bytes) -> int | None:
        number = fields.get(name, b"").strip(b"<>").rpartition(b":")[2]
        return int(number) if number else None

    return (page(b"warc-record-id"), fields[b"warc-target-uri"].decode("utf-8", "replace"), kind,
            page(b"warc-refers-to"), digest, int(_LENGTH.search(http + b"\r\n")[1]),
            payload if kind == "response" else None)
