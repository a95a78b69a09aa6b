"""WARC archives of web pages with an index of byte ranges, and selective reads through that index.

Writing gives one ``.warc.gz`` file per task and, for each record, an index row with file, offset, length,
URL and payload digest. Reading starts from the index: the wanted rows are sorted by file and offset,
neighbouring ranges are joined into one read each, and every record is unpacked by itself.

Files get a new name for every attempt of a task, and the index names only files of attempts whose rows
it holds. A task that is lost and repeated therefore leaves an unused file at worst, never a wrong range.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.stages import stage

INDEX = ("page_id bigint, url string, payload_digest string, payload_bytes bigint, record_type string, "
         "refers_to bigint, file string, offset bigint, length bigint")
RECORD = ("page_id bigint, url string, payload_digest string, payload_bytes bigint, record_type string, "
          "refers_to bigint, payload binary")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID_SPACE = 0x5CA1AB1E00008000 << 64   # record ids are UUIDs whose last 64 bits are the page's id


def _qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme that Spark would use for it, so that every machine opens the same place."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return "file://" + full[5:] if full.startswith("file:/") and not full.startswith("file://") else full


def _record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4() if page is None else uuid.UUID(int=_ID_SPACE | page & (1 << 64) - 1)}>"


def _page_of(record_id: str | None) -> int | None:
    n = uuid.UUID(record_id.strip("<>")[9:]).int if record_id else 0
    if n >> 64 != _ID_SPACE >> 64:
        return None
    return n % (1 << 64) - (1 << 64) * (n >> 63 & 1)


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_id(page)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    files, root = fs.FileSystem.from_uri(folder)
    name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
    for batch in batches:
        rows = []
        for page, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            payload = (html or "").encode()
            digest = hashlib.sha256(payload).hexdigest()
            packer = zlib.compressobj(1, zlib.DEFLATED, 31)  # each record is a gzip member of its own
            packed = packer.compress(_record(page, url, payload, digest, refers_to, date)) + packer.flush()
            out.write(packed)
            rows.append((page, url, digest, len(payload), "response" if refers_to is None else "revisit",
                         refers_to, name, at, len(packed)))
            at += len(packed)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64(),
                                                             pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                [c.split()[0] for c in INDEX.split(", ")])
    if out is not None:
        out.close()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 100) -> DataFrame:
    """Write one WARC record per row of ``pages`` below ``folder``; return the index, stored as a table.

    The payload is the HTML in UTF-8; null counts as empty. Of rows with equal payloads of at least
    ``least_bytes``, the one with the smallest id becomes a response and the others revisits that refer to
    it. Rows with a null id are responses. An id may repeat: each of its rows goes by its own payload. A null URL is left out of the record. Further columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(f"`{id_col}`").cast("bigint").alias("page_id"), F.col(f"`{url_col}`").alias("url"),
                        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= least_bytes, F.sha2("html", 256)))
    known = rows.where("digest is not null").select("page_id", "digest")
    kept = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = known.join(kept, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = (rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
             .mapInArrow(partial(_write, folder=_qualified(spark, folder), date=date), INDEX))
    return stage(index, "warc_index")


def _runs(table: pa.Table, gap: int, most: int) -> Iterator[tuple[int, int]]:
    """Rows whose byte ranges are read at once: same file, at most ``gap`` unwanted bytes between, ``most`` in all."""
    files = table.column("file").to_pylist()
    offsets, lengths = (table.column(c).to_numpy() for c in ("offset", "length"))
    first = 0
    for i in range(1, len(files) + 1):
        if (i == len(files) or files[i] != files[first] or offsets[i] > offsets[i - 1] + lengths[i - 1] + gap
                or offsets[i] + lengths[i] - offsets[first] > most):
            yield first, i
            first = i


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def _read(batches: Iterator[pa.RecordBatch], folder: str, gap: int, most: int,
          payloads: bool) -> Iterator[pa.RecordBatch]:
    files, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for i, j in _runs(table, gap, most):
            some = table.slice(i, j - i).to_pylist()
            start, end = some[0]["offset"], some[-1]["offset"] + some[-1]["length"]
            with files.open_input_file(f"{root}/{some[0]['file']}") as source:
                held = source.read_at(end - start, start)
            rows = []
            for row in some:
                at = row["offset"] - start
                head, _, rest = zlib.decompress(held[at:at + row["length"]], 31).partition(b"\r\n\r\n")
                head = _headers(head)
                http, _, payload = rest[:int(head["content-length"])].partition(b"\r\n\r\n")
                said, size = head["warc-payload-digest"].partition(":")[2], int(_headers(http)["content-length"])
                whole = head["warc-type"] == "response"
                if whole and (len(payload) != size or hashlib.sha256(payload).hexdigest() != said):
                    raise ValueError(f"{row['file']} at {row['offset']}: the payload does not match its digest")
                rows.append((_page_of(head["warc-record-id"]), row["url"], said, size, head["warc-type"],
                             _page_of(head.get("warc-refers-to")), payload if whole and payloads else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64(),
                                                             pa.string(), pa.int64(), pa.binary()))],
                [c.split()[0] for c in RECORD.split(", ")])


def read_archives(index: DataFrame, folder: str, gap_bytes: int = 64 << 10, read_bytes: int = 16 << 20,
                  task_bytes: int = 256 << 20, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` (all of it, or selected rows) names.

    Ranges of one file with at most ``gap_bytes`` between them are fetched together, up to ``read_bytes`` at
    a time, and a task reads about ``task_bytes``. Every response is checked against its digest; a mismatch fails the job. Revisits carry digest
    and length of the payload that they repeat, and a null ``payload``; so do all rows without ``payloads``.
    """
    # The index is tiny beside the archives, so the number of tasks goes by the bytes to read.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // task_bytes))
    wanted = index.select("file", "offset", "length", "url").repartition(tasks, "file").sortWithinPartitions("file", "offset")
    return wanted.mapInArrow(partial(_read, folder=_qualified(index.sparkSession, folder), gap=gap_bytes,
                                     most=read_bytes, payloads=payloads), RECORD)
