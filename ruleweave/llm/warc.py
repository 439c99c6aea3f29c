"""Web archives with an index: written record by record, read back by byte ranges.

Every task writes archive files of its own and returns an index row for each record: file, offset,
length, URL and digest.  A reader selects index rows, sorts them by place and fetches neighbouring
records with one read.  Each record is a gzip member, so any of them can be read by itself.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.llm.frames import slices
from ruleweave.session import work_path

LEAST_REVISIT_BYTES = 1_000     # smaller payloads are always stored
FILE_BYTES = 256_000_000        # an archive file is closed beyond this size
READ_BYTES = 4_000_000          # most bytes fetched by one read
TASK_BYTES = 16_000_000         # archive bytes that a reading task gets, on average
GAP_BYTES = 64_000              # unwanted bytes between two records that are read along

INDEX = ("page_id long, url string, payload_digest string, record_type string, refers_to long, "
         "file string, offset long, length long")
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def store_settings(spark: SparkSession) -> dict[str, str]:
    """The session's settings for S3 (``spark.hadoop.fs.s3a.*``), as the archive's file system takes them."""
    names = {"access.key": "access_key", "secret.key": "secret_key", "session.token": "session_token",
             "endpoint": "endpoint_override", "endpoint.region": "region"}
    found = {ours: spark.conf.get(f"spark.hadoop.fs.s3a.{theirs}", None) for theirs, ours in names.items()}
    return {k: v for k, v in found.items() if v}


def open_store(folder: str, settings: dict[str, str]) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, named as Spark names it.

    ``s3a://`` and ``s3n://`` stand for S3, and ``dbfs:/`` for the folder ``/dbfs`` that workers have mounted.
    """
    scheme, _, rest = folder.partition(":")
    if scheme in ("s3", "s3a", "s3n"):
        return fs.S3FileSystem(**settings), rest.strip("/")
    if scheme == "dbfs":
        return fs.LocalFileSystem(), f"/dbfs/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(folder)


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    digits = (record or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One archive record.  A revisit holds the response's headers but not its payload."""
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)),
            ("WARC-Date", date),
            ("WARC-Target-URI", (url or "").replace("\r", "%0D").replace("\n", "%0A")),
            ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if revisit:
        head += [("WARC-Refers-To", record_id(refers_to)),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The columns of ``RECORD`` from one archive record; a stored payload must match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": page_of(fields.get("WARC-Refers-To")),
            "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add each payload's ``digest`` and, for pages that repeat another's payload, ``refers_to``."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    repeated = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") < F.col("original"), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z",
                   least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of every row as archive records; returns the index.

    Of pages with equal payloads of at least ``least_revisit_bytes`` the one with the largest id is
    stored as a response and the others refer to it.  Null html counts as empty, a null URL as an
    empty one.  Rows without an id, and repeats of a stored page's row, are stored as responses.
    ``folder`` must be shared by all workers.  A task that is run again writes new files, and only
    files of finished tasks are in the index, which is saved below the folder as well.
    """
    settings = store_settings(pages.sparkSession)

    def write(batches) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder, settings)
        store.create_dir(f"{path}/data", recursive=True)
        out = name = None
        at = 0
        for batch in batches:
            for part in slices(batch, "html"):
                rows = []
                for r in part.to_pylist():
                    if out is None:
                        name, at = f"data/{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    data = gzip.compress(record_bytes(r["page_id"], r["url"], r["html"].encode(), r["digest"],
                                                      r["refers_to"], date), compresslevel=4, mtime=0)
                    out.write(data)
                    rows.append({"page_id": r["page_id"], "url": r["url"], "payload_digest": r["digest"],
                                 "record_type": "response" if r["refers_to"] is None else "revisit",
                                 "refers_to": r["refers_to"], "file": name, "offset": at, "length": len(data)})
                    at += len(data)
                    if at >= FILE_BYTES:
                        out.close()
                        out = None
                yield pa.RecordBatch.from_pylist(rows, INDEX_TYPE)
        if out:
            out.close()

    index = with_originals(pages, least_revisit_bytes).mapInArrow(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


INDEX_TYPE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("file", pa.string()),
                        ("offset", pa.int64()), ("length", pa.int64())])
RECORD_TYPE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                         ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                         ("payload", pa.binary())])


def runs(places: Iterator[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Join sorted places (file, offset, length) that one read can fetch."""
    run: list[tuple[str, int, int]] = []
    for p in places:
        if run and (p[0] != run[0][0] or p[1] - run[-1][1] - run[-1][2] > GAP_BYTES
                    or p[1] + p[2] - run[0][1] > READ_BYTES):
            yield run
            run = []
        run.append(p)
    if run:
        yield run


def read_records(selected: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The archive records that the ``selected`` index rows name; ``payload`` is null for revisits,
    and for all rows if ``payloads`` is false."""
    settings = store_settings(selected.sparkSession)

    def fetch(batches) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder, settings)
        places = (p for b in batches for p in zip(*[c.to_pylist() for c in b.columns]))
        name = file = None
        for run in runs(places):
            if run[0][0] != name:
                if file:
                    file.close()
                name = run[0][0]
                file = store.open_input_file(f"{path}/{name}")
            start = run[0][1]
            data = file.read_at(run[-1][1] + run[-1][2] - start, start)
            found = [parse_record(gzip.decompress(data[o - start:o - start + n])) for _, o, n in run]
            if not payloads:
                found = [r | {"payload": None} for r in found]
            yield pa.RecordBatch.from_pylist(found, RECORD_TYPE)

    # Records of one stretch of a file go to one task, in order.  The number of tasks follows the bytes to
    # read: left to itself, Spark would go by the index rows, which are tiny.
    stretch = F.floor(F.col("offset") / READ_BYTES)
    total = selected.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    placed = (selected.select("file", "offset", "length").repartition(1 + total // TASK_BYTES, "file", stretch)
              .sortWithinPartitions("file", "offset"))
    return placed.mapInArrow(fetch, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read all archives back and describe each page's record."""
    folder = work_path(spark, "web-archives")
    index = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_records(index, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
