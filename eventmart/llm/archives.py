"""Web archives (WARC 1.1): writing pages with an index, and reading records by byte range.

Every record is a gzip member of its own, as web archives have it, so each can be read
alone. The index comes first: while a task writes an archive it notes each record's
offset, length, URL and digest, and only archives that the stored index names count.
A task that is run again writes a new file, so a lost executor leaves nothing half done.
Records are read through the index: their byte ranges, sorted, are joined where they lie
close and fetched in few large reads.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value

READ_BYTES = 4 << 20
NEAR_BYTES = 64 << 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, url string, digest string, record_type string, id long, refers_to long"


def _place(uri: str):
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return pyarrow.fs.FileSystem.from_uri(uri)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str, payload: bytes, digest: str, first: int | None, written: str) -> bytes:
    """One WARC record: a response, or a revisit that refers to page ``first`` and holds no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Target-URI": url, "WARC-Date": written, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if first is None:
        block += payload
    else:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{first}>"}
    fields["Content-Length"] = len(block)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(folder: str):
    def run(batches):
        written, out, at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), None, 0
        name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, first in zip(*(batch[c].to_pylist() for c in ("id", "url", "html", "first"))):
                    if out is None:
                        fs, path = _place(name)
                        out = fs.open_output_stream(path, compression=None)
                    payload = html.encode()
                    digest = base32_sha1(payload)
                    member = gzip.compress(record_bytes(page_id, url, payload, digest, first, written), 6)
                    out.write(member)
                    rows.append((name, at, len(member), url, digest, "response" if first is None else "revisit", page_id, first))
                    at += len(member)
                columns = list(zip(*rows)) or [[]] * 8
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()
    return run


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   *, revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page to archives in the new folder ``path``; return their index, stored there too.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest id is stored; the others become revisit records that refer to it. A null
    page is an empty payload, a null URL an empty one; white space in URLs is escaped.
    The folder must be one that all executors reach.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"),
                        F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"[\x00-\x20\x7F]+", "%20").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("hex", F.sha1(F.col("html").cast("binary")))
    first = (rows.where(F.octet_length("html") >= revisit_bytes).groupBy("hex")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("hex", "first"))
    # Copies grow with the pages, so they are never broadcast, whatever their number today.
    rows = rows.join(first.hint("merge"), "hex", "left").select(
        "id", "url", "html", F.when(F.col("id") != F.col("first"), F.col("first")).alias("first"))
    fs, folder = _place(f"{path}/archives")
    fs.create_dir(folder)
    rows.mapInArrow(_write(f"{path}/archives"), INDEX).write.parquet(f"{path}/index")
    return pages.sparkSession.read.parquet(f"{path}/index")


def _payload(member: bytes) -> bytes:
    return gzip.decompress(member).split(b"\r\n\r\n", 2)[2][:-4]


def _read(batches):
    def fetch(uri, rows):
        fs, path = _place(uri)
        with fs.open_input_file(path) as source:
            at = 0
            while at < len(rows):
                begin, stop = rows[at][0], at + 1
                end = begin + rows[at][1]
                while stop < len(rows) and rows[stop][0] - end <= NEAR_BYTES and rows[stop][0] + rows[stop][1] - begin <= READ_BYTES:
                    end = rows[stop][0] + rows[stop][1]
                    stop += 1
                held = source.read_at(end - begin, begin)
                bodies = [_payload(held[o - begin: o - begin + n]) for o, n, _ in rows[at:stop]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[2] for r in rows[at:stop]], pa.int64()), pa.array(bodies, pa.binary()),
                     pa.array([base32_sha1(x) for x in bodies])], ["id", "payload", "digest"])
                at = stop

    for batch in batches:
        rows = batch.to_pydict()
        each: dict[str, list] = {}
        for uri, *row in zip(rows["file"], rows["offset"], rows["length"], rows["id"]):
            each.setdefault(uri, []).append(row)
        for uri, own in each.items():
            yield from fetch(uri, sorted(own, key=lambda r: r[:2]))


def read_records(index: DataFrame) -> DataFrame:
    """Payload and its digest for the response records that ``index`` selects: id, payload, digest."""
    chosen = index.where("record_type = 'response'").select("file", "offset", "length", "id")
    return (chosen.repartition("file").sortWithinPartitions("file", "offset")
            .mapInArrow(_read, "id long, payload binary, digest string"))


ship_by_value(__name__)
