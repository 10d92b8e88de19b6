"""Write pages as WARC archives in a reproducible layout, and read them back.

Records are cut into shards by ranges of their ids and sorted within each.
Every record is its own gzip member; a file is closed once its compressed
size reaches a limit. Headers and digests are generated from the content, so
the same pages always give the same bytes. Tasks write under unique
temporary names and report what they finished; only those files are
renamed, and the manifest, written last, says which files make up the archive.
A task that is lost or runs twice leaves nothing in it.

Files are written and read through Arrow's file systems, so the folder can be
on any storage that the executors reach.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.common import stored

MANIFEST = "manifest.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _base32(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def _lines(first: str, fields: dict) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def encode_record(page_id, url: str | None, html: str | None, digest: str, size: int, refers_to, date: str) -> bytes:
    """One compressed record. A revisit (``refers_to`` is set) holds the HTTP header only."""
    revisit = refers_to is not None
    block = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": size})
    if not revisit:
        block += (html or "").encode("utf-8", "surrogatepass")
    target = quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{page_id}"
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
              "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{_base32(digest)}"}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).hexdigest())}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_lines("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Pages with ``digest`` (SHA-1 of the payload), ``size`` and ``refers_to``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest id is kept whole and the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html").withColumns({"digest": F.sha1(payload.cast("binary")), "size": F.octet_length(payload).cast("bigint")})
    repeated = (rows.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("whole"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select(F.col("digest").alias("__digest"), "whole"))
    repeated = stored(repeated, "warc-repeated")
    return (rows.join(repeated, F.col("digest") == F.col("__digest"), "left")
            .withColumn("refers_to", F.when(F.col("whole") != F.col("page_id"), F.col("whole"))).drop("__digest", "whole"))


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = 32 << 20, file_bytes: int = 256 << 20,
                  date: str = "2024-01-01T00:00:00Z") -> list[dict]:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns the manifest, one entry per file.

    A null html is an empty payload, a null url gets a ``urn:page:`` address.
    Other columns are ignored. ``shard_bytes`` is the mean payload of one
    shard, ``file_bytes`` the compressed size at which a file is closed. An
    empty table gives an archive of no files.
    """
    records = mark_revisits(pages)
    total, low, high = pages.agg(F.sum(F.octet_length("html") + 500), F.min("page_id"), F.max("page_id")).first()
    shards = max(1, -(-(total or 0) // shard_bytes))
    span = 1 if low is None else -(-(high - low + 1) // shards)
    shard = F.coalesce(F.floor((F.col("page_id") - F.lit(low or 0)) / F.lit(span)), F.lit(0)).cast("int")
    sorted_rows = (records.select(shard.alias("shard"), "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "digest", "size", "refers_to")
                   .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "digest"))
    temporary = f"{folder}/_temporary-{uuid.uuid4().hex}"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(temporary)
        store.create_dir(base, recursive=True)
        done, current, out = [], None, None

        def close():
            if out is not None:
                out.close()
                done.append(current | {"sha1": current["sha1"].hexdigest()})

        for batch in batches:
            for row in batch.to_pylist():
                if current is None or row["shard"] != current["shard"] or current["bytes"] >= file_bytes:
                    close()
                    part = current["part"] + 1 if current and current["shard"] == row["shard"] else 0
                    current = {"shard": row["shard"], "part": part, "written": uuid.uuid4().hex, "records": 0, "bytes": 0, "sha1": hashlib.sha1()}
                    out = store.open_output_stream(f"{base}/{current['written']}")
                packed = encode_record(row["page_id"], row["url"], row["html"], row["digest"], row["size"], row["refers_to"], date)
                out.write(packed)
                current["sha1"].update(packed)
                current["records"] += 1
                current["bytes"] += len(packed)
        close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("written", pa.string()), ("records", pa.int64()),
                                                          ("bytes", pa.int64()), ("sha1", pa.string())]))

    finished = sorted_rows.mapInArrow(run, "shard int, part int, written string, records bigint, bytes bigint, sha1 string").collect()
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    manifest = []
    for f in sorted(finished, key=lambda r: (r["shard"], r["part"])):
        name = f"pages-{f['shard']:06d}-{f['part']:04d}.warc.gz"
        store.move(f"{base}/{temporary.rpartition('/')[2]}/{f['written']}", f"{base}/{name}")
        manifest.append({"name": name, "records": f["records"], "bytes": f["bytes"], "sha1": f["sha1"]})
    with store.open_output_stream(f"{base}/{MANIFEST}.tmp") as out:
        out.write("".join(json.dumps(x) + "\n" for x in manifest).encode())
    store.move(f"{base}/{MANIFEST}.tmp", f"{base}/{MANIFEST}")
    left = f"{base}/{temporary.rpartition('/')[2]}"
    if store.get_file_info(left).type == fs.FileType.Directory:
        store.delete_dir(left)
    return manifest


def _members(stream, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The gzip members of a file, one at a time."""
    data, unpacker, parts = b"", zlib.decompressobj(31), []
    while data or (data := stream.read(chunk)):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def decode_record(record: bytes) -> dict:
    """Fields of one record; raises if its block or payload doesn't match the digests."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    whole = fields["WARC-Type"] == "response"
    if fields["WARC-Block-Digest"] != f"sha1:{_base32(hashlib.sha1(block).hexdigest())}" or whole and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"digest mismatch in {fields['WARC-Record-ID']}")
    page = lambda name: None if (v := fields[name][10:-1]) == "None" else int(v)
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload": payload if whole else None,
            "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": None if whole else page("WARC-Refers-To")}


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the archive that the manifest in ``folder`` lists, each checked against its digests."""
    store, base = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{base}/{MANIFEST}") as f:
        names = [json.loads(line)["name"] for line in f.read().decode().splitlines()]
    schema = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    arrow = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, base = fs.FileSystem.from_uri(folder)
                rows, size = [], 0
                with store.open_input_stream(f"{base}/{name}", compression=None) as f:
                    for member in _members(f):
                        record = decode_record(member)
                        rows.append(record if payloads else record | {"payload": None})
                        size += len(member)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    files = spark.createDataFrame([(n,) for n in names], "name string").repartition(max(1, len(names)))
    return files.mapInArrow(run, schema)
