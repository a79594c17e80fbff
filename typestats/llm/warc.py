"""Web archives: writing pages, normalising whole-file gzip, and reading records by offset.

Some archives are one gzip stream from end to end, so no record can be read
without inflating all before it.  The normaliser inflates such a stream once,
rewrites every record as a gzip member of its own, and writes an index of member
offsets beside the file.  It also turns a record whose payload another record
already holds into a revisit of that record.

Files are named anew on every attempt of a task, and only those that a finished
task reports are read, so lost executors leave no half-written archive in use.

Defined results: a null html is an empty payload, a null url an empty target.
Payloads under 100 bytes always stay.  Of records with equal payloads the
smallest page_id keeps it; rows that repeat this page_id keep theirs as well, and
so do records without any page_id.  An empty table gives no archive and no rows.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typestats.llm.stores import open_store
from typestats.llm.tables import written
from typestats.session import scratch_path

MIN_REVISIT_BYTES = 100
READ_BYTES = 1 << 20
BATCH_BYTES = 4 << 20  # of records that a task reads before it hands them on
GZIP = 16 + zlib.MAX_WBITS
EPOCH = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(identifier: str) -> int | None:
    number = identifier.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def build_record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def http_head(payload_bytes: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()


def parse_fields(head: bytes) -> dict[str, str]:
    """Header lines after the first as a dictionary."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def response_record(page_id: int | None, url: str | None, payload: bytes, digest: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": EPOCH,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    return build_record(fields, http_head(len(payload)) + payload)


def revisit_record(fields: dict[str, str], block: bytes, refers_to: int) -> bytes:
    """The record without its payload, pointing to the record that holds the same one."""
    extra = {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to)}
    return build_record(fields | extra, block[: block.index(b"\r\n\r\n") + 4])


def inflate(stream) -> Iterator[bytes]:
    """Plain bytes of a gzip file of one or many members, piece by piece."""
    unzip = zlib.decompressobj(GZIP)
    while data := stream.read(READ_BYTES):
        while data:
            yield unzip.decompress(data, READ_BYTES)
            data = unzip.unconsumed_tail
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(GZIP)


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a stream of plain archive bytes."""
    buffer = bytearray()

    def fill(n: int) -> bool:
        while len(buffer) < n:
            piece = next(pieces, None)
            if piece is None:
                return False
            buffer.extend(piece)
        return True

    while fill(len(buffer) + 1) or buffer:
        searched = 0
        while (end := buffer.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(buffer) - 3)
            if not fill(len(buffer) + 1):
                raise ValueError("the archive ends inside a record header")
        fields = parse_fields(bytes(buffer[:end]))
        start, length = end + 4, int(fields["Content-Length"])
        if not fill(start + length + 4):
            raise ValueError("the archive ends inside a record")
        yield fields, bytes(buffer[start : start + length])
        del buffer[: start + length + 4]


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition as one whole-file gzip archive; a row per record says where it is."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, place = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        store, path = open_store(name)
        zipper = zlib.compressobj(1, wbits=GZIP)  # the normaliser compresses all anew
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(path.rpartition("/")[0])
                out = store.open_output_stream(path, compression=None)
            rows = []
            for page_id, url, html in zip(*(batch.column(c) for c in ("page_id", "url", "html")), strict=True):
                page_id, payload = page_id.as_py(), (html.as_py() or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                out.write(zipper.compress(response_record(page_id, url.as_py(), payload, digest)))
                rows.append({"file": name, "place": place, "page_id": page_id, "payload_bytes": len(payload), "digest": digest})
                place += 1
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if out is not None:
            out.write(zipper.flush())
            out.close()

    schema = pa.schema([("file", pa.string()), ("place", pa.int64()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("digest", pa.string())])
    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), pages["url"], pages["html"])
    return columns.mapInArrow(write, "file string, place long, page_id long, payload_bytes long, digest string")


def with_revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add `refers_to`: the smallest page_id with the same payload, null for records that keep theirs."""
    first = (
        records.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return records.join(first, "digest", "left").select("file", "place", refers.alias("refers_to"))


def _by_file(rows: DataFrame) -> DataFrame:
    """Rows dealt by file to as many tasks as there are files.

    The rows are small and the files behind them large, so Spark may not choose the number by the rows' size.
    """
    return rows.repartition(max(1, rows.select("file").distinct().count()), "file")


def normalise(records: DataFrame) -> DataFrame:
    """Rewrite each archive named in `records` with a member per record and an index file beside it.

    `records` has file, place (0 for a file's first record) and refers_to.
    Returns the index: file, offset and length of every member.  Each archive has a task of its own.
    """
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((f, r) for b in batches for f, r in zip(b.column("file").to_pylist(), b.column("refers_to").to_pylist(), strict=True))
        for name, group in groupby(rows, key=lambda row: row[0]):
            store, source = open_store(name)
            target = f"{name.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}-members.warc.gz"
            path, offset, index = open_store(target)[1], 0, []
            with store.open_input_stream(source, compression=None) as stream, store.open_output_stream(path, compression=None) as out:
                for (fields, block), (_, refers_to) in zip(split_records(inflate(stream)), group, strict=True):
                    record = build_record(fields, block) if refers_to is None else revisit_record(fields, block, refers_to)
                    zipper = zlib.compressobj(wbits=GZIP)
                    member = zipper.compress(record) + zipper.flush()
                    out.write(member)
                    index.append({"file": target, "offset": offset, "length": len(member)})
                    offset += len(member)
            with store.open_output_stream(f"{path}.index", compression=None) as out:
                out.write("".join(f"{x['offset']}\t{x['length']}\n" for x in index).encode())
            yield pa.RecordBatch.from_pylist(index, schema)

    placed = _by_file(records).sortWithinPartitions("file", "place")
    return placed.mapInArrow(rewrite, "file string, offset long, length long")


def read_members(index: DataFrame) -> DataFrame:
    """Read single records by their offsets: id, type, the record referred to, payload length and digest, payload."""
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for name, group in groupby(batch.to_pylist(), key=lambda row: row["file"]):
                store, path = open_store(name)
                with store.open_input_file(path) as source:
                    for row in group:
                        plain = zlib.decompress(source.read_at(row["length"], row["offset"]), GZIP)
                        fields, block = next(split_records(iter([plain])))
                        cut = block.index(b"\r\n\r\n")
                        payload = block[cut + 4 :] if fields["WARC-Type"] == "response" else None
                        rows.append(
                            {
                                "page_id": page_of(fields["WARC-Record-ID"]),
                                "record_type": fields["WARC-Type"],
                                "refers_to": page_of(fields.get("WARC-Refers-To", "")),
                                "payload_bytes": int(parse_fields(block[:cut])["Content-Length"]),
                                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                "payload": payload,
                            }
                        )
                        size += len(plain)
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    placed = _by_file(index).sortWithinPartitions("file", "offset")
    return placed.mapInArrow(read, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as archives under `folder`, normalise them and return the index of all members."""
    return written(normalise(with_revisits(written(write_streams(pages, folder), "archive-records"))), "archive-index")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read the records back; digests of responses come from the payload read."""
    index = archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), scratch_path(spark, "archives"))
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest")
    return read_members(index).select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to"
    )
