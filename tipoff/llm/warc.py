"""Web archives: WARC records as Zstandard frames that share a dictionary.

An archive starts with a skippable frame that holds the dictionary, then has
one frame per record, so a record can be read without those before it.  A
payload that occurs again is stored once, as a ``response``; the others are
``revisit`` records that refer to it.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.tables import stored
from tipoff.session import ship_package

#: Payload bytes per archive, of the dictionary, and of the records it is trained on.
ARCHIVE_BYTES, DICTIONARY_BYTES, TRAINING_BYTES = 32 << 20, 32 << 10, 2 << 20
#: Smaller payloads are always stored in full.
SMALLEST_REVISIT = 100
_SKIPPABLE = 0x184D2A5D
_FRAME = b"\x28\xb5\x2f\xfd"
_RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                 smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """One record per page: ``_id``, ``_url``, ``_digest``, ``_first`` and ``_body``.

    ``_first`` is the page that stores the payload: the smallest id among
    equal payloads of at least ``smallest`` bytes, else the page itself.  Rows
    that repeat that page's id all store it.  A page without an id gives way to
    any other, and stores its payload if there is none.
    """
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.sha2(body, 256).alias("_digest"),
                        body.alias("_body"))
    again = (rows.where(F.octet_length("_body") >= smallest).groupBy("_digest")
             .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    return rows.join(again, "_digest", "left").withColumn("_first", F.coalesce("_first", "_id"))


def _record(row: dict, date: str) -> bytes:
    """A record in full.  The HTTP head of a revisit still tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['_body'])}\r\n\r\n"
    revisit = row["_first"] != row["_id"]
    block = http.encode() + (b"" if revisit else row["_body"])
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['_id']}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{row['_digest']}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if row["_url"]:
        # Control characters would end the header line.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["_url"]))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['_first']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """The records as one archive, with a dictionary where they are enough to train one."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    try:
        shared = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step])
    except zstandard.ZstdError:
        shared = None
    packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
    lead = shared.as_bytes() if shared else b""
    return b"".join([struct.pack("<II", _SKIPPABLE, len(lead)), lead, *map(packer.compress, records)])


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes planned records into archives below ``folder``; returns their ``path`` and number of ``records``.

    ``folder`` is a URI all executors can write to.  Rows are sorted within
    their task and files named by it, so a repeated task writes the same files.
    """
    ship_package(records.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        task, files, held, size = TaskContext.get(), 0, [], 0
        store.create_dir(root, recursive=True)

        def save() -> pa.RecordBatch:
            name = f"{root}/{task.partitionId():06d}-{files:05d}.warc.zst"
            draft = f"{root}/.{task.partitionId():06d}-{files:05d}-{task.taskAttemptId()}"
            with store.open_output_stream(draft) as out:
                out.write(archive(held))
            store.move(draft, name)
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(held)])], ["path", "records"])

        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("_id", "_url", "_digest", "_first", "_body")}
                held.append(_record(row, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield save()
                    files, held, size = files + 1, [], 0
        if held:
            yield save()

    return stored(records.sortWithinPartitions("_id", "_digest").mapInArrow(run, "path string, records long"), "archives")


def _frames(data: memoryview, path: str) -> Iterator[bytes]:
    """The content of every frame after the leading dictionary."""
    if len(data) < 8 or struct.unpack_from("<I", data)[0] != _SKIPPABLE:
        raise ValueError(f"{path}: no dictionary frame at the start")
    at = 8 + struct.unpack_from("<I", data, 4)[0]
    lead = bytes(data[8:at])
    if lead.startswith(_FRAME):  # the dictionary may itself be compressed
        lead = zstandard.ZstdDecompressor().decompressobj().decompress(lead)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(lead) if lead else None)
    while at < len(data):
        frame, out, step = reader.decompressobj(), [], 1 << 14
        while not frame.eof:
            if at >= len(data):
                raise ValueError(f"{path}: the last frame is cut off")
            out.append(frame.decompress(data[at : at + step]))
            at = min(at + step, len(data)) - len(frame.unused_data)
            step = min(step * 2, 1 << 22)
        yield b"".join(out)


def parse_record(record: bytes) -> dict:
    """A record's fields; a malformed one raises ``ValueError``."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    length = int(fields["Content-Length"])
    if lines[0] not in ("WARC/1.0", "WARC/1.1") or not gap or len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"malformed record {fields.get('WARC-Record-ID')}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    told = re.search(rb"(?im)^Content-Length: *(\d+)", http)
    kind = fields["WARC-Type"]
    if kind == "response" and told and int(told[1]) != len(payload):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} has {len(payload)} bytes, not {int(told[1])}")
    return {"record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": kind,
            "target_uri": fields.get("WARC-Target-URI"), "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
            "payload_digest": fields.get("WARC-Payload-Digest"), "payload_bytes": int(told[1]) if told else len(payload),
            "payload": payload if kind == "response" else None}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the ``*.warc.zst`` archives in ``folder``, each checked for its headers and lengths.

    A revisit has no ``payload``; its ``payload_bytes`` and ``payload_digest``
    are those of the record that it refers to.
    """
    ship_package(spark)
    names = [f.split(" ")[0] for f in _RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for frame in _frames(memoryview(content.as_buffer()), path):
                    rows.append(parse_record(frame))
                    size += len(frame)
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                        for n in names])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("path", "content").mapInArrow(run, _RECORD)
