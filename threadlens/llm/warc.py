"""Write web pages to Zstandard-compressed WARC archives, and read such archives.

An archive (``.warc.zst``) starts with a skippable frame that holds a compression
dictionary; each following frame is one WARC record. A page whose payload equals that of
another page is written as a ``revisit`` of it, without the payload.

Defined cases: a null payload is empty; a null address is left out; equal payloads are
revisits of the page with the largest id, and rows that share this id are all responses;
an empty table gives no archive and reads as an empty table; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SKIPPABLE_DICTIONARY = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_READ_BYTES = 1 << 16

RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary, problem string")


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None,
                 date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP headers only."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload))
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode())]
    if url:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = b"".join(f"{name}: {value}\r\n".encode() for name, value in fields)
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, payload_col: str, size: int = 1 << 15,
                     sample_pages: int = 400, sample_chars: int = 8000) -> bytes:
    """A compression dictionary from the starts of at most ``sample_pages`` pages; empty if too few."""
    rows = pages.where(F.length(payload_col) > 0).select(
        F.substring(payload_col, 1, sample_chars).alias("start")).limit(sample_pages).collect()
    try:
        return zstandard.train_dictionary(size, [r["start"].encode("utf-8") for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_revisit_bytes: int = 0,
                   archive_bytes: int = 16 << 20) -> int:
    """Write every page as one record below ``folder``; returns the number of records.

    Archives hold about ``archive_bytes`` of payload each. A task writes under a name of its
    own and renames the file at the end, so a task that is run again replaces its archive.
    """
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("_url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("_payload")
                        ).withColumn("_digest", F.sha1(F.col("_payload").cast("binary")))
    size = F.octet_length("_payload")
    keepers = rows.groupBy("_digest").agg(F.max("_id").alias("_kept"), F.max(size).alias("_size"),
                                          F.count(F.lit(1)).alias("_same"))
    total = keepers.agg(F.sum(F.col("_size") * F.col("_same"))).first()[0] or 0
    repeated = keepers.where((F.col("_same") > 1) & (F.col("_size") >= least_revisit_bytes))
    refers = F.when(F.col("_id").isNull() | (F.col("_id") != F.col("_kept")), F.col("_kept"))
    # References are found without the payloads, which then move once, straight to their archive.
    rows = rows.withColumn("_page", F.coalesce(F.col("_id").cast("string"), F.lit("")))
    archive = (int(total // archive_bytes) + 1, "_page", "_digest")
    revisits = (rows.select("_page", "_id", "_digest").join(repeated.select("_digest", "_kept"), "_digest")
                .select("_page", "_digest", refers.alias("_refers")).where("_refers is not null").distinct())
    records = (rows.repartition(*archive).join(revisits.repartition(*archive), ["_page", "_digest"], "left")
               .select("_id", "_url", "_payload", "_refers"))
    dictionary = train_dictionary(pages.withColumn("_payload", F.col(payload_col).cast("string")), "_payload")
    address = re.sub(r"^(?:file:)?/+", "file:///", folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        store, path = fs.FileSystem.from_uri(address)
        store.create_dir(path)
        task = TaskContext.get()
        name = f"{path}/pages-{task.partitionId():06d}.warc.zst"
        own, written = f"{name}.{task.taskAttemptId()}.part", 0
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
        with store.open_output_stream(own) as out:
            if dictionary:
                out.write(struct.pack("<II", SKIPPABLE_DICTIONARY, len(dictionary)) + dictionary)
            for batch in batches:
                for page, url, payload, refers_to in zip(*(batch[c] for c in batch)):
                    target = None if pd.isna(refers_to) else f"urn:page:{int(refers_to)}"
                    own_id = "urn:page:" + ("" if pd.isna(page) else str(int(page)))
                    out.write(compressor.compress(record_bytes(
                        own_id, url, payload.encode("utf-8", "replace"), target, date)))
                    written += 1
        store.move(own, name) if written else store.delete_file(own)
        yield pd.DataFrame({"records": [written]})

    return records.mapInPandas(write, "records long").agg(F.sum("records")).first()[0] or 0


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive, with the dictionary of its leading frame."""
    dictionary, source = None, io.BytesIO(archive)
    magic, length = struct.unpack("<II", archive[:8].ljust(8, b"\0"))
    if magic == SKIPPABLE_DICTIONARY:
        source.seek(8 + length)
        raw = archive[8:8 + length]
        if raw[:4] == FRAME_MAGIC:
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary = zstandard.ZstdCompressionDict(raw)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    ahead = source.read(_READ_BYTES)
    while ahead:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not ahead:
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(ahead))
            ahead = frame.unused_data if frame.eof else source.read(_READ_BYTES)
        yield b"".join(parts)
        ahead = ahead or source.read(_READ_BYTES)


def parse_record(record: bytes) -> dict:
    """Fields and payload of one record; ``problem`` says what is wrong with it, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.decode("utf-8", "replace").partition(":") for line in lines)}
    plain = lambda name: fields[name].strip("<>") if name in fields else None
    out = {"record_id": plain("warc-record-id"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": plain("warc-refers-to"),
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
           "payload_bytes": None, "payload": None, "problem": None}
    length = fields.get("content-length", "")
    if not version.startswith(b"WARC/1."):
        return out | {"problem": "no WARC version line"}
    if missing := [n for n in ("warc-type", "warc-record-id", "warc-date") if not fields.get(n)]:
        return out | {"problem": f"no {missing[0]}"}
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "the length is not the one stated"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = [line.partition(b":")[2].strip() for line in http.split(b"\r\n")
              if line.lower().startswith(b"content-length:")]
    size = int(stated[0]) if stated and stated[0].isdigit() else len(payload)
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": size}
    out |= {"payload_bytes": len(payload), "payload": payload}
    if size != len(payload):
        return out | {"problem": "the payload's length is not the one stated"}
    if out["payload_digest"] not in (None, base64.b32encode(hashlib.sha1(payload).digest()).decode()):
        return out | {"problem": "the payload's digest is not the one stated"}
    return out


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of all archives below ``folder``, faulty ones with their ``problem``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for frame in frames(content):
                    rows.append(parse_record(frame))
                    held += len(frame)
                    if not with_payload:
                        rows[-1]["payload"] = None
                    if held > 8 << 20:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    try:
        archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], RECORD_SCHEMA)
    return archives.select("content").mapInPandas(read, RECORD_SCHEMA)
