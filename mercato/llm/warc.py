"""WARC archives: write records, read them back, and assemble transactions.

Archives are written by Spark's own text writer, one record a row, so any file system that
Spark knows will do, and a lost task leaves no half-written file. Reading streams each
compressed archive record by record; only one record need fit in memory.

A crawl leaves several records for one fetch: the request, the response (or a revisit that
points to an earlier equal response) and metadata. They name each other in
``WARC-Concurrent-To``. :func:`assemble` joins them into one nested row per capture.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAGIC = "WARC/1."  # versions 1.0 and 1.1; each record starts with it
_END = "\r\n\r\n"
CAPTURES = ("response", "revisit", "resource")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
          "refers_to string, payload_digest string, payload_length long, http_head string, payload binary")


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base 32; null for null."""

    @F.pandas_udf("string")
    def digest(contents: pd.Series) -> pd.Series:
        return contents.map(_digest, na_action="ignore")

    return digest(payload)


def write_archive(records: DataFrame, folder: str) -> None:
    """Write ``records`` (the columns of ``RECORD``) as gzip-compressed WARC files into a new
    folder, a file for each partition.

    A record without a payload has an empty one. Text in header fields must hold no line
    breaks; they become spaces. Header fields that are null are left out.
    """
    head = F.coalesce("http_head", F.lit(""))
    block = F.concat(F.encode(head, "utf-8"), F.coalesce("payload", F.lit(b"")))
    field = lambda name, value: F.when(value.isNotNull(), F.concat(
        F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n"))).otherwise("")
    fields = F.concat(
        F.lit(_MAGIC + "1\r\n"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Target-URI", F.col("target_uri")), field("WARC-Date", F.col("date")),
        F.array_join(F.transform(F.coalesce("concurrent_to", F.array().cast("array<string>")),
                                 lambda other: field("WARC-Concurrent-To", other)), ""),
        field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Profile", F.when(F.col("record_type") == "revisit", F.lit(SAME_PAYLOAD))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("Content-Type", F.when(F.col("record_type") == "metadata", "application/warc-fields").otherwise(
            F.concat(F.lit("application/http; msgtype="), F.when(F.col("record_type") == "request", "request").otherwise("response")))),
        field("Content-Length", F.octet_length(block)), F.lit("\r\n"))
    # A cast keeps the bytes as they are, and the text writer copies them.
    whole = F.concat(F.encode(fields, "utf-8"), block).cast("string")
    records.select(whole.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of gzip-compressed WARC files as rows of ``RECORD``.

    For records of HTTP messages ``http_head`` is what stands before the first empty line,
    and ``payload`` the rest; other records have a payload only. ``payload_digest`` is the
    declared one, or else computed; ``payload_length`` is that of the payload in the
    archive. A cut-off record raises an error.
    """
    chunks = spark.read.option("lineSep", _MAGIC).text(folder).select(
        F.col("value").cast("binary").alias("chunk"), F.col("_metadata.file_path").alias("file"))
    return chunks.mapInArrow(_records, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture (response, revisit or resource), with the records of its fetch.

    ``records`` has the columns of ``RECORD``; payloads that are not wanted may be null.
    Returns the structs ``capture``, ``request``, ``metadata`` and ``original`` (the response
    that a revisit refers to, without its payload), with ``n_requests`` and ``n_metadata``.
    A record belongs to a capture if either names the other as concurrent, or if both name
    the same third one. Absent parts are null. Of several requests or metadata records the
    one with the smallest id is shown. Records of fetches without a capture are left out,
    as are those without an id. Repeated captures each give a row.
    """
    fields = F.struct(*[column.split()[0] for column in RECORD.split(", ")])
    names = F.array_distinct(F.concat(F.array("record_id"), F.coalesce("concurrent_to", F.array().cast("array<string>"))))
    known = records.where(F.col("record_id").isNotNull())
    captures = known.where(F.col("record_type").isin(*CAPTURES))
    wanted = captures.select(F.col("record_id").alias("id"), names.alias("names")).distinct().withColumn("name", F.explode("names"))
    others = known.where(F.col("record_type").isin("request", "metadata")).select(
        "record_type", fields.alias("other"), names.alias("other_names")).withColumn("name", F.explode("other_names"))
    once = F.array_min(F.array_intersect("names", "other_names")) == F.col("name")
    is_request = F.col("record_type") == "request"
    parts = wanted.join(others, "name").where(once).groupBy("id").agg(
        F.min_by(F.when(is_request, F.col("other")), F.when(is_request, F.col("other.record_id"))).alias("request"),
        F.min_by(F.when(~is_request, F.col("other")), F.when(~is_request, F.col("other.record_id"))).alias("metadata"),
        F.count_if(is_request).alias("n_requests"), F.count_if(~is_request).alias("n_metadata"))
    originals = captures.where("record_type = 'response'").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to"),
        F.struct("record_id", "target_uri", "date", "payload_digest", "payload_length").alias("original"))
    # Null keys would all meet in one task; a key of its own matches nothing and spreads.
    pointer = F.coalesce("refers_to", F.concat(F.lit("none "), "record_id")).alias("refers_to")
    return (
        captures.select("record_id", pointer, fields.alias("capture"))
        .join(parts.withColumnRenamed("id", "record_id"), "record_id", "left")
        .join(originals, "refers_to", "left")
        .select("capture", "request", "metadata", "original", F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
                F.coalesce("n_metadata", F.lit(0)).alias("n_metadata"))
    )


def revisit_repeats(records: DataFrame, order: str, least: int = 0) -> DataFrame:
    """Turn responses whose payload another one also has into revisits of it.

    ``records`` has the columns of ``RECORD`` and ``order``, by which the first of equal
    payloads of at least ``least`` bytes stays a response (of equals in that, the one with
    the smallest id); revisits lose their payload but keep its digest and length. Null
    payloads count as empty. The digest and length of every record are filled in.
    """
    content = F.coalesce("payload", F.lit(b""))
    measured = records.withColumns({"payload_digest": payload_digest(content), "payload_length": F.octet_length(content).cast("long")})
    repeatable = (F.col("record_type") == "response") & (F.col("payload_length") >= least)
    firsts = measured.where(repeatable).groupBy("payload_digest").agg(
        F.min(F.struct(F.col(order).isNull(), order, "record_id"))["record_id"].alias("first"), F.count(F.lit(1)).alias("equal"),
    ).where("equal > 1").select("payload_digest", "first")
    again = repeatable & (F.col("first") != F.col("record_id"))
    joined = measured.join(firsts, "payload_digest", "left")
    return joined.withColumns({
        "refers_to": F.when(again, F.col("first")).otherwise(F.col("refers_to")),
        "payload": F.when(~again | F.col("first").isNull(), F.col("payload")),
        "record_type": F.when(again, "revisit").otherwise(F.col("record_type")),
    }).select(*records.columns)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse records from what stands between the starts of records. A payload may itself
    hold such a start; its length tells that the record goes on."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
                        ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                        ("payload_length", pa.int64()), ("http_head", pa.string()), ("payload", pa.binary())])
    rest, of = None, None
    for batch in batches:
        rows = []
        for chunk, file in zip(batch["chunk"], batch["file"].to_pylist()):
            if rest is not None and file != of:
                raise ValueError(f"{of}: the last record is cut off")
            rest = chunk.as_py() if rest is None else rest + _MAGIC.encode() + chunk.as_py()
            of = file
            if not rest or (row := _parse(rest)):
                if rest:
                    rows.append(row)
                rest = None
        yield pa.RecordBatch.from_pylist(rows, schema)
    if rest is not None:
        raise ValueError(f"{of}: the last record is cut off")


def _parse(record: bytes) -> dict | None:
    """One record's fields; None if it is not whole."""
    end = record.find(b"\r\n\r\n")
    if end < 0:
        return None
    fields: dict[str, list[str]] = {}
    for line in record[:end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    one = lambda name: fields.get(name, [None])[0]
    size = int(one("content-length") or 0)
    block = record[end + 4:end + 4 + size]
    if len(block) < size:
        return None
    head, payload = b"", block
    if (one("content-type") or "").startswith("application/http") and b"\r\n\r\n" in block:
        cut = block.index(b"\r\n\r\n") + 4
        head, payload = block[:cut], block[cut:]
    declared = (one("warc-payload-digest") or "").removeprefix("sha1:")
    return {"record_id": one("warc-record-id"), "record_type": one("warc-type"), "target_uri": one("warc-target-uri"),
            "date": one("warc-date"), "concurrent_to": fields.get("warc-concurrent-to", []), "refers_to": one("warc-refers-to"),
            "payload_digest": declared or _digest(payload), "payload_length": len(payload),
            "http_head": head.decode("utf-8", "replace") or None, "payload": payload}
