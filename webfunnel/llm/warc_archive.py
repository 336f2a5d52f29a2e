"""Content-addressed archive of web records.

Payload bytes are stored once per SHA-256 digest; the headers of every WARC
record are kept exactly, apart from them. Joining the two on the digest gives
the original records. Among records with the same payload the one with the
largest id holds it; the others are revisits of that one, unless the payload is
too small to be worth a reference.

A null payload is empty. Records without an id are left out. Repeated rows stay
separate records of one payload. Columns beyond the three named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def _value(name: str) -> Column:
    """Value of a header line; null without that line."""
    return F.nullif(F.regexp_extract("warc_header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def _record_uri(record_id: str) -> Column:
    return F.concat(F.lit("<urn:record:"), F.col(record_id).cast("string"), F.lit(">"))


def write_archive(records: DataFrame, path: str, least_shared: int = 1000) -> None:
    """Archive ``record_id``, ``url`` and ``payload`` (binary) in a new folder.

    Payloads of fewer than ``least_shared`` bytes are stored once too, but
    every record of them is a full response.
    """
    records = records.where("record_id is not null").select(
        "record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    holders = records.groupBy("digest").agg(F.max("record_id").alias("holder"))
    # Hashing (id, digest) spreads copies of one payload; only its holder passes.
    held = holders.select("digest", F.col("holder").alias("record_id"))
    stored = records.select("record_id", "digest", "payload").join(held, ["record_id", "digest"], "left_semi")
    stored.dropDuplicates(["record_id", "digest"]).select("digest", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")

    size = F.octet_length("payload")
    heads = records.select("record_id", "url", "digest", size.alias("size"), F.sha1("payload").alias("sha1")).join(holders, "digest")
    revisit = (F.col("size") >= least_shared) & (F.col("record_id") != F.col("holder"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=UTF-8{LINE}Content-Length: "), F.col("size").cast("string"), F.lit(LINE * 2))
    block = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("size"))
    warc = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_uri("record_id")),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("WARC-Refers-To", F.when(revisit, _record_uri("holder"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", block.cast("string")),
        F.lit(LINE),
    )
    heads.withColumn("http", http).select("record_id", "digest", warc.alias("warc_header"), F.col("http").alias("http_header")).write.option(
        "compression", "zstd"
    ).parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its full payload.

    ``record`` is the exact WARC record; ``payload_bytes`` and ``payload_sha1``
    are measured on the stored bytes. A payload that does not match the digest
    it is stored under fails the job.
    """
    intact = F.sha2("payload", 256) == F.col("digest")
    payload = F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    payloads = (
        spark.read.parquet(f"{path}/payloads")
        .select("digest", payload.alias("payload"))
        .select("digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_sha1"))
    )
    records = spark.read.parquet(f"{path}/headers").join(payloads, "digest")
    kind = _value("WARC-Type")
    parts = F.concat(F.encode(F.concat("warc_header", "http_header"), "UTF-8"), F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload")), F.lit((LINE * 2).encode()))
    return records.select(
        "record_id", kind.alias("record_type"), _value("WARC-Target-URI").alias("url"), _value("WARC-Payload-Digest").alias("stated_digest"),
        F.regexp_extract(_value("WARC-Refers-To"), r"<urn:record:(.*)>", 1).alias("refers_to"),
        "payload", "payload_bytes", "payload_sha1", parts.alias("record"),
    )
