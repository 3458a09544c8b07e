"""Content-addressed web archive.

``payloads`` holds the bytes of each distinct payload once, under their SHA-256.
``headers`` holds one row per record with its exact header block.  Joining the
two gives back every original WARC record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.text import table
from starload.session import broadcast_if_small, fresh_dir, materialize

REVISIT_BYTES = 1000
"""Payloads from this size on are written once as a response; further records revisit it."""

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header(date: str) -> Column:
    """The header block: WARC fields, an empty line, and the HTTP head that opens the record's content."""
    revisit = F.col("refers_to").isNotNull()
    length = F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")) + len(HTTP_HEAD)
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_uri(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            _record_uri(F.col("refers_to")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"),
        F.lit("\r\n\r\n" + HTTP_HEAD))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) below ``folder``.

    A null page counts as empty.  Of records with the same payload of at least
    ``REVISIT_BYTES`` bytes, that with the largest ``page_id`` is the response and
    the others are revisits; smaller payloads are responses.  Rows must have
    distinct ids; a row without one is archived as a response that nothing refers to.
    Payloads that share a SHA-256 but differ in SHA-1 or length are an error.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    seen = materialize(pages.select(
        "page_id", "url", F.octet_length(payload).cast("bigint").alias("payload_bytes"),
        F.unhex(F.sha2(payload, 256)).alias("digest"), F.sha1(payload).alias("sha1")))
    check = F.struct("sha1", "payload_bytes")
    owners = materialize(seen.groupBy("digest").agg(
        F.max("page_id").alias("owner"),
        F.when(F.min(check) == F.max(check), True).otherwise(F.raise_error(F.lit("two payloads share a SHA-256 digest"))).alias("verified")))
    headers = (seen.join(owners.hint("merge"), "digest").where("verified")
               .withColumn("refers_to", F.when((F.col("payload_bytes") >= REVISIT_BYTES) & (F.col("page_id") != F.col("owner")), F.col("owner"))))
    headers.select("page_id", "digest", _header(date).alias("header")).write.parquet(f"{folder}/headers")
    chosen = broadcast_if_small(owners.where("owner is not null").select("owner"), byte_limit=32 << 20)
    stored = pages.join(chosen, pages["page_id"] == chosen["owner"], "left_semi")
    nameless = owners.where("owner is null")
    payloads = stored.select(F.unhex(F.sha2(payload, 256)).alias("digest"), payload.alias("payload"))
    if not nameless.isEmpty():
        rest = pages.where("page_id is null").select(F.unhex(F.sha2(payload, 256)).alias("digest"), payload.alias("payload"))
        payloads = payloads.unionByName(rest.join(nameless, "digest", "left_semi").dropDuplicates(["digest"]))
    payloads.write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``page_id, header, payload``, with the full payload for revisits too."""
    payloads = spark.read.parquet(f"{folder}/payloads")
    return spark.read.parquet(f"{folder}/headers").join(payloads.hint("merge"), "digest").select("page_id", "header", "payload")


def record_bytes(header: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file; a revisit carries no payload."""
    revisit = header.startswith("WARC/1.1\r\nWARC-Type: revisit")
    return F.concat(header.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(payload), F.lit(b"\r\n\r\n"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, read the archive back and describe each record by its header and its full payload."""
    archive = fresh_dir(spark, "archive")
    write_archive(table(spark, folder, "pages"), archive)

    def field(name: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)

    sha1 = F.sha1("payload")
    return read_archive(spark, archive).select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(sha1 == F.substr(field("WARC-Payload-Digest"), F.lit(6)), sha1)
        .otherwise(F.raise_error(F.lit("a payload does not match its record's digest"))).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("bigint").alias("refers_to"))
