r"""A content-addressed archive of web pages, from which their WARC records are rebuilt.

``archive`` writes two tables.  ``payloads`` holds every distinct page body once,
under its SHA-256.  ``headers`` holds for each page the exact bytes that come before
its body in the WARC file, and the digest of the body.  Of pages with equal bodies,
the one with the largest id is a ``response``; the others are ``revisit`` records
that refer to it and repeat no bytes.

The digests are verified twice.  When pages are archived, bodies under one digest must
also agree in length and in a second hash; when bodies are read, each must still have
the digest it is stored under.  Either failure raises an error.

``restore`` joins both tables into whole records and ``write_warc`` writes those as
WARC files.  A null body is empty, and a null address becomes the record's own id.
Of rows that share a page id, one is archived (the smallest digest, then address).
An empty table makes an empty archive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.llm.tables import dealt_apart, read_table, sha256_hex, stored
from carecascade.session import output_root

END = "\r\n"
# Pages come without their time of capture, which every record must state.
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Digits of base 32 as Spark writes them, and as RFC 4648 does.
PLAIN_DIGITS, RFC_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: 40 bits (ten hexadecimal digits) make eight digits."""
    digits = F.sha1(payload)
    eight = [F.lpad(F.conv(F.substring(digits, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*eight), PLAIN_DIGITS, RFC_DIGITS)


def record_header(captured: str) -> Column:
    """The bytes of a record before its payload, from page_id, url, bytes, sha1 and response_id."""
    revisit = F.col("response_id") != F.col("page_id")
    name = F.concat(F.lit(RECORD_ID), F.col("page_id").cast("string"))
    # Line breaks would end the field early.
    target = F.replace(F.replace(F.coalesce("url", name), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(END + END))
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<"), name, F.lit(">"))),
        ("WARC-Date", F.lit(captured)),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{RECORD_ID}"), F.col("response_id").cast("string"), F.lit(">")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", length.cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines), F.lit(END + END), http)


def header_field(name: str) -> Column:
    """A field of a stored header; null if the record has none."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def archive(pages: DataFrame, folder: str, least_bytes: int = 0, captured: str = UNKNOWN_TIME) -> None:
    """Write ``pages`` (page_id, url, html) to ``folder`` as the tables ``headers`` and ``payloads``.

    Bodies shorter than ``least_bytes`` are always responses.  Bodies are shuffled once, by page;
    all that goes by content is their digests.
    """
    bodies = pages.filter(F.col("page_id").isNotNull()).select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    bodies = bodies.withColumn("digest", F.unhex(sha256_hex(F.col("payload"))))
    facts = F.struct("digest", "url", F.length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"),
                     F.xxhash64("payload").alias("check"))
    seen = stored(bodies.groupBy("page_id").agg(F.min(facts).alias("f")).select("page_id", "f.*"))
    same = F.struct("bytes", "check")
    clash = F.raise_error(F.concat(F.lit("different payloads have the SHA-256 "), F.hex("digest")))
    responses = (seen.filter(F.col("bytes") >= least_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("response_id"), F.min(same).alias("one"), F.max(same).alias("other"))
                 .select("digest", F.when(F.col("one") == F.col("other"), F.col("response_id"))
                         .otherwise(clash.cast("long")).alias("response_id")))
    records = stored(seen.join(dealt_apart(responses, "digest"), "digest", "left")
                     .withColumn("response_id", F.coalesce("response_id", "page_id")))
    records.select("page_id", record_header(captured).alias("header"), "digest").write.parquet(f"{folder}/headers")
    # Short bodies may have many responses; one of them brings the bytes.
    bringing = records.groupBy("digest").agg(F.max("page_id").alias("page_id"))
    (bodies.select("page_id", "digest", "payload").join(bringing, ["page_id", "digest"])
     .groupBy("page_id", "digest").agg(F.first("payload").alias("payload"))
     .select("digest", "payload").write.parquet(f"{folder}/payloads"))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, payload) of an archive; a payload that no longer has its digest raises an error."""
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")
    intact = F.unhex(sha256_hex(F.col("payload"))) == F.col("digest")
    return spark.read.parquet(f"{folder}/payloads").select("digest", F.when(intact, F.col("payload")).otherwise(damaged).alias("payload"))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record_type, refers_to, header, digest) as the stored headers state them."""
    page = rf"^<{RECORD_ID}(-?\d+)>$"
    return spark.read.parquet(f"{folder}/headers").select(
        F.regexp_extract(header_field("WARC-Record-ID"), page, 1).cast("long").alias("page_id"),
        header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(header_field("WARC-Refers-To"), page, 1).cast("long").alias("refers_to"), "header", "digest")


def restore(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record with its payload; revisits have the one they refer to."""
    return read_headers(spark, folder).join(read_payloads(spark, folder), "digest")


def write_warc(spark: SparkSession, folder: str, out: str, compression: str = "gzip") -> None:
    """Write the records of an archive as WARC files under ``out``."""
    body = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    (restore(spark, folder).select(F.concat("header", body)).write
     .option("lineSep", END + END).option("compression", compression).text(out))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages under the output folder, and report each record as the archive gives it back."""
    kept = f"{output_root(spark)}/archive-{uuid.uuid4().hex}"
    archive(read_table(spark, folder, "pages"), kept)
    # Digests are taken once for each stored payload, so pages with equal ones move no bytes.
    payloads = read_payloads(spark, kept).select(
        "digest", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    return (read_headers(spark, kept).join(dealt_apart(payloads, "digest"), "digest")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
