"""A content-addressed web archive: each distinct payload once, every record's exact header apart.

The archive is two Parquet tables. ``payloads`` holds the bytes under their SHA-256 digest;
``headers`` holds one WARC/1.1 header per record. Records are rebuilt by joining the two, and
every payload is checked against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm import common
from tagwatch.session import new_work_folder

# Payloads shorter than this are always stored as responses; a reference would not save space.
SMALLEST_SHARED = 100
CAPTURED = "2024-01-01T00:00:00Z"
CRLF = "\r\n"


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def _header(kind: Column) -> Column:
    """The header text of a record, with its closing empty line."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    revisit = kind == "revisit"
    return F.concat(
        F.lit("WARC/1.1" + CRLF), line("WARC-Type", kind), line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(CAPTURED)),
        # A line break inside an address would end its header line early.
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", _record_id(F.col("first_page"))))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")), F.lit(CRLF))


def write_archive(pages: DataFrame, path: str) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every row under ``path``.

    Of equal payloads of at least ``SMALLEST_SHARED`` bytes the smallest page id is the
    response and the others revisit it. A null page counts as empty. Rows that repeat a
    page id are the same page; the one with the smallest digest is archived. Rows without a
    page id are left out: no record could name them.

    Payloads are written where they are read. Only the ids of pages whose payload is stored
    elsewhere, or that occur twice, are joined to them, so archives with few copies move no payload.
    """
    pages = pages.where("page_id IS NOT NULL")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    slim = pages.select("page_id", "url", F.sha2(body, 256).alias("digest"), F.octet_length(body).cast("long").alias("bytes"))
    slim = common.store(slim.groupBy("page_id").agg(F.min(F.struct("digest", "bytes", "url")).alias("r"),
                                                     (F.count(F.lit(1)) > 1).alias("repeated"))
                        .select("page_id", "r.*", "repeated"), "page-digests")
    first = slim.groupBy("digest").agg(F.min("page_id").alias("first_page"))
    records = slim.join(first, "digest")
    kind = F.when((F.col("bytes") >= SMALLEST_SHARED) & (F.col("page_id") != F.col("first_page")), "revisit")
    (records.withColumn("kind", kind.otherwise("response"))
     .select("page_id", "digest", _header(F.col("kind")).alias("header")).write.parquet(f"{path}/headers"))
    payloads = pages.select("page_id", body.alias("payload"))
    special = common.store(records.where("repeated OR page_id <> first_page").select(
        "page_id", F.when(F.col("page_id") == F.col("first_page"), F.col("digest")).alias("owned")), "special-pages")
    plain = payloads.join(special, "page_id", "left_anti").select(F.sha2("payload", 256).alias("digest"), "payload")
    repeated = (payloads.join(special.where("owned IS NOT NULL"), "page_id").where(F.sha2("payload", 256) == F.col("owned"))
                .select(F.col("owned").alias("digest"), "payload").dropDuplicates(["digest"]))
    plain.union(repeated).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its exact ``header`` and whole ``payload``; a missing or damaged payload raises an error."""
    headers, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("no sound payload for "), "digest")).cast("binary"))
    checked = payloads.select("digest", sound.alias("payload"))
    return (headers.join(checked, "digest", "left")
            .select("page_id", "header", F.coalesce("payload", F.raise_error(F.lit("missing payload")).cast("binary"))
                    .alias("payload")))


def record_text(header: Column, payload: Column) -> Column:
    """The record as a WARC file holds it, without the two line ends that close it: a revisit has no body."""
    body = F.when(field(header, "WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(payload)
    return F.concat(header.cast("binary"), body)


def write_files(archive: DataFrame, path: str) -> None:
    """Write the records as plain WARC files, one per task."""
    (archive.select(record_text(F.col("header"), F.col("payload")).cast("string").alias("value"))
     .write.option("lineSep", CRLF * 2).text(path))


def field(header: Column, name: str) -> Column:
    """A header field's value, or an empty text."""
    return F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe each rebuilt record from its header and payload."""
    path = new_work_folder(spark, "web-archive")
    write_archive(common.read(spark, folder, "pages"), path)
    refers = F.regexp_extract(field(F.col("header"), "WARC-Refers-To"), r"^<urn:page:(-?\d+)>$", 1)
    return read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), field(F.col("header"), "WARC-Type").alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"), "header")
