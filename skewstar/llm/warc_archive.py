"""Content-addressed archive of web records in WARC form.

An archive folder holds two tables.  ``payloads`` stores each different
payload once under its SHA-256 digest.  ``headers`` keeps the exact header
block of every record, with the digest of its payload.  Joining them on the
digest gives back each record byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.workspace import new_folder

#: Payloads shorter than this many bytes are never recorded as revisits.
LEAST_REVISIT_BYTES = 100
LINE_END = "\r\n"


def header_block(record_type: Column, record_id: Column, uri: Column, digest: Column, size: Column, refers_to: Column) -> Column:
    """A record's header: WARC/1.1 fields in lines, closed by an empty line.

    A revisit names the record that holds its payload and has no content of
    its own.  Control characters in the address are escaped, so that it can't
    start a new line.
    """
    revisit = record_type == "revisit"
    address = F.regexp_replace(F.coalesce(uri, F.lit("")), r"[\x00-\x20\x7f]", "%20")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), digest),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(">"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(size).cast("string")),
        F.lit(LINE_END),
    ]
    return F.concat_ws(LINE_END, *lines).cast("binary")


def write_archive(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html"
) -> None:
    """Archive a record for every row of ``pages`` in ``folder``.

    Of the records whose payloads are equal and have at least 100 bytes, the
    one with the smallest id is the response and the others revisit it;
    shorter payloads are all responses.  A null payload is empty.  Rows that
    repeat the smallest id are responses too, and a row without an id revisits
    like any other when another row has its payload.  Other columns are not
    archived.

    Copies are folded within each task before payloads are shuffled, so a
    payload that makes up much of the table is moved once for each task.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(id_column).alias("record_id"),
        F.col(url_column).alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    records.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(
        f"{folder}/payloads"
    )
    responses = (
        records.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("record_id").alias("first_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("first_id"))
    typed = (
        records.drop("payload")
        .join(responses, "digest", "left")
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("first_id")))
    )
    header = header_block(*[F.col(c) for c in ("record_type", "record_id", "uri", "digest", "payload_bytes", "refers_to")])
    typed.select("record_id", "record_type", "refers_to", "digest", header.alias("header")).write.option(
        "compression", "zstd"
    ).parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record: ``record_id``, ``record_type``, ``refers_to``,
    ``header``, ``payload``, ``payload_bytes`` and ``payload_digest``.

    The digest is computed anew from the stored bytes, once for each different
    payload, and reading fails if it isn't the one under which they were
    stored.  A query that leaves out ``payload`` moves no payload bytes.
    """
    actual = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(actual == F.col("digest"), actual)
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
        .alias("payload_digest"),
    )
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").drop("digest")


def record_bytes() -> Column:
    """The bytes of a record read from an archive, as a WARC file holds them."""
    content = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("header"), content, F.lit((2 * LINE_END).encode()))


def archived_pages(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page, then list the records as the archive gives them back."""
    folder = folder or new_folder(spark, "warc_archive")
    write_archive(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
