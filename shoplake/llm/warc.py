"""Content-addressed archive of web records.

An archive folder holds two tables. ``payloads`` stores every distinct payload once, under its
SHA-256 digest; ``headers`` keeps the exact WARC header block of every record with the digest
of its payload. Joining the two gives the original records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Records with an equal payload of at least this size refer to one of them instead of repeating it.
REVISIT_BYTES = 1000
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(fields: list[tuple[str, Column]]) -> Column:
    """A header block; fields with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(RECORD_END))


def _field(name: str) -> Column:
    """A header field's value, null where the record has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per page to the archive folder ``path``, which must not exist yet.

    A text payload is stored as UTF-8, a null one as empty. Of equal payloads of at least
    ``revisit_bytes`` bytes, the record with the largest id is the response and the others are
    revisits of it; rows that also share that id are responses too. A record without an id
    has no ``WARC-Record-ID``. Line breaks in a URL are removed, because they would end its header.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    records = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
               .withColumn("digest", F.sha2("payload", 256)))
    # Copies are merged before the shuffle. A second, independent hash guards the digest.
    same = F.min("check") == F.max("check")
    (records.withColumn("check", F.xxhash64("payload")).groupBy("digest")
     .agg(F.max("id").alias("newest"), F.first("payload").alias("payload"), same.alias("same"))
     .select("digest", "newest", F.when(F.col("same"), F.col("payload")).otherwise(
         F.raise_error(F.concat(F.lit("different payloads share the digest "), "digest")).cast("binary")).alias("payload"),
             F.sha1("payload").alias("sha1"))
     .write.parquet(f"{path}/payloads"))

    stored = spark.read.parquet(f"{path}/payloads").select("digest", "newest", "sha1")
    named = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    revisit = (F.col("size") >= revisit_bytes) & (F.coalesce(F.col("id") != F.col("newest"), F.col("newest").isNotNull()))
    headers = (records.select("id", "url", "digest", F.octet_length("payload").alias("size")).join(stored, "digest")
               .withColumn("revisit", revisit)
               .select("digest", "revisit", _header([
                   ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
                   ("WARC-Record-ID", named("id")),
                   ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                   ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
                   ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
                   ("WARC-Refers-To", F.when(F.col("revisit"), named("newest"))),
                   ("WARC-Profile", F.when(F.col("revisit"), REVISIT_PROFILE)),
                   ("Content-Type", F.lit("text/html; charset=utf-8")),
                   ("Content-Length", F.when(F.col("revisit"), F.lit(0)).otherwise(F.col("size")).cast("string")),
               ]).alias("header")))
    headers.write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``
    and ``payload_digest`` (SHA-1) of the full payload, ``payload``, and ``record``, the bytes
    of the WARC record. Stored payloads are checked against their digest once each.
    """
    number = lambda name: F.regexp_extract(_field(name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    sound = F.sha2("payload", 256) == F.col("digest")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(sound, F.sha1("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("string")).alias("payload_digest"))
    block = F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload"))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        number("WARC-Record-ID").alias("id"), _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"), "payload_bytes",
        "payload_digest", "payload",
        F.concat(F.col("header").cast("binary"), block, F.lit(RECORD_END.encode())).alias("record"))


def export_warc(records: DataFrame, path: str) -> None:
    """Write the ``record`` column as uncompressed WARC files for other tools. Records must be
    valid UTF-8, as those of text payloads are."""
    text = F.decode("record", "UTF-8")
    body = F.expr(f"left(record_text, length(record_text) - {len(RECORD_END)})")
    records.select(text.alias("record_text")).select(body.alias("value")).write.option("lineSep", RECORD_END).text(path)
