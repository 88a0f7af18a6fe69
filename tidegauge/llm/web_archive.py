"""Write web pages to WARC files with payload deduplication, and read them back."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.llm.frames import KEY_BYTES, stored
from tidegauge.llm.warc_source import SCHEMA, WarcDataSource
from tidegauge.operators.joins import broadcast_if_small, lookup
from tidegauge.operators.reshape import ensure_min_partitions

# Below this payload size, a revisit record's extra header fields cancel out most of the savings.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REGISTERED_CONF_KEY = "spark.tidegauge.warc.registered"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with a session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if not spark.conf.get(_REGISTERED_CONF_KEY, None):
        spark.dataSource.register(WarcDataSource)
        spark.conf.set(_REGISTERED_CONF_KEY, "true")


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    schema: str = SCHEMA,
) -> DataFrame:
    """Read the records matching ``where`` from an archive, or from all archives under a directory.

    Predicates on header columns in ``where`` are evaluated before the payload is decoded. Omit ``payload`` and
    ``http_headers`` from the schema to read headers only. See ``warc_source`` for the columns.
    """
    register(spark)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("minPartitions", spark.sparkContext.defaultParallelism)
    )
    records = reader.load(storage.qualify_path(spark, path), pushFilters=True)
    # sample(1.0) keeps every row but prevents downstream filters from being pushed into this load.
    return (records if where is None else records.filter(where)).sample(1.0)


def write_warc(records: DataFrame, path: str) -> None:
    """Append records to a directory of archives."""
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(
        storage.qualify_path(records.sparkSession, path)
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``); other columns are ignored.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    ``response`` and the others as ``revisit`` records that refer to it. Pages are shuffled only if there are too many
    duplicated payloads to broadcast their digests.

    Null html becomes an empty payload. A null or empty URL is stored as ``about:blank``, and whitespace in URLs is
    percent-encoded. Null ids sort lowest. Duplicate rows are all written, with the same record id. Empty input
    produces a directory with no archives.
    """
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"), url.alias("target_uri"), payload.alias("payload")
    )
    # Deduplicate on SHA-256: unlike the conventional SHA-1 WARC digest, it has no known collisions.
    content_hash = F.when(
        F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    )
    pages = ensure_min_partitions(pages).withColumn("content", content_hash)

    originals = stored(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "target_uri")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    size_bytes = (
        originals.agg(
            F.sum(F.octet_length("original.target_uri") + 3 * KEY_BYTES)
        ).first()[0]
        or 0
    )
    # Small payloads never match; use the page id as their join key to avoid skew from null keys.
    pages = pages.withColumn(
        "content", F.coalesce("content", F.col("page_id").cast("string").cast("binary"))
    )
    pages = pages.join(
        broadcast_if_small(originals, size_bytes), "content", "left"
    ).withColumn("sha1", F.sha1("payload"))

    date = F.lit(
        f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    is_revisit = F.expr("original IS NOT NULL AND NOT original.page_id <=> page_id")
    revisit_fields = {
        "profile": F.lit(REVISIT_PROFILE),
        "refers_to": _record_id("original.page_id", "original.target_uri"),
        "refers_to_target_uri": F.col("original.target_uri"),
        "refers_to_date": date,
    }
    records = pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", "target_uri").alias("record_id"),
        date.alias("date"),
        "target_uri",
        "page_id",
        F.when(~is_revisit, F.col("copies")).alias("payload_copies"),
        F.concat(F.lit("sha1:"), "sha1").alias("payload_digest"),
        *(
            F.when(is_revisit, value).alias(name)
            for name, value in revisit_fields.items()
        ),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(_HTTP_HEADERS), F.length("payload").cast("string")).alias(
            "http_headers"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages written by ``archive_pages``, returning ``page_id``, ``url``, ``record_type``, the full ``payload``
    and, for revisits, the original page's id in ``refers_to``.

    Uses three scans, each decoding only what it needs: responses, revisit headers and the referenced payloads.
    """
    base_schema = "record_type string, page_id long, target_uri string"
    responses = read_warc(
        spark, path, "record_type = 'response'", f"{base_schema}, payload binary"
    )
    revisits = read_warc(
        spark, path, "record_type = 'revisit'", f"{base_schema}, refers_to string"
    )
    originals_schema = (
        "page_id long, record_id string, payload_copies long, payload binary"
    )
    originals = (
        read_warc(spark, path, "payload_copies > 1", originals_schema)
        .selectExpr("record_id AS refers_to", "page_id AS original", "payload")
        .dropDuplicates(["refers_to"])
    )
    revisits = lookup(revisits, originals, ["refers_to"]).drop("refers_to")
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.selectExpr(
        "page_id",
        "target_uri AS url",
        "record_type",
        "payload",
        "original AS refers_to",
    )


def _record_id(id_column: str, url_column: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's id and task retries write the same ids."""
    digest = F.md5(F.concat_ws(" ", "sha1", url_column, id_column))
    parts = [
        F.substring(digest, *span)
        for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string("<urn:uuid:%s-%s-3%s-8%s-%s>", *parts)
