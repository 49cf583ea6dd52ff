"""Archive web pages as WARC, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    sha2,
    when,
)

from tallyhouse.llm.batches import text_or_empty
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.llm.warc_records import HTTP_RESPONSE
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.sources.scratch import ScratchSpace, materialise_as_table, scratch_space

PAGE_ID_HEADER = "page-id"

# The standard WARC profile for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_shared_bytes: int = 1000,
) -> None:
    """Write a WARC record per ``page_id, url, html`` row, dated ``captured_at`` (default: now).

    Among pages with identical payloads of at least ``min_shared_bytes``, the one with the largest
    id becomes the response record and the others become revisits of it. Null html becomes an empty
    payload, a null url becomes ``about:blank``, and a page with a null id is always a response.
    Duplicate rows produce duplicate records, and empty input produces an empty folder. Other
    columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    df = df.withColumn("identity", sha2("payload", 256))
    with scratch_space(pages.sparkSession, "archiving") as scratch:
        revisits = _find_revisits(
            df.filter(length("payload") >= min_shared_bytes), scratch
        )
        is_revisit = col("response_id").isNotNull()
        headers = {
            PAGE_ID_HEADER: col("page_id").cast("string"),
            "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        }
        http_headers = {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload").cast("string"),
        }
        records = lookup_join(
            df, revisits, "page_id", "left", expr("identity = shared")
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _build_record_id("page_id", warc_date).alias("record_id"),
            lit(warc_date).alias("date"),
            coalesce("url", lit("about:blank")).alias("target_uri"),
            when(is_revisit, _build_record_id("response_id", warc_date)).alias(
                "refers_to"
            ),
            lit(HTTP_RESPONSE).alias("content_type"),
            _as_map(headers).alias("headers"),
            lit(200).alias("http_status"),
            _as_map(http_headers).alias("http_headers"),
            "payload",
        )
        write_warc(records, folder)


def index_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per archived page.

    Size and SHA-1 are computed from the stored payload. A revisit takes them from the response it
    references, whose page id is ``refers_to``. They are null if that response is missing.
    """
    page_id = col("headers")[PAGE_ID_HEADER].try_cast("bigint").alias("page_id")
    payloads_df = read_warc(
        spark, folder, ["record_type", "record_id", "headers", "payload"]
    )
    references_df = read_warc(spark, folder, ["record_type", "refers_to", "headers"])
    with scratch_space(spark, "archiving") as scratch:
        responses = scratch.table(
            payloads_df.filter("record_type = 'response'").select(
                page_id,
                length("payload").cast("bigint").alias("payload_bytes"),
                sha1("payload").alias("payload_digest"),
                "record_type",
                "record_id",
            )
        )
        revisits = scratch.table(
            references_df.filter("record_type = 'revisit'").select(
                page_id, "record_type", col("refers_to").alias("record_id")
            )
        )
        targets = (
            responses.drop("record_type")
            .withColumnRenamed("page_id", "refers_to")
            .distinct()
        )
        resolved = salted_join(revisits, targets, "record_id", "left")
        records = responses.unionByName(resolved, allowMissingColumns=True)
        return materialise_as_table(records.drop("record_id"))


def _find_revisits(df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return duplicate pages with their payload hash (``shared``) and canonical ``response_id``."""
    pages = scratch.table(df.select("page_id", "identity"))
    groups = pages.groupBy("identity").agg(
        expr("max(page_id) response_id"), expr("count(*) n")
    )
    joined = salted_join(pages, groups.filter("n > 1"), "identity").filter(
        "page_id < response_id"
    )
    revisits = joined.selectExpr("page_id", "identity AS shared", "response_id")
    return scratch.table(revisits.distinct())


def _build_record_id(id_column: str, warc_date: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    digest = md5(concat_ws(" ", id_column, "identity", lit(warc_date)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _as_map(values: dict[str, Column]) -> Column:
    return map_from_arrays(lit(list(values)), array(*values.values()))
