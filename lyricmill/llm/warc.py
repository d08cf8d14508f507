"""A content-addressed web archive that stores each payload once, separately from its WARC headers.

    <archive>/payloads/v…   `digest`, `payload`, bucketed and sorted by SHA-256
    <archive>/headers/v…    each record's exact header bytes and payload digest

A record is represented as `header` (all bytes before the payload: the WARC fields and any HTTP
fields) and `payload`. A serialized record is its header, its payload and two CRLFs; a revisit
record omits the payload. See ISO 28500 for the format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.llm.digest_store import DigestStore
from lyricmill.llm.documents import deduplicate_by_key, text_or_empty
from lyricmill.operators.joins import broadcast_if_small
from lyricmill.sources.outputs import Output

RECORD_END = b"\r\n\r\n"

# The standard WARC profile URI for revisit records with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_SCHEMA = (
    "record_key binary, header binary, digest binary, omits_payload boolean"
)


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a WARC record (`header`, `payload`) for each page (`page_id`, `url`, `html`).

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Among pages with identical
    payloads of at least `min_revisit_bytes`, the smallest `page_id` becomes the response record
    and the rest become revisit records. A null URL becomes `about:blank`, and spaces, tabs and
    line breaks in URLs are percent-encoded. Rows with a null `page_id` are ignored, rows with the
    same `page_id` are deduplicated by keeping the greatest `html`, and other columns are not read.

    Args:
        date: when the pages were fetched. It makes record ids unique across crawls.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    pages = pages.withColumns(
        {"digest": _sha256("payload"), "size": F.length("payload")}
    )
    digest_groups = pages.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = digest_groups.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    originals = broadcast_if_small(originals.filter("pages > 1").drop("pages"))

    is_revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _target_uri("url"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original", date)),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    header = F.concat(_format_header_block("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )
    return pages.join(originals, "digest", "left").select(
        header.alias("header"), "payload"
    )


def warc_field(header: Column, name: str) -> Column:
    """Extract a WARC field from a record header, or null if absent. HTTP fields are ignored."""
    warc_header = F.substring_index(header.cast("string"), RECORD_END.decode(), 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the `page_id` from a `build_page_records` record id, or null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:page:.*:(-?[0-9]+)>$", 1).try_cast(
        "long"
    )


class WebArchive:
    """A folder of WARC records with payloads deduplicated across all crawls.

    Payloads are published before the headers that reference them, so an interrupted job never
    leaves a record without its payload and is safe to rerun. Concurrent writers are not supported.
    """

    def __init__(self, output: Output, buckets: int | None = None):
        self.payloads = DigestStore(output / "payloads", "payload binary", buckets)
        self._headers = output / "headers"

    def add(self, records: DataFrame) -> None:
        """Add records with `header` and `payload` columns to the archive.

        Payloads are keyed by the SHA-256 computed here, and the job fails if a record declares a
        different hex-encoded SHA-256. A revisit record may carry either the payload it refers to,
        or a null payload and a declared SHA-256; any other null payload is treated as empty. Rows
        with a null header are ignored, and duplicate records are stored only once.
        """
        header = F.col("header")
        payload = F.col("payload")
        declared_digest = warc_field(header, "WARC-Payload-Digest")
        declared_digest = F.regexp_extract(
            declared_digest, r"(?i)^sha-?256:([0-9a-f]{64})\s*$", 1
        )
        records = records.filter(header.isNotNull()).select(
            header,
            payload,
            F.unhex(F.nullif(declared_digest, F.lit(""))).alias("declared"),
            warc_field(header, "WARC-Type")
            .eqNullSafe("revisit")
            .alias("omits_payload"),
        )
        payload_or_empty = F.coalesce(payload, F.lit(b""))
        is_reference_only = F.col("omits_payload") & payload.isNull()
        payloads = records.filter(~is_reference_only).select(
            payload_or_empty.alias("payload")
        )
        payloads = payloads.withColumn("digest", _sha256("payload"))
        self.payloads.append(payloads.dropDuplicates(["digest"]))

        digest = F.when(is_reference_only, F.coalesce("declared", F.lit(b"")))
        digest = digest.otherwise(
            _verify_digest(_sha256(payload_or_empty), F.col("declared"), header)
        )
        headers = records.withColumn("digest", digest).select(
            _sha256(F.concat("header", "digest")).alias("record_key"),
            *("header", "digest", "omits_payload"),
        )
        new_headers = headers.dropDuplicates(["record_key"])
        new_headers = new_headers.join(
            self.headers().select("record_key"), "record_key", "left_anti"
        )
        self._headers.publish(new_headers.write.option("compression", "zstd").parquet)

    def headers(self) -> DataFrame:
        """Return each record's `header` and payload `digest` without reading the payloads."""
        paths = [version.path for version in self._headers.finished()]
        return self._headers.spark.read.schema(_HEADER_SCHEMA).parquet(*paths)

    def records(self) -> DataFrame:
        """Rebuild all records by joining headers to payloads. An empty archive returns no rows.

        Every payload is verified against its digest, and a corrupt or missing one fails the job.

        Returns:
            `header`, the full `payload`, its `digest` and the original bytes as `record`. The
            payload and digest are null only for a revisit whose payload is not in the archive.
        """
        header = F.col("header")
        omits_payload = F.col("omits_payload")
        joined_df = self.payloads.look_up(self.headers(), spread_by="record_key")
        is_valid = F.coalesce(_sha256("payload") == F.col("digest"), omits_payload)
        verified_df = joined_df.filter(
            F.when(is_valid, True).otherwise(_digest_error(header))
        )
        body = F.when(omits_payload, F.lit(b"")).otherwise(F.col("payload"))
        return verified_df.select(
            header,
            "payload",
            F.when(F.col("payload").isNotNull(), F.col("digest")).alias("digest"),
            F.concat(header, body, F.lit(RECORD_END)).alias("record"),
        )


def _sha256(content: Column | str) -> Column:
    return F.unhex(F.sha2(content, 256))


def _verify_digest(digest: Column, declared_digest: Column, header: Column) -> Column:
    verified = F.when(declared_digest.isNull(), digest).when(
        digest == declared_digest, declared_digest
    )
    return verified.otherwise(_digest_error(header))


def _digest_error(header: Column) -> Column:
    record_id = F.coalesce(
        warc_field(header, "WARC-Record-ID"), F.lit("a record without an id")
    )
    return F.raise_error(
        F.concat(F.lit("the payload does not match its digest in "), record_id)
    )


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: the start line, the non-null fields and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def _record_id(page_id_col: str, date: str) -> Column:
    return F.concat(
        F.lit(f"<urn:page:{date}:"), F.col(page_id_col).cast("string"), F.lit(">")
    )


def _target_uri(url_col: str) -> Column:
    uri = F.coalesce(F.col(url_col).cast("string"), F.lit("about:blank"))
    for character in "\t\n\r ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri
