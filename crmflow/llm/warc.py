"""Build WARC records from web pages, and read WARC files as records with their byte offsets."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    current_timezone,
    date_format,
    decode,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    parse_url,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    timestamp_seconds,
    to_utc_timestamp,
    try_add,
    unix_seconds,
    url_decode,
    when,
    zeroifnull,
)

from crmflow import files
from crmflow.scratch import materialize

_VERSION = "WARC/1."
_LINE_END = "\r\n"
# Maps every byte to the code point of the same value, so binary data survives decoding.
_BYTE_ENCODING = "ISO-8859-1"
# Hadoop options that disable gzip decompression. The shaded client renames one of the keys.
_NO_DECOMPRESSION_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}


@dataclass(frozen=True)
class _Framing:
    """Record framing: a file glob, a start marker and a regex for the rest of the header."""

    names: str
    mark: str
    header_rest: str


# Matches the minor version digit, the header fields and a blank line.
_PLAIN_FRAMING = _Framing(
    "*.warc", _VERSION, r"\A[01]\r\n(?:[\w-]+:[^\r\n]*\r\n)++\r\n"
)
# Matches a gzip member's flags, mtime, compression level and operating system (RFC 1952).
_GZIP_FRAMING = _Framing(
    "*.warc.gz", "\x1f\x8b\x08", r"(?s)\A[\x00-\x1f].{4}[\x00\x02\x04][\x00-\r\xff]"
)


def build_response_record(uri: Column, fetched_at: Column, html: Column) -> Column:
    """Build a binary WARC response record. Nulls default to an empty string or the Unix epoch."""
    uri = regexp_replace(coalesce(uri, lit("")), r"[\r\n]", "")
    epoch_seconds = zeroifnull(unix_seconds(fetched_at))
    fetched_at_utc = to_utc_timestamp(
        timestamp_seconds(epoch_seconds), current_timezone()
    )
    http_headers = _LINE_END.join(
        ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""]
    )
    content_block = concat(lit(http_headers), coalesce(html, lit("")))
    record_id = regexp_replace(
        md5(concat_ws(" ", uri, epoch_seconds)),
        "(.{8})(.{4})(.{4})(.{4})",
        "$1-$2-$3-$4-",
    )
    lines = [
        lit(f"{_VERSION}1"),
        lit("WARC-Type: response"),
        concat(lit("WARC-Record-ID: <urn:uuid:"), record_id, lit(">")),
        concat(
            lit("WARC-Date: "), date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")
        ),
        concat(lit("WARC-Target-URI: "), uri),
        lit("Content-Type: application/http; msgtype=response"),
        concat(lit("Content-Length: "), octet_length(content_block).cast("string")),
        lit(""),
        content_block,
        lit(_LINE_END),
    ]
    return concat_ws(_LINE_END, *lines).cast("binary")


def hash_records(records: DataFrame) -> DataFrame:
    """Convert ``replica``, ``file``, ``offset`` and ``content`` rows to fixity audit leaves.

    Replaces ``content`` with its ``length`` and SHA-256 ``digest``; both are null for null content.
    """
    content = col("content").cast("binary")
    return records.select(
        "replica",
        "file",
        col("offset").cast("long"),
        octet_length(content).cast("long").alias("length"),
        sha2(content, 256).alias("digest"),
    )


def hash_warc_folder(spark: SparkSession, folder: str, replica: str) -> DataFrame:
    """Compute audit leaves for a folder's ``*.warc`` and ``*.warc.gz`` files, by relative path.

    Raw bytes are hashed without decompression, so corruption cannot fail the read and offsets
    match those in an archive index. Files are split at version lines or gzip headers rather than
    by declared lengths, so a corrupt record does not mask later ones. Large uncompressed files
    are read in parallel, and only digests are shuffled.

    A chunk without a valid header belongs to the preceding record, whose digest is then the hash
    of its chunk digests. Bytes skipped by Spark's reader (a byte order mark or a trailing record
    marker) produce a final leaf with a null digest. An empty file produces no leaves.
    """
    chunks = materialize(
        _hash_chunks(spark, folder, _PLAIN_FRAMING).union(
            _hash_chunks(spark, folder, _GZIP_FRAMING)
        )
    )
    # A file's first chunk has no leading marker, and is empty unless the file is corrupt.
    skipped_bytes = (
        chunks.groupBy("file", "file_size", "mark_length")
        .agg((F.sum("length") - col("mark_length")).alias("offset"))
        .filter("offset < file_size")
        .selectExpr(
            "file", "offset", "file_size - offset AS length", "string(NULL) AS digest"
        )
    )
    chunks = _with_running_aggregate(chunks, F.sum, col("length"), "through", try_add)
    end = col("through") - col("mark_length")
    chunks = chunks.withColumns(
        {"start": greatest(end - col("length"), lit(0)), "end": end}
    )
    record_start = when(col("has_header"), col("start")).otherwise(0)
    chunks = _with_running_aggregate(
        chunks.filter("end > 0"), F.max, record_start, "offset", greatest
    )
    digests = sort_array(collect_list(struct("start", "digest")))["digest"]
    combined_digest = sha2(concat_ws("", digests), 256)
    record_digest = when(count("*") == 1, digests[0]).otherwise(combined_digest)
    return (
        chunks.groupBy("file", "offset")
        .agg(
            (F.max("end") - col("offset")).alias("length"),
            record_digest.alias("digest"),
        )
        .unionByName(skipped_bytes)
        .select(lit(replica).alias("replica"), "*")
    )


def _hash_chunks(spark: SparkSession, folder: str, framing: _Framing) -> DataFrame:
    """Split files on the record marker and return each chunk's length, digest and position."""
    chunks = spark.read.options(
        encoding=_BYTE_ENCODING, **_NO_DECOMPRESSION_OPTIONS
    ).text(
        folder,
        lineSep=framing.mark,
        pathGlobFilter=framing.names,
        recursiveFileLookup=True,
    )
    raw_bytes = col("value").cast("binary")
    marker = framing.mark.encode(_BYTE_ENCODING)
    return chunks.select(
        _relative_file_path(spark, folder).alias("file"),
        "_metadata.file_size",
        lit(len(marker)).alias("mark_length"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        (octet_length(raw_bytes).cast("long") + len(marker)).alias("length"),
        sha2(concat(lit(marker), raw_bytes), 256).alias("digest"),
        decode(raw_bytes, _BYTE_ENCODING)
        .rlike(framing.header_rest)
        .alias("has_header"),
    )


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file relative to ``folder``."""
    fs, path = files.resolve(spark, folder)
    prefix_regex = f"^(?:/[^/]+){{{fs.makeQualified(path).depth()}}}/"
    encoded = regexp_replace(
        parse_url("_metadata.file_path", lit("PATH")), prefix_regex, ""
    )
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def _with_running_aggregate(
    chunks: DataFrame,
    agg_func: Callable,
    value: Column,
    output_col: str,
    merge_func: Callable,
) -> DataFrame:
    """Add a per-file running aggregate, computed within each split and merged with prior splits."""
    prior_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        chunks.groupBy("file", "split")
        .agg(agg_func(value).alias("carried"))
        .withColumn("carried", zeroifnull(agg_func("carried").over(prior_splits)))
    )
    local_agg = agg_func(value).over(
        Window.partitionBy("file", "split").orderBy("place")
    )
    joined = chunks.join(prefix_aggs, ["file", "split"])
    return joined.withColumn(output_col, merge_func(col("carried"), local_agg)).drop(
        "carried"
    )
