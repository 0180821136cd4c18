"""Write pages to sorted, sharded WARC files and read them back.

Output is byte-for-byte deterministic, regardless of input partitioning. Each file is written under
a temporary name and renamed on completion, so task retries are idempotent. The manifest is
committed last, and readers only read the files it lists.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.llm.batches import (
    arrow_schema,
    to_record_batches,
    limit_arrow_batch_size,
    text_chunks,
)
from wardlink.llm.warc_records import build_info_record, build_page_record, read_records
from wardlink.operators.groups import aggregate, union_all
from wardlink.operators.joins import lookup_join
from wardlink.sources.files import SharedFileSystem
from wardlink.sources.scratch import working_tables

MANIFEST = "manifest"

# Shard boundaries are chosen from a sample of about _KEYS_PER_SHARD keys per shard.
MAX_SHARDS = 20_000
_KEYS_PER_SHARD = 24

_MANIFEST_SCHEMA = "file string, shard int, records bigint, bytes bigint, sha256 string"
_RECORD_SCHEMA = """page_id bigint, url string, record_id string, record_type string,
    payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_record string"""


@dataclass(frozen=True)
class WarcLayout:
    """Options for writing a WARC archive.

    A file is rolled over before it exceeds `file_bytes` compressed bytes, but always contains at
    least one page. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page
    with the smallest id is written as a response record and the rest as revisit records. `shards`
    defaults to the square root of the input size in megabytes, so that shard count and shard size
    both grow slowly.
    """

    file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    shards: int | None = None
    date: str = "1970-01-01T00:00:00Z"
    content_type: str = "text/html; charset=utf-8"


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: WarcLayout = WarcLayout(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write all rows to a WARC archive, sorted by integer id, and return the manifest.

    The manifest lists each `file` with its `shard`, `records`, `bytes` and `sha256`. `folder` must
    be accessible to executors through PyArrow. Raises `FileExistsError` if it already contains a
    committed archive; an interrupted run is safe to rerun.

    Payloads may be text (encoded as UTF-8) or binary, of any length; null is treated as empty. A
    null or empty URL is written as about:blank. In other URLs, spaces, control characters and
    non-ASCII characters are percent-encoded. Null ids sort last, and ties are broken by URL.
    Duplicate rows are written as revisits of the first. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = pages.sparkSession
    fs = SharedFileSystem(spark, folder)
    if MANIFEST in fs.names(folder):
        raise FileExistsError(f"{folder} holds a finished archive.")
    limit_arrow_batch_size(spark)
    payload = F.coalesce(pages[payload_column].cast("binary"), F.lit(b""))
    page_key = F.struct(
        pages[id_column].isNull().alias("unnamed"),
        pages[id_column].cast("long").alias("id"),
        pages[url_column].alias("url"),
        F.sha1(payload).alias("digest"),
    )
    pages = pages.select(page_key.alias("page"), payload.alias("payload"))
    uri = fs.uri(folder)
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk] for batch in batches for chunk in text_chunks(batch["payload"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            manifest_rows = _write_files(
                _iter_gzip_members(shard_rows, layout), uri, shard, layout
            )
            yield pa.RecordBatch.from_pylist(list(manifest_rows), schema)

    temp_manifest_path = f"{folder}/{MANIFEST}.{uuid.uuid4().hex}.draft"
    with working_tables(spark) as stage:
        page_index = stage(pages.selectExpr("page", "length(payload) AS bytes"))
        bounds = _compute_shard_boundaries(page_index, layout.shards)
        # Union in revisit markers and sort each before its page, so payloads are shuffled only once.
        df = union_all(
            [pages, _find_duplicate_payloads(page_index, layout.min_revisit_bytes)]
        )
        sharded = (
            df.withColumn(
                "shard", _shard_index(df["page"], bounds, dict(df.dtypes)["page"])
            )
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions(
                "page.unnamed", "page.id", "page", F.isnull("original")
            )
        )
        sharded.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.json(
            temp_manifest_path
        )
    fs.commit(temp_manifest_path, f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's file manifest. Raises if the archive has not been committed."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{folder}/{MANIFEST}", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read an archive as one row per page, validating digests and per-file record counts.

    Returns `page_id`, `url`, `record_id` and `record_type`, plus the `payload_bytes` and
    `payload_digest` of the full payload. A revisit references its response in `refers_to` and
    `refers_to_record`, and has a null `payload`. That column is omitted if `payloads` is false.
    """
    schema_ddl = _RECORD_SCHEMA + ", payload binary" * payloads
    uri = SharedFileSystem(spark, folder).uri(folder)
    schema = arrow_schema(schema_ddl)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            (fs, path), num_records = _resolve_file_system(uri), 0
            with fs.open_input_stream(
                f"{path}/{entry['file']}", None, 1 << 20
            ) as stream:
                for num_records, record in enumerate(read_records(stream), 1):
                    yield record, 500 + len(record["payload"] or b"")
            if num_records != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {num_records} of {entry['records']} records."
                )

    manifest = read_manifest(spark, folder)
    num_partitions = manifest.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0] + 1
    sharded = manifest.repartitionById(num_partitions, "shard")
    return sharded.mapInArrow(
        lambda batches: to_record_batches(read_partition(batches), schema), schema_ddl
    )


def _find_duplicate_payloads(page_index: DataFrame, min_bytes: int) -> DataFrame:
    """Return each `page` that duplicates an earlier payload, along with its `original` page."""
    pages = page_index.filter(f"bytes >= {min_bytes:d}").selectExpr(
        "page", "page.digest AS digest"
    )
    originals = aggregate(pages, ["digest"], original="min(page)", copies="count(*)")
    duplicates = lookup_join(pages, originals.filter("copies > 1"), ["digest"], "inner")
    return duplicates.filter("page != original").select("page", "original")


def _compute_shard_boundaries(
    page_index: DataFrame, num_shards: int | None
) -> list[dict]:
    """Return the lower bound of every shard except the first, roughly balancing shards by bytes.

    Spark's range partitioning samples differently on each run. Instead, pages are sampled
    deterministically by hash, with probability proportional to their size including headers.
    """
    weight = "(bytes + 500L)"
    total_bytes = page_index.selectExpr(f"nvl(sum{weight}, 1)").first()[0]
    num_shards = min(num_shards or math.ceil(math.sqrt(total_bytes / 1e6)), MAX_SHARDS)
    sample = page_index.filter(
        f"pmod(xxhash64(page), {total_bytes}) < {weight} * {num_shards * _KEYS_PER_SHARD}"
    )
    keys = sample.select("page").distinct().orderBy("page").toArrow()["page"]
    boundary_indices = sorted(
        {len(keys) * shard // num_shards for shard in range(num_shards)} - {0}
    )
    return [keys[i].as_py() for i in boundary_indices]


def _shard_index(page: Column, bounds: list[dict], page_type: str) -> Column:
    """Count the sorted bounds less than or equal to `page`, using binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), f"array<{page_type}>")
    steps = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return index + F.when(
            F.try_element_at(bounds_array, index + step) <= page, step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance)


def _iter_gzip_members(rows: Iterable[dict], layout: WarcLayout) -> Iterator[bytes]:
    """Yield a gzipped record per page. Rows must be sorted with each revisit marker before its page."""
    for page, page_rows in groupby(rows, itemgetter("page")):
        original, occurrences = None, count()
        for row in page_rows:
            if row["original"]:
                original = row["original"]
                continue
            occurrence = next(occurrences)
            payload = row["payload"]
            yield build_page_record(
                page, occurrence, payload, original, layout.date, layout.content_type
            )
            if len(payload) >= layout.min_revisit_bytes:
                original = original or page


def _write_files(
    members: Iterator[bytes], uri: str, shard: int, layout: WarcLayout
) -> Iterator[dict]:
    """Write a shard's records to size-limited files and yield a manifest row for each file."""
    fs, folder = _resolve_file_system(uri)
    fs.create_dir(folder)
    member = next(members, None)
    part_numbers = count()
    while member:
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        digest = hashlib.sha256()
        num_records = 0
        with fs.open_output_stream(temp_path, None, 1 << 20) as stream:
            info_record = build_info_record(
                hashlib.sha1(member).hexdigest(), layout.date
            )
            size = stream.write(info_record)
            digest.update(info_record)
            while member and (
                not num_records or size + len(member) <= layout.file_bytes
            ):
                size += stream.write(member)
                digest.update(member)
                member, num_records = next(members, None), num_records + 1
        sha256 = digest.hexdigest()
        name = f"pages-{shard:05d}-{next(part_numbers):05d}-{sha256[:12]}.warc.gz"
        fs.move(temp_path, f"{folder}/{name}")
        yield {
            "file": name,
            "shard": shard,
            "records": num_records,
            "bytes": size,
            "sha256": sha256,
        }


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, mapping s3a and s3n to s3."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
