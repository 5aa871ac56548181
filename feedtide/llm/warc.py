"""Write pages to sharded, byte-for-byte reproducible WARC archives, and read them back.

An archive folder holds ``files/``, the gzipped WARC files, and ``manifest/``, a table that lists them.
A task writes under a temporary name and renames the finished file to a name that includes its checksum,
so writes are idempotent under task retries and speculative execution. The manifest is committed
once all tasks have succeeded, and readers open only the files that it lists.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from io import BufferedReader
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtide.llm.columns import content_hash, utf8_bytes
from feedtide.llm.warc_records import (
    RESPONSE,
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from feedtide.operators.skew import skew_join
from feedtide.session import temporary_settings
from feedtide.sinks.scratch import ScratchTables, materialize
from feedtide.sinks.tables import Workspace

MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to_record string, "
    "payload_bytes long, payload_digest string, payload binary"
)
# Approximate header overhead per record.
_HEADER_BYTES = 500
# Approximate number of page ids sampled per shard to choose the shard boundaries.
_SAMPLES_PER_SHARD = 16
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class WarcLayout:
    """Sharding, file size and record settings for an archive.

    A shard is one task's range of page ids, with about ``shard_bytes`` of records, or more if there
    would be over ``max_shards``. A shard rolls over to a new file before exceeding ``file_bytes`` compressed;
    only a single-record file can be larger. Payloads below ``min_revisit_bytes`` are never deduplicated.
    """

    shard_bytes: int = 32 << 20
    max_shards: int = 100_000
    file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    compression_level: int = 3
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: str, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Archive ``page_id, url, html`` rows in ``page_id`` order, and return the manifest.

    Among pages with identical payloads, the lowest id becomes a response record and the rest revisits. Null
    html is an empty payload, and a null URL becomes ``about:blank``. A row with a null id is a response
    and sorts first. Duplicate rows are all written, an empty input gives an empty manifest, and other
    columns are ignored. ``folder`` is an absolute path or a URI that both Spark and Arrow can open.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    pages = pages.withColumn("content", content_hash(F.col("payload")))
    with ScratchTables(spark) as scratch:
        index = scratch.store(
            pages.withColumn("size", F.length("payload")).drop("payload")
        )
        boundaries = _compute_shard_boundaries(index, layout)
        revisits = _find_revisits(
            index.where(F.col("size") >= layout.min_revisit_bytes)
        )
        join_keys = ["shard", "page_id", "content"]
        records = _partition_by_shard(pages, boundaries).join(
            _partition_by_shard(revisits, boundaries), join_keys, "left"
        )
        write_partition = partial(
            _write_shards,
            folder=folder,
            layout=layout,
            schema=_ddl_to_arrow_schema(MANIFEST_SCHEMA),
        )
        manifest = records.sortWithinPartitions(*join_keys, "url").mapInArrow(
            write_partition, MANIFEST_SCHEMA
        )
        # Both sides are co-partitioned by shard, which is enough for the join, so payloads are shuffled only once.
        with temporary_settings(
            spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        ):
            return materialize(manifest, Workspace(spark, folder).table("manifest"))


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the page records of an archive's latest manifest, optionally without the ``payload`` column.

    A revisit has a null payload, but the length and digest of the original. Every digest and every
    file's record count is validated, and a mismatch fails the job with ``CorruptArchiveError``.
    """
    manifest = Workspace(spark, folder).table("manifest").read()
    ddl = (
        _RECORD_SCHEMA if payloads else _RECORD_SCHEMA.removesuffix(", payload binary")
    )
    # A manifest row is small but represents a whole file to read, so each gets its own task.
    files = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return files.mapInArrow(
        partial(_read_files, folder=folder, schema=_ddl_to_arrow_schema(ddl)), ddl
    )


def with_referred_pages(records: DataFrame) -> DataFrame:
    """Add ``refers_to``, the ``page_id`` of the response record that each revisit references."""
    records = materialize(records)
    is_response = F.col("record_type") == RESPONSE
    responses = records.where(is_response)
    page_id_lookup = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
    )
    revisits = skew_join(
        records.where(~is_response),
        page_id_lookup.distinct(),
        ["refers_to_record"],
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _compute_shard_boundaries(index: DataFrame, layout: WarcLayout) -> list[float]:
    """Return the page ids that split the pages into ranges of roughly equal byte size.

    Spark's own range partitioning draws a new sample on every run. Here a page is sampled by the hash
    of its id, with probability proportional to its size, so the shards depend only on the input pages.
    """
    record_bytes = F.col("size") + _HEADER_BYTES
    total_bytes = index.agg(F.zeroifnull(F.sum(record_bytes))).first()[0]
    bytes_per_sample = (
        max(layout.shard_bytes, total_bytes / layout.max_shards) / _SAMPLES_PER_SHARD
    )
    is_sampled = (
        F.pmod(F.xxhash64("page_id"), F.lit(math.ceil(bytes_per_sample))) < record_bytes
    )
    sampled_ids = (
        index.where(is_sampled)
        .select(F.col("page_id").cast("double"))
        .dropna()
        .distinct()
    )
    return sorted(sampled_ids.toArrow()["page_id"].to_pylist())[
        _SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD
    ]


def _partition_by_shard(df: DataFrame, boundaries: list[float]) -> DataFrame:
    """Assign each row a 1-based ``shard`` number and repartition by it."""
    null_sentinel = -(2.0**64)
    splits = [-math.inf, null_sentinel, *boundaries, math.inf]
    keyed = df.withColumn(
        "place", F.coalesce(F.col("page_id").cast("double"), F.lit(null_sentinel))
    )
    sharded = Bucketizer(splits=splits, inputCol="place", outputCol="shard").transform(
        keyed
    )
    sharded = sharded.withColumn("shard", F.col("shard").cast("int")).drop("place")
    return sharded.repartitionById(len(boundaries) + 1, "shard")


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``content`` and ``original`` of each page that duplicates an earlier payload."""
    pages_with_id = index.where(F.isnotnull("page_id"))
    originals = pages_with_id.groupBy("content").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.max("page_id").alias("last"),
    )
    duplicated_content = originals.where(
        F.col("last") > F.col("original.page_id")
    ).drop("last")
    duplicates = skew_join(
        pages_with_id.select("page_id", "content").distinct(),
        duplicated_content,
        ["content"],
    )
    return duplicates.where(F.col("page_id") > F.col("original.page_id"))


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _resolve_files_dir(folder: str) -> tuple[FileSystem, str]:
    path = f"{folder}/files"
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    layout: WarcLayout,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard, pages in groupby(rows, itemgetter("shard")):
        yield pa.RecordBatch.from_pylist(
            list(_write_shard(shard, pages, folder, layout)), schema
        )


def _write_shard(
    shard: int, pages: Iterable[dict], folder: str, layout: WarcLayout
) -> Iterator[dict]:
    """Write one shard's files and yield their manifest rows. Each record is a separate gzip member."""
    file_system, path = _resolve_files_dir(folder)
    file_system.create_dir(path)
    compress = partial(gzip.compress, compresslevel=layout.compression_level, mtime=0)
    get_fields = itemgetter("page_id", "url", "payload", "original")
    members = (
        (page["page_id"], compress(build_page_record(*get_fields(page), layout.date)))
        for page in pages
    )

    part, (page_id, member) = 0, next(members)
    while member:
        name = f"pages-{shard:06d}-{part:05d}"
        warcinfo = compress(build_warcinfo_record(name, layout.date))
        entry = {"records": 0, "bytes": len(warcinfo), "first_page_id": page_id}
        checksum = hashlib.sha256(warcinfo)
        temp_path = f"{path}/.{name}-{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while member and (
                not entry["records"]
                or entry["bytes"] + len(member) <= layout.file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(member),
                    last_page_id=page_id,
                )
                page_id, member = next(members, (None, None))
        entry.update(
            sha256=checksum.hexdigest(),
            file=f"{name}-{checksum.hexdigest()[:16]}.warc.gz",
        )
        file_system.move(temp_path, f"{path}/{entry['file']}")
        yield entry
        part += 1


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = _resolve_files_dir(folder)
        records, buffered_bytes, count = [], 0, 0
        with BufferedReader(
            file_system.open_input_stream(f"{path}/{entry['file']}", "gzip"), 1 << 20
        ) as stream:
            for count, record in enumerate(read_pages(stream), 1):
                records.append(record)
                buffered_bytes += record["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        if count != entry["records"]:
            raise CorruptArchiveError(
                f"{entry['file']} holds {count} of {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(records, schema)
