"""Read and write WARC files as a chunk table: one row per record id and chunk number, with a running digest.

Payloads of any size are read and written as rows of bounded size. Executors stream the files directly through Arrow
file systems (local mounts, HDFS, S3, GCS), because Spark's readers would load each file fully into memory.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenura.llm import warc_format
from tenura.llm.runtime import prepare_workers, repartition_by_keys
from tenura.llm.warc_format import Chunk
from tenura.sources.files import ManagedFolder
from tenura.sources.scratch import prepare_lookup_table, materialize

CHUNK_BYTES = 1 << 20
# Each file is read by a single task, so roll over to a new file at this size.
ARCHIVE_BYTES = 128 << 20
MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "WARC-Page-ID"
INDEX_FILENAME = "index.parquet"

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1024
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WRITTEN_COLUMNS = [name for name in Chunk._fields if name not in Chunk._field_defaults]
_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "data": pa.binary(),
        "is_last": pa.bool_(),
        "running_sha1": pa.string(),
        "intact": pa.bool_(),
    }
)


def pages_to_chunks(
    pages_df: DataFrame,
    captured_at: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each ``page_id, url, html`` row to one WARC record, split into contiguous, ordered chunks.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response and
    the others become revisits with no payload. Null html becomes an empty payload, a null url becomes ``about:blank``,
    and a null id sorts first. Duplicate rows are written again under the same record id. Other columns are ignored.

    Grouping uses only digests, with map-side aggregation, so heavily duplicated payloads do not cause skew.
    """
    payloads_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        "url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    payloads_df = payloads_df.selectExpr(
        "*", "unhex(sha2(payload, 256)) AS content", "bigint(length(payload)) AS size"
    )
    records_df = payloads_df.withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "content")))
    )
    originals_df = (
        records_df.where(F.col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr("content", "original.record_id AS original_id")
    )
    records_df = records_df.join(prepare_lookup_table(originals_df), "content", "left")
    is_revisit = F.col("original_id") != F.col("record_id")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Refers-To": F.when(is_revisit, F.col("original_id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    warc_records_df = records_df.select(
        "record_id",
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(_HTTP_HEAD, "size").cast("binary").alias("http_head"),
        F.when(is_revisit, 0).otherwise(F.col("size")).alias("payload_bytes"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    chunk_numbers = F.expr(
        f"sequence(0L, greatest(payload_bytes - 1, 0) div {chunk_bytes})"
    )
    chunks_df = warc_records_df.withColumn("chunk_no", F.explode(chunk_numbers))
    chunk_data = F.expr(
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes})"
    )
    return chunks_df.withColumn("data", chunk_data).select(*_WRITTEN_COLUMNS)


def write_archives(
    chunks_df: DataFrame,
    folder: str,
    in_order: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files in a new folder, and return their index of ``path`` and ``records``.

    Chunks are repartitioned by record id and sorted unless ``in_order`` is set. Each task attempt writes its own files,
    and only files from committed attempts appear in the index, which is written to the folder last. Executor failures
    therefore cannot drop or duplicate records. An empty input produces an empty index.
    """
    spark = chunks_df.sparkSession
    prepare_workers(spark)
    uri = ManagedFolder(spark, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _batches_to_chunks(batches)
        for first_chunk in chunks:
            path = f"{uri}/{uuid.uuid4().hex}.warc.gz"
            fs, fs_path = _resolve_uri(path)
            with fs.open_output_stream(
                f"{fs_path}.open", compression=None, buffer_size=CHUNK_BYTES
            ) as stream:
                num_records = warc_format.write_records(
                    chain([first_chunk], chunks),
                    stream,
                    archive_bytes,
                    compression_level,
                )
            fs.move(f"{fs_path}.open", fs_path)
            yield pa.record_batch({"path": [path], "records": [num_records]})

    chunks_df = chunks_df.select(*_WRITTEN_COLUMNS)
    if not in_order:
        chunks_df = chunks_df.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    chunks_df.mapInArrow(write_partition, "path string, records long").write.parquet(
        f"{folder}/{INDEX_FILENAME}"
    )
    return read_archive_index(spark, folder)


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index that ``write_archives`` wrote to ``folder``."""
    return spark.read.parquet(f"{folder}/{INDEX_FILENAME}")


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each file matching a glob pattern, for external archives. File contents are not read."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_archives(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped files in the ``path`` column as ``Chunk`` rows. Corrupt files raise an error."""
    prepare_workers(archives_df.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, fs_path = _resolve_uri(path)
            with fs.open_input_stream(fs_path, compression=None) as raw:
                stream = io.BufferedReader(raw, CHUNK_BYTES)
                decompressed = (
                    io.BufferedReader(gzip.open(stream), 1 << 16)
                    if fs_path.endswith(".gz")
                    else stream
                )
                try:
                    yield from _chunks_to_batches(
                        warc_format.read_chunks(decompressed, chunk_bytes)
                    )
                except (ValueError, EOFError) as exc:
                    raise ValueError(f"{path}: {exc}") from exc

    return repartition_by_keys(archives_df.select("path"), "path").mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def archived_pages(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, chunks``.

    Size and digest describe the bytes actually read. A revisit inherits them from the response it references, whose
    page id is ``refers_to``; all three are null if that response is missing from the input.
    """
    records_df = materialize(
        chunks_df.where("is_last").selectExpr(
            "record_id",
            f"try_cast(headers['{PAGE_ID_FIELD}'] AS bigint) AS page_id",
            "headers['WARC-Type'] AS record_type",
            "headers['WARC-Target-URI'] AS url",
            "headers['WARC-Refers-To'] AS original_id",
            "payload_bytes",
            "running_sha1 AS payload_digest",
            "chunk_no + 1 AS chunks",
        )
    )
    revisits_df = records_df.where("record_type = 'revisit'")
    non_revisits_df = records_df.where("NOT record_type <=> 'revisit'")
    originals_df = non_revisits_df.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    referenced_df = originals_df.join(
        revisits_df.select("original_id").distinct(), "original_id", "semi"
    ).distinct()
    resolved_df = revisits_df.drop("payload_bytes", "payload_digest").join(
        prepare_lookup_table(referenced_df), "original_id", "left"
    )
    pages_df = resolved_df.unionByName(non_revisits_df, allowMissingColumns=True)
    return pages_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "chunks",
    )


def _record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID (version 3), so task retries write the same ids."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _batches_to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        headers = batch["headers"]
        keys, values = (
            array.to_numpy(zero_copy_only=False)
            for array in (headers.keys, headers.items)
        )
        offsets = headers.offsets.to_numpy()
        columns = {
            name: (value.as_py() for value in batch[name]) for name in _WRITTEN_COLUMNS
        }
        columns["headers"] = (
            dict(zip(keys[start:end], values[start:end]))
            for start, end in zip(offsets, offsets[1:])
        )
        yield from map(Chunk, *columns.values())


def _chunks_to_batches(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
    while True:
        rows, batch_bytes = [], 0
        while batch_bytes < _BATCH_BYTES and (chunk := next(chunks, None)):
            rows.append(chunk)
            batch_bytes += len(chunk.data) + len(chunk.http_head) + _ROW_BYTES
        if not rows:
            return
        yield pa.record_batch(list(map(list, zip(*rows))), _CHUNK_SCHEMA)
