"""Token ids stored as length-delimited binary records, with an offset index for shuffled reads.

A dataset consists of ``records/part-<shard>-<attempt>.bin`` files and the Parquet table ``index``.
Records use the following little-endian layout::

    uint64 length | uint32 checksum of the length | payload | uint32 checksum of the payload
    payload = int64 doc_id | uint8 bytes per id (2 or 4) | token ids

Checksums are CRC-32, masked so that checksums embedded in a record do not weaken its own checksum.

Each task attempt writes its own file, and only files referenced by the index belong to the dataset.
Spark commits the index last, so a lost executor leaves at worst an orphan file that is never read.
Tasks access the files through ``pyarrow.fs``, on a shared mount, HDFS, S3 or GCS.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from playledger.llm.ragged import RaggedArray
from playledger.llm.tasks import share, slice_texts, slice_by_size, sanitize_text
from playledger.llm.tokenizer_files import LibraryEncoder
from playledger.operators.joins import lookup
from playledger.sources.files import Folder

_LENGTH = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<qB"
# Standard masking for stored CRCs: rotate right by 15 bits, then add this constant.
_CRC_MASK_DELTA = 0xA282EAD8
_INDEX_SCHEMA = "doc_id long, offset long, n_bytes long, n_tokens long, start long, shard int, file string"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def serialize_record(doc_id: int, token_ids: np.ndarray) -> bytes:
    """Serialize one document, using two bytes per token id if they all fit and four otherwise."""
    id_width = 2 if token_ids.max(initial=0) < 2**16 else 4
    payload = (
        struct.pack(_PAYLOAD_HEAD, doc_id, id_width)
        + token_ids.astype(f"<u{id_width}").tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join([length, _masked_crc(length), payload, _masked_crc(payload)])


def deserialize_record(record: bytes) -> tuple[int, np.ndarray]:
    """Return a record's doc_id and token ids. Raises :class:`CorruptRecordError` on corruption."""
    footer_size = struct.calcsize(_CHECKSUM)
    header_size = struct.calcsize(_LENGTH) + footer_size
    payload = record[header_size:-footer_size]
    length = struct.pack(_LENGTH, len(payload))
    if record[:header_size] != length + _masked_crc(length):
        raise CorruptRecordError("the length of a record does not match")
    if record[-footer_size:] != _masked_crc(payload):
        raise CorruptRecordError("the checksum of a record does not match")
    doc_id, id_width = struct.unpack_from(_PAYLOAD_HEAD, payload)
    return doc_id, np.frombuffer(
        payload, f"<u{id_width}", offset=struct.calcsize(_PAYLOAD_HEAD)
    )


def _resolve_records_dir(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path of the records directory under a Hadoop URI."""
    if uri.startswith("file:"):
        return LocalFileSystem(), f"{uri.removeprefix('file:')}/records"
    return FileSystem.from_uri(f"{uri.replace('s3a://', 's3://', 1)}/records")


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: LibraryEncoder,
    eos_token_id: int,
    uri: str,
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition to a single file and yield its index rows."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    filename = f"part-{shard:07d}-{uuid.uuid4().hex}.bin"
    fs, records_dir = _resolve_records_dir(uri)
    fs.create_dir(records_dir)
    byte_offset = token_offset = 0
    with fs.open_output_stream(f"{records_dir}/{filename}", buffer_size=2**20) as sink:
        for batch in chain([first_batch], batches):
            index_rows = []
            for row_slice in slice_texts(batch["text"]):
                sequences = encoder.encode(batch["text"][row_slice])
                for doc_id, token_ids in zip(
                    batch["doc_id"][row_slice].to_pylist(), sequences
                ):
                    n_bytes = sink.write(
                        serialize_record(doc_id, np.append(token_ids, eos_token_id))
                    )
                    index_rows.append(
                        (doc_id, byte_offset, n_bytes, len(token_ids) + 1, token_offset)
                    )
                    byte_offset, token_offset = (
                        byte_offset + n_bytes,
                        token_offset + len(token_ids) + 1,
                    )
            constant_columns = (
                pa.repeat(value, len(index_rows))
                for value in (np.int32(shard), filename)
            )
            column_names = [field.split()[0] for field in _INDEX_SCHEMA.split(",")]
            yield pa.record_batch(
                [*map(pa.array, zip(*index_rows)), *constant_columns],
                names=column_names,
            )


def write_records(
    documents: DataFrame, tokenizer_json: str, location: str, eos_token_id: int
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write records by ascending ``doc_id``.

    Output is range-partitioned by doc_id, with one shard per shuffle partition. A null or empty
    text produces a record with only the EOS token. Rows with the same doc_id each get a record,
    sorted by text; rows with a null doc_id cannot be ordered and are dropped. Other columns are
    ignored, and empty input produces an empty index.
    Raises ``FileExistsError`` if the location already has an index.
    """
    spark = documents.sparkSession
    folder = Folder(spark, location)
    if folder.exists("index"):
        raise FileExistsError(f"{folder.uri}/index")
    encoder = share(spark, LibraryEncoder(tokenizer_json))
    uri = folder.uri
    (
        documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .where("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _write_shard(batches, encoder.value, eos_token_id, uri),
            _INDEX_SCHEMA,
        )
        .write.parquet(f"{uri}/index")
    )


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index, with each record's doc_id, shard, file, offset, n_bytes, n_tokens and start.

    ``start`` is the number of tokens in all preceding records, computed from per-shard totals.
    """
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{location}/index")
    totals_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - col("total")
    return (
        lookup(
            index_df, totals_df.select("shard", shard_offset.alias("earlier")), "shard"
        )
        .withColumn("start", expr("earlier + start"))
        .drop("earlier")
    )


def _read_record_batch(index_batch: pa.RecordBatch, uri: str) -> pa.RecordBatch:
    """Read and validate the records for a batch of index rows, opening each file once."""
    fs, records_dir = _resolve_records_dir(uri)
    offsets = index_batch["offset"].to_pylist()
    sizes = index_batch["n_bytes"].to_pylist()
    indices_by_file = {}
    for i, filename in enumerate(index_batch["file"].to_pylist()):
        indices_by_file.setdefault(filename, []).append(i)
    records = [None] * len(index_batch)
    for filename, row_indices in indices_by_file.items():
        with fs.open_input_file(f"{records_dir}/{filename}") as source:
            for i in row_indices:
                records[i] = deserialize_record(source.read_at(sizes[i], offsets[i]))
    doc_ids, sequences = zip(*records)
    token_ids = RaggedArray.of_lengths(
        np.concatenate(sequences).astype("<i4"), list(map(len, sequences))
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": index_batch["start"],
            "ids": token_ids.to_arrow(),
            "ids_crc32": pa.array(map(zlib.crc32, token_ids), pa.int64()),
        }
    )


def read_records(
    spark: SparkSession, location: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records by offset, returning doc_id, start, ids and ids_crc32.

    ``ids_crc32`` is the CRC-32 of the ids as 32-bit integers, regardless of their stored width.
    With ``shuffle_seed``, records are returned in a reproducible random order; only the index
    is shuffled. A corrupt record fails the job with :class:`CorruptRecordError`.
    """
    index_df = read_index(spark, location)
    uri = Folder(spark, location).uri
    sort_keys = ["shard", "offset"]
    if shuffle_seed is not None:
        sort_keys = [xxhash64(lit(shuffle_seed), "start")]
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index_batch in batches:
            for row_slice in slice_by_size(index_batch["n_bytes"].to_numpy()):
                yield _read_record_batch(index_batch[row_slice], uri)

    return (
        index_df.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            read_partition, "doc_id long, start long, ids array<int>, ids_crc32 long"
        )
    )
