"""Token ids stored as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A directory contains `shard-00000.arrows` and so on, in document order, plus a `manifest` table
that lists the shards and is committed last. Documents are packed contiguously. Each row is one
sequence:

- `input_ids`: a fixed-size list of uint16, or of uint32 for a larger vocabulary
- `attention_mask`: a fixed-size list of booleans, false only for the padding at the end of a shard
- `document_start`: a fixed-size list of booleans, true for each document's first token
- `doc_ids`: the ids of the documents that start in the sequence
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from voltloom.llm.batches import WorkerSingleton, split_into_chunks, lengths_to_offsets
from voltloom.llm.columns import valid_utf8_text
from voltloom.llm.encoder import TextEncoder
from voltloom.llm.stages import write_table
from voltloom.sources.files import Folder, resolve_arrow_path

_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_sequences": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)
_DOCUMENT_BATCH_SIZE = 256


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize all texts into a new directory, appending `end_id` to each. Return the manifest.

    `by_word` is for tokenizers that discard whitespace. It encodes each distinct word only once
    and gives the same result. The directory must be accessible to both Spark and PyArrow.

    All rows are written, including duplicates, in ascending `doc_id` order with nulls last.
    Different texts with the same id are ordered by hash. Null or empty text produces only
    `end_id`, and empty input produces no shards. Task retries are idempotent: a retry overwrites
    its shard with identical content.
    """
    if end_id < 0 or sequence_length < 1:
        raise ValueError(
            "end_id must not be negative, and sequence_length must be at least 1"
        )
    spark = docs.sparkSession
    encoder = WorkerSingleton(
        spark, tokenizer_path, partial(TextEncoder, end_id=end_id, by_word=by_word)
    )
    target = Folder(spark, output_dir)
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in split_into_chunks(batch["text"])
        )
        encoded = (
            (chunk["doc_id"], *encoder.get().encode(chunk["text"])) for chunk in chunks
        )
        sequences = _pack_sequences(encoded, sequence_length)
        return _write_shard(sequences, uri, TaskContext.get().partitionId())

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    # The input partition id spreads heavily duplicated rows over shards and is stable on retry.
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    sort_keys = [asc_nulls_last("doc_id"), *tiebreakers]
    sorted_df = (
        texts.withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    return write_table(manifest, target / "manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the document's global token offset, excluding padding. The checksum covers the
    document's token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    source = Folder(spark, input_dir)
    uri = source.uri
    schema = (
        _DOCUMENTS_SCHEMA.append(pa.field("ids", pa.list_(pa.int64())))
        if with_ids
        else _DOCUMENTS_SCHEMA
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            documents = _iter_document_records(f"{uri}/{shard['file']}", shard["start"])
            for rows in batched(documents, _DOCUMENT_BATCH_SIZE):
                yield pa.RecordBatch.from_pylist(rows, schema)

    # The manifest has only one row per writer task, so an unpartitioned window is safe.
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        source / "manifest"
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = manifest.select("file", start.alias("start")).repartition(n_partitions)
    return shards.mapInArrow(read_shards, from_arrow_schema(schema))


def open_shard(path: str) -> pa.Table:
    """Memory-map a local shard. Sequences are not read or copied until they are accessed."""
    return pa.ipc.open_stream(pa.memory_map(path)).read_all()


def get_sequence(shard: pa.Table, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """Return zero-copy views of one sequence's token ids and attention mask."""
    return (
        shard["input_ids"][index].values.to_numpy(),
        shard["attention_mask"][index].values,
    )


def _pack_sequences(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack encoded chunks into fixed-length sequences, carrying each remainder forward."""
    remainder = None
    for doc_ids, ids, start_mask in encoded:
        if remainder is not None:
            doc_ids = pa.concat_arrays([remainder[0], doc_ids])
            ids = np.concatenate([remainder[1], ids])
            start_mask = np.concatenate([remainder[2], start_mask])
        n_packed = len(ids) - len(ids) % length
        n_docs = np.count_nonzero(start_mask[:n_packed])
        if n_packed:
            yield _build_sequence_batch(
                doc_ids[:n_docs], ids[:n_packed], start_mask[:n_packed], length
            )
        remainder = doc_ids[n_docs:], ids[n_packed:], start_mask[n_packed:]
    if remainder is not None and len(remainder[1]):
        yield _build_sequence_batch(*remainder, length)


def _build_sequence_batch(
    doc_ids: pa.Array, ids: np.ndarray, start_mask: np.ndarray, length: int
) -> pa.RecordBatch:
    flat = {
        "input_ids": ids,
        "attention_mask": np.ones(len(ids), bool),
        "document_start": start_mask,
    }
    padded = {
        name: np.pad(values, (0, -len(ids) % length)) for name, values in flat.items()
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(arr, length)
        for name, arr in padded.items()
    }
    start_counts = padded["document_start"].reshape(-1, length).sum(axis=1)
    doc_id_lists = pa.ListArray.from_arrays(lengths_to_offsets(start_counts), doc_ids)
    return pa.record_batch(columns | {"doc_ids": doc_id_lists})


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, shard: int
) -> Iterator[pa.RecordBatch]:
    """Write a shard atomically by renaming a temporary file unique to this task attempt."""
    first = next(batches, None)
    if first is None:
        return
    fs, output_dir = resolve_arrow_path(uri)
    entry = {
        "shard": shard,
        "file": f"shard-{shard:05d}.arrows",
        "n_sequences": 0,
        "n_tokens": 0,
    }
    tmp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp_path) as sink, pa.ipc.new_stream(
        sink, first.schema
    ) as writer:
        for batch in chain([first], batches):
            writer.write_batch(batch)
            entry["n_sequences"] += len(batch)
            entry["n_tokens"] += batch["attention_mask"].values.true_count
    fs.move(tmp_path, f"{output_dir}/{entry['file']}")
    yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _iter_document_records(uri: str, start: int) -> Iterator[dict]:
    for doc_id, parts in _iter_shard_documents(uri):
        ids = np.concatenate(parts, dtype="<u4")
        values = (doc_id, start, len(ids), zlib.crc32(ids))
        yield dict(zip(_DOCUMENTS_SCHEMA.names, values), ids=ids)
        start += len(ids)


def _iter_shard_documents(uri: str) -> Iterator[tuple[int | None, list[np.ndarray]]]:
    """Yield each document's id and token ids, with one array per record batch that it spans."""
    fs, path = resolve_arrow_path(uri)
    current_doc = None
    with fs.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            ids = batch["input_ids"].values.to_numpy()[
                : batch["attention_mask"].values.true_count
            ]
            start_mask = batch["document_start"].values.to_numpy(zero_copy_only=False)
            continuation, *parts = np.split(ids, np.flatnonzero(start_mask))
            if current_doc is not None:
                current_doc[1].append(continuation)
            for doc_id, part in zip(
                batch["doc_ids"].values.to_pylist(), parts, strict=True
            ):
                if current_doc is not None:
                    yield current_doc
                current_doc = doc_id, [part]
    if current_doc is not None:
        yield current_doc
