"""Store token ids as Arrow files that a trainer can memory-map for zero-copy random access.

A dataset is a folder of shards in the Arrow IPC file format, which is the stream format with a
footer that indexes each batch. A shard's documents are concatenated and split into rows:

- `input_ids`: a fixed-size list of uint16, or of uint32 if the vocabulary needs it;
- `attention_mask`: a fixed-size list of booleans, false on the padding of a shard's last row;
- `doc_ids`, `doc_ends`: the ids and end offsets of the documents that end in the row.

`manifest.parquet` lists the shards in order, and writing it commits the dataset. Each task attempt
writes to a unique file name and only the successful attempt is listed, so a lost executor or a
speculative task cannot corrupt a shard.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from lastword import files
from lastword.llm.batch_encoder import load_encoder
from lastword.llm.frames import (
    prepare_workers,
    store,
    resolve_tokenizer_path,
    sanitized_text,
)
from lastword.operators.ordered import running_total

TOKENIZER = "byte_bpe_50k.json"
MANIFEST = "manifest.parquet"
SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256

_SHARD_SCHEMA = (
    "shard int, file string, n_documents long, n_sequences long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str = TOKENIZER,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and write the ids in ascending `doc_id` order.

    Each range partition produces one shard, and a task holds one batch in memory at a time.
    `folder` must be accessible to both Spark and pyarrow, and must not already contain a dataset.
    Returns the manifest: `shard`, `file`, `n_documents`, `n_sequences`, `n_tokens`, and `start`,
    the total token count of all earlier shards.

    Null or empty text produces only `end_id`, and long text spans as many sequences as needed.
    Every row is written, including duplicates. Null ids sort first, and ties are broken by text
    hash. Extra columns are ignored. Empty input produces a dataset with no shards.
    """
    spark = docs.sparkSession
    tokenizer_path = resolve_tokenizer_path(tokenizer)
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a data set")
    prepare_workers(spark)
    files.make_folder(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encoder = load_encoder(tokenizer_path)
        shard_id = TaskContext.get().partitionId()
        name = f"shard-{shard_id:06}-{uuid.uuid4().hex}.arrow"
        id_type = np.uint16 if max(encoder.largest_id, end_id) < 1 << 16 else np.uint32
        file_system, shard_path = files.resolve_arrow_path(f"{folder}/{name}")
        with file_system.open_output_stream(shard_path) as sink:
            writer = _ShardWriter(sink, id_type, sequence_length)
            for batch in chain([first_batch], batches):
                ids, ends = encoder.encode(batch["text"])
                ids_with_eos = np.insert(ids, ends, end_id).astype(id_type)
                writer.add(
                    batch["doc_id"], ids_with_eos, ends + np.arange(1, len(ends) + 1)
                )
            counts = writer.finish()
        yield pa.record_batch(
            {"shard": pa.array([shard_id], pa.int32()), "file": [name], **counts}
        )

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = store(sorted_texts.mapInArrow(write_shard, _SHARD_SCHEMA), "token-shards")
    start = col("running_total") - col("n_tokens")
    manifest = running_total(shards, [], ["shard"], "n_tokens")
    manifest.select(*shards.columns, start.alias("start")).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.literal(f"{folder}/{MANIFEST}"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as `doc_id`, `start`, `n_tokens` and `ids`, one row per document.

    `start` is the document's token offset in the dataset. `ids` holds little-endian uint32 values.
    """
    prepare_workers(spark)
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{folder}/{shard['file']}") as token_file:
                yield from token_file.documents(shard["start"])

    shards = read_manifest(spark, folder).select("file", "start")
    n_partitions = min(shards.count(), 4 * spark.sparkContext.defaultParallelism)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return shards.repartition(max(1, n_partitions)).mapInArrow(read_shards, schema)


class TokenFile:
    """Shard reader. `shard[n]` returns sequence n and its mask as memory-mapped views."""

    def __init__(self, path: str):
        file_system, path = files.resolve_arrow_path(path)
        self._source = file_system.open_input_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *exc_info) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._batch_sequences + len(
            self._reader.get_batch(last_index)
        )

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        batch_index, row_index = divmod(range(len(self))[index], self._batch_sequences)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield documents in the `read_documents` schema, with offsets beginning at `start`."""
        pending_ids: list[np.ndarray] = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            n_pending = sum(map(len, pending_ids))
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            pending_ids.append(unpadded_ids.to_numpy())
            row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            if not len(row_indices):
                continue
            row_starts = n_pending + row_indices * batch["input_ids"].type.list_size
            offsets = np.append(0, row_starts + batch["doc_ends"].flatten().to_numpy())
            ids = np.concatenate(pending_ids, dtype="<u4")
            buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(row_indices), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": packed_ids.cast(pa.binary()),
                }
            )
            start = start + offsets[-1]
            pending_ids = [ids[offsets[-1] :]]


class _ShardWriter:
    """Packs documents into fixed-length sequences and writes them in fixed-size batches."""

    def __init__(self, sink: pa.NativeFile, id_type: type, sequence_length: int):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            },
            metadata={"batch_sequences": str(BATCH_SEQUENCES)},
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._length = sequence_length
        self._ids = np.zeros(0, id_type)
        self._ends = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._n_documents = self._n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_ends: np.ndarray
    ) -> None:
        self._n_documents += len(doc_ids)
        self._n_tokens += len(token_ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.append(self._ends, len(self._ids) + doc_ends)
        self._ids = np.append(self._ids, token_ids)
        while len(self._ids) >= BATCH_SEQUENCES * self._length:
            self._write(BATCH_SEQUENCES * self._length)

    def finish(self) -> dict[str, list[int]]:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()
        return {
            "n_documents": [self._n_documents],
            "n_sequences": [-(-self._n_tokens // self._length)],
            "n_tokens": [self._n_tokens],
        }

    def _write(self, n_tokens: int) -> None:
        ids = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        mask = np.arange(len(ids)) < n_tokens
        list_offsets = self._ends.searchsorted(
            np.arange(0, len(ids) + 1, self._length), "right"
        )
        n_completed_docs = int(list_offsets[-1])
        ends_in_row = pa.array(
            (self._ends[:n_completed_docs] - 1) % self._length + 1, pa.int32()
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:n_completed_docs]),
            pa.ListArray.from_arrays(list_offsets, ends_in_row),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._ends = (
            self._ids[n_tokens:],
            self._ends[n_completed_docs:] - n_tokens,
        )
        self._doc_ids = self._doc_ids[n_completed_docs:]
