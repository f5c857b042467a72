"""Pack tokenised documents into fixed-capacity training sequences.

Documents are hash-partitioned into pools of a few megabytes, which also mixes their sources. Each pool is tokenised,
split into pieces and bin-packed into balanced windows by Karmarkar-Karp differencing. A pool fills about a thousand
sequences, so rounding up to whole sequences adds negligible padding. The texts are shuffled once, and the result
is independent of input partitioning and task retries.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.files import Location
from linebook.llm.arrays import counts_to_offsets, find_run_boundaries
from linebook.llm.dealing import partition_documents
from linebook.llm.differencing import pack_into_windows
from linebook.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    iter_sorted_groups,
    task_count,
    valid_text,
)
from linebook.llm.token_ids import Encoder

CAPACITY = 2048
POOL_BYTES = 1 << 22

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ID_BYTES = 4


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the URI of a local tokenizer file. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
    return f"file:{os.path.abspath(os.path.join(directory or os.environ[TOKENIZER_DIR_VARIABLE], name))}"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    piece_tokens: int | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens and return one row per document piece.

    Each document is encoded as its token ids followed by `end_id`; null or empty text yields only `end_id`. A
    document first fills whole sequences, and the remainder is split into pieces of at most `piece_tokens`. The
    default, a quarter of the capacity, leaves a few tenths of a percent of padding; using the full capacity keeps
    short documents intact but leaves a few percent.

    Each row holds the `doc_id`, the piece's `start` and `length` within the document's `doc_tokens` tokens, its
    `sequence_id` and `offset` in that sequence, and its `ids` as little-endian uint32 values. Offsets are contiguous;
    sequence ids are not. All rows are packed, including duplicates and rows with a null id, and other input columns
    are dropped. Pieces of equal length are placed in document id order. Invalid UTF-8 is replaced with U+FFFD.
    """
    splitter = _DocumentSplitter(
        end_id,
        capacity,
        max(1, capacity // 4) if piece_tokens is None else piece_tokens,
    )
    if not 1 <= splitter.piece_tokens <= capacity:
        raise ValueError("pieces must have between one token and the capacity")
    spark = docs.sparkSession
    broadcast = spark.sparkContext.broadcast(
        {"tokenizer": Location(spark, tokenizer_path).read_text()}
    )

    def pack_partition(batches: Batches) -> Batches:
        # A broadcast value lives as long as its Python worker, so an encoder cached in it is reused across tasks.
        encoder = broadcast.value.setdefault(
            "encoder", Encoder(broadcast.value["tokenizer"])
        )
        for pool_id, pool_batches in iter_sorted_groups(batches, "pool"):
            next_sequence_id = pool_id << 32
            for chunk in _chunk_pool(pool_batches, 2 * pool_bytes):
                pieces = splitter.pack(
                    chunk["doc_id"], *encoder.encode(chunk["text"]), next_sequence_id
                )
                next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
                yield pieces

    partitioning = partition_documents(
        docs.select(F.col("doc_id").cast("long"), "text"), pool_bytes
    )
    pooled = partitioning.rows.select(
        partitioning.part.alias("pool"), *DOCUMENT_KEY, "row.*"
    ).withColumn("text", valid_text())
    repartitioned = pooled.repartitionById(task_count(docs), F.col("pool").cast("int"))
    return repartitioned.sortWithinPartitions("pool", *DOCUMENT_KEY).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with unpadded `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_pool(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Split a pool into chunks of about `size` bytes. Only huge or heavily duplicated texts need multiple chunks."""
    buffered, current_chunk_id, bytes_read = [], 0, 0
    for batch in batches:
        byte_offsets = bytes_read + counts_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )
        chunk_ids = byte_offsets[:-1] // size
        bytes_read = byte_offsets[-1]
        bounds = find_run_boundaries(chunk_ids).tolist()
        for start, end in zip(bounds, bounds[1:]):
            if chunk_ids[start] != current_chunk_id:
                yield pa.concat_batches(buffered)
                buffered, current_chunk_id = [], chunk_ids[start]
            buffered.append(batch[start:end])
    yield pa.concat_batches(buffered)


@dataclass(frozen=True)
class _DocumentSplitter:
    end_id: int
    capacity: int
    piece_tokens: int

    def pack(
        self,
        doc_ids: pa.Array,
        token_ids: np.ndarray,
        bounds: np.ndarray,
        first_sequence_id: int,
    ) -> pa.RecordBatch:
        """Split tokenised documents into pieces and pack them into sequences numbered from `first_sequence_id`."""
        token_ids = np.insert(token_ids, bounds[1:], self.end_id).astype("<u4")
        doc_tokens = np.diff(bounds) + 1
        doc_indices, lengths = self._pieces(doc_tokens)
        windows = pack_into_windows(lengths, self.capacity)

        order = np.argsort(windows, kind="stable")
        packed_offsets = counts_to_offsets(lengths[order])
        offsets = np.zeros_like(lengths)
        offsets[order] = (
            packed_offsets[:-1]
            - packed_offsets[find_run_boundaries(windows[order])][windows[order]]
        )

        piece_bounds = counts_to_offsets(lengths)
        buffers = [
            None,
            pa.py_buffer((piece_bounds * _ID_BYTES).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": piece_bounds[:-1] - counts_to_offsets(doc_tokens)[doc_indices],
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": first_sequence_id + windows,
                "offset": offsets,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )

    def _pieces(self, doc_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and length of each piece, in token order."""
        full_sequences, remainder = np.divmod(doc_tokens, self.capacity)
        full_pieces, tail_tokens = np.divmod(remainder, self.piece_tokens)
        counts = np.column_stack([full_sequences, full_pieces, tail_tokens > 0])
        sizes = np.column_stack(
            np.broadcast_arrays(self.capacity, self.piece_tokens, tail_tokens)
        )
        return np.repeat(np.arange(len(doc_tokens)), counts.sum(axis=1)), np.repeat(
            sizes.ravel(), counts.ravel()
        )
