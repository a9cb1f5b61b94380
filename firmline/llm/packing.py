"""Pack documents into nearly full training sequences with balanced compute cost.

With per-document attention masking, a sequence holding one long document costs more than one holding many short ones,
and the slowest sequence delays the whole training step. Pieces are therefore assigned longest first, each to the
lowest-cost sequence with enough remaining capacity. This greedy algorithm is sequential, so it runs on hash-partitioned
blocks of pieces, each a representative sample of the corpus.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmline.llm.tokenizer import Encoder, broadcast_tokenizer
from firmline.sources.scratch import materialise

CAPACITY = 2048
BLOCK_SIZE = 4096

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECES_ARROW_TYPE = pa.struct(
    {
        **dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64()),
        "ids": "binary",
    }
)
_PIECES_PER_BATCH = 1024
_SEQUENCES_PER_BLOCK = 2**32


@dataclass(frozen=True)
class CostModel:
    """Estimates a piece's compute cost for a model of hidden size `width`, relative to one token's dense-layer cost.

    Per layer, the dense part takes 24 * width^2 operations per token, and causal attention takes 2 * width * length^2
    per piece.
    """

    width: int = 1024

    def __call__(self, length: int) -> float:
        return length + length * length / (12 * self.width)


def tokenize_and_split(
    documents: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split documents that exceed `capacity` into full pieces and a remainder.

    Each piece has a `doc_id`, a `start` and `length` within the document's `doc_tokens` tokens, and `ids` encoded as
    little-endian uint32. Null or empty text produces only the end id. Duplicate rows are each processed, and other
    columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def iter_pieces(batch: pa.RecordBatch, encoder: Encoder) -> Iterator[tuple]:
        for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
            ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype(
                "<u4", copy=False
            )
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                yield doc_id, start, len(piece), len(ids), piece.tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for pieces in batched(iter_pieces(batch, encoder), _PIECES_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(pieces, _PIECES_ARROW_TYPE)
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    *,
    cost: CostModel = CostModel(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign pieces to sequences, adding `sequence_id`, `offset` (zero-based, without gaps) and `sequence_cost`.

    Pieces must have `doc_id`, `start` and a `length` of at most `capacity`. All other columns are included in the
    single shuffle, so drop `ids` first if only the layout is needed. The three output columns replace existing ones.
    Duplicate pieces are each assigned. Length ties are broken by `doc_id` and `start`, and cost ties by the earlier
    sequence, so the layout is independent of input order. Sequence ids are unique but not consecutive.
    """
    pieces = materialise(
        pieces.drop("sequence_id", "offset", "sequence_cost"), "pieces"
    )
    num_blocks = max(math.ceil(pieces.count() / block_size), 1)
    block = F.pmod(F.xxhash64("doc_id", "start"), num_blocks)
    partitioned_df = pieces.select(
        block.alias("block"), F.struct("*").alias("piece")
    ).repartition("block")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["piece"])
        )
        for block_id, group in groupby(rows, itemgetter(0)):
            first_id = block_id * _SEQUENCES_PER_BLOCK
            # Only duplicate rows can grow a block to twice `block_size`. Such a block is packed in chunks.
            for chunk in batched(map(itemgetter(1), group), 2 * block_size):
                records = pa.RecordBatch.from_struct_array(pa.array(chunk))
                seq_ids, offsets, costs = balance(
                    records["length"].to_pylist(), capacity, cost
                )
                new_cols = {
                    "sequence_id": first_id + seq_ids,
                    "offset": offsets,
                    "sequence_cost": costs[seq_ids],
                }
                yield pa.record_batch(
                    [*records.columns, *new_cols.values()],
                    [*records.column_names, *new_cols],
                )
                first_id += len(costs)

    sorted_df = partitioned_df.sortWithinPartitions(
        "block", "piece.doc_id", "piece.start", "piece.length"
    )
    return sorted_df.mapInArrow(pack_partition, schema.add("sequence_cost", "double"))


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, and the `doc_ids` and `lengths` of its pieces in offset order.

    The ids are padded to `capacity` unless the token count is a power of two, which already batches efficiently.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    columns = {
        "ids": padded_ids,
        "doc_ids": F.col("pieces.doc_id"),
        "lengths": F.col("pieces.length"),
    }
    return sequences.withColumns(columns).drop("pieces")


def balance(
    lengths: Sequence[int], capacity: int, cost: CostModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily assign pieces to sequences. Return each piece's sequence id and offset, and each sequence's cost.

    Starts with the minimum number of sequences that could hold all tokens, and adds one when a piece fits in none.
    As pieces get shorter, sequences move from `pending_heap`, keyed by tokens used, to `available_heap`, keyed by cost.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens exceeds the capacity of {capacity}"
        )
    costs = [0.0] * math.ceil(sum(lengths) / capacity)
    available_heap = []
    pending_heap = [(0, seq_id) for seq_id in range(len(costs))]
    seq_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece_index, length in sorted(enumerate(lengths), key=lambda entry: -entry[1]):
        while pending_heap and pending_heap[0][0] + length <= capacity:
            used_tokens, seq_id = heapq.heappop(pending_heap)
            heapq.heappush(available_heap, (costs[seq_id], seq_id, used_tokens))
        if not available_heap:
            available_heap.append((0.0, len(costs), 0))
            costs.append(0.0)
        _, seq_id, used_tokens = heapq.heappop(available_heap)
        seq_ids[piece_index], offsets[piece_index] = seq_id, used_tokens
        costs[seq_id] += cost(length)
        heapq.heappush(pending_heap, (used_tokens + length, seq_id))
    return seq_ids, offsets, np.array(costs)
