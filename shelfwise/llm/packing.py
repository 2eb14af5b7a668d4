"""Pack tokenised examples into training sequences under three capacity limits.

Each sequence has a limit on tokens, on segments (to bound attention metadata) and on
loss tokens (to bound the logits). This is vector bin packing, solved with the dot-product
heuristic of Panigrahy et al., "Heuristics for vector bin packing" (2011): of the chunks that fit, the
current sequence takes the one whose demand vector best aligns with its remaining capacity.

Each partition packs its own examples from a bounded buffer, so tokens are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.columns import POSITION
from shelfwise.llm.tokens import ID_BYTES, ids_as_bytes, token_ids
from shelfwise.plans.ranking import numbered
from shelfwise.plans.scratch import stage

_CHUNK_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
}
_POOL_PIECES = 2048
_LOSS, _NO_LOSS = "1", "0"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def build_document_examples(
    docs: DataFrame, tokenizer_path: str, end_id: int, by_word: bool = False
) -> DataFrame:
    """Tokenise each ``(doc_id, text)`` row into an example ending in ``end_id``. All tokens contribute to the loss."""
    ids = _append_end_token(token_ids("text", tokenizer_path, by_word), end_id)
    return docs.select("doc_id", ids, F.lit(None).cast("string")).toDF(
        "example_id", "ids", "loss_mask"
    )


def build_conversation_examples(
    turns: DataFrame,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    loss_role: str = "assistant",
    max_turns: int = 1000,
) -> DataFrame:
    """Build examples from ``(conv_id, turn, role, text)`` rows, appending ``end_id`` to every turn.

    Only ``loss_role`` turns contribute to the loss. The example id is ``(conv_id, part)``: conversations are
    split into zero-indexed parts of up to ``max_turns`` turns. Turns are sorted by number, nulls last, and
    duplicates are kept. Each turn with a null ``conv_id`` becomes its own part.
    """
    ids = _append_end_token(token_ids("text", tokenizer_path, by_word), end_id).alias(
        "ids"
    )
    loss_flag = (
        F.when(F.col("role") == loss_role, _LOSS).otherwise(_NO_LOSS).alias("mark")
    )
    encoded = turns.select(
        F.struct("conv_id").alias("conversation"), "turn", loss_flag, ids
    )
    ordered = numbered(encoded, ["conversation"], ["turn", "mark", "ids"])

    conv_id = F.col("conversation.conv_id")
    part = F.floor(
        (F.col(POSITION) - 1) / F.when(conv_id.isNull(), 1).otherwise(max_turns)
    )
    turn = F.struct(POSITION, "ids", F.repeat("mark", _n_tokens()).alias("loss_mask"))
    example_id = F.struct(conv_id.alias("conv_id"), part.alias("part")).alias(
        "example_id"
    )
    grouped = ordered.groupBy(example_id).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    all_ids = F.unhex(
        F.array_join(F.transform("turns.ids", lambda turn_ids: F.hex(turn_ids)), "")
    )
    return grouped.select(
        "example_id",
        all_ids.alias("ids"),
        F.array_join("turns.loss_mask", "").alias("loss_mask"),
    )


def pack(examples: DataFrame, limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """Pack ``(example_id, ids, loss_mask)`` rows so that every token is in exactly one sequence.

    ``loss_mask`` has a ``1`` or ``0`` per token; null means all tokens contribute to the loss. An example is
    kept whole if it fits an empty sequence, and is otherwise split into chunks that do. Returns one row
    per chunk: ``example_id``, ``start``, ``length``, ``example_tokens``, ``loss_tokens``, ``ids``,
    ``loss_mask``, ``sequence_id`` and ``offset``. A sequence's chunks are adjacent rows, in order.

    Examples with null or empty ``ids`` produce no chunks. Null and duplicate example ids are packed normally,
    and other columns are ignored. Sequence ids are unique but not consecutive. Chunks are staged
    first, so a retried task produces the same rows without tokenising again.
    """
    chunks = stage(
        _chunk_examples(examples.select("example_id", "ids", "loss_mask"), limits),
        _CHUNK_PARQUET_OPTIONS,
    ).rows
    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    packed = chunks.mapInArrow(partial(_pack_partition, limits), schema)
    return packed.withColumn(
        "sequence_id",
        F.shiftleft(F.spark_partition_id().cast("bigint"), 33) + packed.sequence_id,
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Yield the ``demands`` row indices for each bin. Every row must fit an empty bin. Ties go to the lowest index."""
    weighted_demands = (demands / capacity**2).T.copy()
    pending_demands = demands.T.copy()
    n_pending = len(demands)
    while n_pending:
        remaining_capacity = capacity[:, None].copy()
        indices = []
        while (fits := (pending_demands <= remaining_capacity).all(axis=0)).any():
            best_index = np.where(
                fits, (weighted_demands * remaining_capacity).sum(axis=0), -1
            ).argmax()
            remaining_capacity[:, 0] -= demands[best_index]
            pending_demands[:, best_index] = capacity + 1
            indices.append(best_index)
        if not indices:
            raise ValueError("A demand exceeds the capacity.")
        n_pending -= len(indices)
        yield indices


def _append_end_token(ids: Column, end_id: int) -> Column:
    return F.concat(ids, F.lit(ids_as_bytes([end_id])))


def _n_tokens() -> Column:
    return (F.octet_length("ids") / ID_BYTES).cast("int")


def _n_loss_tokens() -> Column:
    return _n_tokens() - F.zeroifnull(
        F.octet_length(F.replace("loss_mask", F.lit(_LOSS)))
    )


def _chunk_examples(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    with_counts = examples.withColumns(
        {"n_tokens": _n_tokens(), "n_loss": _n_loss_tokens()}
    )
    chunk_size = F.least(
        F.lit(limits.tokens),
        F.when(F.col("n_loss") > limits.loss_tokens, limits.loss_tokens),
    )
    starts = F.when(
        F.col("n_tokens") > 0, F.sequence(F.lit(0), F.col("n_tokens") - 1, chunk_size)
    )
    start = F.col("start")
    chunks = with_counts.withColumn("start", F.explode(starts)).withColumns(
        {
            "ids": F.substring("ids", start * ID_BYTES + 1, chunk_size * ID_BYTES),
            "loss_mask": F.substring("loss_mask", start + 1, chunk_size),
        }
    )
    counts = {
        "start": start,
        "length": _n_tokens(),
        "example_tokens": chunks.n_tokens,
        "loss_tokens": _n_loss_tokens(),
    }
    return chunks.select(
        "example_id",
        *[n.cast("bigint").alias(name) for name, n in counts.items()],
        "ids",
        "loss_mask",
    )


def _pack_partition(
    limits: SequenceLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition one buffer at a time. A buffer's last sequence is rarely full, so its chunks carry over."""
    buffer, n_sequences = [], 0
    slice_size = _POOL_PIECES // 4
    for batch_slice in chain(
        (
            batch.slice(start, slice_size)
            for batch in batches
            for start in range(0, len(batch), slice_size)
        ),
        [None],
    ):
        if batch_slice is not None:
            buffer.append(batch_slice)
            if sum(map(len, buffer)) < _POOL_PIECES + limits.segments:
                continue
        if not buffer:
            return
        chunks = pa.concat_batches(buffer)
        lengths = chunks["length"].to_numpy()
        demands = np.column_stack(
            [lengths, np.ones_like(lengths), chunks["loss_tokens"].to_numpy()]
        )
        sequences = list(pack_bins_by_dot_product(demands, np.array(astuple(limits))))
        buffer = [] if batch_slice is None else [chunks.take(sequences.pop())]
        sequence_ids = np.repeat(
            n_sequences + np.arange(len(sequences)),
            [len(indices) for indices in sequences],
        )
        offsets = np.concatenate(
            [np.cumsum(lengths[indices]) - lengths[indices] for indices in sequences]
        )
        n_sequences += len(sequences)
        packed = chunks.take(np.concatenate(sequences))
        yield packed.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )
