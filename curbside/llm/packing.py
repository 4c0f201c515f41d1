"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized once and materialized as pieces. Only the piece lengths are shuffled, into
random groups of bounded size that are each representative of the corpus. Each group is packed by
bin completion, and the placements are joined back to the stored token ids.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from curbside.llm import arrays, tasks
from curbside.llm.bin_completion import complete_bins
from curbside.llm.frames import (
    repartition_round_robin,
    materialize_lookup_table,
    select_texts,
)
from curbside.llm.tokens import Encoder, WordEncoder
from curbside.sources.workspace import materialize


@dataclass(frozen=True)
class TokenizerConfig:
    """A `tokenizers` file path, the end-of-document token id, and whether to use `WordEncoder`."""

    path: str
    end_id: int = 0
    by_word: bool = False


def pack_documents(
    docs: DataFrame,
    tokenization: TokenizerConfig,
    capacity: int = 2048,
    group_size: int = 20_000,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full pieces and a remainder. Each group of
    about `group_size` pieces gets a search budget of `steps_per_piece` steps per piece and uses the
    best packing found.

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token offset in the
    document), `length`, `ids` (little-endian uint32), `sequence_id` and `offset` in that sequence.

    Rows with null or duplicate ids are packed too, since source mixing repeats documents on
    purpose. Null or empty text yields only the end token. Pieces of equal length are placed in
    document order. Empty input returns no rows, and other columns are ignored.
    """
    if capacity < 1 or group_size < 1:
        raise ValueError("capacity and group_size must be positive")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    # Broadcasting ties each worker's encoder, and its word cache, to the lifetime of this job.
    encoder = (WordEncoder if tokenization.by_word else Encoder)(tokenization.path)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    tokenize = partial(
        _tokenize_and_split, broadcast_encoder, tokenization.end_id, capacity
    )
    pieces = tasks.map_texts(select_texts(docs), tokenize, schema)
    pieces = materialize(
        pieces.withColumn("piece_id", monotonically_increasing_id()), "pieces"
    )

    short_pieces = pieces.filter(col("length") < capacity).select(
        "piece_id", "doc_id", "length"
    )
    n_groups = short_pieces.count() // group_size + 1
    short_pieces = short_pieces.withColumn(
        "group", pmod(xxhash64("piece_id"), lit(n_groups))
    )
    placements = tasks.map_groups(
        repartition_round_robin(short_pieces, "group", n_groups),
        ["group"],
        partial(_assign_sequences, capacity, steps_per_piece),
        "piece_id long, sequence_id long, offset long",
    )
    packed = pieces.join(
        materialize_lookup_table(placements, "placements"), "piece_id", "left"
    )
    defaults = {"sequence_id": col("piece_id"), "offset": lit(0)}
    packed = packed.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )
    return packed.drop("piece_id")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id` with `ids`, `doc_ids`, `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _tokenize_and_split(
    encoder: Broadcast, end_id: int, capacity: int, batch: pa.RecordBatch
) -> tasks.Columns:
    ids, offsets = encoder.value.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_offsets = arrays.lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = arrays.owners(piece_offsets)
    piece_indices = arrays.positions_in_sequence(piece_offsets)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": arrays.pack(ids, arrays.lengths_to_offsets(lengths)),
    }


def _assign_sequences(
    capacity: int, steps_per_piece: int, group: pa.RecordBatch
) -> tasks.Columns:
    """Bin-pack a group's pieces by length, using each sequence's first `piece_id` as its id."""
    group = group.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece_id")]
    )
    bins = complete_bins(
        group["length"].to_pylist(), capacity, steps_per_piece * len(group)
    )
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    piece_ids = np.empty(len(group), np.int64)
    piece_ids[np.argsort(lengths, kind="stable")] = tasks.numbers(group, "piece_id")
    bin_offsets = arrays.lengths_to_offsets(np.fromiter(map(len, bins), np.int64))
    bin_starts = bin_offsets[arrays.owners(bin_offsets)]
    token_offsets = arrays.lengths_to_offsets(lengths)[:-1]
    return {
        "piece_id": piece_ids,
        "sequence_id": piece_ids[bin_starts],
        "offset": token_offsets - token_offsets[bin_starts],
    }
