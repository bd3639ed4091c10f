"""Packs tokenised documents into training sequences with almost no padding, splitting only those that are too long.

Only the length histogram is collected to the driver. The plan built from it (see ``packing_plan``) defines numbered
slots for each length, and each piece is joined to its slot by its row number among the pieces of that length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.functions.arrays import bind_once
from packlens.llm.byte_bpe import ID_BYTES
from packlens.llm.corpus import get_shuffle_partitions
from packlens.llm.packing_plan import plan_sequences
from packlens.operators.rows import named, quoted, unnest, unique_column_name
from packlens.sources.scratch import materialize

_SLOT_FIELDS = (
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(encoded_df: DataFrame, capacity: int, eos_id: int) -> DataFrame:
    """Append ``eos_id`` to each document's ``packed_ids`` and split into ``doc_id, piece, start, length, packed_ids``.

    All pieces but the first have ``capacity`` tokens. Null ids count as empty, so every row yields at least one piece.
    """

    def split_ids(ids: Column) -> Column:
        num_tokens = (F.octet_length(ids) / ID_BYTES).cast("int")

        def build_piece(end: Column, index: Column) -> Column:
            start = F.greatest(end - capacity, F.lit(0))
            fields = {
                "piece": index,
                "start": start.cast("long"),
                "length": (end - start).cast("long"),
            }
            fields["packed_ids"] = F.substring(
                ids, ID_BYTES * start + 1, ID_BYTES * (end - start)
            )
            return F.struct(*named(fields))

        return F.transform(
            F.sequence((num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity)),
            build_piece,
        )

    ids_with_eos = F.concat(
        F.coalesce("packed_ids", F.lit(b"")), F.lit(eos_id.to_bytes(ID_BYTES, "little"))
    )
    return unnest(encoded_df, ["doc_id"], bind_once(ids_with_eos, split_ids))


def _build_slot_table(plan: Counter) -> pa.Table:
    """Build a lookup table with the piece number range and target position for each length in each configuration."""
    slots, assigned, first_sequence = [], Counter(), 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in configuration:
            slots.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + count * num_sequences,
                    count,
                    first_sequence,
                    offset,
                )
            )
            assigned[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T), _SLOT_FIELDS
    )


def _number_pieces_by_length(pieces: DataFrame, output_column: str) -> DataFrame:
    """Add a zero-based row number per length. Lengths are salted to avoid skew, as full-length pieces may dominate."""
    salt_col = unique_column_name(pieces, "_shard")
    offset_col = unique_column_name(pieces, "_before")
    row_hash = F.xxhash64(
        *(quoted(column) for column, dtype in pieces.dtypes if "map<" not in dtype)
    )
    salted_df = pieces.withColumn(
        salt_col, F.pmod(row_hash, F.lit(get_shuffle_partitions(pieces.sparkSession)))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, preceding_count.alias(offset_col))
    )
    local_index = (
        F.row_number().over(Window.partitionBy("length", salt_col).orderBy(row_hash))
        - 1
    )
    piece_number = (F.col(offset_col) + local_index).alias(output_column)
    return salted_df.join(offsets_df, ["length", salt_col]).select(
        *map(quoted, pieces.columns), piece_number
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``. ``length`` must be between 1 and ``capacity``.

    Every row gets its own slot, including duplicates and rows without an id. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others are preserved. The size of the broadcast plan depends only on ``capacity``.
    Empty input returns no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    demand = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        demand[length] = count
    number_col = unique_column_name(pieces, "_number")
    slot_col = unique_column_name(pieces, "_slot")
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(demand))
    ).select(F.struct("*").alias(slot_col))
    slot = F.col(slot_col)
    index_in_range = F.col(number_col) - slot["first_number"]
    join_condition = (
        (slot["length"] == F.col("length"))
        & (index_in_range >= 0)
        & (F.col(number_col) < slot["end_number"])
    )
    return (
        _number_pieces_by_length(pieces, number_col)
        .join(F.broadcast(slots_df), join_condition)
        .withColumn(
            "sequence_id",
            slot["first_sequence"]
            + F.call_function("div", index_in_range, slot["per_sequence"]),
        )
        .withColumn(
            "offset",
            slot["first_offset"]
            + index_in_range % slot["per_sequence"] * slot["length"],
        )
        .drop(number_col, slot_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``packed_ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "packed_ids")))
    concatenated_ids = F.aggregate(
        pieces["packed_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    columns = {
        "packed_ids": concatenated_ids,
        "doc_ids": pieces["doc_id"],
        "offsets": pieces["offset"],
    }
    return packed_df.groupBy("sequence_id").agg(*named(columns))
