"""Pack documents into fixed-length training sequences, splitting only those that are too long."""

import math
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.bin_completion import pack_lengths
from rollbook.llm.corpus import store
from rollbook.llm.tasks import distribute_library
from rollbook.llm.tokens import Vocabulary, token_ids
from rollbook.operators.ordered import number_rows

ID_TYPE, ID_BYTES = "<u4", 4


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    The first piece holds the remainder. Returns the id, a zero-based ``piece`` index, the ``start``
    offset in the document, ``length``, and ``ids`` as little-endian unsigned 32-bit integers. A null
    or empty text yields one single-token piece. Rows with null or duplicate ids are also processed.
    """
    ids = token_ids(text_column, vocabulary, end_id, ID_TYPE)
    encoded = docs.select(F.col(id_column).alias("id"), ids.alias("ids"))
    last_token_index = (F.length("ids") / ID_BYTES - 1).cast("int")
    piece_indices = F.sequence(
        F.lit(0), F.floor(last_token_index / capacity).cast("int")
    )
    end = last_token_index % capacity + 1 + F.col("piece") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    return encoded.withColumn("piece", F.explode(piece_indices)).select(
        F.col("id").alias(id_column),
        "piece",
        start.cast("bigint").alias("start"),
        (end - start).cast("bigint").alias("length"),
        F.col("ids")
        .substr(start * ID_BYTES + 1, (end - start) * ID_BYTES)
        .alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    tie_breakers: Sequence[str] = (),
    max_group_size: int = 16_384,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming for the fewest sequences.

    Pieces must have a ``length`` from 1 to ``capacity``; other columns are passed through. They are
    sorted by length and distributed round-robin into groups of at most ``max_group_size``, so each
    group has the corpus's length distribution and equal-length pieces are spread evenly. Each group
    is packed by bin completion, which stops at the lower bound or after ``steps_per_piece`` steps
    per piece. If ``tie_breakers`` uniquely identify a piece, the result is independent of
    partitioning.
    """
    payload = pieces.drop("sequence_id", "offset")
    is_valid_length = F.col("length").between(1, capacity)
    length_error = F.raise_error(
        F.lit(f"every piece must have a length from 1 to {capacity}")
    )
    length = (
        F.when(is_valid_length, F.col("length")).otherwise(length_error).alias("length")
    )
    nested = store(payload.select(length, F.struct("*").alias("piece")))
    sort_keys = [F.desc("length"), *[F.col("piece")[name] for name in tie_breakers]]
    ranked, n_pieces = number_rows(nested, sort_keys, "rank", start=0)
    n_groups = math.ceil(n_pieces / max_group_size) or 1

    def sort_and_pack(group: pa.Table) -> pa.Table:
        return _pack_group(
            group.sort_by("rank"), capacity, steps_per_piece * len(group)
        )

    distribute_library(pieces.sparkSession)
    schema = (
        nested.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    # Repartition explicitly, or AQE would coalesce these small but CPU-heavy groups into few tasks.
    n_partitions = min(
        n_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = ranked.withColumn("group", F.col("rank") % n_groups).repartition(
        n_partitions, "group"
    )
    packed = partitioned.groupBy("group").applyInArrow(sort_and_pack, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and piece start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pack_group(group: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Pack one group, using the rank of each sequence's first piece as its id."""
    lengths = group["length"].to_pylist()
    ranks = group["rank"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids = [0] * len(group)
    offsets = [0] * len(group)
    for bin_lengths in pack_lengths(lengths, capacity, max_steps):
        rows = [rows_by_length[length].pop() for length in bin_lengths]
        offset = 0
        for row in rows:
            sequence_ids[row], offsets[row] = ranks[rows[0]], offset
            offset += lengths[row]
    return pa.table(
        {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
    )
