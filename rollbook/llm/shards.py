"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are concatenated and split into fixed-length sequences. A keyed permutation assigns each
sequence a slot, so the ordering is never materialized as a lookup table. Slot ``n`` is stored in
shard ``n // shard_sequences`` at a fixed stride, so a reader can resume at any slot with one seek::

    <folder>/layout.json
    <folder>/shard-00000000.bin
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from rollbook.llm.corpus import store, sanitize_text
from rollbook.llm.tasks import iter_batch_slices, apply_arrow_udf, distribute_library
from rollbook.llm.tokens import TEXT_SLICE_BYTES, Vocabulary, encode_texts
from rollbook.llm.words import mix_hash64
from rollbook.operators.joins import union_all
from rollbook.sources.files import SharedPath
from rollbook.sources.outputs import cluster_by_range

_LAYOUT_FILE = "layout.json"
_FEISTEL_ROUNDS = 6
_INDEX_SCHEMA = (
    "slot bigint, sequence_id bigint, shard bigint, byte_offset bigint, n_tokens int, "
    "ids_crc32 bigint"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. ``end_id`` pads the last sequence of the corpus."""

    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    id_type: str
    end_id: int
    key: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def id_bytes(self) -> int:
        """The size of one token id in bytes."""
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * self.id_bytes


def write_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    key: int = 0,
    sequence_tokens: int = 2048,
    shard_sequences: int = 4096,
    waves: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write the shards to a new ``folder`` accessible to all executors, and return their index.

    The index has one row per ``slot``, with ``sequence_id`` (in corpus order), ``shard``,
    ``byte_offset``, ``n_tokens`` (excluding padding), ``ids_crc32`` (of the padded sequence) and
    ``doc_ids``. Documents are ordered by id, then by text hash, and each is terminated by
    ``end_id``, so the output is deterministic for the same rows and ``key``. Rows with null or
    duplicate ids are kept; a null or empty text encodes to just ``end_id``. Empty input produces
    no shards.

    Shards are written in up to ``waves`` passes, each of which shuffles only its own tokens.
    Each shard is published atomically, and the layout file is written last.
    """
    output_path = SharedPath(docs.sparkSession, folder)
    if output_path.names():
        raise FileExistsError(f"{folder} is not empty")
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    encode = partial(encode_texts, vocabulary, end_id, vocabulary.id_type)
    encoded, n_bytes = _encode_with_offsets(texts, encode)
    n_tokens = n_bytes // np.dtype(vocabulary.id_type).itemsize
    layout = ShardLayout(
        n_tokens, sequence_tokens, shard_sequences, vocabulary.id_type, end_id, key
    )

    fragments = _split_into_fragments(encoded, layout)
    shards = range(layout.n_shards or 1)
    shards_per_wave = math.ceil(len(shards) / waves)
    index = union_all(
        store(
            _write_wave(
                fragments,
                shards[start : start + shards_per_wave],
                output_path.uri(),
                layout,
            )
        )
        for start in shards[::shards_per_wave]
    )
    (output_path / _LAYOUT_FILE).create_text(json.dumps(asdict(layout)))
    return index


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Needs no Spark session."""
    fs, path = _resolve_file_system(folder)
    with fs.open_input_stream(f"{path}/{_LAYOUT_FILE}") as source:
        layout = ShardLayout(**json.loads(source.read()))
    first_shard, slot_offset = divmod(first_slot, layout.shard_sequences)
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(_shard_path(path, shard)) as source:
            source.seek(min(slot_offset * layout.stride, source.size()))
            while sequence := source.read(layout.stride):
                yield np.frombuffer(sequence, layout.id_type)
        slot_offset = 0


def permuted(positions: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map each position through the permutation of ``range(size)`` determined by ``key``.

    Uses a Feistel network over a domain rounded up to a power of four, with cycle walking: values
    outside the range are permuted again until they fall inside it (Black and Rogaway, CT-RSA 2002).
    """
    half_bits = np.uint64(math.ceil((size - 1).bit_length() / 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    seed = mix_hash64(np.array([key % 2**64], np.uint64))
    round_keys = mix_hash64(seed + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64))
    values = np.array(positions, np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix_hash64(right ^ round_key) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _encode_with_offsets(
    texts: DataFrame, encode: Callable[[pa.Array], pa.Array]
) -> tuple[DataFrame, int]:
    """Tokenize and materialize the texts, returning the encoded rows and their total byte size.

    Each row holds its token ``ids`` and ``first_byte``, its byte offset in the corpus. Running
    totals are computed within each range partition, so only one sum per partition is collected.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for doc_ids, text_slice in iter_batch_slices(
                batch.columns, TEXT_SLICE_BYTES
            ):
                ids = encode(text_slice)
                end_offsets = offset + np.cumsum(
                    pc.binary_length(ids).to_numpy(), dtype=np.int64
                )
                yield pa.record_batch({"id": doc_ids, "ids": ids, "end": end_offsets})
                offset = end_offsets[-1]

    distribute_library(texts.sparkSession)
    # Duplicate rows are interchangeable, so salt them with their source partition id to limit skew.
    salted = texts.withColumn("source", F.spark_partition_id())
    ordered = cluster_by_range(salted, "id", F.xxhash64("text"), "source")
    schema = texts.select("id").schema.add("ids", "binary").add("end", "long")
    with_offsets = ordered.drop("source").mapInArrow(encode_partition, schema)
    encoded = store(with_offsets.withColumn("range", F.spark_partition_id()))
    sizes = dict(encoded.groupBy("range").agg(F.max("end")).collect())
    base_offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    base_offset = F.from_json(F.lit(json.dumps(base_offsets)), "array<bigint>")[
        F.col("range")
    ]
    first_byte = base_offset + F.col("end") - F.length("ids")
    return encoded.select("id", "ids", first_byte.alias("first_byte")), base_offsets[-1]


def _split_into_fragments(encoded: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and tag each fragment with its sequence's ``slot``."""
    first_byte = F.col("first_byte")
    stride = F.lit(layout.stride)
    end_byte = first_byte + F.length("ids")
    sequence_ids = F.sequence(
        _quotient(first_byte, stride), _quotient(end_byte - 1, stride)
    )
    start = F.greatest(first_byte, F.col("sequence_id") * stride)
    end = F.least(end_byte, (F.col("sequence_id") + 1) * stride)
    ids = F.col("ids").substr(
        (start - first_byte + 1).cast("int"), (end - start).cast("int")
    )
    fragments = encoded.withColumn("sequence_id", F.explode(sequence_ids)).withColumn(
        "ids", ids
    )
    to_slots = partial(permuted, size=layout.n_sequences, key=layout.key)
    return fragments.withColumn(
        "slot", apply_arrow_udf(to_slots, "bigint", "sequence_id")
    )


def _write_wave(
    fragments: DataFrame, shards: range, folder: str, layout: ShardLayout
) -> DataFrame:
    """Return a DataFrame of index rows that writes ``shards`` when evaluated.

    Fragments are repartitioned so that each task writes a contiguous range of complete shards.
    """
    n_partitions = int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards_per_partition = math.ceil(len(shards) / n_partitions)
    shard = _quotient(F.col("slot"), F.lit(layout.shard_sequences))
    partition_id = _quotient(shard - shards.start, F.lit(shards_per_partition)).cast(
        "int"
    )
    schema = StructType.fromDDL(_INDEX_SCHEMA).add(
        "doc_ids", ArrayType(fragments.schema["id"].dataType)
    )
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, shard_rows in groupby(
            rows, lambda row: row["slot"] // layout.shard_sequences
        ):
            index = _write_shard(shard_id, shard_rows, folder, layout)
            yield pa.RecordBatch.from_pylist(index, arrow_schema)

    return (
        fragments.where(shard.between(shards[0], shards[-1]))
        .repartitionById(math.ceil(len(shards) / shards_per_partition), partition_id)
        .sortWithinPartitions("slot", "first_byte")
        .mapInArrow(write_partition, schema)
    )


def _write_shard(
    shard: int, fragments: Iterable[dict], folder: str, layout: ShardLayout
) -> list[dict]:
    """Write one shard to a temporary file, rename it into place and return its index rows.

    The write is idempotent: a retried task produces the same bytes.
    """
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    padding = np.full(layout.sequence_tokens, layout.end_id, layout.id_type).tobytes()
    index = []
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as sink:
        for (slot, sequence_id), group in groupby(
            fragments, itemgetter("slot", "sequence_id")
        ):
            doc_ids, chunks = zip(*map(itemgetter("id", "ids"), group))
            ids = b"".join(chunks)
            padded = ids + padding[len(ids) :]
            entry = {
                "slot": slot,
                "sequence_id": sequence_id,
                "shard": shard,
                "byte_offset": sink.tell(),
                "n_tokens": len(ids) // layout.id_bytes,
                "ids_crc32": zlib.crc32(padded),
                "doc_ids": doc_ids,
            }
            index.append(entry)
            sink.write(padded)
    fs.move(temp_path, _shard_path(path, shard))
    return index


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI. Only the S3 scheme differs."""
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _quotient(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
