"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Pieces of equal length are interchangeable, so bin packing is planned on the length histogram, which
has at most one entry per possible length regardless of corpus size. The plan allocates one slot per
piece, and the n-th piece of a given length is assigned to the n-th slot of that length.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    transform,
)

from storepulse.llm.batches import broadcast_model, apply_text_model
from storepulse.llm.bins import PackingPlan, plan_bins
from storepulse.llm.tokens import Encoder
from storepulse.session import materialize

SEQUENCE_LENGTH = 2048

PIECES_SCHEMA = "ARRAY<STRUCT<piece: INT, start: BIGINT, length: BIGINT, ids_crc32: BIGINT, ids: BINARY>>"
_INT64_FIELDS = [(name, pa.int64()) for name in ("start", "length", "ids_crc32")]
_PIECES_ARROW_TYPE = pa.list_(
    pa.struct([("piece", pa.int32()), *_INT64_FIELDS, ("ids", pa.binary())])
)


def _tokenize_and_split(
    encoder: Encoder, texts: Sequence[str], capacity: int, with_ids: bool
) -> pa.ListArray:
    def iter_pieces(ids: np.ndarray) -> Iterator[tuple]:
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            piece = ids[start:end]
            yield piece_index, start, len(piece), zlib.crc32(piece), (
                piece.astype(encoder.id_type).tobytes() if with_ids else None
            )

    return pa.array(
        [list(iter_pieces(encoder.encode(text))) for text in texts], _PIECES_ARROW_TYPE
    )


def _build_placement_table(plan: PackingPlan) -> pa.Table:
    """Map each length in each packing pattern to a range of piece ranks and their target sequences and offsets."""
    columns = (
        "length",
        "first_rank",
        "end_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * num_sequences,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct([(name, pa.int64()) for name in columns]))
    )


def _rank_pieces_within_length(
    pieces_df: DataFrame, histogram: dict[int, int]
) -> DataFrame:
    """Assign zero-based ranks within each length, salting frequent lengths to avoid skewed window partitions."""
    num_partitions = int(
        pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = sum(histogram.values()) // (4 * num_partitions) + 1
    salt_counts = ", ".join(
        str(histogram.get(length, 0) // rows_per_salt + 1)
        for length in range(max(histogram, default=0) + 1)
    )
    salted_df = pieces_df.withColumn(
        "lane", expr(f"pmod(xxhash64(serial), array({salt_counts})[length])")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy("serial")
    )
    ranked_df = salted_df.withColumn("place", local_rank).join(
        offsets_df, ["length", "lane"]
    )
    return ranked_df.withColumn("rank", expr("earlier + place - 1"))


def pack(
    documents_df: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_LENGTH,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize ``documents_df`` (doc_id, text) and assign each piece to a sequence of at most ``capacity`` tokens.

    Longer documents are split into pieces of ``capacity`` tokens; only the first may be shorter. Returns
    doc_id, the ``piece`` index, its ``start`` in the document, ``length``, ``sequence_id``, its ``offset``
    in the sequence (pieces are contiguous), the ``ids_crc32`` checksum of its token ids as little-endian
    32-bit integers and, if ``with_ids`` is set, the ``ids`` serialized as the encoder's ``id_type``.

    An empty text yields only the end-of-document token. All rows are packed, including duplicates and null ids.
    Slot assignment among equal-length pieces is arbitrary, but stable once this function returns.
    """
    tokenize = partial(_tokenize_and_split, capacity=capacity, with_ids=with_ids)
    spark = documents_df.sparkSession
    pieces_df = documents_df.select(
        "doc_id",
        apply_text_model(
            broadcast_model(spark, encoder), tokenize, PIECES_SCHEMA
        ).alias("pieces"),
    )
    # Materialize the generated ids so that a task retry cannot change a piece's rank.
    pieces_df = pieces_df.select("doc_id", inline("pieces")).withColumn(
        "serial", monotonically_increasing_id()
    )
    pieces_df = materialize(pieces_df)
    histogram = dict(pieces_df.groupBy("length").count().collect())
    # Safe to broadcast: the pattern count scales with the number of distinct lengths, which is bounded by the capacity.
    placements_df = broadcast(
        spark.createDataFrame(_build_placement_table(plan_bins(histogram, capacity)))
    )
    assigned_df = (
        _rank_pieces_within_length(pieces_df, histogram)
        .join(placements_df, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned_df.selectExpr(
        *("doc_id", "piece", "start", "length", "ids_crc32"),
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        *(["ids"] if with_ids else []),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces packed with ids into sequences: sequence_id, ``length``, ``ids`` and the ordered ``pieces``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences_df = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
