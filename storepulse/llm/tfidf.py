"""TF-IDF weights of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many shingles as words, and most occur once, so they are not shuffled as rows.
Each *chunk* of documents pre-aggregates its counts and sends one packed array to each *shard* of the hash
range. Each shard sums the counts and responds only for shingles that occur in multiple documents. Each
array entry is a 64-bit integer: a 48-bit hash followed by the document's row index within its chunk.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from storepulse.llm.batches import (
    ROW_BYTES,
    SLICE_BYTES,
    mark_run_starts,
    pack_binary,
    iter_text_slices,
    unpack_binary,
)
from storepulse.llm.words import TokenizedTexts

ROW_INDEX_BITS = 16
_ROW_INDEX_MASK = np.uint64((1 << ROW_INDEX_BITS) - 1)
# Flush threshold that leaves room for one more text slice without overflowing the row index.
_CHUNK_ROWS = (1 << ROW_INDEX_BITS) - SLICE_BYTES // ROW_BYTES - 1

# Each chunk emits one metadata message (is_ledger), which shards pass through unchanged. It holds the chunk's
# document records and the entries omitted from the requests: all but the first occurrence of each shingle.
MESSAGE_SCHEMA = (
    "shard INT, chunk BIGINT, entries BINARY, numbers BINARY, is_ledger BOOLEAN"
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("fingerprint", "V16"), ("mass", "<f8")])

VECTOR_SCHEMA = (
    "doc_id BIGINT, fingerprint BINARY, total DOUBLE, shingles BINARY, weights BINARY"
)


@dataclass(frozen=True)
class TfidfWeighting:
    """Weights each shingle of ``words`` words by ``(1 + ln tf) * (1 + ln((1 + s) / (df / n + s)))``.

    With ``smoothing`` s, all shingles whose relative document frequency is far below s get about the same
    weight, so only boilerplate is downweighted. Without it, a text's weight would fall with its duplicate
    count, a typo's weight would grow with the corpus size, and large duplicate clusters would fragment.
    """

    words: int = 5
    smoothing: float = 0.01

    def idf(self, doc_frequency: np.ndarray | int, num_documents: int) -> np.ndarray:
        """Return the smoothed IDF of a shingle that occurs in ``doc_frequency`` of ``num_documents`` documents."""
        return np.float32(
            1
            + np.log(
                (1 + self.smoothing) / (doc_frequency / num_documents + self.smoothing)
            )
        )


def _compute_term_weights(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of the sorted ``entries`` and their sublinear term frequencies."""
    starts = np.flatnonzero(mark_run_starts(entries))
    return entries[starts], 1 + np.log(np.diff(starts, append=len(entries)))


class _Chunk:
    """Documents whose shingles are counted together. Among duplicates, only the first contributes entries."""

    def __init__(self) -> None:
        self.documents: list[tuple] = []
        self.originals: list[int] = []
        self.places: dict[bytes, int] = {}
        self.entries: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_ids: list[int], texts: list[str], shingle_size: int) -> None:
        words = TokenizedTexts(texts)
        row_offset = len(self.documents)
        for i, (doc_id, text, word_hashes) in enumerate(
            zip(doc_ids, texts, np.split(words.hashes, words.bounds[1:-1]))
        ):
            fingerprint = hashlib.blake2b(
                word_hashes if len(word_hashes) else text.encode(), digest_size=16
            ).digest()
            self.documents.append((doc_id, fingerprint, 0.0))
            self.originals.append(self.places.setdefault(fingerprint, row_offset + i))
        text_indices, hashes = words.shingles(shingle_size)
        is_original = np.array(self.originals[row_offset:]) == np.arange(
            row_offset, len(self.documents)
        )
        self.entries.append(
            (hashes & ~_ROW_INDEX_MASK | (text_indices + row_offset).view(np.uint64))[
                is_original[text_indices]
            ]
        )
        self.size += len(words.codes)

    def messages(self, chunk_id: int, shards: int) -> pa.Table:
        entries, self.entries = np.concatenate(self.entries), []
        entries.sort()
        distinct_entries, weights = _compute_term_weights(entries)
        row_indices = (distinct_entries & _ROW_INDEX_MASK).view(np.int64)
        starts = np.flatnonzero(mark_run_starts(distinct_entries >> ROW_INDEX_BITS))
        documents = np.array(self.documents, _DOCUMENT_DTYPE)
        documents["mass"] = np.bincount(row_indices, weights, len(documents))
        counts = np.add.reduceat(
            np.bincount(self.originals).astype(np.uint16)[row_indices],
            starts,
            dtype=np.uint16,
        )
        first_entries = distinct_entries[starts]
        repeat_entries = entries[~mark_run_starts(entries >> ROW_INDEX_BITS)]
        shard_ids = ((first_entries >> 32) * np.uint64(shards) >> 32).view(np.int64)
        bounds = np.append(
            np.flatnonzero(mark_run_starts(shard_ids)), len(first_entries)
        )
        requests = _build_message_table(
            shard_ids[bounds[:-1]],
            chunk_id,
            pack_binary(first_entries, bounds),
            pack_binary(counts, bounds),
        )
        metadata = _build_message_table(
            chunk_id % shards,
            chunk_id,
            pa.array([repeat_entries.tobytes()]),
            pa.array([documents.tobytes()]),
            True,
        )
        return pa.concat_tables([requests, metadata])


def _build_message_table(
    shard_id: object,
    chunk_id: object,
    entries: pa.Array,
    payload: pa.Array,
    is_metadata: bool = False,
) -> pa.Table:
    shard_id, chunk_id, is_metadata = (
        np.full(len(entries), value)
        for value in (np.int32(shard_id), chunk_id, is_metadata)
    )
    return pa.table(
        {
            "shard": shard_id,
            "chunk": chunk_id,
            "entries": entries,
            "numbers": payload,
            "is_ledger": is_metadata,
        }
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], words: int, shards: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition of documents into chunks and yield each chunk's messages."""
    chunk = _Chunk()
    chunk_id = TaskContext.get().partitionId()
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            chunk.add(batch["doc_id"][rows].to_pylist(), texts, words)
            if chunk.size >= chunk_bytes or len(chunk.documents) >= _CHUNK_ROWS:
                yield from chunk.messages(chunk_id, shards).to_batches()
                chunk = _Chunk()
                chunk_id = chunk_id + (1 << 32) + 1
    if chunk.documents:
        yield from chunk.messages(chunk_id, shards).to_batches()


def _split_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    return messages.filter(messages["is_ledger"]), messages.filter(
        pc.invert(messages["is_ledger"])
    )


def _compute_shard_idf(
    messages: pa.Table, weighting: TfidfWeighting, num_documents: int
) -> pa.Table:
    """Build per-chunk responses with the IDF of each shingle in this shard that occurs in multiple documents."""
    metadata, requests = _split_messages(messages)
    entries = unpack_binary(requests["entries"], np.uint64)
    _, shingle_indices = np.unique(entries >> ROW_INDEX_BITS, return_inverse=True)
    doc_frequencies = np.bincount(
        shingle_indices, unpack_binary(requests["numbers"], np.uint16)
    )[shingle_indices]
    shared_indices = np.flatnonzero(doc_frequencies > 1)
    ends = np.cumsum(
        pc.binary_length(requests["entries"]).to_numpy() // entries.itemsize
    )
    bounds = np.searchsorted(shared_indices, np.append(0, ends))
    weights = weighting.idf(doc_frequencies[shared_indices], num_documents)
    responses = _build_message_table(
        0,
        requests["chunk"].to_numpy(),
        pack_binary(entries[shared_indices], bounds),
        pack_binary(weights, bounds),
    )
    return pa.concat_tables(
        [responses.filter(np.diff(bounds) > 0), metadata.cast(responses.schema)]
    )


def _assemble_vectors(
    messages: pa.Table, singleton_idf: float, min_shared_ratio: float
) -> pa.Table:
    """Build the TF-IDF vectors of a chunk's documents from its metadata message and the shard responses."""
    metadata, responses = _split_messages(messages)
    documents = unpack_binary(metadata["numbers"], _DOCUMENT_DTYPE)
    repeat_entries = unpack_binary(metadata["entries"], np.uint64)
    first_entries = unpack_binary(responses["entries"], np.uint64)
    idf = unpack_binary(responses["numbers"], np.float32)[np.argsort(first_entries)]
    shared_hashes = np.append(
        np.sort(first_entries) >> ROW_INDEX_BITS, np.uint64(1 << 63)
    )
    repeat_entries = repeat_entries[
        shared_hashes[np.searchsorted(shared_hashes, repeat_entries >> ROW_INDEX_BITS)]
        == repeat_entries >> ROW_INDEX_BITS
    ]
    entries, tf = _compute_term_weights(
        np.sort(np.append(first_entries, repeat_entries))
    )
    shingles = entries >> ROW_INDEX_BITS
    row_indices = (entries & _ROW_INDEX_MASK).astype(np.uint16)
    weights = (tf * idf[np.cumsum(mark_run_starts(shingles)) - 1]).astype(np.float32)

    shared_weight, shared_tf = (
        np.bincount(row_indices, values, len(documents)) for values in (weights, tf)
    )
    totals = (
        shared_weight + np.maximum(documents["mass"] - shared_tf, 0) * singleton_idf
    )
    order = np.argsort(row_indices, kind="stable")
    order = order[(shared_weight >= min_shared_ratio * totals)[row_indices[order]]]
    row_bounds = np.arange(len(documents) + 1)
    bounds = np.searchsorted(row_indices[order], row_bounds)
    return pa.table(
        {
            "doc_id": documents["doc_id"].copy(),
            "fingerprint": pack_binary(documents["fingerprint"], row_bounds),
            "total": totals,
            "shingles": pack_binary(shingles[order], bounds),
            "weights": pack_binary(weights[order], bounds),
        }
    )


def compute_tfidf_vectors(
    documents_df: DataFrame,
    weighting: TfidfWeighting,
    min_shared_ratio: float,
    chunk_bytes: int,
) -> DataFrame:
    """Return one ``VECTOR_SCHEMA`` row for each row of ``documents_df`` (doc_id, text) with a non-null id.

    Texts with the same word sequence, or identical texts with no words, share a ``fingerprint``. ``total``
    is the summed weight of a text's shingles. ``shingles`` (uint64) and ``weights`` (float32) list those
    that also occur in other documents. Both are empty if these account for less than ``min_shared_ratio``
    of the total, and may be empty for a duplicate of a document with a smaller id.

    Each task uses about ten times ``chunk_bytes`` of memory. Larger chunks produce fewer, larger messages.
    """
    texts_df = documents_df.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).dropna(subset="doc_id")
    num_documents, total_bytes = texts_df.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    num_shards = max((total_bytes or 0) // chunk_bytes, parallelism)
    singleton_idf = float(weighting.idf(1, max(num_documents, 1)))
    # Sorting makes chunking deterministic, so a retried task emits messages consistent with those already read.
    requests_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(
            _count_shingles,
            words=weighting.words,
            shards=num_shards,
            chunk_bytes=chunk_bytes,
        ),
        MESSAGE_SCHEMA,
    )
    # Scale the task count with the corpus size, regardless of the session's shuffle partition setting.
    by_shard = requests_df.repartitionById(num_shards, "shard").groupBy("shard")
    responses_df = by_shard.applyInArrow(
        lambda shard: _compute_shard_idf(shard, weighting, num_documents),
        MESSAGE_SCHEMA,
    )
    by_chunk = responses_df.repartition(
        max(num_shards // 2, parallelism), "chunk"
    ).groupBy("chunk")
    return by_chunk.applyInArrow(
        lambda chunk: _assemble_vectors(chunk, singleton_idf, min_shared_ratio),
        VECTOR_SCHEMA,
    )
