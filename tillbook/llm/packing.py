"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Texts are tokenized map-side and never shuffled. Their chunks are hash-partitioned into groups of bounded size, each
with the same length distribution as the whole corpus, and each group is packed using bin completion.
"""

import zlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import bin_completion
from tillbook.llm.tasks import map_groups, map_text_batches
from tillbook.llm.tokens import TOKENIZER_SLICE_BYTES, ShortcutTokenizer
from tillbook.llm.words import segment_offsets, segment_ids, segment_positions
from tillbook.sources.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def chunk_documents(
    docs: DataFrame,
    tokenizer: ShortcutTokenizer,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize `(doc_id, text)` rows into `(doc_id, piece, start, length, ids_crc32)` chunks, plus `ids` if requested.

    `end_id` is appended to every document, so a null or empty text yields one token. Documents longer than
    `capacity` are split into chunks of that size; only the first may be shorter. `ids_crc32` is computed over the
    token ids as little-endian 32-bit integers. Duplicate rows and rows with a null id are chunked like any other.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = tokenizer_bc.value.tokenize(batch["text"])
        counts = tokens.counts()
        ids = np.insert(tokens.ids(), np.cumsum(counts), end_id).astype("<i4")
        chunks_per_doc = counts // capacity + 1
        doc_idx = segment_ids(chunks_per_doc)
        chunk_idx = segment_positions(chunks_per_doc)
        ends = counts[doc_idx] % capacity + 1 + chunk_idx * capacity
        lengths = np.minimum(ends, capacity)
        offsets = segment_offsets(lengths)
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": [zlib.crc32(chunk) for chunk in np.split(ids, offsets[1:-1])],
        }
        return pa.record_batch(
            columns
            | ({"ids": pa.ListArray.from_arrays(offsets, ids)} if with_ids else {})
        )

    schema = _CHUNK_SCHEMA + (", ids array<int>" if with_ids else "")
    return map_text_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        chunk_batch,
        schema,
        TOKENIZER_SLICE_BYTES,
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, group_size: int = 16_384, max_steps: int = 20_000
) -> DataFrame:
    """Assign each row from `chunk_documents` a `sequence_id` and an `offset`. Sequences are contiguous from offset 0.

    Each group holds about `group_size` chunks. Its search stops once the packing is proven optimal or `max_steps`
    bin completions have been tried; the result is never worse than best-fit decreasing. Chunks of equal length are
    assigned in `(doc_id, piece)` order, so partitioning does not affect the result.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    num_groups = max(ceil(chunks.count() / group_size), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece", "ids_crc32")]
        )
        bins = bin_completion.pack(group["length"].to_pylist(), capacity, max_steps)
        chunks_per_bin = np.array([len(sizes) for sizes in bins])
        sizes = np.concatenate(bins)
        bin_idx = segment_ids(chunks_per_bin)
        cumulative_sizes = segment_offsets(sizes)
        offset = (
            cumulative_sizes[:-1]
            - cumulative_sizes[segment_offsets(chunks_per_bin)[bin_idx]]
        )
        size_order = np.argsort(sizes, kind="stable")
        sequence_id = group["sequence_id"].to_numpy() + bin_idx[size_order] * num_groups
        packed = group.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_id]
        )
        return packed.append_column("offset", [offset[size_order]])

    # Group g uses the sequence ids g, g + num_groups, and so on.
    bucketed = chunks.withColumn(
        "sequence_id",
        F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(num_groups)),
    )
    return map_groups(
        bucketed,
        ["sequence_id"],
        pack_group,
        f"{chunks.schema.toDDL()}, sequence_id long, offset long",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build `(sequence_id, doc_ids, offsets, ids)` rows from packed chunks created with `with_ids=True`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "flatten(parts.ids) AS ids",
        )
    )
