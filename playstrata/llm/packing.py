"""Pack documents into training sequences, ordered along a space-filling curve.

Each document's hashed token vector is projected to a few dimensions and mapped to a Hilbert curve
key. The corpus is range-sorted by that key and treated as one token stream, which is split every
``sequence_length`` tokens. Documents in the same sequence are therefore neighbours on the curve,
and only the final sequence needs padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from playstrata.llm.corpus import null_to_empty
from playstrata.llm.curve import KEY_BITS, Projection, projections_to_hilbert_keys
from playstrata.llm.ranges import with_positions
from playstrata.llm.tokenization import Encoder
from playstrata.sources.workspace import stage

Batches = Iterator[pa.RecordBatch]

SEQUENCE_LENGTH = 1024
ID_TYPE = np.dtype("<u4")
MAX_BATCH_ROWS = 1000

TOKENIZED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
PIECE_SCHEMA = (
    "doc_id bigint, curve_key bigint, doc_tokens bigint, "
    "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
    dimensions: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a position in a sequence.

    Each document is encoded as its token ids followed by ``separator_id``, ``doc_tokens`` in total.
    A piece covers ``length`` tokens from ``start``, stored in ``ids`` as little-endian uint32, and
    is placed at ``offset`` in sequence ``sequence_id``. Sequences are numbered from 0 in curve
    order. The result does not depend on how the input is partitioned.

    A null or empty text yields only the separator, and a long text spans consecutive sequences.
    Ties in ``curve_key`` are broken by ``doc_id``, nulls first. Duplicate rows are each packed.
    Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1 or not 1 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"need a positive sequence length and 1 to {KEY_BITS} dimensions"
        )
    encoder = Encoder(tokenizer_path)
    max_token_id = max(encoder.largest_id, separator_id)
    # Stage and shuffle token ids in the narrowest dtype that fits them.
    narrow_type = np.min_scalar_type(max_token_id).newbyteorder("<")
    project = Projection(max_token_id, dimensions, seed)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            texts = batch["text"].to_pylist()
            token_arrays = [
                np.append(encoder(text), separator_id).astype(narrow_type)
                for text in texts
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": projections_to_hilbert_keys(
                        np.array([project(ids) for ids in token_arrays])
                    ),
                    "doc_tokens": [len(ids) for ids in token_arrays],
                    "ids": [ids.tobytes() for ids in token_arrays],
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    tokenized_docs = stage(texts.mapInArrow(tokenize_batches, TOKENIZED_SCHEMA))
    sorted_docs = with_positions(
        tokenized_docs, ["curve_key", "doc_id"], col("doc_tokens"), ties=["ids"]
    )
    return sorted_docs.mapInArrow(
        partial(_split_into_pieces, narrow_type, sequence_length), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one training row per ``sequence_id``, with padded ``ids``.

    The ``doc_ids`` and ``lengths`` arrays list each piece's document and length in order, for
    building attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(padding_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, sequence_length * ID_TYPE.itemsize, padding).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), MAX_BATCH_ROWS):
            yield batch.slice(offset, MAX_BATCH_ROWS)


def _split_into_pieces(
    narrow_type: np.dtype, sequence_length: int, batches: Batches
) -> Batches:
    for batch in _slice_batches(batches):
        row_indices, pieces = [], []
        for row_index, (position, id_bytes) in enumerate(
            zip(batch["position"].to_pylist(), batch["ids"])
        ):
            ids = np.frombuffer(id_bytes.as_buffer(), narrow_type).astype(ID_TYPE)
            start = 0
            while start < len(ids):
                sequence_id, offset = divmod(position + start, sequence_length)
                piece = ids[start : start + sequence_length - offset]
                row_indices.append(row_index)
                pieces.append((start, len(piece), sequence_id, offset, piece.tobytes()))
                start += len(piece)
        doc_metadata = batch.select(["doc_id", "curve_key", "doc_tokens"]).take(
            row_indices
        )
        yield pa.record_batch(
            [*doc_metadata.columns, *map(pa.array, zip(*pieces))],
            names=[
                *doc_metadata.schema.names,
                "start",
                "length",
                "sequence_id",
                "offset",
                "ids",
            ],
        )
