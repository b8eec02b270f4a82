"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a vector, which a fixed random projection reduces to
a few dimensions. Documents are range-sorted by their Hilbert curve key in that space, concatenated
in that order, and split at sequence boundaries. Only keys and lengths are sorted; the tokens are
shuffled once, in the join with their positions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from admart.llm.documents import DOCUMENT_KEY_SCHEMA, select_keyed_texts
from admart.llm.hilbert import hilbert_keys
from admart.llm.steps import let, checkpoint_and_cleanup
from admart.llm.tokens import Encoder, read_tokenizer
from admart.llm.words import split_batches
from admart.operators.ordering import with_neighbours, with_running_totals

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
TOKEN_DTYPE = np.dtype("<u4")

ENCODING_BATCH_BYTES = 3 << 20
FEATURE_BITS = 10
CURVE_DIMENSIONS = 6
CURVE_BITS = 10

PIECE_SCHEMA = (
    "doc_id bigint, copy bigint, doc_tokens bigint, curve_key bigint, "
    "start bigint, length bigint, sequence_id bigint, offset bigint, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize rows of `doc_id` and `text`, append `end_id` to each, and split them into pieces.

    A piece holds `length` of its document's `doc_tokens` tokens, beginning at `start`, and is
    placed at `offset` in `sequence_id`. Its `token_ids` are little-endian uint32 values. Every
    sequence except the last is full, and long documents span multiple sequences. A null or empty
    text produces only `end_id`. Ties on `curve_key` are broken by id, nulls last.

    Rows with the same id and text are numbered as `copy` 0, 1 and so on. Documents are sorted by
    copy number before curve key, which keeps the repeats of an upsampled document far apart. Other
    columns are ignored. Empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    encoded = select_keyed_texts(docs).mapInArrow(
        partial(_encode, definition, end_id),
        f"{DOCUMENT_KEY_SCHEMA}, doc_tokens bigint, curve_key bigint, ids binary",
    )
    encoded = checkpoint_and_cleanup(
        encoded.withColumn("row", monotonically_increasing_id())
    )

    numbered = with_neighbours(encoded.drop("ids"), ["document"], ["row"], ["row"])
    copies = numbered.withColumn("copy", col("position") - 1).drop(
        "position", "previous", "next"
    )
    sort_keys = ["copy", "curve_key", "document"]
    ordered = with_running_totals(copies, sort_keys, {"tokens": "doc_tokens"})
    position = (col("running_tokens") - col("doc_tokens")).alias("position")
    return (
        ordered.join(encoded.select("row", "ids"), "row")
        .select("document.doc_id", "copy", "doc_tokens", "curve_key", position, "ids")
        .mapInArrow(partial(_split_into_pieces, sequence_length), PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `token_ids`, `doc_ids` and their `lengths`.

    Incomplete sequences are padded unless their length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )

    def pad_sequence(ids: Column) -> Column:
        padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
        padded = rpad(ids, sequence_length * TOKEN_DTYPE.itemsize, padding)
        return when(bit_count(length(ids)) == 1, ids).otherwise(padded)

    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            let(token_ids, pad_sequence).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _encode(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    end_token = np.uint32(end_id)
    for batch in split_batches(batches, "text", size=ENCODING_BATCH_BYTES):
        encoded_docs = [
            np.append(ids, end_token) for ids in encoder.encode(batch["text"])
        ]
        yield pa.record_batch(
            {
                "document": batch["document"],
                "doc_tokens": [len(ids) for ids in encoded_docs],
                "curve_key": _compute_curve_keys(encoded_docs),
                # Store token ids as uint16 when they fit, to reduce shuffle size.
                "ids": [
                    ids.astype("<u2" if ids.max() < 1 << 16 else TOKEN_DTYPE).tobytes()
                    for ids in encoded_docs
                ],
            }
        )
    encoder.forget()


def _compute_curve_keys(encoded_docs: list[np.ndarray]) -> np.ndarray:
    """Compute Hilbert curve keys. Integer-valued features keep keys independent of batching."""
    num_features = 1 << FEATURE_BITS
    feature_ids = (
        (ids * np.uint32(2_654_435_761)) >> (32 - FEATURE_BITS) for ids in encoded_docs
    )
    counts = np.array([np.bincount(ids, minlength=num_features) for ids in feature_ids])
    vectors = np.rint(8 * np.sqrt(counts))
    projection = np.random.default_rng(0).choice(
        [-1.0, 1.0], (num_features, CURVE_DIMENSIONS)
    )
    # A projected unit vector has roughly standard normal coordinates; tanh spreads them over cells.
    points = vectors @ projection / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    cells = np.rint((np.tanh(points) + 1) / 2 * ((1 << CURVE_BITS) - 1))
    return hilbert_keys(cells, CURVE_BITS)


def _split_into_pieces(
    sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        pieces = []
        documents = zip(
            *(batch[name].to_pylist() for name in ("position", "doc_tokens", "ids"))
        )
        for row_index, (position, num_tokens, packed) in enumerate(documents):
            ids = np.frombuffer(packed, f"<u{len(packed) // num_tokens}").astype(
                TOKEN_DTYPE
            )
            start = 0
            while start < num_tokens:
                sequence_id, offset = divmod(position + start, sequence_length)
                piece = ids[start : start + sequence_length - offset]
                pieces.append(
                    (row_index, start, len(piece), sequence_id, offset, piece.tobytes())
                )
                start += len(piece)
        row_indices, *columns = map(pa.array, zip(*pieces))
        metadata = batch.drop_columns(["position", "ids"]).take(row_indices)
        names = [
            *metadata.column_names,
            "start",
            "length",
            "sequence_id",
            "offset",
            "token_ids",
        ]
        yield pa.record_batch([*metadata.columns, *columns], names)
