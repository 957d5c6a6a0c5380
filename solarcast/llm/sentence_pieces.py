"""SentencePiece encoding and decoding in a single pass without a shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from solarcast.llm.arrays import to_list_array
from solarcast.llm.piece_lattice import Segmenter
from solarcast.llm.piece_vocabulary import Vocabulary
from solarcast.llm.texts import iter_text_chunks, select_id_and_text, slice_batch

DECODE_BATCH_IDS = 1 << 19


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, *passthrough_cols: Column | str
) -> DataFrame:
    """Return `doc_id`, `passthrough_cols` and `piece_ids` for each row, even with duplicate or null ids.

    Null or empty text produces no ids, long text is never truncated, and empty input produces no rows.
    Ties between paths go to the one with the longer last piece. A literal whitespace marker "▁" is
    treated as an unknown character rather than a space, so a model with byte fallback can round-trip it.
    """
    input_df = select_id_and_text(docs, *passthrough_cols)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        for chunk in iter_text_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "piece_ids", _encode_batch(chunk["text"], segmenter)
            )

    schema = StructType(
        [
            *input_df.drop("text").schema,
            StructField("piece_ids", ArrayType(IntegerType())),
        ]
    )
    return input_df.mapInArrow(encode_batches, schema)


def decode_pieces(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `piece_ids` into a `text` column, replacing any existing column of that name.

    Null lists and control pieces decode to the empty string. Null or out-of-vocabulary ids decode as
    the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    column_names = encoded_df.drop("text").columns
    # Rename the other columns by position, since not every column name can be passed to mapInArrow.
    input_df = encoded_df.drop("text").toDF(
        *(
            name if name == "piece_ids" else str(i)
            for i, name in enumerate(column_names)
        )
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = pa.array(vocabulary.surfaces)
        for batch in batches:
            for chunk in slice_batch(
                batch, pc.list_value_length(batch["piece_ids"]), DECODE_BATCH_IDS
            ):
                yield chunk.append_column(
                    "text", _decode_batch(chunk["piece_ids"], surfaces, vocabulary)
                )

    return input_df.mapInArrow(
        decode_batches,
        StructType([*input_df.schema, StructField("text", StringType())]),
    ).toDF(*column_names, "text")


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_pieces`, `piece_ids` and `round_trip` (whether the ids decode to the text) for each row.

    Edge cases are handled as in `encode_pieces`. Both steps share one Python worker, whereas chaining
    `encode_pieces` and `decode_pieces` uses two per task.
    """

    def round_trip_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        surfaces = pa.array(vocabulary.surfaces)
        for chunk in iter_text_chunks(batches):
            ids = _encode_batch(chunk["text"], segmenter)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_pieces": pc.list_value_length(ids).cast(pa.int64()),
                "piece_ids": ids,
                "round_trip": pc.equal(
                    _decode_batch(ids, surfaces, vocabulary), chunk["text"]
                ),
            }
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(
        round_trip_batches,
        "doc_id long, n_pieces long, piece_ids array<int>, round_trip boolean",
    )


def _encode_batch(texts: pa.Array, segmenter: Segmenter) -> pa.ListArray:
    encoded = segmenter.encode(texts.to_pylist())
    return to_list_array(
        np.frombuffer(b"".join(encoded), np.int32),
        [len(id_bytes) // 4 for id_bytes in encoded],
    )


def _decode_batch(
    piece_ids: pa.ListArray, surfaces: pa.Array, vocabulary: Vocabulary
) -> pa.Array:
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    dummy_prefix = " " if vocabulary.leading_space else ""
    pieces = surfaces.take(
        np.where((ids >= 0) & (ids < len(surfaces)), ids, vocabulary.unknown_id)
    )
    joined = pc.binary_join(
        to_list_array(pieces, pc.list_value_length(piece_ids).fill_null(0)), b""
    )
    texts = [
        text.decode(errors="replace").removeprefix(dummy_prefix)
        for text in joined.to_pylist()
    ]
    return pa.array(texts, pa.string())
