"""Handing texts to tasks in chunks of bounded size, and cutting them into words there."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20

# What a row weighs beside its text, so that a chunk of empty texts is bounded too.
ROW_OVERHEAD_BYTES = 64

TextPredicate = Callable[[pa.Array], np.ndarray]


def select_id_and_text(docs: DataFrame, *more: Column | str) -> DataFrame:
    """`doc_id` as a long, `text` as valid UTF-8 that is never null, and `more`."""
    return docs.select(
        F.col("doc_id").cast("long"), _sanitized_text().alias("text"), *more
    )


def _sanitized_text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that exceed `size` bytes of `text` by less than one row."""
    for batch in batches:
        yield from slice_batch(batch, pc.binary_length(batch["text"]), size)


def slice_batch(
    batch: pa.RecordBatch, lengths: pa.Array, size: int
) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices whose `lengths` exceed `size` by less than one row."""
    weights = lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    slots = (np.cumsum(weights) - weights) // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slots, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def map_text_to_columns(
    rows: DataFrame, compute: Callable[[pa.Array], Sequence], columns: str
) -> DataFrame:
    """Replace `text` by `columns`, which `compute` gives as one array each for a chunk of texts."""
    carried = rows.drop("text").schema
    schema = StructType([*carried, *StructType.fromDDL(columns)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                [*chunk.select(carried.names).columns, *compute(chunk["text"])],
                schema.names,
            )

    return rows.mapInArrow(run, schema)


def filter_by_text(
    docs: DataFrame, make_test: Callable[[], TextPredicate]
) -> DataFrame:
    """The rows whose text passes a test, which each task makes once. Nothing is shuffled."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for chunk in iter_text_chunks(batches):
            yield chunk.filter(test(pc.coalesce(chunk["repaired"], chunk["text"])))

    # Tasks get the other columns by number, since not every name can be handed to them.
    numbered = docs.toDF(
        *(name if name == "text" else str(n) for n, name in enumerate(docs.columns))
    )
    rows = numbered.withColumn(
        "repaired", F.when(~F.is_valid_utf8("text").eqNullSafe(True), _sanitized_text())
    )
    return rows.mapInArrow(keep, rows.schema).drop("repaired").toDF(*docs.columns)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of `texts` end to end, and the offsets at which they begin and the last one ends."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """The words of some texts, in order. Word `i` is `vocabulary[codes[i]]`, in text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Cut at spaces and the ASCII controls from tab to carriage return."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def of(cls, parts: pa.Array) -> "Words":
        """Take the strings that are not empty from one list per text."""
        strings = parts.flatten()
        present = pc.binary_length(strings).to_numpy() > 0
        encoded = strings.dictionary_encode()
        owners = pc.list_parent_indices(parts).to_numpy()[present]
        per_text = np.bincount(owners, minlength=len(parts))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[present], owners, per_text
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]
