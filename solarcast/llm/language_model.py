"""Distributed training and scoring for an n-gram language model.

The model grows with the corpus, so it is stored as a folder of trie shards and never loaded onto one
machine. Training and scoring both split the texts into chunks and send each shard one packed message
with the chunk's distinct windows. Scoring then regroups the responses by chunk and interpolates them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.llm.arrays import group_sums, sizes_to_offsets, run_start_mask
from solarcast.llm.ngram_trie import (
    PROBABILITY_CODEBOOK,
    Nodes,
    Trie,
    lookup_result_dtypes,
    count_nodes,
    encode_trie,
    add_hot_child_counts,
)
from solarcast.llm.ngram_windows import (
    ShardRouter,
    distinct_windows,
    pack_messages,
    prefix_hashes,
    unpack_messages,
    window_dtypes,
)
from solarcast.llm.tables import releasing_shuffles, materialize
from solarcast.llm.texts import iter_text_chunks, select_id_and_text, slice_batch
from solarcast.scratch import new_scratch_path, scratch_scope

# Minimum count within a chunk for a prefix to be reported as potentially hot.
MIN_REPORTED_COUNT = 64

# Cap on the prefixes spread across shards. Any other prefix covers less than 1 / MAX_HOT_PREFIXES of the tokens.
MAX_HOT_PREFIXES = 100_000

REQUEST_BATCH_BYTES = 1 << 20

# Besides its shard requests, each chunk emits a metadata message that maps text positions to windows.
METADATA_SHARD_ID = -1
MESSAGE_SCHEMA = (
    "shard long, chunk long, body binary, doc_ids array<long>, sizes array<long>"
)

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramSettings:
    """Model settings: keep n-grams of up to `order` tokens seen at least `min_count` times, with absolute `discount`.

    Shard and chunk sizes never affect scores. A task needs about 100 bytes per shard token and 25 bytes
    per chunk byte. Increase both sizes as the corpus grows, to avoid many small messages.
    """

    order: int = 3
    min_count: int = 2
    discount: float = 0.9
    shard_tokens: int = 1_500_000
    chunk_bytes: int = 6 << 20


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the folder of trie shards, the window-to-shard router, and the training set's token counts."""

    folder: str
    settings: NgramSettings
    routing: ShardRouter
    n_tokens: int
    n_distinct: int


def fit_ngram_model(
    docs: DataFrame,
    settings: NgramSettings = NgramSettings(),
    folder: str | None = None,
) -> NgramModel:
    """Count the n-grams of all texts and write the trie shards to a new `folder` (a scratch path by default).

    A text's tokens are its words plus an end token, so a null or empty text has only the end token.
    Duplicate rows are each counted. Empty input produces a model with an empty vocabulary.
    """
    if settings.order < 1 or not 0 < settings.discount < 1:
        raise ValueError("order must be at least 1, and discount between 0 and 1")
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select("text")
    folder = folder or new_scratch_path(spark)
    router = _plan_shards(texts, settings)
    with scratch_scope(spark):
        counts_path = new_scratch_path(spark)
        with releasing_shuffles(spark):
            _write_shards(_count_shard_ngrams(texts, router, settings), counts_path)
        shards = _read_shards(spark, counts_path).select("shard", "content")
        hot_nodes = _aggregate_hot_nodes(shards, router)
        _write_shards(_encode_shards(shards, router, hot_nodes, settings), folder)
    root = hot_nodes.where(hot_nodes.level == 0)
    return NgramModel(
        folder,
        settings,
        router,
        int(root.occurrences.sum()),
        int(root.n_children.sum()),
    )


def score_texts(docs: DataFrame, model: NgramModel, n_passes: int = 2) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for every row, including duplicate and null ids.

    `score` is the text's log10 probability under the model. `base_score` uses only the add-one smoothed
    unigram level, where a token seen c times has probability (c + 1) / (tokens + distinct tokens + 1).
    `n_known` counts the tokens with c > 0. A null or empty text has one token, the end token.

    Messages are about twice the size of their texts, so the rows are scored in `n_passes` passes,
    each of which releases its shuffle files before the next begins.
    """

    def interpolate(messages: pa.Table) -> pa.Table:
        return _score_chunk(messages.sort_by("shard"), model)

    def run_pass(pass_id: int) -> DataFrame:
        requests = _build_lookup_requests(
            docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(n_passes)) == pass_id), model
        )
        return materialize(
            _serve_lookup_requests(requests, model)
            .groupBy("chunk")
            .applyInArrow(interpolate, SCORE_SCHEMA)
        )

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _plan_shards(texts: DataFrame, settings: NgramSettings) -> ShardRouter:
    """Derive the shard count from the token count, and find the hot prefixes that would cause shard skew."""

    def count_frequent_prefixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, settings.chunk_bytes):
            windows, window_indices, _ = distinct_windows(
                chunk["text"], max(settings.order - 1, 1)
            )
            counts = np.bincount(window_indices)
            for paths in prefix_hashes(windows)[: settings.order]:
                starts = np.flatnonzero(run_start_mask(paths))
                totals = np.add.reduceat(counts, starts)
                is_frequent = totals >= max(MIN_REPORTED_COUNT, settings.min_count)
                yield pa.record_batch(
                    {"path": paths[starts[is_frequent]], "n": totals[is_frequent]}
                )

    totals = (
        texts.mapInArrow(count_frequent_prefixes, "path long, n long")
        .groupBy("path")
        .agg(F.sum("n").alias("n"))
    )
    paths, counts = map(
        np.asarray,
        totals.orderBy(F.desc("n")).limit(MAX_HOT_PREFIXES).toArrow().columns,
    )
    # Threshold on count rather than rank, so that every prefix of a hot n-gram is also hot.
    hot_threshold = max(
        settings.shard_tokens // 16,
        counts[-1] if len(counts) == MAX_HOT_PREFIXES else 0,
    )
    return ShardRouter(
        ceil(counts.max(initial=1) / settings.shard_tokens),
        np.sort(paths[counts > hot_threshold]),
    )


def _count_shard_ngrams(
    texts: DataFrame, router: ShardRouter, settings: NgramSettings
) -> DataFrame:
    """Return one row per shard, including empty shards, with its packed trie nodes as `content`."""

    def build_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, settings.chunk_bytes):
            windows, window_indices, _ = distinct_windows(chunk["text"], settings.order)
            sort_order, shards, offsets = router.deal(windows)
            columns = [
                column[sort_order]
                for column in (*windows, np.bincount(window_indices).astype(np.uint32))
            ]
            yield pa.record_batch(
                {"shard": shards, "body": list(pack_messages(columns, offsets))}
            )

    def count_shard(messages: pa.Table) -> pa.Table:
        bodies = (body.as_buffer() for body in messages["body"] if body.is_valid)
        (*windows, counts), _ = unpack_messages(
            bodies, [*window_dtypes(settings.order), np.uint32]
        )
        nodes = count_nodes(windows, counts, router, settings.min_count)
        return pa.table(
            {
                "shard": messages["shard"][:1],
                "content": list(pack_messages(nodes, [0, len(nodes.level)])),
            }
        )

    all_shards = texts.sparkSession.range(router.n_shards).toDF("shard")
    messages = texts.mapInArrow(build_messages, "shard long, body binary").unionByName(
        all_shards, allowMissingColumns=True
    )
    return messages.groupBy("shard").applyInArrow(
        count_shard, "shard long, content binary"
    )


def _iter_shard_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Nodes]]:
    for batch in batches:
        for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
            yield shard, Nodes(
                *unpack_messages(
                    [content.as_buffer()], [np.int64] * len(Nodes._fields)
                )[0]
            )


def _aggregate_hot_nodes(shards: DataFrame, router: ShardRouter) -> Nodes:
    """Sum the partial counts of the root and of up to `MAX_HOT_PREFIXES` other hot nodes across all shards."""

    def extract_hot_nodes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, nodes in _iter_shard_nodes(batches):
            yield pa.record_batch(nodes.where(router.is_hot(nodes.paths()))._asdict())

    partial_counts = shards.mapInArrow(
        extract_hot_nodes, ", ".join(f"{name} long" for name in Nodes._fields)
    )
    totals = partial_counts.groupBy("level", "parent", "token").sum(
        "occurrences", "n_children", "child_occurrences"
    )
    return add_hot_child_counts(Nodes(*map(np.asarray, totals.toArrow().columns)))


def _encode_shards(
    shards: DataFrame, router: ShardRouter, hot_nodes: Nodes, settings: NgramSettings
) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, nodes in _iter_shard_nodes(batches):
            merged_nodes = Nodes.joined(
                nodes.where(~router.is_hot(nodes.paths())), hot_nodes
            )
            trie = encode_trie(merged_nodes, settings.order, settings.discount)
            yield pa.record_batch({"shard": [shard], "content": [trie]})

    return shards.mapInArrow(encode_partition, "shard long, content binary")


def _write_shards(shards: DataFrame, folder: str) -> None:
    """Write one uncompressed file per shard. Spark's text sink writes the raw bytes followed by a newline."""
    files = shards.select("shard", F.col("content").cast("string"))
    files.write.partitionBy("shard").text(folder, compression="none")


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .withColumn("shard", F.col("shard").cast("long"))
    )


def _is_mounted(shards: DataFrame) -> bool:
    """Return whether the files are on a mounted filesystem, where tasks can memory-map them, rather than in remote storage."""
    return urlparse(shards.inputFiles()[0]).scheme == "file"


def _build_lookup_requests(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Build each chunk's metadata and shard requests. Rows are sorted so that a retried task produces the same chunks."""

    def build_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_chunks = enumerate(
            iter_text_chunks(batches, model.settings.chunk_bytes),
            TaskContext.get().partitionId() << 32,
        )
        for chunk_id, chunk in indexed_chunks:
            windows, window_indices, sizes = distinct_windows(
                chunk["text"], model.settings.order
            )
            sort_order, shards, offsets = model.routing.deal(windows)
            inverse_order = np.empty(len(sort_order), "<u4")
            inverse_order[sort_order] = np.arange(len(sort_order))
            metadata = pack_messages(
                inverse_order[window_indices].view(np.uint8).reshape(-1, 4).T,
                [0, len(window_indices)],
            )
            nulls = [None] * len(shards)
            messages = {
                "shard": np.append(METADATA_SHARD_ID, shards),
                "chunk": np.full(len(shards) + 1, chunk_id),
                "body": [
                    *metadata,
                    *pack_messages([column[sort_order] for column in windows], offsets),
                ],
                "doc_ids": pa.array(
                    [chunk["doc_id"].to_pylist(), *nulls], pa.list_(pa.int64())
                ),
                "sizes": [sizes, *nulls],
            }
            yield pa.record_batch(messages)

    return (
        select_id_and_text(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build_messages, MESSAGE_SCHEMA)
    )


def _serve_lookup_requests(requests: DataFrame, model: NgramModel) -> DataFrame:
    """Replace each request body with its trie lookup results. Metadata messages pass through unchanged.

    A task reads a shard's file (or only its path, if it can be memory-mapped), then streams that shard's
    requests. With few shards, the requests are salted across several lanes to keep all tasks busy.
    """
    spark = requests.sparkSession
    n_lanes = ceil(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")) / model.routing.n_shards
    )
    shards = _read_shards(spark, model.folder)
    is_mounted = _is_mounted(shards)
    tries = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1))).alias("lane"),
        F.col("_metadata.file_path" if is_mounted else "content")
        .cast("binary")
        .alias("body"),
    )

    def serve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for group in _split_batches_by_shard(batches):
            if not group["chunk"][0].is_valid:
                body = group["body"][0].as_py()
                trie = Trie(
                    pa.memory_map(unquote(urlparse(body.decode()).path)).read_buffer()
                    if is_mounted
                    else body
                )
            elif group["shard"][0].as_py() == METADATA_SHARD_ID:
                yield group
            else:
                windows, offsets = unpack_messages(
                    group["body"].to_pylist(), window_dtypes(model.settings.order)
                )
                responses = pa.array(
                    pack_messages(trie.look_up(windows), offsets), group["body"].type
                )
                yield group.set_column(
                    group.schema.get_field_index("body"), "body", responses
                )

    lane = F.when(F.col("shard") == METADATA_SHARD_ID, F.col("chunk")).otherwise(
        F.pmod(F.xxhash64("chunk"), F.lit(n_lanes))
    )
    return (
        requests.withColumn("lane", lane)
        .unionByName(tries, allowMissingColumns=True)
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", F.asc_nulls_first("chunk"))
        .drop("lane")
        .mapInArrow(serve_partition, MESSAGE_SCHEMA)
    )


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded slices that each hold only one shard's trie, one shard's requests, or metadata messages."""
    for batch in batches:
        for part in slice_batch(
            batch, pc.binary_length(batch["body"]), REQUEST_BATCH_BYTES
        ):
            is_trie = part["chunk"].is_null().to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                [
                    *np.flatnonzero(run_start_mask(part["shard"].to_numpy(), is_trie)),
                    len(part),
                ]
            ):
                yield part.slice(start, end - start)


def _score_chunk(messages: pa.Table, model: NgramModel) -> pa.Table:
    """Score a chunk's texts. `messages` must hold the metadata message first, then the responses in shard order."""
    metadata, *responses = messages["body"].to_pylist()
    window_indices = (
        np.column_stack(unpack_messages([metadata], [np.uint8] * 4)[0])
        .view("<u4")
        .ravel()
    )
    counts, *codes = (
        column[window_indices]
        for column in unpack_messages(
            responses, lookup_result_dtypes(model.settings.order)
        )[0]
    )
    sizes = messages["sizes"][0].values.to_numpy()
    offsets = sizes_to_offsets(sizes)

    # Position i predicts the next token. A text's end token is the token at its own position 0.
    next_token_counts = np.roll(counts, -1)
    next_token_counts[offsets[1:] - 1] = counts[offsets[:-1]]
    probs = unigram_probs = (next_token_counts + 1) / (
        model.n_tokens + model.n_distinct + 1
    )
    # A window rolled in from the previous text ends in PAD, so its discounted probability is 0 and its backoff weight is 1.
    for lag, (backoff_codes, prob_codes) in enumerate(zip(codes[::2], codes[1::2])):
        probs = (
            PROBABILITY_CODEBOOK[np.roll(prob_codes, lag)]
            + PROBABILITY_CODEBOOK[np.roll(backoff_codes, lag)] * probs
        )
    scores = {
        "doc_id": messages["doc_ids"][0].values,
        "n_tokens": sizes,
        "n_known": group_sums(counts > 0, offsets, np.int64),
        "base_score": group_sums(np.log10(unigram_probs), offsets),
        "score": group_sums(np.log10(np.minimum(probs, 1)), offsets),
    }
    return pa.table(scores)
