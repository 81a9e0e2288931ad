"""Read and write a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus-wide frequency rank and encoded with Stream VByte, so the 256
most frequent take one byte and nearly all others take two. Directory layout::

    ranks.json   the token id for each rank; frequency ties are broken by ascending id
    shards/      binary files whose names sort in document order
    manifest/    Parquet, written last: each frame's file, offset, size, documents, tokens and start

A shard is a sequence of independently decodable frames. All numbers are little-endian::

    "TKV1", then as uint32: documents, tokens, data bytes, CRC-32 of the rest of the frame
    per document: int64 id, uint32 tokens, uint8 1 if the id is null
    control bytes, one for every four tokens; data bytes

Each task attempt writes its own files and only those listed in the manifest are read, so failed or
duplicate attempts are harmless. The folder must be on a file system that PyArrow supports.

An empty text is encoded as just the end id. Rows with a null id sort first, rows with the same id
are ordered by text hash, and duplicate rows are preserved.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tillmark.files import HadoopFileSystem, escape_glob
from tillmark.llm import arrays, stream_vbyte
from tillmark.llm.corpus import (
    Columns,
    make_batch_builder,
    map_chunks,
    broadcast_per_worker,
    stage,
    select_texts,
)
from tillmark.llm.tokenizing import Encoder
from tillmark.plans.grouping import aggregate
from tillmark.plans.parallel import get_shuffle_partitions, repartition_by_keys
from tillmark.plans.ranking import running_sum
from tillmark.plans.scratch import scratch_scope

_MAGIC = b"TKV1"
_HEADER_FORMAT = "<4sIIII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("tokens", "<u4"), ("unnamed", "?")])
_FRAME_INDEX_SCHEMA = "position bigint, file string, offset bigint, size bigint, documents int, tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    frame_tokens: int = 1 << 19,
) -> None:
    """Tokenize each text, append ``end_id``, and write the corpus to a new or empty folder.

    ``by_word`` is passed to ``Encoder``. A frame holds up to ``frame_tokens`` tokens, or a single
    document that exceeds that limit.
    """
    spark = docs.sparkSession
    hadoop_fs = HadoopFileSystem(docs.sparkSession)
    folder = hadoop_fs.qualified(folder)
    require_no_existing_corpus(spark, folder)
    get_encoder = broadcast_per_worker(
        spark, Encoder(hadoop_fs.read_text(tokenizer_file), by_word)
    )

    def tokenize(chunk: pa.RecordBatch) -> Columns:
        offsets, ids = get_encoder().encode(chunk["text"])
        terminated_ids = arrays.pack(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
        )
        return {
            "position": chunk["position"],
            "doc_id": chunk["doc_id"],
            "ids": terminated_ids,
        }

    with scratch_scope():
        schema = "position bigint, doc_id bigint, ids binary"
        encoded = stage(
            map_chunks(
                _sort_with_position(select_texts(docs)), tokenize, schema, 4 << 20
            )
        )
        ids_by_rank = _ids_by_frequency(encoded)
        hadoop_fs.write_text(f"{folder}/ranks.json", json.dumps(ids_by_rank.tolist()))

        build_batch = make_batch_builder(_FRAME_INDEX_SCHEMA)
        write_partition = partial(
            _write_frames, folder=folder, ranked=ids_by_rank, frame_tokens=frame_tokens
        )
        frames = stage(
            encoded.mapInArrow(
                lambda batches: map(build_batch, write_partition(batches)),
                _FRAME_INDEX_SCHEMA,
            )
        )
        frames_with_end = running_sum(frames, "end", col("tokens"), ["position"])
        manifest = frames_with_end.selectExpr(
            *frames.columns[1:], "end - tokens AS start"
        )
        manifest.write.parquet(f"{folder}/manifest")


def require_no_existing_corpus(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the folder holds a completed corpus, to avoid overwriting it."""
    if HadoopFileSystem(spark).exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a tokenized corpus as one (doc_id, start, n_tokens, ids) row per document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds the original token ids
    as little-endian unsigned 32-bit integers. A corrupt frame fails the job.
    """
    hadoop_fs = HadoopFileSystem(spark)
    folder = hadoop_fs.qualified(folder)
    ids_by_rank = np.array(
        json.loads(hadoop_fs.read_text(f"{folder}/ranks.json")), "<u4"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    build_batch = make_batch_builder(schema)

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = _resolve_filesystem(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with arrow_fs.open_input_file(f"{root}/{entry['file']}") as file:
                documents, ranks = decode_frame(
                    file.read_at(entry["size"], entry["offset"])
                )
            offsets = arrays.lengths_to_offsets(documents["tokens"])
            yield build_batch(
                {
                    "doc_id": np.ma.array(
                        documents["doc_id"].copy(), mask=documents["unnamed"]
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.pack(offsets, ids_by_rank.take(ranks)),
                }
            )

    manifest = spark.read.parquet(escape_glob(f"{folder}/manifest"))
    return repartition_by_keys(manifest, "start").mapInArrow(read_frames, schema)


def encode_frame(documents: np.ndarray, ranks: np.ndarray) -> bytes:
    """Serialize a document table and its token ranks into a frame."""
    control, data = stream_vbyte.encode(ranks)
    body = b"".join(part.tobytes() for part in (documents, control, data))
    counts = len(documents), len(ranks), len(data)
    return struct.pack(_HEADER_FORMAT, _MAGIC, *counts, zlib.crc32(body)) + body


def decode_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a frame into (documents, ranks). A data loader needs only this and ``ranks.json``."""
    magic, num_docs, num_tokens, data_bytes, checksum = struct.unpack_from(
        _HEADER_FORMAT, frame
    )
    body = np.frombuffer(frame, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("This is not an intact frame of token ids")
    table, control, data = np.split(
        body, [num_docs * _DOCUMENT_DTYPE.itemsize, len(body) - data_bytes]
    )
    return table.view(_DOCUMENT_DTYPE), stream_vbyte.decode(control, data, num_tokens)


def _sort_with_position(df: DataFrame) -> DataFrame:
    """Sort the texts and add an increasing ``position`` that is consecutive within a partition."""
    # Salt with the input partition id so that heavily duplicated rows do not cause skew.
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    return (
        df.withColumns(tiebreakers)
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), "doc_id", *tiebreakers
        )
        .sortWithinPartitions("doc_id", *tiebreakers)
        .select(monotonically_increasing_id().alias("position"), "doc_id", "text")
    )


def _ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """Collect distinct token ids, most frequent first. The vocabulary size bounds the result."""

    def count_tokens(chunk: pa.RecordBatch) -> Columns:
        counts = np.bincount(arrays.unpack(chunk["ids"], "<u4")[1])
        return {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}

    counts = map_chunks(
        encoded.select("ids"), count_tokens, "id bigint, uses bigint", 16 << 20, "ids"
    )
    totals = aggregate(counts, ["id"], uses="sum(uses)").toArrow()
    return totals.sort_by([("uses", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _write_frames(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    ranked: np.ndarray,
    frame_tokens: int,
) -> Iterator[Columns]:
    """Write one shard per run of consecutive positions and yield an index row for each frame."""
    rank_by_id = np.zeros(ranked.max(initial=0) + 1, "<u4")
    rank_by_id[ranked] = np.arange(len(ranked))
    arrow_fs, root = _resolve_filesystem(folder)
    next_position = None
    with ExitStack() as stack:
        for batch in _split_consecutive_runs(
            arrays.iter_chunks(batches, 4 * frame_tokens, "ids")
        ):
            position = batch["position"][0].as_py()
            if position != next_position:
                stack.close()
                shard_path = f"shards/{position:016x}-{uuid4().hex}.bin"
                arrow_fs.create_dir(f"{root}/shards")
                file = stack.enter_context(
                    arrow_fs.open_output_stream(f"{root}/{shard_path}")
                )
            next_position = position + len(batch)

            offsets, ids = arrays.unpack(batch["ids"], "<u4")
            fields = [
                batch["doc_id"].fill_null(0),
                np.diff(offsets),
                batch["doc_id"].is_null(),
            ]
            frame = encode_frame(
                np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE), rank_by_id.take(ids)
            )
            offset = file.tell()
            file.write(frame)
            yield {
                "position": [position],
                "file": [shard_path],
                "offset": [offset],
                "size": [len(frame)],
                "documents": [len(batch)],
                "tokens": [len(ids)],
            }


def _split_consecutive_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = arrays.run_offsets(
            batch["position"].to_numpy() - np.arange(len(batch))
        )
        yield from (batch[start:stop] for start, stop in zip(offsets[:-1], offsets[1:]))


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop URI."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)
