"""Token ids as length-delimited binary records, with an offset index for reads in any order.

A record is a length (8 bytes), the masked CRC-32C of the length (4), the payload, and the masked
CRC-32C of the payload (4), all little-endian: the layout of TFRecord files. A payload holds one
document's ids as unsigned integers of 2 bytes, or of 4 where the vocabulary needs them.

Files hold the documents in ascending doc_id order, file by file. Each task writes a file of its
own with a new name, and the index names only files of tasks that ended well; a repeated task
leaves at most an unused file behind. The index is a Parquet table with one row per document.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paleoframe.llm.tokens import runs, text_encoder
from paleoframe.operators.common import materialize

LANE = 256
INDEX_SCHEMA = "part int, file string, position long, doc_id long, offset long, size long, width int, n_tokens long, before long"
_LENGTH_BYTES, _CRC_BYTES = 8, 4


def _byte_table() -> np.ndarray:
    """CRC-32C of single bytes (reversed polynomial 0x82F63B78)."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0x82F63B78), crc >> 1).astype(np.uint32)
    return crc


_ONE = _byte_table()
_PAIR = (_ONE[(_ONE[np.arange(65536) & 255] ^ (np.arange(65536, dtype=np.uint32) >> 8)) & 255]
         ^ (_ONE[np.arange(65536) & 255] >> 8)).astype(np.uint32)


def _after_zeros(n: int) -> np.ndarray:
    """What `n` zero bytes make of a checksum, by each of its four bytes."""
    state = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).astype(np.uint32)
    for _ in range(n):
        state = _ONE[state & 255] ^ (state >> 8)
    return state


_AFTER_LANE = _after_zeros(LANE)


def masked_crc32c(messages: list[bytes | memoryview]) -> np.ndarray:
    """The masked CRC-32C of each message of at least 4 bytes, all messages computed side by side.

    Messages are cut into lanes of equal length, zeros in front, whose checksums are linear and can
    be joined afterwards.
    """
    sizes = np.array([len(m) for m in messages], np.int64)
    lanes = -(-sizes // LANE)
    ends = np.cumsum(lanes) * LANE
    laid = np.zeros(int(lanes.sum()) * LANE, np.uint8)
    for message, end, size in zip(messages, ends.tolist(), sizes.tolist(), strict=True):
        laid[end - size:end] = np.frombuffer(message, np.uint8)
        laid[end - size:end - size + 4] ^= 255
    steps = np.ascontiguousarray(laid.view("<u2").reshape(-1, LANE // 2).T)
    lane = np.zeros(steps.shape[1], np.uint32)
    for step in steps:
        lane = _PAIR[(lane & 0xFFFF) ^ step] ^ (lane >> np.uint32(16))
    crc = np.zeros(len(messages), np.uint32)
    first = np.cumsum(lanes) - lanes
    order = np.argsort(-lanes, kind="stable")
    for i in range(int(lanes.max(initial=0))):
        order = order[:np.searchsorted(-lanes[order], -i, side="left")]
        at = crc[order]
        crc[order] = (_AFTER_LANE[0][at & 255] ^ _AFTER_LANE[1][(at >> 8) & 255] ^ _AFTER_LANE[2][(at >> 16) & 255]
                      ^ _AFTER_LANE[3][at >> 24] ^ lane[first[order] + i])
    crc = ~crc
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def _checksums(payloads: list[bytes]) -> np.ndarray:
    """Checksums of payloads; those under 4 bytes, which lanes cannot hold, byte by byte."""
    out = np.zeros(len(payloads), np.uint32)
    long = [i for i, p in enumerate(payloads) if len(p) >= 4]
    if long:
        out[long] = masked_crc32c([payloads[i] for i in long])
    for i in {*range(len(payloads))}.difference(long):
        crc = 0xFFFFFFFF
        for b in bytes(payloads[i]):
            crc = int(_ONE[(crc ^ b) & 255]) ^ (crc >> 8)
        crc ^= 0xFFFFFFFF
        out[i] = (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF
    return out


def frame(payloads: list[bytes]) -> list[bytes]:
    """Each payload as a whole record."""
    lengths = [len(p).to_bytes(_LENGTH_BYTES, "little") for p in payloads]
    heads, tails = _checksums(lengths).astype("<u4"), _checksums(payloads).astype("<u4")
    return [b"".join((n, h.tobytes(), p, t.tobytes())) for n, h, p, t in zip(lengths, heads, payloads, tails, strict=True)]


def unframe(records: list[memoryview]) -> list[memoryview]:
    """The payloads of whole records; a wrong length or checksum is an error."""
    head = _LENGTH_BYTES + _CRC_BYTES
    payloads = [r[head:-_CRC_BYTES] for r in records]
    for field, at in ((_checksums([r[:_LENGTH_BYTES] for r in records]), slice(_LENGTH_BYTES, head)),
                      (_checksums(payloads), slice(-_CRC_BYTES, None))):
        if b"".join(r[at] for r in records) != field.astype("<u4").tobytes():
            raise ValueError("a record's checksum does not match its bytes")
    if any(int.from_bytes(r[:_LENGTH_BYTES], "little") != len(p) for r, p in zip(records, payloads, strict=True)):
        raise ValueError("a record's length does not match the index")
    return payloads


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that a folder's URI names, and the folder's path in it."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return fs.FileSystem.from_uri(folder)


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, ids and their width in bytes; ids are compressed for the shuffle that follows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        width = 2 if max(encoder.vocabulary(), end_id + 1) <= 1 << 16 else 4
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in runs(texts):
                ids = [np.frombuffer(t + end, "<u4").astype(f"<u{width}") for t in encoder.encode(texts[first:last])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last],
                     pa.array([pa.compress(i.tobytes(), codec="zstd", asbytes=True) for i in ids], pa.binary()),
                     pa.array([len(i) for i in ids], pa.int64()), pa.array([width] * len(ids), pa.int32())],
                    ["doc_id", "ids", "n_tokens", "width"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, n_tokens long, width int")


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, parts: int | None = None) -> DataFrame:
    """Writes the ids of every whole text, each followed by `end_id`, and returns the index.

    `folder` must be one that all executors share. Null text is empty; rows with a repeated doc_id
    stay apart and in any order among themselves; a null doc_id comes first. Files follow ranges of
    doc_id with about as many rows each, found from the ids alone, so that no text is read for it.
    """
    spark = docs.sparkSession
    parts = parts or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    at = [i / parts for i in range(1, parts)]
    cuts = sorted({int(c) for c in docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", at, 0.1 / parts)}
                  ) if at else []
    part = F.lit(0) if not cuts else F.coalesce(
        F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("doc_id"))), F.lit(0))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name = TaskContext.get().partitionId(), None
        offset = before = position = 0
        store, path = file_system(folder)
        store.create_dir(path, recursive=True)
        out = None
        try:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if out is None:
                    name = f"ids-{part:05d}-{uuid.uuid4().hex}.tfrecord"
                    out = store.open_output_stream(f"{path}/{name}")
                tokens, widths = batch.column("n_tokens").to_numpy(), batch.column("width").to_numpy()
                for a, b in _runs_of(tokens):
                    records = frame([pa.decompress(i, int(n * w), codec="zstd", asbytes=True) for i, n, w in zip(
                        batch.column("ids")[a:b].to_pylist(), tokens[a:b], widths[a:b], strict=True)])
                    out.write(b"".join(records))
                    sizes = np.array([len(r) for r in records])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * (b - a), pa.int32()), pa.array([name] * (b - a)),
                         pa.array(np.arange(position, position + b - a)), batch.column("doc_id")[a:b],
                         pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), batch.column("width")[a:b],
                         batch.column("n_tokens")[a:b], pa.array(before + np.cumsum(tokens[a:b]) - tokens[a:b])],
                        ["part", "file", "position", "doc_id", "offset", "size", "width", "n_tokens", "before"])
                    offset, before, position = offset + int(sizes.sum()), before + int(tokens[a:b].sum()), position + b - a
        finally:
            if out is not None:
                out.close()

    index = materialize(_encoded(docs, tokenizer, end_id)
                        .repartitionById(len(cuts) + 1, part.cast("int"))
                        .sortWithinPartitions("doc_id").mapInArrow(write, INDEX_SCHEMA))
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    # One row per file, so a single ordered window is small.
    starts = files.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_start"))
    return index.join(F.broadcast(starts), "part").withColumn("start", F.col("_start") + F.col("before")).drop("_start", "before")


def _runs_of(tokens: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    sums, first = np.cumsum(tokens), 0
    while first < len(tokens):
        last = max(first + 1, int(np.searchsorted(sums, (sums[first - 1] if first else 0) + most, side="right")))
        yield first, last
        first = last


def read_records(index: DataFrame, folder: str, keep_ids: bool = True) -> DataFrame:
    """Reads the documents of index rows, in any order and selection, from their files.

    Returns doc_id, start, n_tokens, ids_crc32 (of the ids as unsigned 32-bit integers) and, with
    `keep_ids`, ids. Records that follow each other in a file are read at once.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * keep_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            names = batch.column("file").to_pylist()
            at, size = batch.column("offset").to_numpy(), batch.column("size").to_numpy()
            width, first = batch.column("width").to_numpy(), 0
            while first < len(names):
                last = first + 1
                while (last < len(names) and names[last] == names[first] and at[last] == at[last - 1] + size[last - 1]
                       and at[last] + size[last] - at[first] <= 1 << 22):
                    last += 1
                with store.open_input_file(f"{path}/{names[first]}") as f:
                    data = memoryview(f.read_at(int(size[first:last].sum()), int(at[first])))
                own = (at[first:last] - at[first]).tolist()
                ids = [np.frombuffer(p, f"<u{w}").astype("<u4") for p, w in zip(
                    unframe([data[o:o + n] for o, n in zip(own, size[first:last].tolist(), strict=True)]),
                    width[first:last], strict=True)]
                columns = [batch.column("doc_id")[first:last], batch.column("start")[first:last],
                           pa.array([len(i) for i in ids], pa.int64()),
                           pa.array([zlib.crc32(i) for i in ids], pa.int64())]
                if keep_ids:
                    columns.append(pa.array([i.astype(np.int64) for i in ids], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])
                first = last

    return index.select("file", "offset", "size", "width", "doc_id", "start").mapInArrow(read, schema)
