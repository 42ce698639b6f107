"""Token counts of whole texts without shuffling the pieces they consist of.

Every task counts its own pieces between spaces and reports those that are frequent in it. The most
frequent of all are encoded once and sent to the workers as a small table; all others are encoded
where they occur and remembered in the worker. Which pieces the table holds changes the speed only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paleoframe.llm.tokens import PieceMemory, encode_apart, load_tokenizer, runs
from paleoframe.session import new_run_id

#: Entries of the table sent to every worker.
TABLE_PIECES = 1 << 16
#: A task reports the pieces that make up at least this share of its own.
LEAST_SHARE = 1 / 50_000

#: The memory of this worker process, by the run that it serves.
_COUNTERS: dict = {}


def _counter(run: str, tokenizer: str, known) -> tuple:
    if run not in _COUNTERS:
        _COUNTERS.clear()
        encode, apart = _counting(tokenizer)
        _COUNTERS[run] = encode, PieceMemory(encode, known=known.value) if apart else None
    return _COUNTERS[run]


def _pieces(text: str | None) -> list[str]:
    return text.replace("\n", " ").split(" ") if text else []


def _counting(tokenizer: str):
    """Counts the tokens of each of a list of texts; white space must separate tokens and be none."""
    if tokenizer.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    loaded = load_tokenizer(tokenizer)
    apart = all(len(loaded.encode(f"{a} {b}", add_special_tokens=False).ids)
                == len(loaded.encode(a, add_special_tokens=False).ids) + len(loaded.encode(b, add_special_tokens=False).ids)
                for a, b in (("a", "b"), ("the.", "'s"), ("1", "2"), ("", " "), ("e", "́"), ("\n", "x")))
    return lambda texts: [len(ids) for ids in encode_apart(loaded, texts)], apart


def frequent_pieces(docs: DataFrame, most: int = TABLE_PIECES) -> DataFrame:
    """The pieces that occur most often, with counts from the tasks where they are frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(_pieces(text))
            least = max(2, counts.total() * LEAST_SHARE)
            found = [(p, n) for p, n in counts.items() if n >= least]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()),
                                              pa.array([n for _, n in found], pa.int64())], ["piece", "n"])

    return (docs.select("text").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "piece").limit(most))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and whether n_tokens is over `limit`, for every row.

    `tokenizer` is a tokenizers `.json` or sentencepiece `.model` file that drops white space. Null
    or empty text has no bytes and no tokens.
    """
    encode, apart = _counting(tokenizer)
    table = [r.piece for r in frequent_pieces(docs).collect()] if apart else []
    run = new_run_id()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(table, encode(table), strict=True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, memory = _counter(run, tokenizer, known)
        for batch in batches:
            texts, n_tokens = batch.column(1).to_pylist(), []
            for first, last in runs(texts):
                if memory is None:
                    n_tokens += encode([t or "" for t in texts[first:last]])
                    continue
                cut = [_pieces(t) for t in texts[first:last]]
                memory.learn(set().union(*cut))
                n_tokens += [sum(map(memory.pieces.__getitem__, p)) for p in cut]
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            n = pa.array(n_tokens, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, n, pc.greater(n, limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
