"""Byte-level BPE for a whole corpus: every distinct word is encoded once.

Text is split into words by the vocabulary's pattern, and a word's ids do not
depend on its neighbours. So each block of documents keeps its texts as
positions in a list of distinct words, and only the lists are shuffled: equal
words of all blocks meet in one bucket, are encoded once, and their ids go back
to the blocks, which put them in the order of the positions. Decoding looks
every id up in the table of token bytes, whose size the vocabulary bounds.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.words import text_slices
from loanbook.session import run_folder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text bytes in a block of documents; a longer text is a block of its own.
BLOCK_BYTES = 32 << 20

#: Ids and positions handled at a time when a block is put together, and ids decoded at a time.
SLICE_WORDS = 1 << 19
DECODED_IDS = 1 << 18

_PACKED = pa.ipc.IpcWriteOptions(compression="zstd")
#: A byte that no UTF-8 text has.
_BETWEEN = b"\xff"


@lru_cache(maxsize=2)
def load_ranks(ranks_file: str) -> dict[bytes, int]:
    """The vocabulary: the id of each token's bytes."""
    place, path = fs.FileSystem.from_uri(ranks_file)
    with place.open_input_stream(path, compression=None) as file:
        lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(ranks_file: str):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=load_ranks(ranks_file), special_tokens={})


def _pack(**columns) -> bytes:
    """One row of numbers, lists and byte strings in compressed form."""
    batch = pa.RecordBatch.from_pylist([columns])
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=_PACKED) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _unpack(data: pa.Scalar) -> dict[str, pa.Scalar]:
    batch = next(iter(pa.ipc.open_stream(data.as_buffer())))
    return {name: batch.column(name)[0] for name in batch.schema.names}


def _planes(numbers: np.ndarray) -> bytes:
    """First the low bytes of all numbers, then the next ones: small numbers pack well this way."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: pa.Scalar) -> np.ndarray:
    return np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


class _Numbers(dict):
    """Numbers words from 0 in the order in which they first come."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def _number_words(buckets: int):
    """A block's distinct words by bucket, and its documents as positions in them."""

    def close(block: int, doc_ids: list, sizes: list, numbers: _Numbers, places: list[np.ndarray]):
        words = np.array(list(numbers), dtype=object)
        place = np.concatenate(places)
        places.clear()
        often = np.argsort(-np.bincount(place, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[often] = np.arange(len(words))
        words = words[often]
        bucket = np.fromiter((xxhash.xxh3_64_intdigest(w) % buckets for w in words), np.int64, len(words))
        rows = [(block, -1, _pack(doc_ids=doc_ids, sizes=sizes, places=_planes(rank[place]), buckets=_planes(bucket)))]
        order = np.argsort(bucket, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(own):
                rows.append((block, int(bucket[own[0]]), _pack(words=_BETWEEN.join(w.encode() for w in words[own]))))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=pa.schema(
            [("block", pa.int64()), ("bucket", pa.int32()), ("data", pa.binary())]))

    def run(batches):
        find = regex.compile(PATTERN).findall
        block, held = TaskContext.get().partitionId() << 32, 0
        doc_ids, sizes, numbers, places = [], [], _Numbers(), []
        for batch in text_slices(batches):
            if held and held + batch.column("text").nbytes > BLOCK_BYTES:
                yield close(block, doc_ids, sizes, numbers, places)
                block, held = block + 1, 0
                doc_ids, sizes, numbers, places = [], [], _Numbers(), []
            held += batch.column("text").nbytes
            doc_ids += batch.column("doc_id").to_pylist()
            for text in batch.column("text").to_pylist():
                words = find(text or "")
                sizes.append(len(words))
                places.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        if doc_ids:
            yield close(block, doc_ids, sizes, numbers, places)

    return run


def _encode_bucket(ranks_file: str):
    """The ids of each block's words in one bucket; a word of many blocks is encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = _encoding(ranks_file).encode_ordinary, {}
        for batch in batches:
            packed = []
            for data in batch.column("data"):
                words = _unpack(data)["words"].as_py().split(_BETWEEN)
                for word in words:
                    if word not in known:
                        known[word] = np.array(encode(word.decode()), np.int64)
                ids = [known[word] for word in words]
                packed.append(_pack(counts=_planes(np.array([len(i) for i in ids])), ids=_planes(np.concatenate(ids))))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("bucket"), pa.array(packed, pa.binary())],
                                             names=["block", "bucket", "data"])

    return run


def _take_ranges(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges ``which`` of ``values`` in a row, and where each begins and the last ends."""
    sizes = np.diff(offsets)[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(offsets[which] - ends[:-1], sizes)], ends


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block's documents with their ids in the order of the text."""
    parts = {bucket: _unpack(data) for batch in batches
             for bucket, data in zip(batch.column("bucket").to_pylist(), batch.column("data"))}
    block = parts.pop(-1)
    doc_ids, sizes = block["doc_ids"].values.cast(pa.int64()), block["sizes"].values.to_numpy()
    order = np.argsort(_numbers(block["buckets"]), kind="stable")
    at = np.empty(len(order), np.int64)
    at[order] = np.arange(len(order))
    none = [np.zeros(0, np.int64)]
    counts = np.concatenate([*(_numbers(parts[b]["counts"]) for b in sorted(parts)), *none])
    values = np.concatenate([*(_numbers(parts[b]["ids"]) for b in sorted(parts)), *none]).astype(np.int32)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    places = _numbers(block["places"])
    first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    row = 0
    while row < len(sizes):
        stop = max(row + 1, int(np.searchsorted(first, first[row] + SLICE_WORDS, "right")) - 1)
        ids, starts = _take_ranges(values, offsets, at[places[first[row]:first[stop]]])
        ends = starts[first[row:stop + 1] - first[row]].astype(np.int32)
        yield pa.RecordBatch.from_arrays([doc_ids.slice(row, stop - row), pa.ListArray.from_arrays(ends, ids)],
                                         names=["doc_id", "ids"])
        row = stop


def encode_documents(docs: DataFrame, ranks_file: str, folder: str | None = None) -> DataFrame:
    """The token ids of every text of ``docs`` (``doc_id``, ``text``), as ``ids``: one row for each row.

    A null or empty text has no ids. Repeated rows get equal results; other
    columns are ignored. The blocks are written to ``folder``, a new one in the
    shared work area if not given, so that both halves of the job see the same
    blocks even if an executor is lost.
    """
    folder = folder or run_folder(docs.sparkSession, "words")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    schema = "block long, bucket int, data binary"
    texts.mapInArrow(_number_words(total // BLOCK_BYTES + 1), schema) \
        .write.option("compression", "none").parquet(folder)
    blocks = docs.sparkSession.read.schema(schema).parquet(folder)
    ids = blocks.where("bucket >= 0").groupBy("bucket").applyInArrow(_encode_bucket(ranks_file), schema)
    return blocks.where("bucket < 0").unionByName(ids).groupBy("block").applyInArrow(
        _assemble, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes of the text, to ``encoded`` (``doc_id``, ``ids``).

    No ids, or null ids, give no bytes. Besides the table of tokens, a worker holds the bytes of some documents, or of
    one longer one.
    """

    def decode(batches):
        ranks = load_ranks(ranks_file)
        table = np.full(max(ranks.values()) + 1, b"", dtype=object)
        table[list(ranks.values())] = list(ranks)
        tokens = pa.array(table, pa.large_binary())
        for whole in batches:
            first = np.concatenate([[0], np.cumsum(whole.column("ids").value_lengths().fill_null(0).to_numpy())])
            row = 0
            while row < whole.num_rows:
                stop = max(row + 1, int(np.searchsorted(first, first[row] + DECODED_IDS, "right")) - 1)
                batch = whole.slice(row, stop - row)
                text = tokens.take(batch.column("ids").flatten())
                ends = np.frombuffer(text.buffers()[1], np.int64)[first[row:stop + 1] - first[row]]
                decoded = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), text.buffers()[2]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("ids"), decoded.cast(pa.binary())], names=["doc_id", "ids", "decoded"])
                row = stop

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
