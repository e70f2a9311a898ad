"""Token-id files from which single documents can be read.

A file holds the ids of one document after the other as little-endian unsigned
32-bit integers, each document in a zstandard frame of its own. One more frame
lists the ``doc_id`` of each (64-bit; the smallest value stands for null), and
a skippable frame at the end is the seek table of the public zstandard seekable
format: packed size, raw size and checksum of every frame. A reader loads the
tail, then only the frames of the documents that it wants. Any zstandard tool
can also unpack a whole file.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.word_bpe import PATTERN
from loanbook.session import run_folder

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_ID = -(2**63)
END_OF_TEXT = 0
#: Words, and pieces of text, whose ids a worker remembers, at about 200 bytes each.
WORDS, PIECES = 700_000, 700_000

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class TokenWriter:
    """Writes documents to one file in the seekable format."""

    def __init__(self, out, level: int = 1):
        self.out, self.frames, self.doc_ids = out, [], []
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def _frame(self, raw: bytes) -> None:
        packed = self.packer.compress(raw)
        self.out.write(packed)
        self.frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)

    def finish(self) -> None:
        self._frame(np.array(self.doc_ids, "<i8").tobytes())
        table = b"".join(struct.pack("<3I", *frame) for frame in self.frames)
        self.out.write(struct.pack("<2I", SKIPPABLE, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE))


class TokenReader:
    """Reads documents from one file; only the frames asked for are unpacked."""

    def __init__(self, file):
        self.file, size = file, file.size()
        count, flags, magic = struct.unpack("<IBI", self._bytes(size - 9, 9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        table = self._bytes(size - 9 - 12 * count, 12 * count)
        self.frames = np.frombuffer(table, "<u4").reshape(count, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 0], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self.frame(count - 1), "<i8")

    def _bytes(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def frame(self, place: int) -> bytes:
        """The raw bytes of one frame, checked against its checksum."""
        packed, size, checksum = map(int, self.frames[place])
        raw = self.unpacker.decompress(self._bytes(int(self.starts[place]), packed), max_output_size=size)
        if len(raw) != size or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {place} is damaged")
        return raw

    def document(self, place: int) -> np.ndarray:
        """The ids of the document at ``place`` in the file."""
        return np.frombuffer(self.frame(place), "<u4")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(0x100) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class _Remembering(dict):
    """Keeps what ``find`` returns for each key."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.find(key)
        return value


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer and remembers words and pieces.

    The split pattern always cuts before a single space between two other
    characters, and no token spans a cut. So a text's ids are those of its
    pieces in a row, and a piece's ids those of its words.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(tokenizer_file).model
        characters, words = byte_characters(), regex.compile(PATTERN).findall

        def shown_ids(shown: str) -> bytes:
            ids = [token.id for token in model.tokenize(shown)]
            return struct.pack(f"<{len(ids)}I", *ids)

        def word_ids(word: str) -> bytes:
            return shown_ids(word.encode().decode("latin-1").translate(characters))

        def piece_ids(piece: str) -> bytes:
            return b"".join(map(self.words.__getitem__, words(piece)))

        def following_ids(piece: str) -> bytes | None:
            if piece.isascii() and piece.isalpha():  # one word, whose letters stand for themselves
                return shown_ids(characters[0x20] + piece)
            loose = not piece or piece[0].isspace() or piece[-1].isspace()
            return None if loose else piece_ids(" " + piece)

        self.words = _Remembering(word_ids)
        self.pieces = _Remembering(piece_ids)
        #: By the piece without the single space before it; None where the pattern may not cut there.
        self.following = _Remembering(following_ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        first, *others = _BETWEEN_WORDS.split(text)
        return self.pieces[first] + b"".join([self.pieces[" " + piece] for piece in others])

    def encode_batch(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each of ``texts``, none of which is null, as :meth:`encode` returns them.

        Each distinct piece of the batch is looked up once, and Arrow lays the
        ids of all pieces out in order. Texts with a space next to other white
        space are encoded by themselves.
        """
        for kept, most in ((self.words, WORDS), (self.pieces, PIECES), (self.following, PIECES)):
            if len(kept) > most:
                kept.clear()
        parts = pc.split_pattern(texts, " ")
        coded = parts.flatten().dictionary_encode()
        shown = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        spots, starts = coded.indices.to_numpy(), parts.offsets.to_numpy()
        placed = pa.array([self.following[piece] for piece in shown], pa.large_binary()).take(coded.indices)
        loose = np.concatenate([[0], np.cumsum(placed.is_null().to_numpy(zero_copy_only=False))])
        _, ends, ids = placed.buffers()
        ends, ids = np.frombuffer(ends, np.int64), memoryview(ids or b"")
        return [
            self.encode(texts[row].as_py()) if loose[begin] < loose[end]
            else self.pieces[shown[spots[begin]]] + ids[ends[begin + 1]:ends[end]]
            for row, (begin, end) in enumerate(zip(starts[:-1], starts[1:]))]


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_file)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, given as an absolute path or a URI."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_OF_TEXT,
                      batch_rows: int = 512) -> DataFrame:
    """Encode all texts of ``docs`` (``doc_id``, ``text``) into files in ascending ``doc_id`` order.

    Returns the list of files, in order: ``file_no``, ``path``, ``documents``
    and ``ids``. A null text is empty, every document ends with ``end_id``, rows
    without a ``doc_id`` come first, and equal ``doc_id`` are in the order of
    their texts' hashes. A task that runs again writes a new file under
    another name, and only the files listed count. ``folder`` must be one that
    all executors share.
    """

    def write(batches):
        place, path = open_folder(folder)
        writer, encoder = None, _encoder(tokenizer_file)
        for whole in batches:
            for at in range(0, whole.num_rows, batch_rows):
                batch = whole.slice(at, batch_rows)
                if writer is None:
                    place.create_dir(path, recursive=True)
                    number, n_ids = batch.column("file_no")[0].as_py(), 0
                    name = f"{path.rstrip('/')}/tokens-{number:06d}-{uuid.uuid4().hex[:8]}.zst"
                    out = place.open_output_stream(name, compression=None)
                    writer, end = TokenWriter(out), struct.pack("<I", end_id)
                texts = batch.column("text").cast(pa.string()).fill_null("")
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_batch(texts)):
                    writer.add(doc_id, ids + end)
                    n_ids += len(ids) // 4 + 1
        if writer is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pylist(
                [{"file_no": number, "path": name, "documents": len(writer.doc_ids), "ids": n_ids}],
                pa.schema([("file_no", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    order = ["doc_id", "tie", "turn"]
    files = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"),
                        F.monotonically_increasing_id().alias("turn")) \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("doc_id", "text", F.spark_partition_id().alias("file_no")) \
        .mapInArrow(write, "file_no int, path string, documents long, ids long")
    listing = f"{folder.rstrip('/')}/files.parquet"
    files.write.parquet(listing)
    return docs.sparkSession.read.parquet(listing)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed files: its place, length and the checksum of its ids.

    ``start`` counts the ids of all documents before it, over all files.
    """

    def read(batches):
        place, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                with place.open_input_file(path) as file:
                    reader = TokenReader(file)
                    raws = (reader.frame(k) for k in range(len(reader.doc_ids)))
                    found = [(len(raw) // 4, zlib.crc32(raw)) for raw in raws]
                sizes = np.array([size for size, _ in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reader.doc_ids, mask=reader.doc_ids == NO_ID),
                     pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array([crc for _, crc in found], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer_file: str, folder: str | None = None) -> DataFrame:
    """Write ``docs`` to token files and describe every document as read back from them."""
    folder = folder or run_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_file, folder), folder)
