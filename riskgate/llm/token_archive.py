"""Token ids in files that give single documents back without reading the rest.

An archive folder holds token files and an index.  A token file starts with the
bytes of a zstandard dictionary, trained on the id arrays of short documents, and
that dictionary's SHA-256; then follows one frame for each document, compressed on
its own.  The index, a Parquet table, says for each document where its frame lies, so
a reader fetches only the frames it wants.  What repeats from one short document to
the next stands in the dictionary, so compressing them apart costs little.

File names ascend with the documents they hold.  A task that is run again writes
files of new names; only those of the successful try are in the index.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgate.llm.common import documents, map_texts, slices, text_key
from riskgate.plans.io import shared_dir, write_table

MAGIC = b"TOKZST01"
HEADER = "<8s32sBI"  # magic, dictionary hash, bytes per id, dictionary length
END = 0  # id that closes every document

# The dictionary is trained on this many documents at most, chosen by a hash, none of
# them longer than this: it serves short documents, and long ones carry their own context.
SAMPLE_DOCUMENTS, SAMPLE_BYTES, DICTIONARY_BYTES = 1_000, 4_096, 1 << 16
FILE_BYTES = 256 << 20
SLICE_BYTES = 1 << 20  # text encoded at a time
READ_BYTES = 16 << 20

INDEX = "file STRING, place BIGINT, offset BIGINT, length BIGINT, doc_id BIGINT, n_tokens BIGINT, before BIGINT"


def tokenizer_file(path: str | None = None) -> str:
    """A tokenizer's JSON text, by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def byte_signs() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: visible ones for
    themselves, the others for characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteTokens:
    """Encodes texts with a byte-level BPE tokenizer, each word that a worker keeps once.

    Such a tokenizer begins a new piece after a letter if another ASCII character follows,
    and at a space before a visible character, whatever stands around them, so texts can
    be cut there.  A run of letters and one of punctuation are a piece each, which go
    straight to the tokenizer's model.
    """

    SPACES = "\\s\x0b\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    UNEVEN = f"\x20(?:[{SPACES}]|$)"  # texts with it can't be cut at every space
    # Letters that every Unicode version knows.
    LETTERS = "A-Za-zÀ-ÖØ-öø-ƿǄ-ɏΑ-ΡΣ-ωА-я"
    SIGNS = "\x02-@\\[-`{-\x7f"  # ASCII without letters and the two marks below
    PLAIN = re.compile(f"\x20?(?:[{LETTERS}]+|[!-/:-@\\[-`{{-~]+)")
    CUT, CLOSE = "\0", "\1"  # between words; before a word that follows no space
    KEPT_WORDS = 200_000  # then those not met again since the last time are dropped

    def __init__(self, tokenizer: str):
        # Every core has a task already; more threads would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model, self.signs = self.tokenizer.model, byte_signs()
        # A special token's own string ends a stretch of ordinary text, so such texts stay whole.
        self.whole = [self.CUT, self.CLOSE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        size = self.tokenizer.get_vocab_size()
        self.id_bytes = 2 if size <= 1 << 16 else 4
        self.codes = [i.to_bytes(self.id_bytes, "little") for i in range(size)]
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [b"".join([self.codes[i] for i in e.ids]) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of strings without line breaks that are a piece each."""
        signs = "\n".join(pieces).encode().decode("latin-1").translate(self.signs).split(self.signs[10])
        return [b"".join([self.codes[t.id] for t in self.model.tokenize(s)]) for s in signs] if pieces else []

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words from ``_cut``, from the table or else from the tokenizer."""
        if len(self.words) > self.KEPT_WORDS:
            self.words, self.older = {}, self.words
        known, older = self.words, self.older
        missing = [w for w in words if w not in known]
        known.update((w, older[w]) for w in missing if w in older)
        plain, others = {}, {}
        for w in missing:
            if w not in older:
                piece = w[1:] if w.startswith(self.CLOSE) else "\x20" + w
                (plain if self.PLAIN.fullmatch(piece) else others)[w] = piece
        known.update(zip(plain, self._encode_pieces(list(plain.values()))))
        known.update(zip(others, self._encode_each(list(others.values()))))
        return [known[w] for w in words]

    def _cut(self, texts: list[str]) -> pa.ListArray:
        """The words of each text, without the space before them or else with ``CLOSE``."""
        column = pa.array([self.CLOSE + t for t in texts], pa.string())
        uneven = pc.match_substring_regex(column, self.UNEVEN)
        column = pc.if_else(uneven, column, pc.replace_substring(column, "\x20", self.CUT))
        cut = pc.replace_substring_regex(column, f"([{self.LETTERS}])([{self.SIGNS}])", f"\\1{self.CUT}{self.CLOSE}\\2")
        return pc.split_pattern(cut, self.CUT)

    def encode(self, texts: list[str], end: int | None = None) -> list[bytes]:
        """The ids of each text as little-endian integers, closed by ``end`` if given."""
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.whole)]
        apart = dict(zip(whole, self._encode_each([texts[i] for i in whole])))
        parts = self._cut(["" if i in apart else t for i, t in enumerate(texts)])
        words = parts.values.dictionary_encode()
        coded = pa.array(self._encode_words(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(words.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(coded).to_numpy(zero_copy_only=False))])
        at = ends[parts.offsets.to_numpy()].tolist()
        tail = b"" if end is None else self.codes[end]
        joined = memoryview(coded.buffers()[2] or b"")
        return [b"".join((apart.get(i, b""), joined[a:b], tail)) for i, (a, b) in enumerate(zip(at, at[1:]))]


@lru_cache(maxsize=1)
def byte_tokens(tokenizer: str) -> ByteTokens:
    """The coder that the tasks of a Python worker share, one after the other."""
    return ByteTokens(tokenizer)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary for the id arrays of short documents; empty if there are
    too few of them to train one."""
    import zstandard

    short = docs.select("doc_id", "text").where(F.octet_length("text").between(1, SAMPLE_BYTES))
    sample = short.orderBy(F.xxhash64("doc_id", "text"), "doc_id", "text").limit(SAMPLE_DOCUMENTS)

    def make():
        coder = byte_tokens(tokenizer)
        return lambda texts: [pa.array(coder.encode(texts, END), pa.binary())]

    arrays = [bytes(r.ids) for r in map_texts(sample, [], make, [T.StructField("ids", T.BinaryType())]).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def codec(dictionary: bytes) -> dict:
    import zstandard

    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_archive(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Write the ids of every text (null reads as empty), each closed by ``END``, as a new
    archive in ``folder``, in ascending order of ``doc_id``, nulls first.

    Repeated ids stand in the order of a hash of their texts.  Other columns are not
    kept.  An empty table makes an archive without files."""
    import zstandard
    from pyarrow import fs

    tokenizer = tokenizer or tokenizer_file()
    dictionary = train_dictionary(docs, tokenizer)
    key = [F.col("doc_id"), F.col("text_key")]
    in_order = docs.select("doc_id", "text", text_key().alias("text_key")).repartitionByRange(*key).sortWithinPartitions(*key)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/files")
        store.create_dir(path, recursive=True)
        coder, compressor = None, zstandard.ZstdCompressor(write_content_size=True, **codec(dictionary))
        part, out, place, before, files = TaskContext.get().partitionId(), None, 0, 0, 0
        try:
            for batch in chain.from_iterable(slices(b, limit=SLICE_BYTES) for b in batches):
                coder = coder or byte_tokens(tokenizer)
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    name, place, before, files = f"{part:08d}-{files:06d}-{uuid4().hex}.tokens", 0, 0, files + 1
                    out = store.open_output_stream(f"{path}/{name}")
                    out.write(struct.pack(HEADER, MAGIC, hashlib.sha256(dictionary).digest(), coder.id_bytes, len(dictionary)) + dictionary)
                ids = coder.encode([t or "" for t in batch.column("text").to_pylist()], END)
                frames = [compressor.compress(s) for s in ids]
                lengths = np.array([len(f) for f in frames], np.int64)
                n = np.array([len(s) // coder.id_bytes for s in ids], np.int64)
                offsets = out.tell() + np.cumsum(lengths) - lengths
                out.write(b"".join(frames))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(n)), pa.array(place + np.arange(len(n))), pa.array(offsets), pa.array(lengths),
                     batch.column("doc_id").cast(pa.int64()), pa.array(n), pa.array(before + np.cumsum(n) - n)],
                    names=[c.split()[0] for c in INDEX.split(", ")])
                place, before = place + len(n), before + int(n.sum())
        finally:
            if out:
                out.close()

    write_table(in_order.mapInArrow(write, INDEX), f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document of an archive lies, and ``start``, the number of ids before it."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One row for each file, which holds many documents.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier_files"))
    return index.join(files, "file").withColumn("start", F.col("earlier_files") + F.col("before")).drop("earlier_files", "before")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``tokens`` (little-endian 32-bit ids) of the documents in
    ``index``: the rows of ``read_index`` or any part of them.  Only their frames are read."""
    import zstandard
    from pyarrow import fs

    size = index.agg(F.sum("length")).first()[0] or 0
    near = [F.col("file"), F.floor(F.col("offset") / READ_BYTES)]
    rows = index.select("doc_id", "start", "file", "offset", "length").repartition(size // READ_BYTES + 1, *near)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/files")
        name = source = expand = id_bytes = None
        for batch in batches:
            tokens, size, done = [], 0, 0
            for row, (file, offset, length) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")))):
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                    magic, digest, id_bytes, n = struct.unpack(HEADER, source.read(struct.calcsize(HEADER)))
                    dictionary = source.read(n)
                    if magic != MAGIC or hashlib.sha256(dictionary).digest() != digest:
                        raise ValueError(f"{file} is no token file, or its dictionary is damaged")
                    expand = zstandard.ZstdDecompressor(**codec(dictionary))
                source.seek(offset)
                ids = np.frombuffer(expand.decompress(source.read(length)), f"<u{id_bytes}").astype("<u4").tobytes()
                tokens.append(ids)
                size += len(ids)
                if size > READ_BYTES or row == batch.num_rows - 1:
                    part = batch.slice(done, len(tokens))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), part.column("start"), pa.array(tokens, pa.binary())], names=["doc_id", "start", "tokens"])
                    tokens, size, done = [], 0, row + 1

    return rows.sortWithinPartitions("file", "offset").mapInArrow(read, "doc_id BIGINT, start BIGINT, tokens BINARY")


def archived_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to an archive, and return what the files hold:
    the place, number and checksum of each document's ids."""
    folder = f"{shared_dir(spark)}/archive-{uuid4().hex}"
    write_archive(documents(spark, sf_dir), folder)
    return read_archive(read_index(spark, folder), folder).select(
        "doc_id", "start", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
