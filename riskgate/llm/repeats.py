"""Removing long repeated byte strings with run-length suffix indexes.

A string of 200 bytes goes wherever it also starts elsewhere in the corpus.

1. Every 200-byte window is filed under the smallest hash of its 50-byte pieces,
   so equal windows share a key.  Neighbouring windows with the same piece travel
   as one segment.
2. A segment that occurs twice is repeated throughout.  Other segments matter
   only if their key occurs with different segments: edges of copied passages.
3. Those segments are indexed by key in bounded groups: a run-compressed
   Burrows-Wheeler transform whose run ends are sampled.  Match lengths are
   measured at run ends only and streamed through the text from there, and
   matches of 200 bytes or more are marked.
4. A key with too many different segments for one index, such as a passage that
   a large part of all documents quotes, is settled by counting the hashes of
   its single windows, which Spark adds up before it shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.llm.common import documents, same_document, slices, text_key
from riskgate.plans.io import materialize, shared_dir

LENGTH = 200
PIECE = 50
SPAN = LENGTH - PIECE + 1  # pieces in a window, and the most windows in a segment
INDEX_STRINGS = 500  # about as many share an index; small ones stay in the processor's cache
INDEXED_SEGMENTS = 4_000  # of one key; keys with more are settled by window hashes

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


class RollingHash:
    """Hashes of any substrings of a byte array, equal for equal strings."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), BASE)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * powers[:-1])])
        self.shift = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), INVERSE)]))

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.shift[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row, and where each starts; null is empty."""
    whole = pc.fill_null(texts, "").cast(pa.binary())
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(whole).to_numpy())])
    return np.frombuffer(b"".join(whole.to_pylist()), np.uint8), starts


def segments_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of all texts: text number, first byte in the text, number of
    windows, key, and hash of the segment's bytes."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    hashes = RollingHash(data)
    n = len(data) - LENGTH + 1
    pieces = hashes(slice(0, len(data) - PIECE + 1), slice(PIECE, None))
    key = sliding_minimum(pieces, SPAN)
    at = np.arange(n)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    inside = at + LENGTH <= starts[text + 1]  # windows do not cross texts
    # A segment's windows share their first smallest piece; the last one starts there.
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (pieces[: n - 1] == key[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(inside & new)
    # A segment ends before the next one, or where its text's windows do.
    last = np.minimum(np.append(first[1:], n), starts[text[first] + 1] - LENGTH + 1)
    windows = last - first
    whole = hashes(first, last + LENGTH - 1) + windows.astype(np.uint64)
    return text[first], first - starts[text[first]], windows, key[first].view(np.int64), whole.view(np.int64)


def find_segments(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, first, windows, key, whole`` of every segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                text, first, windows, key, whole = segments_of(*joined_bytes(part.column("text")))
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), part.column("text_key").take(rows), pa.array(first.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(key), pa.array(whole)],
                    names=["doc_id", "text_key", "first", "windows", "key", "whole"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        run, "doc_id long, text_key long, first int, windows int, key long, whole long")


class RunLengthIndex:
    """A suffix index of byte strings that keeps match lengths at the ends of the
    runs of its Burrows-Wheeler transform only."""

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) for s in strings])
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        codes = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
        n = len(codes)
        self.left = np.repeat(self.starts[1:], sizes) - np.arange(n)  # characters to the string's end

        def later(values: np.ndarray, step: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
            """The values ``step`` places on, 0 beyond the string's end."""
            places = np.arange(n)[at] + step
            return np.where(self.left[at] > step, values[np.minimum(places, n - 1)], 0)

        # Names of all substrings of some lengths, equal for equal substrings.
        two = codes * 512 + later(codes, 1)
        four = two * (1 << 18) + later(two, 2)
        seven = four * (1 << 27) + later(two, 4) * 512 + later(codes, 6)
        self.names = [(1, codes), (2, two), (4, four)]
        # From here on a name is the rank of the suffix by so many characters,
        # and only suffixes that still tie are sorted again.
        order = np.argsort(seven)
        rank, size = np.zeros(n, np.int64), 7
        rank[order], tied = self._ranks(order, seven[order], np.arange(1, n + 1))
        self.names.append((size, rank))
        while len(tied) and size < sizes.max():
            key = rank[tied] * (n + 1) + later(rank, size, tied)
            by_key = np.argsort(key)
            places, old = tied[by_key], rank[tied[by_key]]
            group = np.concatenate([[0], np.flatnonzero(old[1:] != old[:-1]) + 1])
            first = np.repeat(group, np.diff(np.append(group, len(old))))
            rank, size = rank.copy(), 2 * size
            rank[places], tied = self._ranks(places, key[by_key], old + np.arange(len(old)) - first)
            self.names.append((size, rank))
        self.suffixes = np.argsort(rank, kind="stable")
        before = np.concatenate([[0], codes[:-1]])
        before[self.starts[:-1][sizes > 0]] = 0
        self.transform = before[self.suffixes]

    @staticmethod
    def _ranks(places: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted keys, the first slot of each equal group, and the places that tie."""
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
        return slots[first], places[~(new & np.append(new[1:], True))]

    def common_length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many characters the suffixes at ``a`` and ``b`` share."""
        most = np.minimum(self.left[a], self.left[b])
        length = np.zeros(len(a), np.int64)
        for size, names in reversed(self.names):
            last = len(names) - 1
            same = (length < most) & (names[np.minimum(a + length, last)] == names[np.minimum(b + length, last)])
            length += size * same
        return np.minimum(length, most)

    def match_lengths(self) -> np.ndarray:
        """For every place of the joined strings, the longest match that starts
        at any other place.  Within a run each suffix's neighbour is that of the
        place before it moved on by one, so its match is one shorter."""
        sa, n = self.suffixes, len(self.suffixes)
        sampled = np.flatnonzero((self.transform[1:] != self.transform[:-1]) | (self.transform[1:] == 0))
        common = self.common_length(sa[sampled], sa[sampled + 1])
        place, longest = np.arange(n), np.zeros(n, np.int64)
        for own, alone in ((sampled, sa[-1:]), (sampled + 1, sa[:1])):  # neighbour after, neighbour before
            known = np.full(n, -1)
            known[alone] = 0
            known[sa[own]] = common
            latest = np.maximum.accumulate(np.where(known >= 0, place, 0))
            longest = np.maximum(longest, known[latest] - (place - latest))
        return longest


def repeated_windows(strings: list[bytes], twice: np.ndarray) -> list[np.ndarray]:
    """For each string, the starts of its windows that occur in another place.
    ``twice`` marks strings that stand for several equal ones."""
    index = RunLengthIndex(strings)
    long = index.match_lengths() >= LENGTH
    return [np.arange(len(s) - LENGTH + 1) if t else np.flatnonzero(long[a : a + len(s) - LENGTH + 1])
            for s, t, a in zip(strings, twice, index.starts)]


def cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of segments: ``wanted`` (a document's key and ``parts``, an array
    of segments) becomes one row per part with its ``data``."""
    part = wanted.schema["parts"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                parts = rows.column("parts")
                owner = np.repeat(np.arange(rows.num_rows), pc.list_value_length(parts).to_numpy())
                flat = parts.flatten()
                data, starts = joined_bytes(rows.column("text"))
                at = starts[owner] + flat.field("first").to_numpy()
                ends = at + flat.field("windows").to_numpy() + LENGTH - 1
                whole = data.tobytes()
                owner = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(owner), rows.column("text_key").take(owner), *flat.flatten(),
                     pa.array([whole[a:b] for a, b in zip(at.tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "text_key", *part.names, "data"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in part)
    found = docs.join(wanted, same_document(docs, wanted)).select(docs["doc_id"], docs["text_key"], "text", "parts")
    return found.mapInArrow(run, f"doc_id long, text_key long, {fields}, data binary")


def as_ranges(starts: np.ndarray) -> list[tuple[int, int]]:
    """The byte ranges that windows at sorted ``starts`` cover, joined where starts are neighbours."""
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []
    return [(int(r[0]), int(r[-1]) + LENGTH) for r in runs]


def index_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of segments, sorted by key, that also occur in another one of their key.

    Whole keys share an index until it holds ``INDEX_STRINGS`` strings.
    Strings that stand for several equal segments only serve to match others."""

    def matches(rows: list[dict]) -> pa.RecordBatch:
        found = repeated_windows([r["data"] for r in rows], np.array([r["n"] > 1 for r in rows]))
        ranges = [(r["doc_id"], r["text_key"], r["first"] + a, r["first"] + b)
                  for r, starts in zip(rows, found) if r["n"] == 1 for a, b in as_ranges(starts)]
        columns = list(zip(*ranges)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "text_key", "begin", "end"])

    waiting: list[dict] = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, same_key in groupby(rows, key=lambda r: r["key"]):
        group = list(same_key)
        if waiting and len(waiting) + len(group) > INDEX_STRINGS:
            yield matches(waiting)
            waiting = []
        waiting += group
    if waiting:
        yield matches(waiting)


def window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window of each segment with the hash of its bytes."""
    for batch in batches:
        for part in slices(batch, "data", 1 << 18):
            data, starts = joined_bytes(part.column("data"))
            windows = np.diff(starts) - LENGTH + 1
            owner = np.repeat(np.arange(len(windows)), windows)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            where = starts[owner] + at
            hashes = RollingHash(data)(where, where + LENGTH).view(np.int64)
            begin = (part.column("first").to_numpy()[owner] + at).astype(np.int32)
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(rows) for c in ("doc_id", "text_key", "n")), pa.array(begin), pa.array(hashes)],
                names=["doc_id", "text_key", "n", "begin", "hash"])


def repeated_ranges(docs: DataFrame, indexed_segments: int = INDEXED_SEGMENTS) -> DataFrame:
    """``doc_id, text_key, begin, end`` of byte ranges that together cover every
    200-byte string that starts more than once in ``docs`` (with ``text_key``)."""
    folder = f"{shared_dir(docs.sparkSession)}/segments-{uuid4().hex}"
    segments = materialize(find_segments(docs), f"{folder}/all")
    keys = segments.groupBy("key").agg(F.count(F.lit(1)).alias("uses"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    alike = (F.col("low") == F.col("high")).alias("alike")
    shared = segments.join(keys.where("uses > 1").select("key", alike), "key")
    shared = materialize(shared, f"{folder}/shared")
    end = (F.col("first") + F.col("windows") + F.lit(LENGTH - 1)).alias("end")
    ranges = ["doc_id", "text_key", F.col("first").alias("begin"), end]
    copies = shared.where("alike").select(*ranges)

    mixed = shared.where("not alike").select("doc_id", "text_key", "first", "windows", "key", "whole")
    place = F.struct("doc_id", "text_key", "first", "windows")
    distinct = mixed.groupBy("key", "whole").agg(F.count(F.lit(1)).cast("int").alias("n"), F.min(place).alias("at"))
    copied = mixed.join(distinct.where("n > 1").select("key", "whole"), ["key", "whole"]).select(*ranges)

    crowds = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("strings"))
    placed = distinct.join(crowds, "key").select("at.*", "key", "n", "strings")

    def strings(which: str) -> DataFrame:
        wanted = placed.where(which).groupBy("doc_id", "text_key").agg(
            F.collect_list(F.struct("first", "windows", "key", "n")).alias("parts"))
        return cut_out(docs, wanted)

    few = strings(f"strings <= {indexed_segments}")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed = few.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(
        index_matches, "doc_id long, text_key long, begin int, end int")

    windows = strings(f"strings > {indexed_segments}").mapInArrow(
        window_hashes, "doc_id long, text_key long, n int, begin int, hash long")
    twice = windows.groupBy("hash").agg(F.sum("n").alias("uses")).where("uses > 1").select("hash")
    counted = windows.where("n = 1").join(twice, "hash").select(
        "doc_id", "text_key", "begin", (F.col("begin") + F.lit(LENGTH)).alias("end"))
    return copies.union(copied).union(indexed).union(counted)


def without_ranges(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """The bytes outside the ranges, how many lie inside, and in how many runs."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, ends, -1)
    covered = np.cumsum(edges[:-1]) > 0
    runs = int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[:1].sum())
    return data[~covered].tobytes(), int(covered.sum()), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept``, the UTF-8 bytes that no repeated 200-byte string covers.

    Null texts count as empty and texts under 200 bytes stay whole.  A row that
    repeats another one, id and text, is a copy like any other: both lose all."""
    keyed = docs.select("doc_id", text_key().alias("text_key"), "text")
    marks = repeated_ranges(keyed).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, starts = joined_bytes(part.column("text"))
                ranges = part.column("ranges")
                rows = []
                for i, (a, b) in enumerate(zip(starts, starts[1:])):
                    if ranges[i].is_valid:
                        begins, ends = (x.to_numpy() for x in ranges[i].values.flatten())
                        rows.append((b - a, *without_ranges(data[a:b], begins, ends)))
                    else:
                        rows.append((b - a, data[a:b].tobytes(), 0, 0))
                n, kept, removed, spans = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, removed, spans)), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = keyed.join(marks, same_document(keyed, marks), "left").select(keyed["doc_id"], "text", "ranges")
    return marked.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what is left."""
    return remove_repeats(documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
