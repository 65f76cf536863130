"""SentencePiece encoding and decoding through a table of distinct words.

The vocabulary has no piece with a whitespace marker after another character,
so no merge crosses the start of a marked word.  Each task therefore segments
every distinct marked word of a slice of documents once and puts the ids back
by position, which gives exactly the library's ids for the whole text.  The
word table stays inside the task: a global one would grow with the corpus and
could be neither broadcast nor joined without shuffling every word.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgate.llm.common import documents, hex_digest, map_texts

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default the 32k one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class WordTable:
    """Encodes lists of texts, each distinct marked word once."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        vocabulary = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(MARK in p.lstrip(MARK) for p in vocabulary) or self.model.encode("a  b") == self.model.encode("a b"):
            raise ValueError("pieces of this model cross word starts, or it drops repeated spaces")

    def segment(self, texts: list[str]) -> tuple[pa.DictionaryArray, list[list[int]], np.ndarray]:
        """The texts' words as codes into distinct words, those words' ids, and
        where each text starts among the codes."""
        marked = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(m) for m in marked])])
        words = pa.array(chain.from_iterable(marked), pa.string()).dictionary_encode()
        # The library puts one marker before whatever it encodes.
        ids = self.model.encode([w[1:] for w in words.dictionary.to_pylist()], num_threads=1)
        lone = [self.model.piece_to_id(MARK)]
        return words, [i or lone for i in ids], starts

    def encode(self, texts: list[str]) -> pa.ListArray:
        words, ids, starts = self.segment(texts)
        return self._by_text(pa.array(ids, pa.list_(pa.int32())), words, starts)

    def encode_decode(self, texts: list[str]) -> list[pa.Array]:
        words, ids, starts = self.segment(texts)
        decoded = pa.array([" " + t for t in self.model.decode(ids)] if ids else [], pa.string())
        parts = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), decoded.take(words.indices))
        # The first word's marker is the one that encoding added.
        whole = pc.utf8_slice_codeunits(pc.binary_join(parts, ""), 1)
        return [self._by_text(pa.array(ids, pa.list_(pa.int32())), words, starts), whole]

    @staticmethod
    def _by_text(table: pa.ListArray, words: pa.DictionaryArray, starts: np.ndarray) -> pa.ListArray:
        found = table.take(words.indices)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(found).to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(ends[starts], pa.int32()), found.flatten())


def encode_documents(docs: DataFrame, keep: list[str] | None = None, model: bytes | None = None) -> DataFrame:
    """``docs`` with ``ids`` (array of int) and ``decoded`` (string) of each text.

    ``keep`` names the columns to carry along, all by default.  Null and empty
    texts have no ids and decode to the empty string; every input row gives one
    row.  Existing columns named ``ids`` or ``decoded`` are replaced.
    """
    model = model or model_bytes()
    return map_texts(
        docs,
        docs.columns if keep is None else keep,
        lambda: WordTable(model).encode_decode,
        [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())],
    )


def sentencepiece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    coded = encode_documents(documents(spark, sf_dir), keep=["doc_id"])
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        hex_digest(F.col("decoded")).alias("decoded_sha256"),
    )
