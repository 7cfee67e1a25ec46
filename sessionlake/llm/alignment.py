"""Tokens of two vocabularies side by side: which runs of the one cover which runs of the other.

Both tokenisations cut a text's bytes into pieces.  Where both cut, a group ends.  These
cuts are found by divide and conquer: the search starts near the middle of an interval,
looks each candidate up among the other vocabulary's ends by bisection, and goes on in
both halves; an interval without a common cut is one group.  All intervals of many texts
take each step at once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlake.llm.scratch import Scratch, broadcast_small
from sessionlake.llm.words import chunks

# How byte-level vocabularies of this kind cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast library runs out of stack on longer runs of white space.
LONG_SPACE = re.compile(r"\s{1000}")
# At most so many pairs can have this share of all links.  They are sent to every task; rarer ones are joined.
FREQUENT_PAIRS = 1_000_000


def byte_signs() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else the next free one."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteVocabulary:
    """A byte-level vocabulary file of the ``tokenizers`` library; strings of special tokens are plain text."""

    def __init__(self, file: bytes):
        model, signs = json.loads(file)["model"], byte_signs()
        self.pieces: dict[int, bytes] = {i: bytes(map(signs.get, token)) for token, i in model["vocab"].items() if set(token) <= signs.keys()}
        merged = [model["vocab"]["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary does not number its tokens in the order of their merges")
        learned = set(merged) | {i for i, piece in self.pieces.items() if len(piece) == 1}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={p: i for i, p in self.pieces.items() if i in learned}, special_tokens={})
        self.file = file

    @cached_property
    def slow(self) -> Tokenizer:
        """Takes much memory, and few texts need it."""
        slow = Tokenizer.from_str(self.file.decode())
        slow.encode_special_tokens = True
        return slow

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.slow.encode(f" {text}", add_special_tokens=False).ids if LONG_SPACE.search(text) else self.fast.encode_ordinary(f" {text}")
            for text in texts
        ]


class PieceVocabulary:
    """A model file of the ``sentencepiece`` library, which puts a space before each text by itself."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = {
            i: bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        }

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Tokens(NamedTuple):
    """The tokens of many texts in a row: ids, where each ends in the bytes of all texts, and each text's first."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def common_cuts(a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Indices of the ends ``a`` that are also in ``b``; both ascend.  ``first`` has where each text begins in ``a``.

    The last end of a text is a cut, as both vocabularies cover all its bytes.
    """
    cut = np.zeros(len(a), dtype=bool)
    cut[first[1:][np.diff(first) > 0] - 1] = True
    low, high = first[:-1], np.maximum(first[1:] - 1, first[:-1])
    tried = np.zeros(len(low), np.int64)
    while True:
        open_ = tried < 2 * (high - low)
        low, high, tried = low[open_], high[open_], tried[open_]
        if not len(low):
            return np.flatnonzero(cut)
        # The middle, then the places around it at growing distance to either side.
        at = (low + high) // 2 + np.where(tried % 2, -1, 1) * ((tried + 1) // 2)
        inside = (at >= low) & (at < high)
        ends = a[np.where(inside, at, 0)]
        found = inside & (b[np.minimum(np.searchsorted(b, ends), len(b) - 1)] == ends)
        cut[at[found]] = True
        low, high = np.r_[low[~found], low[found], at[found] + 1], np.r_[high[~found], at[found], high[found]]
        tried = np.r_[tried[~found] + 1, np.zeros(2 * found.sum(), np.int64)]


def _tokens(ids: list[list[int]], lengths: np.ndarray) -> Tokens:
    flat = np.fromiter((i for own in ids for i in own), np.int64)
    return Tokens(flat, np.cumsum(lengths[flat]), np.r_[0, np.cumsum([len(own) for own in ids])].astype(np.int64))


def _groups(a: list[str], b: list[str], a_ends: list[int], b_ends: list[int]) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group's tokens, in order."""
    places = zip([0, *a_ends], a_ends, [0, *b_ends], b_ends, strict=False)
    return ";".join([f"{a[i] if j == i + 1 else ','.join(a[i:j])}|{b[k] if m == k + 1 else ','.join(b[k:m])}" for i, j, k, m in places])


def _aligned(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    left, right = (kind(file) for kind, file in zip((ByteVocabulary, PieceVocabulary), shared.value, strict=True))
    sizes = [np.array([len(v.pieces.get(i, b"")) for i in range(max(v.pieces) + 1)]) for v in (left, right)]
    names = [list(map(str, range(len(size)))) for size in sizes]
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            texts = [text or "" for text in batch.column(1)[chunk.start : chunk.stop].to_pylist()]
            both = [left.encode(texts), right.encode(texts)]
            for k, text in enumerate(texts):
                whole = f" {text}".encode()
                if not text or any(b"".join(map(v.pieces.__getitem__, ids[k])) != whole for v, ids in zip((left, right), both, strict=True)):
                    both[0][k] = both[1][k] = []
            a, b = (_tokens(ids, size) for ids, size in zip(both, sizes, strict=True))
            cuts = common_cuts(a.ends, b.ends, a.first)
            met = np.searchsorted(b.ends, a.ends[cuts])
            begin = np.searchsorted(cuts, a.first)
            a_ends, b_ends = (cuts + 1).tolist(), (met + 1).tolist()
            a_names, b_names = ([own[i] for i in tokens.ids.tolist()] for own, tokens in zip(names, (a, b), strict=True))
            groups = []
            for i, j, s, e, t, f in zip(begin, begin[1:], a.first, a.first[1:], b.first, b.first[1:], strict=False):
                groups.append(_groups(a_names[s:e], b_names[t:f], [x - int(s) for x in a_ends[i:j]], [x - int(t) for x in b_ends[i:j]]))
            pairs = pa.StructArray.from_arrays([pa.array(a.ids[cuts], pa.int32()), pa.array(b.ids[met], pa.int32())], ["a", "b"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[chunk.start : chunk.stop], pa.array(np.diff(a.first)), pa.array(np.diff(b.first)), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pairs)],
                [batch.schema.names[0], "n_a", "n_b", "groups", "links"],
            )


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of each text under a byte-level (A) and a sentencepiece vocabulary (B), in groups that end together.

    Returns one row for each row of ``docs``: id, n_a, n_b (tokens), groups (text such as
    ``a1,a2|b1;a3|b2,b3``), links (the pairs of token ids, a and b, that end together).  Both
    take the text with a space before it.  A null or empty text has no tokens, nor has one
    that a vocabulary does not give back byte for byte.
    """
    files = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)
    kind = dict(docs.dtypes)[id_col]
    schema = f"`{id_col}` {kind}, n_a long, n_b long, groups string, links array<struct<a: int, b: int>>"
    return docs.select(id_col, F.col(text_col)).mapInArrow(partial(_aligned, shared=shared), schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with numbers in place of its ``links``: how usual they are in all texts.

    Adds n_links, n_best (links whose pair is the most frequent one of its B token, ties
    included) and count_sum (over the links, how often their pair occurs in all texts).
    """
    scratch = Scratch(aligned.sparkSession, "align")
    rows = scratch.store(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = rows.select("row", F.inline("links"))
    counts = scratch.store(links.groupBy("a", "b").count())
    most = broadcast_small(scratch.store(counts.groupBy("b").agg(F.max("count").alias("most"))))
    counts = counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    frequent = F.col("count") >= (counts.agg(F.sum("count")).first()[0] or 0) / FREQUENT_PAIRS
    known = links.join(F.broadcast(counts.where(frequent)), ["a", "b"], "left")
    rare = [F.when(F.col("count").isNull(), F.col(c)).alias(c) for c in ("a", "b")]
    sums = known.groupBy("row", *rare).agg(F.count("*").alias("links"), F.sum("best").alias("best_"), F.sum("count").alias("count_"))
    sums = sums.join(counts.where(~frequent), ["a", "b"], "left").groupBy("row").agg(
        F.sum("links").alias("n_links"),
        F.sum(F.coalesce("best_", F.col("best") * F.col("links"))).alias("n_best"),
        F.sum(F.coalesce("count_", F.col("count") * F.col("links"))).alias("count_sum"),
    )
    sums = scratch.store(sums)
    result = rows.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
    return result
