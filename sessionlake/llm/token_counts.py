"""Token counts under a byte-pair vocabulary, by merging many pre-tokens at once.

A text is cut where no piece of the vocabulary reaches across.  The distinct
pre-tokens of a batch lie behind each other as one ragged array of symbols.  In
each step every pre-token merges its pair of the lowest rank; those without a pair
left are done, and their symbols are counted.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm import words
from sessionlake.llm.words import U64

_NONE = np.iinfo(np.int32).max
_SPACE = "▁"  # how pieces write a space
KNOWN = 1_500_000  # counted pre-tokens that a worker remembers


class Merges(NamedTuple):
    """A vocabulary as arrays: symbols by code point, and ranks and results of pairs."""

    symbol: np.ndarray
    pair: np.ndarray
    rank: np.ndarray
    result: np.ndarray
    alone: np.ndarray
    longest: int


def read_merges(model_file: str) -> Merges:
    """Merges of a sentencepiece model of byte-pair kind with byte fallback."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.name != "identity" or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("this model is not a byte-pair model with byte fallback and unchanged text")
    score = {p.piece: p.score for p in model.pieces if p.type == 1}
    if any(_SPACE in p.lstrip(_SPACE) for p in score):
        raise ValueError("a piece of this model reaches across the start of a word")
    names = {p: i for i, p in enumerate(dict.fromkeys([*score, *sorted({c for p in score for c in p})]))}
    order = {s: i for i, s in enumerate(sorted(set(score.values()), reverse=True))}
    rows = sorted(
        (names[p[:k]] << 32 | names[p[k:]], order[s], names[p])
        for p, s in score.items() for k in range(1, len(p)) if p[:k] in names and p[k:] in names
    )
    symbol = np.full(0x110000, -1, np.int32)
    for piece, i in names.items():
        if len(piece) == 1:
            symbol[ord(piece)] = i
    symbol[0x20] = symbol[ord(_SPACE)]
    alone = np.zeros(256, dtype=bool)
    alone[:128] = symbol[:128] < 0
    pair, rank, result = (np.array(x) for x in zip(*rows, strict=True))
    return Merges(symbol, pair, rank.astype(np.int32), result.astype(np.int32), alone, max(map(len, score)))


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and the bytes that each takes."""
    start = np.flatnonzero((data & 0xC0) != 0x80)
    size = np.diff(np.r_[start, len(data)])
    lead = data[start].astype(np.int32)
    point = np.where(size == 1, lead, lead & (0x7F >> size))
    for k in (1, 2, 3):
        more = np.flatnonzero(size > k)
        point[more] = point[more] << 6 | (data[start[more] + k] & 0x3F)
    return point, size


def count_symbols(data: np.ndarray, lengths: np.ndarray, merges: Merges) -> np.ndarray:
    """Tokens of each pre-token; their bytes lie in ``data`` one after the other."""
    point, size = code_points(data)
    ids = merges.symbol[point]
    ends = np.searchsorted(np.cumsum(size), np.cumsum(lengths)) + 1
    own = np.repeat(np.arange(len(lengths)), np.diff(np.r_[0, ends]))
    # A character that the vocabulary lacks becomes one token for each of its bytes.
    tokens = np.bincount(own, weights=np.where(ids < 0, size - 1, 0), minlength=len(lengths)).astype(np.int64)

    def look_up(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        right = np.minimum(at + 1, len(ids) - 1)
        key = ids[at].astype(np.int64) << 32 | ids[right]
        place = np.minimum(np.searchsorted(merges.pair, key), len(merges.pair) - 1)
        good = (merges.pair[place] == key) & (own[at] == own[right]) & (right > at) & (ids[at] >= 0) & (ids[right] >= 0)
        return np.where(good, merges.rank[place], _NONE), merges.result[place]

    rank, result = look_up(np.arange(len(ids)))
    while len(ids):
        begin = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        many = np.diff(np.r_[begin, len(ids)])
        lowest = np.minimum.reduceat(rank, begin)
        done = lowest == _NONE
        tokens[own[begin[done]]] += many[done]
        # Of one pre-token's equal pairs, the first goes, and those too far behind the last for it to reach them.
        at = np.flatnonzero((rank == np.repeat(lowest, many)) & (rank != _NONE))
        near = np.zeros(len(at), dtype=bool)
        near[1:] = (own[at][1:] == own[at][:-1]) & (np.diff(at) <= merges.longest)
        at = at[~near]
        ids[at] = result[at]
        keep = np.repeat(~done, many)
        keep[at + 1] = False
        place = np.cumsum(keep) - 1
        at = place[at]
        ids, own, rank, result = ids[keep], own[keep], rank[keep], result[keep]
        changed = np.unique(np.r_[at, at[at > 0] - 1])
        if len(changed):
            rank[changed], result[changed] = look_up(changed)
    return tokens


class Counter:
    """Counts the tokens of texts and remembers the pre-tokens it has met."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.known, self.tokens = np.zeros(0, U64), np.zeros(0, np.int64)

    def count(self, chunk: words.Chunk) -> np.ndarray:
        lengths = np.diff(chunk.offsets)
        filled = lengths > 0
        # The vocabulary expects a space before a text.
        data = np.insert(chunk.data, chunk.offsets[:-1][filled], 0x20)
        offsets = np.r_[0, np.cumsum(lengths + filled)]
        if not len(data):
            return np.zeros(len(lengths), np.int64)
        alone = self.merges.alone[data]
        alone[data == 0x20] = False
        space = data == 0x20
        begins = ~alone
        # 0x81 may end a written-out space sign, which joins the spaces behind it.
        begins[1:] &= alone[:-1] | space[1:] & ~space[:-1] & (data[:-1] != 0x81)
        begins[offsets[:-1][filled]] = True
        start = np.flatnonzero(begins)
        rest = np.r_[0, np.cumsum(~alone)]
        size = np.diff(np.r_[rest[start], rest[-1]])
        names = words._hashes(data[~alone], size)
        new, first = np.unique(names, return_index=True)
        fresh = ~np.isin(new, self.known, assume_unique=True)
        new, first = new[fresh], first[fresh]
        if len(new):
            take = np.repeat(start[first] - np.cumsum(size[first]) + size[first], size[first]) + np.arange(size[first].sum())
            counted = count_symbols(data[take], size[first], self.merges)
            known, tokens = np.r_[self.known, new], np.r_[self.tokens, counted]
            order = np.argsort(known)
            self.known, self.tokens = known[order], tokens[order]
        each = np.r_[0, np.cumsum(self.tokens[np.searchsorted(self.known, names)])]
        single = np.r_[0, np.cumsum(alone)]
        if len(self.known) > KNOWN:
            self.known, self.tokens = np.zeros(0, U64), np.zeros(0, np.int64)
        return np.diff(each[np.searchsorted(start, offsets)]) + np.diff(single[offsets])


def _counted(batches, shared):
    counter = Counter(shared.value)
    for batch in batches:
        tokens, size = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for chunk in words.chunks(batch.column(1), 4 << 20):
            tokens[chunk.start : chunk.stop] = counter.count(chunk)
            size[chunk.start : chunk.stop] = np.diff(chunk.offsets)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(tokens)], [batch.schema.names[0], "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of whole texts under the vocabulary in ``model_file``.

    Counts are those of the sentencepiece library without begin, end or other added
    tokens; strings of special tokens in a text are ordinary text.  Returns one row
    for each row of ``docs``: id, n_bytes (UTF-8), n_tokens.  A null or empty text
    has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_merges(model_file))
    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, F.col(text_col)).mapInArrow(partial(_counted, shared=shared), f"`{id_col}` {kind}, n_bytes long, n_tokens long")
