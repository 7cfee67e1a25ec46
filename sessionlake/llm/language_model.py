"""Scores of texts under an n-gram model with the counts of all words, pairs and triples.

Texts are handled in blocks.  A block sends each of its distinct n-grams once to the task that
counts it, and gets the count over all training texts back.  So every n-gram travels once
for training and scoring together, whatever the size of the model, and no task holds more
of the model than its share.

An n-gram's count, less one, is its share of its context's occurrences.  What these
discounts and the n-grams seen once leave, which is one for each distinct word behind the
context, goes to all words in proportion to their probability under the next shorter context.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.scratch import Scratch
from sessionlake.llm.words import U64, chunks, find_words, mix, word_hash

END = U64(word_hash("\n"))  # ends every text; no word has this hash, for none holds a line break
ORDER = 3  # words of the longest n-grams
HELD = 8 << 20  # bytes of the texts of a block, about
PART_BLOCKS = 2  # blocks that go to a task for their scores, about
BUCKET = 2_000_000  # n-grams that are counted together, about
HEAD_WORDS = 1_000_000  # the same for single words, which are at the head of the n-grams
BITS = 56  # of the key that names a longer n-gram
CONTEXT_BITS = {2: 32, 3: 36}  # those of them that name its context, by length
MESSAGE = "length int, bucket long, block long, grams binary, n binary, words long"


def tokens(chunk) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a chunk with an end behind each text, and where each text begins."""
    words = find_words(chunk)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _context(grams: np.ndarray) -> np.ndarray:
    """What n-grams are called as contexts of longer ones; evenly spread."""
    return mix(grams + U64(1))


def _name(context: np.ndarray, length: int) -> np.ndarray:
    """The bits of a context that n-grams of this length keep."""
    rest = U64(64 - CONTEXT_BITS[length])
    return context >> rest << rest


def ngrams(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Keys of the n-grams of this length that end at each token.

    The upper bits of a key name its context.  A text's first word has an end before it and
    no longer context, for which 0 stands.
    """
    grams = hashes
    for k in range(2, length + 1):
        context = np.roll(grams, 1)
        if k > 2:
            context[first[:-1]] = 0
        own, rest = _context(context), U64(BITS - CONTEXT_BITS[k])
        grams = (own >> U64(64 - CONTEXT_BITS[k]) << rest) | (mix(own ^ hashes) & ((U64(1) << rest) - U64(1)))
    return grams


def _packed(values: np.ndarray, kind: str) -> bytes:
    """Numbers compressed with their bytes laid out by place, as the leading ones are mostly zeros."""
    return zlib.compress(values.astype(kind).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpacked(data: pa.Scalar, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zlib.decompress(data.as_buffer()), np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["length", "bucket", "block", "grams", "n", "words"])


def _in_buckets(context: np.ndarray, buckets: int) -> np.ndarray:
    return (context >> U64(32)) * U64(buckets) >> U64(32)


def _begins(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]]) if len(sorted_values) else np.zeros(0, np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    begin = _begins(keys)
    return keys[begin], np.add.reduceat(counts, begin) if len(begin) else counts


def _as_blocks(batches):
    """Texts by block: the block's distinct words, frequent ones first, and the place of each token's word among them."""
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        start, held, parts = 0, 0, []
        for chunk in chunks(batch.column(2), min(HELD, 1 << 20)):
            parts.append(tokens(chunk))
            held += len(chunk.data)
            if held < HELD and chunk.stop < batch.num_rows:
                continue
            hashes, size = np.concatenate([own for own, _ in parts]), np.concatenate([np.diff(first) for _, first in parts])
            rows = slice(start, chunk.stop)
            start, held, parts = chunk.stop, 0, []
            words, which, n = np.unique(hashes, return_inverse=True, return_counts=True)
            order = np.argsort(-n)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            held_out = batch.column(1)[rows]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(held_out)], pa.int32()), c) for c in (batch.column(0)[rows], held_out, pa.array(size))]
            trained = int(size[~held_out.to_numpy(zero_copy_only=False)].sum())
            packed = [words[order].tobytes(), _packed(rank[which], "<u4")]
            numbers = [pa.array([x], pa.int64()) for x in (block, len(hashes), len(words), trained)]
            yield pa.RecordBatch.from_arrays([*numbers, *lists, *[pa.array([p], pa.binary()) for p in packed]], ["block", "size", "distinct", "trained", "ids", "held_out", "n_tokens", "words", "places"])
            block += 1


class Block(NamedTuple):
    hashes: np.ndarray  # of all tokens
    first: np.ndarray  # where each text begins
    held_out: np.ndarray


def _block(row: dict[str, pa.Scalar]) -> Block:
    words = np.frombuffer(row["words"].as_buffer(), U64)
    first = np.r_[0, np.cumsum(row["n_tokens"].values.to_numpy())]
    return Block(words[_unpacked(row["places"], "<u4")], first, row["held_out"].values.to_numpy(zero_copy_only=False))


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of sorted keys by bucket, and their buckets in that order."""
    bucket = _in_buckets(_context(keys), buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def _asked(batches, length: int, buckets: int):
    """The distinct n-grams of each block by bucket, as differences of sorted keys, with their counts in its training texts."""
    for batch in batches:
        for k in range(batch.num_rows):
            block = _block({name: batch.column(name)[k] for name in ("words", "places", "n_tokens", "held_out")})
            keys, which = np.unique(ngrams(block.hashes, block.first, length), return_inverse=True)
            n = np.bincount(which, np.repeat(~block.held_out, np.diff(block.first)), len(keys))
            order, bucket = _dealt(keys, buckets)
            begin = _begins(bucket)
            parts = zip(bucket[begin].tolist(), np.split(keys[order], begin[1:]), np.split(n[order], begin[1:]), strict=True)
            number = batch.column("block")[k].as_py()
            yield _messages([(length, b, number, _packed(np.diff(own, prepend=U64(0)), "<u8"), _packed(many, "<u4"), 0) for b, own, many in parts])


def _answered(table: pa.Table, length: int, shorter: int) -> pa.Table:
    """Count the n-grams of a bucket.

    Each block gets the counts of those that it asked for, and the numbers of distinct words behind them.
    That number is an n-gram's own count less all further occurrences of the repeated n-grams
    that it begins.  Those came from the buckets of longer n-grams, without a block; the buckets of
    ``shorter`` ones get the same from here.
    """
    blocks = table.column("block").to_pylist()
    sent = [(b, np.cumsum(_unpacked(g, "<u8"), dtype=U64), n) for b, g, n in zip(blocks, table.column("grams"), table.column("n"), strict=True)]
    asked = [(b, keys, _unpacked(n, "<u4")) for b, keys, n in sent if b is not None]
    if not asked:
        return pa.Table.from_batches([_messages([])])
    keys, which = np.unique(np.concatenate([own for _, own, _ in asked]), return_inverse=True)
    n = np.bincount(which, np.concatenate([many for *_, many in asked]), len(keys)).astype(np.int64)
    behind = np.zeros(len(keys), np.int64)
    longer = [(names, _unpacked(many, "<u8").astype(np.int64)) for b, names, many in sent if b is None]
    if longer:
        names, further = _summed(*map(np.concatenate, zip(*longer, strict=True)))
        own = _name(_context(keys), length + 1)
        place = np.minimum(np.searchsorted(names, own), len(names) - 1)
        behind = np.where(names[place] == own, np.maximum(n - further[place], 0), 0)

    rows, end = [], np.cumsum([len(own) for _, own, _ in asked])
    known = n if length == 1 else np.where(n > 1, n, 0)
    bucket = table.column("bucket")[0].as_py()
    for (block, *_), own in zip(asked, np.split(which, end[:-1]), strict=True):
        rows.append((length, bucket, block, *[_packed(x[own], "<u8") for x in (behind, known)], 0))
    rows[0] = (*rows[0][:-1], int((n > 0).sum()))
    if length > 1 and (n > 1).any():
        names = keys[n > 1] >> U64(BITS - CONTEXT_BITS[length]) << U64(64 - CONTEXT_BITS[length])
        names, further = _summed(names, n[n > 1] - 1)
        to = _in_buckets(names, shorter)
        begin = _begins(to)
        for b, own, many in zip(to[begin].tolist(), np.split(names, begin[1:]), np.split(further, begin[1:]), strict=True):
            rows.append((length - 1, b, None, _packed(np.diff(own, prepend=U64(0)), "<u8"), _packed(many, "<u8"), 0))
    return pa.Table.from_batches([_messages(rows)])


def _counter(length: int, shorter: int) -> Callable[[pa.Table], pa.Table]:
    return lambda table: _answered(table, length, shorter)


def _counts(block: Block, answers: pa.Table, length: int, buckets: int) -> Iterator[np.ndarray]:
    """For the n-gram that ends at each token: the number of distinct words behind it, and its count."""
    keys, which = np.unique(ngrams(block.hashes, block.first, length), return_inverse=True)
    order, _ = _dealt(keys, buckets)
    mine = np.flatnonzero(answers.column("length").to_numpy() == length)
    mine = mine[np.argsort(answers.column("bucket").to_numpy()[mine])].tolist()
    for name in ("grams", "n"):
        column, values = answers.column(name), np.empty(len(keys))
        values[order] = np.concatenate([_unpacked(column[k], "<u8") for k in mine])
        yield values[which]


def log_probabilities(n: list[np.ndarray], behind: list[np.ndarray], first: np.ndarray, total: float) -> np.ndarray:
    """The log10 probability of each token."""
    p = (n[0] + 1) / total
    for k in range(1, ORDER):
        context, kinds = np.roll(n[k - 1], 1), np.roll(behind[k - 1], 1)
        if k > 1:
            context[first[:-1]] = 0
        known = (context > 0) & (kinds > 0)
        own = np.maximum(n[k][known] - 1, 0)
        p[known] = (own + kinds[known] * p[known]) / np.maximum(context[known], own + kinds[known])
    return np.log10(np.minimum(p, 1))


def _scored(texts: pa.Table, answers: pa.Table, buckets: dict[int, int], total: float, names: list[str]) -> pa.Table:
    """A row for each text of a block."""
    row = {name: texts.column(name)[0] for name in texts.column_names}
    block = _block(row)
    behind, n = zip(*[_counts(block, answers, k, buckets[k]) for k in range(1, ORDER + 1)], strict=True)
    many = len(block.first) - 1
    text = np.repeat(np.arange(many), np.diff(block.first))
    sums = [np.bincount(text, x, many) for x in (n[0] > 0, np.log10((n[0] + 1) / total), log_probabilities(n, behind, block.first, total))]
    return pa.table([row["ids"].values, row["held_out"].values, row["n_tokens"].values, sums[0].astype(np.int64), *sums[1:]], names)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts under a model of those that are not held out.

    Tokens are runs of anything but white space, A-Z taken as a-z, and an end behind each
    text.  A null text has only its end.

    Returns one row for each row of ``docs``: id, held_out, n_tokens, n_known (tokens that
    occur in training texts), train_tokens, base_score (single words with one added to each
    exact count), score (the model's).
    """
    scratch = Scratch(docs.sparkSession, "model")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    schema = f"block long, size long, distinct long, trained long, ids array<{kind}>, held_out array<boolean>, n_tokens array<long>, words binary, places binary"
    blocks = scratch.store(rows.mapInArrow(_as_blocks, schema))
    many, size, distinct, trained = blocks.agg(F.count("*"), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("size", "distinct", "trained")]).first()

    buckets = {0: 1, 1: distinct // HEAD_WORDS + 1} | {k: size // BUCKET + 1 for k in range(2, ORDER + 1)}
    found, further = [], None
    for length in range(ORDER, 0, -1):
        asked = blocks.mapInArrow(partial(_asked, length=length, buckets=buckets[length]), MESSAGE)
        asked = asked if further is None else asked.unionAll(further)
        answers = scratch.store(asked.groupBy("bucket").applyInArrow(_counter(length, buckets[length - 1]), MESSAGE))
        found.append(answers.where("block is not null"))
        further = answers.where("block is null")
    vocabulary = found[-1].agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]

    names = [id_col, "held_out", "n_tokens", "n_known", "base_score", "score"]
    parts = many // PART_BLOCKS + 1
    texts = blocks.select("block", "ids", "held_out", "n_tokens", "words", "places").repartition(parts, "block").groupBy("block")
    answers = found[0].unionAll(found[1]).unionAll(found[2]).repartition(parts, "block").groupBy("block")
    score = lambda own, counts: _scored(own, counts, buckets, float(trained + vocabulary + 1), names)
    scored = texts.cogroup(answers).applyInArrow(score, f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    out = scratch.store(scored.select(*names[:4], F.lit(trained).cast("long").alias("train_tokens"), *names[4:]))
    scratch.clear(keep=1)
    return out
