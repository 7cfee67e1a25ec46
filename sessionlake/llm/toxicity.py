"""Toxic documents, by a learned lexicon that also catches misspelled terms.

Word stems that occur in toxic documents only, each time among other words, form a
trie.  A Levenshtein automaton runs through it: its states are the trie nodes that a
word's letters reach with few edits, so one pass over a word finds every stem it
begins with, misspelled or not.  What stands around a hit tells abuse from quotation,
and a small logistic model weighs the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.words import LOWER, NOT_ALPHANUMERIC, chunks, find_words

SAMPLE = 3000  # labelled documents of each label that the model learns from
STEMS = 5000  # most stems of the lexicon
CHANCE = 1e-8  # accepted chance that an ordinary stem seems toxic; there are millions to choose from
SHORTEST, LONGEST = 4, 10  # letters of a stem
FUZZY_FROM = 5  # letters from which a stem may be misspelled by one edit
WINDOW = 80  # bytes on either side in which quotation marks count
QUOTES = '"“”„«»'


class Lexicon:
    """The automaton of all words that begin with a stem, up to one edit."""

    def __init__(self, stems: dict[str, int]):
        """``stems`` maps each stem to the edits it allows."""
        self.children: list[dict[str, int]] = [{}]
        self.allowed: list[int] = [-1]
        self.stem: dict[int, str] = {}
        for stem, edits in stems.items():
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                node = self.children[node][letter]
            self.allowed[node] = edits
            self.stem[node] = stem
        self.most = max(stems.values(), default=0)
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})
        self.found: dict[bytes, tuple[int, str]] = {}
        self.open: dict[int, bool] = {}

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the nodes that letters missing from the word lead to; keep the fewest edits of each."""
        best: dict[int, int] = {}
        todo = list(states)
        while todo:
            node, edits = todo.pop()
            if edits > self.most or best.get(node, self.most + 1) <= edits:
                continue
            best[node] = edits
            todo += [(child, edits + 1) for child in self.children[node].values()]
        return frozenset(best.items())

    def step(self, states: frozenset, letter: str) -> frozenset:
        key = (states, letter)
        if key not in self.steps:
            after = set()
            for node, edits in states:
                after.add((node, edits + 1))
                after.update((child, edits + (own != letter)) for own, child in self.children[node].items())
            self.steps[key] = self._closed(after)
        return self.steps[key]

    def accepts(self, states: frozenset) -> tuple[int, str]:
        """The edits and the name of the best stem that these states complete, or (9, "")."""
        return min(((edits, self.stem[node]) for node, edits in states if edits <= self.allowed[node]), default=(9, ""))

    def look_up(self, word: bytes) -> tuple[int, str]:
        """The stem nearest to a beginning of the word and the edits between them, or (9, "")."""
        if word not in self.found:
            states, best = self.start, (9, "")
            for letter in word.decode(errors="replace").lower()[: LONGEST + 1]:
                states = self.step(states, letter)
                best = min(best, self.accepts(states))
                if best[0] == 0 or not states:
                    break
            if len(self.found) > 1_000_000:
                self.found.clear()
            self.found[word] = best
        return self.found[word]

    def may_begin(self, code: int) -> bool:
        """Whether a word with these four first bytes can reach a stem."""
        if code not in self.open:
            states = self.start
            good = False
            for letter in code.to_bytes(4, "big").rstrip(b"\0").decode(errors="ignore").lower():
                states = self.step(states, letter)
                good = good or self.accepts(states)[0] < 9
            self.open[code] = good or bool(states)
        return self.open[code]


def term_hits(chunk, lexicon: Lexicon) -> Iterator[tuple[int, int, str, bool]]:
    """Terms of the lexicon in a chunk: text, edits, stem, and whether quotation marks enclose it."""
    words = find_words(chunk, NOT_ALPHANUMERIC)
    if not len(words.starts) or not lexicon.stem:
        return
    padded = np.r_[LOWER[chunk.data], np.zeros(4, np.uint8)]
    size = words.ends - words.starts
    code = np.zeros(len(size), np.int64)
    for k in range(4):
        code = code << 8 | np.where(size > k, padded[words.starts + k], 0)
    codes, which = np.unique(code, return_inverse=True)
    good = np.array([lexicon.may_begin(c) for c in codes.tolist()])
    data = chunk.data.tobytes()
    for k in np.flatnonzero(good[which]).tolist():
        start, end = int(words.starts[k]), int(words.ends[k])
        edits, stem = lexicon.look_up(data[start:end])
        if stem:
            text = int(np.searchsorted(words.first, k, "right")) - 1
            low, high = int(chunk.offsets[text]), int(chunk.offsets[text + 1])
            before = data[max(low, start - WINDOW) : start].decode(errors="ignore")
            after = data[end : min(high, end + WINDOW)].decode(errors="ignore")
            yield text, edits, stem, sum(map(before.count, QUOTES)) % 2 == 1 and any(q in after for q in QUOTES)


def _features(counts: np.ndarray) -> np.ndarray:
    return np.c_[np.ones(len(counts)), np.log1p(counts)]


def _scored(batches, shared):
    stems, weights = shared.value
    lexicon = Lexicon(stems)
    for batch in batches:
        counts = np.zeros((batch.num_rows, 3))
        for chunk in chunks(batch.column(1)):
            for text, edits, _, quoted in term_hits(chunk, lexicon):
                counts[chunk.start + text, 2 if quoted else edits] += 1
        score = 1 / (1 + np.exp(-_features(counts) @ weights))
        columns = [batch.column(0), pa.array(score), *(pa.array(c.astype(np.int64)) for c in counts.T)]
        yield pa.RecordBatch.from_arrays(columns, [batch.schema.names[0], "score", "n_plain", "n_misspelled", "n_quoted"])


def _misspelled(batches, stems: dict[str, int]):
    """The stems that each text seems to misspell."""
    lexicon = Lexicon(stems)
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            hits = {(text, stem) for text, edits, stem, _ in term_hits(chunk, lexicon) if edits}
            yield pa.RecordBatch.from_arrays([pa.array([stem for _, stem in hits], pa.string())], ["stem"])


def learn_stems(sample: DataFrame) -> dict[str, int]:
    """Stems that mark toxic texts, from a sample (text, toxic) of bounded size.

    A stem counts once for each different word before it, so that copies of one
    document do not turn their rare words into terms.  It must do so often enough that
    chance does not explain why clean texts lack it.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    rows = sample.select("toxic", words.alias("w")).select("toxic", F.explode(F.arrays_zip("w", F.concat(F.array(F.lit("")), "w").alias("before"))).alias("x"))
    rows = rows.where(F.length("x.w") >= SHORTEST).select("toxic", "x.w", F.pmod(F.xxhash64("x.before"), F.lit(64)).cast("int").alias("before"))
    starts = F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length("w"), F.lit(LONGEST))), lambda n: F.substring("w", F.lit(1), n))
    bit = F.when(F.col("toxic") == 1, F.expr("shiftleft(1L, before)")).otherwise(F.lit(0).cast("long"))
    stems = rows.select("toxic", bit.alias("bit"), F.explode(starts).alias("stem")).groupBy("stem")
    stems = stems.agg(F.bit_count(F.bit_or("bit")).alias("places"), F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    # By chance, a stem lies k times in toxic texts only with probability share ** k.
    toxic, total = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == total:
        return {}
    least = min(60.0, np.log(CHANCE) / np.log(toxic / total))
    found = stems.where((F.col("places") >= least) & (F.col("toxic") >= 50 * F.col("clean"))).orderBy(F.desc("toxic"), "stem").limit(STEMS).collect()
    often = {r.stem: r.toxic for r in found}
    kept: dict[str, int] = {}
    for stem in sorted(often, key=len):
        if not any(stem[:k] in kept for k in range(SHORTEST, len(stem))):
            # Lengthen the stem as long as nearly all its words go on alike.
            while longer := [s for s in often if len(s) == len(stem) + 1 and s.startswith(stem) and often[s] >= 0.9 * often[stem]]:
                stem = longer[0]
            kept[stem] = 0
    return kept


def fit_weights(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held near a sensible start."""
    start, hold = np.array([-3.0, 4.0, 2.0, 0.5]), np.array([0.1, 1.0, 1.0, 1.0])
    x, weights = _features(counts), start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - p) - hold * (weights - start)
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), slope)
    return weights


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", row_col: str | None = None
) -> DataFrame:
    """How likely each document is toxic, learning from the labelled ones in ``labels``.

    ``labels`` (id, 0 or 1) holds only rows to learn from; at most ``SAMPLE`` documents of
    each label are used, drawn by a hash of the id.  Nothing but texts and these labels
    enters the score.

    Returns one row for each row of ``docs``: id, score (0 to 1), n_plain, n_misspelled and
    n_quoted (terms found).  With ``row_col``, that column names the rows instead of the id,
    which then only finds the labels.  Null and empty texts score as texts without terms.  Without
    toxic examples no document is toxic.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").distinct()
    order = F.xxhash64("id")
    ids = [known.where(F.col("toxic") == k).orderBy(order, "id").limit(SAMPLE) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(ids[0].unionAll(ids[1])), "id").select("text", "toxic").persist()
    stems = learn_stems(sample)

    def run(rows: DataFrame, column: str, stems: dict[str, int], weights: np.ndarray) -> DataFrame:
        shared = spark.sparkContext.broadcast((stems, weights))
        kind = dict(rows.dtypes)[column]
        return rows.select(column, "text").mapInArrow(partial(_scored, shared=shared), f"`{column}` {kind}, score double, n_plain long, n_misspelled long, n_quoted long")

    # Longer stems may be misspelled, but for those that clean texts come near to.
    fuzzy = {stem: int(len(stem) >= FUZZY_FROM) for stem in stems}
    near = sample.where("toxic = 0").select("text").mapInArrow(partial(_misspelled, stems=fuzzy), "stem string")
    for (stem,) in near.groupBy("stem").count().where(F.col("count") > SAMPLE / 1000).select("stem").collect():
        fuzzy[stem] = 0
    rows = run(sample, "toxic", fuzzy, np.zeros(4)).select("toxic", "n_plain", "n_misspelled", "n_quoted").collect()
    table = np.array(rows, dtype=float).reshape(-1, 4)
    weights = fit_weights(table[:, 1:], table[:, 0])
    sample.unpersist()
    named = row_col or id_col
    return run(docs.select(F.col(named).alias("id"), F.col(text_col).alias("text")), "id", fuzzy, weights).withColumnRenamed("id", named)
