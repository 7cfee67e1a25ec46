"""Aligned tokens against the tokenizer libraries and a plain walk over both."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from sessionlake.llm.alignment import ByteVocabulary, align_tokens, common_cuts, count_links

BYTES, PIECES = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, row string, a int, links int"
TEXTS = [
    None, "", " ", "Hello world", "  two  spaces\n\nand lines\t", "tokenization of unbelievable words 12345", "한국어 텍스트와 日本語", "x<s>y <|endoftext|> z",
    "emoji 👩‍👩‍👧 and naïve café", "a▁b", " " * 5000 + "far", "\x00\x01", "Hello world", "supercalifragilistic " * 400,
]


def by_hand(text, left, right):
    """Groups and links of a text, walking along the ends of both tokenisations."""
    if not text:
        return "", []
    signs = ByteVocabulary(open(BYTES, "rb").read()).pieces
    a, b = left.encode(f" {text}", add_special_tokens=False).ids, right.encode(text)
    piece = lambda i: bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()
    ends = [np.cumsum([len(f(i)) for i in ids]).tolist() for f, ids in ((signs.get, a), (piece, b))]
    if b"".join(map(piece, b)) != f" {text}".encode():
        return "", []
    groups, links, i, k = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        j, m = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(",".join(map(str, a[i:j])) + "|" + ",".join(map(str, b[k:m])))
        links.append((a[j - 1], b[m - 1]))
        i, k = j, m
    return ";".join(groups), links


def test_groups_and_counts_equal_a_walk(spark):
    left, right = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    left.encode_special_tokens = True
    rows = [*enumerate(TEXTS), (None, TEXTS[3]), (3, TEXTS[5])]
    docs = spark.createDataFrame([(k, t, "r", 1, 2) for k, t in rows], SCHEMA).repartition(3)
    found = [by_hand(text, left, right) for _, text in rows]
    counts = collections.Counter(pair for _, links in found for pair in links)
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = [
        (k, groups, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
        for (k, _), (groups, links) in zip(rows, found, strict=True)
    ]
    aligned = align_tokens(docs, BYTES, PIECES)
    assert {r.doc_id: [tuple(p) for p in r.links] for r in aligned.where("doc_id in (5, 8)").collect()} == {k: found[k][1] for k in (5, 8)}
    out = count_links(aligned).select("doc_id", "groups", "n_links", "n_best", "count_sum")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(want, key=str)


def test_rare_pairs_are_counted_as_frequent_ones(spark, monkeypatch):
    docs = spark.createDataFrame([(k, t, "r", 1, 2) for k, t in enumerate(TEXTS)], SCHEMA)
    aligned = align_tokens(docs, BYTES, PIECES).select("doc_id", "links")
    whole = sorted(map(tuple, count_links(aligned).collect()))
    monkeypatch.setattr("sessionlake.llm.alignment.FREQUENT_PAIRS", 40)
    assert sorted(map(tuple, count_links(aligned).collect())) == whole


def test_the_slow_tokenizer_is_loaded_for_long_white_space_only():
    vocabulary = ByteVocabulary(open(BYTES, "rb").read())
    vocabulary.encode(["Hello world", " " * 999])
    assert "slow" not in vars(vocabulary)
    vocabulary.encode([" " * 1000])
    assert "slow" in vars(vocabulary)


def test_no_documents(spark):
    assert count_links(align_tokens(spark.createDataFrame([], SCHEMA), BYTES, PIECES)).collect() == []


def test_cuts_are_the_common_ends():
    rng = random.Random(8)
    for _ in range(200):
        a, b, first, size = [], [], [0], 0
        for _ in range(rng.randint(1, 5)):
            length = rng.randint(0, 40)
            own = [sorted({*rng.sample(range(1, length), rng.randint(0, length - 1)), length}) if length else [] for _ in range(2)]
            a += [size + x for x in own[0]]
            b += [size + x for x in own[1]]
            size += length
            first.append(len(a))
        cuts = common_cuts(np.array(a, np.int64), np.array(b, np.int64), np.array(first))
        assert [a[k] for k in cuts] == sorted(set(a) & set(b))
