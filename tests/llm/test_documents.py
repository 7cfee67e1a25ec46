"""The text operators against brute-force versions, on small rows that hold the odd cases.

All texts, names, addresses and insults here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from sessionlake.llm import decontaminate, jobs, language_model, near_duplicates, repeated_passages, surrogates
from sessionlake.llm.archives import read_archives, write_archives
from sessionlake.llm.decontaminate import find_passages
from sessionlake.llm.exact_duplicates import exact_duplicates
from sessionlake.llm.language_model import score_texts
from sessionlake.llm.mixture import mix_sources
from sessionlake.llm.repeated_passages import remove_repeats
from sessionlake.llm.surrogates import replace_entities
from sessionlake.llm.token_counts import count_tokens
from sessionlake.llm.toxicity import Lexicon, score_toxicity
from sessionlake.sources.fs import scratch_path

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
COLUMNS = "doc_id long, text string, source string, id string, n long"


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Random texts with near and exact copies, shared passages, and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ba", "do", "é", "K", "ri", "sun"]) for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(90)]
    out = [None, "", " \n", "one", "One", "two words", "a b c d", "x" * 900, "ab " * 700]
    for _ in range(40):
        body = [word() for _ in range(rng.randint(5, 260))]
        out.append(" ".join(body))
        if rng.random() < 0.5:
            for _ in range(rng.randint(1, 5)):
                copy = list(body)
                for _ in range(rng.randint(0, 1 + len(body) // 40)):
                    copy[rng.randrange(len(copy))] = word()
                out.append(" ".join(copy))
        if rng.random() < 0.4:
            out.append(" ".join(body[: len(body) // 2] + passage + body[len(body) // 2 :]))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns named like those that the operators use inside."""
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 3}", "x", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("part", [100_000, 3])
def test_near_duplicates_equal_all_pairs(docs, texts, empty, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "LIST_PART", part)
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if x == old else x for x in root]
    got = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {(k, len(s), root[k]) for k, s in enumerate(sets)}
    if part == 3:
        assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeats_equal_a_count_of_all_strings(docs, texts, empty):
    data, size = [(t or "").encode() for t in texts], 200
    seen = collections.Counter(t[k : k + size] for t in data for k in range(len(t) - size + 1))
    for row in remove_repeats(docs, size).collect():
        text = data[row.doc_id]
        gone = {k + i for k in range(len(text) - size + 1) if seen[text[k : k + size]] > 1 for i in range(size)}
        assert bytes(row.kept) == bytes(c for k, c in enumerate(text) if k not in gone)
        assert row.n_bytes == len(text) and sum(s.end - s.start for s in row.spans) == len(gone)
    assert remove_repeats(empty).count() == 0


def test_repeated_starts_on_short_alphabets():
    rng = random.Random(1)
    for size in (3, 9, 40):
        text = bytes(rng.choice(b"ab") for _ in range(500)) + b"a" * 60
        seen = collections.Counter(text[k : k + size] for k in range(len(text) - size + 1))
        got = repeated_passages.repeated_starts(repeated_passages.np.frombuffer(text, "uint8"), size)
        assert got.tolist()[: len(text) - size + 1] == [seen[text[k : k + size]] > 1 for k in range(len(text) - size + 1)]


def test_exact_duplicates_compare_bytes_behind_equal_hashes(docs, texts, empty):
    weak = lambda text: F.substring(F.md5(text), 1, 1)
    groups = collections.defaultdict(list)
    for k, t in enumerate(texts):
        groups[t or ""].append(k)
    for largest in (False, True):
        for row in exact_duplicates(docs, largest, fingerprint=weak).collect():
            own = groups[texts[row.doc_id] or ""]
            keep = max(own) if largest else min(own)
            name = hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
            assert tuple(row) == (row.doc_id, keep, len(own), row.doc_id == keep, name)
    assert exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_passages_equal_a_search_for_every_window(spark, docs, texts, empty, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [(1, " ".join(words(texts[12])[:14])), (2, "One"), (3, None), (4, "..."), (5, "two, WORDS!"), (6, texts[20]), (7, texts[20])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text, pattern)
        for k in range(max(len(w) - 9, len(w) > 0)):
            windows[tuple(w[k : k + 10])].add(str(item))
    for row in find_passages(docs, bench).collect():
        w, hit, found = words(texts[row.doc_id], pattern), set(), set()
        for window, own in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= own
        assert (row.n_words, {i for a, b in row.spans for i in range(a, b)}, row["items"]) == (len(w), hit, sorted(found))
    assert find_passages(empty, bench).count() == 0
    assert find_passages(docs, bench.where("false")).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize("head", [1_000_000, 4])
def test_model_scores(docs, texts, empty, monkeypatch, head):
    monkeypatch.setattr(language_model, "HEAD_WORDS", head)
    tokens = [[*words(t), "\n"] for t in texts]
    seen = collections.Counter(w for k, t in enumerate(tokens) if k % 4 for w in t)
    total = sum(seen.values())
    rows = score_texts(docs, F.col("doc_id") % 4 == 0).collect()
    for row in rows:
        own = tokens[row.doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert row.base_score == pytest.approx(base) and row.train_tokens == total
        assert (row.n_tokens, row.n_known) == (len(own), sum(seen[w] > 0 for w in own))
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)
    assert score_texts(empty, F.lit(False)).count() == 0


def test_model_scores_do_not_depend_on_filter_parts(docs, monkeypatch):
    whole = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 4 == 0).collect()}
    monkeypatch.setattr(language_model, "PART_BLOCKS", 40)
    assert {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 4 == 0).collect()} == pytest.approx(whole)


def test_model_follows_interpolated_counts(docs, texts, monkeypatch):
    """Scores come close to those of exact counts: the filter keeps counts to a seventh, and with many bits makes nothing up."""
    monkeypatch.setattr(language_model, "BITS", 60)
    monkeypatch.setattr(language_model, "BUCKET", 3000)
    monkeypatch.setattr(language_model, "HELD", 2000)
    tokens = [["\n", *words(t), "\n"] for t in texts]
    ending = lambda own, k: [tuple(own[k - n : k + 1]) for n in range(3) if n <= k]
    seen = collections.Counter(g for row, own in enumerate(tokens) if row % 4 for k in range(1, len(own)) for g in ending(own, k))
    behind = collections.defaultdict(set)
    for gram in seen:
        behind[gram[:-1]].add(gram)
    total = sum(n for g, n in seen.items() if len(g) == 1)
    size = total + sum(len(g) == 1 for g in seen) + 1

    def probability(gram):
        if len(gram) == 1:
            return (seen[gram] + 1) / size
        rest, context = probability(gram[1:]), gram[:-1]
        if max((seen[g] for g in behind[context]), default=0) < 2:
            return rest
        return (max(seen[gram] - 1, 0) + len(behind[context]) * rest) / seen[context]

    for row in score_texts(docs, F.col("doc_id") % 4 == 0).collect():
        own = tokens[row.doc_id]
        exact = sum(math.log10(probability(ending(own, k)[-1])) for k in range(1, len(own)))
        assert row.score == pytest.approx(exact, rel=0.03, abs=0.2)


def test_model_reads_texts_as_often_at_any_size(docs, monkeypatch):
    """Intermediate tables do not grow in number with the model, and scores are the same to the last count."""
    stored, store = [], language_model.Scratch.store
    monkeypatch.setattr(language_model.Scratch, "store", lambda self, df, *args: stored.append(df) or store(self, df, *args))
    whole = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 4 == 0).collect()}
    once = len(stored)
    monkeypatch.setattr(language_model, "PART_BLOCKS", 5)
    monkeypatch.setattr(language_model, "BUCKET", 1000)
    assert {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 4 == 0).collect()} == pytest.approx(whole, rel=1e-12)
    assert len(stored) == 2 * once


def test_mix_meets_targets(spark, docs, texts, empty):
    weights = spark.createDataFrame([("s0", 3), ("s1", 1), ("s2", 2), (None, 0)], "source string, weight int")
    rows = mix_sources(docs, weights, share=1.2, most=2.0).collect()
    assert {r.doc_id: r.size for r in rows} == {k: len(words(t)) for k, t in enumerate(texts)}
    taken, target, size = collections.Counter(), {}, {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in target)
    assert target[None] == 0 and sum(target.values()) == pytest.approx(1.2 * sum(size.values()))
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7), weights, share=1.2, most=2.0).collect()))
    assert mix_sources(empty, weights, share=1.5).count() == 0


def test_lexicon_finds_misspelled_stems():
    lexicon = Lexicon({"stupid": 1, "scum": 0})
    found = {w: lexicon.look_up(w.encode()) for w in ("stupid", "stupidity", "stuupid", "stpid", "STUPlD", "scum", "scam", "clean")}
    assert {w: e for w, (e, _) in found.items()} == {"stupid": 0, "stupidity": 0, "stuupid": 1, "stpid": 1, "STUPlD": 1, "scum": 0, "scam": 9, "clean": 9}
    assert lexicon.may_begin(int.from_bytes(b"stpi", "big")) and not lexicon.may_begin(int.from_bytes(b"clea", "big"))


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(2)
    plain = lambda: ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(3, 8))) for _ in range(40)]
    rows = []
    for k in range(600):
        text, toxic = plain(), int(k % 4 == 0)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["zwivel", "quaggo"]) + rng.choice(["", "s", "ish"]))
        rows.append((k, " ".join(text), toxic))
    rows += [(1000, None, None), (1001, "", None), (1002, "zwiivel quagggo zwivvel quago zwivl", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in score_toxicity(frame, frame.where("doc_id % 3 > 0").select("doc_id", "toxic")).collect()}
    assert all((got[k].score >= 0.5) == bool(toxic) for k, _, toxic in rows if toxic is not None)
    assert got[1000].score < 0.5 and got[1001].score < 0.5 and got[1002].n_misspelled == 5
    assert score_toxicity(empty, frame.where("false").select("doc_id", "toxic")).count() == 0


def test_surrogates(spark, docs, texts, empty):
    rows = [(1, "Write to jo.doe@mail.test or call +1 (988) 555-2485; Frau Anna Berg"), (2, "jo.doe@mail.test, 10.20.30.40 and jo.doa@mail.test"), (3, None), (4, "Version 2.0, 1999")]
    out = {r.doc_id: r for r in replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    mail = re.findall(r"\S+@example\.org", out[2].text)
    assert mail[0].rstrip(",") in out[1].text and len(set(mail)) == 2 and "jo.do" not in out[1].text + out[2].text
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}; Frau \w+na \w+$", out[1].text) and "555-2485" not in out[1].text
    assert out[1].kinds == ["email", "phone", "woman"] and out[3].text is None and out[4].text == rows[3][1]
    assert all(r.text == texts[r.doc_id] for r in replace_entities(docs, "k").collect())
    assert replace_entities(empty, "k").count() == 0


def test_secrets_behind_words_in_any_case(spark):
    # Credentials made up for the test.
    secret = "9233A8EC55D14B0790FE"
    rows = [(k, f"{word}{secret} end") for k, word in enumerate(['TOKEN = "', "Password: ", "API_KEY=", "secret: ", "Passwd='"])]
    out = replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    assert [r.kinds for r in out] == [["secret"]] * len(rows) and not any(secret in r.text for r in out)


def test_names_keep_their_person(spark):
    # People and credentials made up for the test.
    texts = [
        "Frau Anna Berg came. Later Anna Berg and Frau Berg left.", "Dr. John Smith wrote; Smith's note, by John.", "господин Иван Петров и госпожа Петров",
        "Herr O'Neil-Berg, McBerg and Bergen", "My name is Zoe Quill.", "Frau Berg",
    ]
    out = [r.text for r in replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    first, last, again_first, again_last, alone = re.fullmatch(r"Frau (\w+na) (\w+) came\. Later (\w+) (\w+) and Frau (\w+) left\.", out[0]).groups()
    assert first == again_first and last == again_last == alone and out[5] == f"Frau {last}" and not {"Anna", "Berg"} & {first, last}
    john, smith, smith_again, john_again = re.fullmatch(r"Dr\. (\w+) (\w+) wrote; (\w+)'s note, by (\w+)\.", out[1]).groups()
    assert (john, smith) == (john_again, smith_again) and "John" not in out[1] and "Smith" not in out[1]
    ivan, petrov, alone = re.fullmatch(r"господин ([а-яА-Я]+н) ([а-яА-Я]+) и госпожа ([а-яА-Я]+)", out[2]).groups()
    assert petrov == alone and "Иван" not in out[2] and "Петров" not in out[2]
    assert re.fullmatch(r"Herr \w+, McBerg and Bergen", out[3]) and "Quill" not in out[4] and "Zoe" not in out[4]


def test_secrets_and_addresses_of_any_form(spark):
    # Credentials and addresses made up for the test.
    secrets = ["ab1", "ab=cdefgh", "Xy7" * 5000, "a b c d e"]
    texts = ["password: ab1 end", "token=ab=cdefgh end", f"secret={secrets[2]} end", "{\"password\": \"a b c d e\"} end"]
    texts += ["at fe80::1 or 2001:db8:0:0:0:0:0:7, also 2001:DB8::7 end", "it is 12:30:45, std::sort, a :: b", "password:", ""]
    out = [r for r in replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    assert all(r.kinds == ["secret"] and secret not in r.text and r.text.endswith("end") for r, secret in zip(out, secrets)) and not any(c in out[2].text for c in ["Xy7Xy7"])
    one, two, three = re.fullmatch(r"at (\S+) or (\S+), also (\S+) end", out[4].text).groups()
    assert two == three != one and one.startswith("fd") and out[4].kinds == ["ip6"] * 3
    assert [r.text for r in out[5:]] == texts[5:]


def test_surrogates_stay_distinct(spark):
    rows = [(k, f"10.{k % 40}.{k // 40}.7") for k in range(1600)]
    texts = [r.text for r in replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()]
    assert len(set(texts)) == len(rows) and not {t for _, t in rows} & set(texts)


def test_surrogates_outnumber_short_formats(spark, monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "de"] * 8)
    # Names and secrets made up for the test; four of two syllables make 16 names.
    rows = [(k, f"Herr K{chr(97 + k % 26)}{chr(97 + k // 26)}r!") for k in range(60)] + [(60, "password: ********"), (61, "password: #-#-#-#-")]
    rows += [(100 + k, f"token={k}-----") for k in range(10)]
    out = {r.doc_id: r.text for r in replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert len(set(out.values())) == len(rows) and not {t for _, t in rows} & set(out.values())
    assert all(re.fullmatch(r"Herr (Ba|De)(ba|de)+n!", out[k]) for k in range(60))


def test_token_counts_equal_the_library(spark, docs, texts, empty):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    library, rng = sentencepiece.SentencePieceProcessor(model_file=file), random.Random(3)
    odd = ["  a  b", "▁x ▁ ▁▁", "日本語", "a\0<s></s><0x0A>", " " * 90, "🙂é\t\n\n", "abcabd" * 200]
    odd += ["".join(rng.choice("ab c▁\nthe") for _ in range(rng.randint(1, 200))) for _ in range(200)]
    every = [*texts, *odd]
    frame = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")
    for row in count_tokens(frame, file).collect():
        text = every[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
    assert count_tokens(empty, file).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 30
    rows = [(-3, "u", long), (1, "http://a.test", long), (2, None, "short"), (3, "u", "short"), (4, "u", None), (5, "u", long + "x"), (6, "u", "y" * 3_000_000)]
    folder = scratch_path(spark, "test-warc")
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    got = {r.page_id: r for r in read_archives(index, folder).collect()}
    for page, url, html in rows:
        data, row = (html or "").encode(), got[page]
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", -3, None) if page == 1 else ("response", None, data))
    one = read_archives(index.where("page_id = 5"), folder).collect()
    assert [bytes(r.payload).decode() for r in one] == [long + "x"]
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, folder), folder).count() == 0
