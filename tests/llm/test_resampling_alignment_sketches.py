"""Resampling, tokenizer alignment and sketched near duplicates against brute force.  All texts are made up here."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from carefold.llm import alignment, hyperminhash, resampling

WORDS = ["".join(random.Random(i).choices("abcdefgilmnoprstuv", k=2 + i % 7)) for i in range(300)]
DOCS = "doc_id long, text string, score string, rank int, n int, cls string, chunk string, `group` int"


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = text(1, 100).split()
    odd = [None, "", " \n\t", "!!! ???", "One", "one", "one two", "ONE  TWO", "é\x85ü　x", "<s> <|endoftext|> ▁ x", "  two  spaces ",
           "漢字\x00 ﬁ 😀\r\n" * 30, "a" * 3000, text(2, 30_000), " ".join(base), " ".join(base).upper()]
    near = [" ".join(base[:i] + ["other"] + base[i + 1:]) for i in range(0, 100, 7)]
    far = [" ".join(text(3 + i, 12).split() + base[:60]) for i in range(5)]
    short = ["a b c d e f", "a b c d e", "b c d e f g", "z a b c d e f g h i", "a b c d e f g h i"]
    texts = odd + near + far + short + [text(100 + i, 5 + 11 * i) for i in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "!!! ???"), (None, "one two"), (None, text(1, 100) + " end"), (7, text(9, 40))]
    return spark.createDataFrame([(i, t, "x", 1, 2, "y", "z", 3) for i, t in rows], DOCS).cache()


def test_words_are_counted_in_stretches(monkeypatch):
    t = text(5, 200) + " ÉÀ-x 9"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t))
    runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    for stretch in (1, 7, 10_000):
        monkeypatch.setattr(resampling, "STRETCH", stretch)
        found = list(resampling.feature_buckets(t, 3, 1000))
        assert sum(n for n, _ in found) == len(words)
        assert Counter(np.concatenate([b for _, b in found]).tolist()) == Counter(zlib.crc32(r.encode()) % 1000 for r in runs)


def test_resampling_matches_a_plain_sort(spark, docs):
    target = spark.createDataFrame([(text(1, 60),), (None,), (text(3, 50),)], "text string")

    def runs(t):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        return len(w), [zlib.crc32(" ".join(w[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(w) - k + 1)]

    rows = [(r.doc_id, *runs(r.text)) for r in docs.collect()]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for r in target.collect() for b in runs(r.text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    expected = []
    for doc_id, n, found in rows:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        expected.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = able[:len(able) * 30 // 100]
    got = [tuple(r) for r in resampling.importance_ranks(spark, docs, target, percent=30).collect()]
    assert Counter(r[:5] for r in got) == Counter(expected)
    assert [r[:5] for r in sorted((r for r in got if r[5]), key=lambda r: r[5])] == drawn and len(drawn) > 10
    assert sorted(r[5] for r in got if r[5]) == list(range(1, len(drawn) + 1))
    taken = resampling.resampled_documents(spark, docs, target, percent=30)
    assert taken.columns == docs.columns and {r.doc_id for r in taken.collect()} == {r[0] for r in drawn} - {None}


def test_quickselect_finds_every_position(spark):
    keys = [(random.Random(i).randint(0, 5), i % 3) for i in range(60)]
    rows = spark.createDataFrame(keys, "a long, b long").cache()
    assert [resampling.kth_key(rows, ["a", "b"], k, pivots=2) for k in (1, 17, 40, 60)] == [sorted(keys)[k - 1] for k in (1, 17, 40, 60)]


def test_alignment_matches_a_plain_merge(spark, docs, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Printable stand-ins of the bytes that the first vocabulary cannot write as they are.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def tokens(t):
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + t, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
             for i, p in ((i, second.id_to_piece(i)) for i in second.encode(t))]
        whole = (" " + t).encode()
        return (a, b) if t and b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole else ([], [])

    expected, links = [], []
    for r in docs.collect():
        sides, ends = tokens(r.text or ""), []
        for side in sides:
            at, own = 0, {}
            for k, (i, x) in enumerate(side):
                at += len(x)
                own[at] = (k, i)
            ends.append(own)
        common, last, groups = sorted(ends[0].keys() & ends[1].keys()), (0, 0), []
        for e in common:
            cut = ends[0][e][0] + 1, ends[1][e][0] + 1
            groups.append("|".join(",".join(str(i) for i, _ in s[x:y]) for s, x, y in zip(sides, last, cut)))
            last = cut
        links.append([(ends[0][e][1], ends[1][e][1]) for e in common])
        expected.append([r.doc_id, len(sides[0]), len(sides[1]), len(common), hashlib.sha256(";".join(groups).encode()).hexdigest() if common else ""])
    count, best = Counter(p for x in links for p in x), defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    expected = Counter((*e, sum(count[p] == best[p[1]] for p in x), sum(count[p] for p in x)) for e, x in zip(expected, links))
    monkeypatch.setattr(alignment, "CHUNK", 5000)
    assert Counter(map(tuple, alignment.alignment_counts(spark, docs).collect())) == expected
    assert sum(e[1] == 0 for e in expected) >= 3


def test_sketched_components_match_all_pairs(spark, docs):
    rows, sets = docs.collect(), []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root = [root[j] if x == root[i] else x for x in root]
    ids = defaultdict(list)
    for r, x in zip(rows, root):
        ids[x] += [] if r.doc_id is None else [r.doc_id]
    expected = Counter((r.doc_id, len(s), min(ids[x], default=None)) for r, s, x in zip(rows, sets, root))
    for block in (800, 3):
        got = hyperminhash.near_duplicate_components(spark, docs, block=block).collect()
        assert Counter(map(tuple, got)) == expected
    assert max(Counter(root).values()) > 10


def test_candidate_links_grow_with_the_texts(spark, monkeypatch):
    words, counts, components = text(4, 400).split(), [], hyperminhash.connected_components
    docs = spark.createDataFrame([(i, " ".join(words[:5 * i] + ["other"] + words[5 * i + 1:])) for i in range(80)], "doc_id long, text string")

    def counted(spark, edges):
        counts.append(edges.count())
        return components(spark, edges)

    monkeypatch.setattr(hyperminhash, "connected_components", counted)
    got = hyperminhash.near_duplicate_components(spark, docs, block=10).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 80
    assert counts[0] < 10 * 80


def test_estimates_are_close_to_the_similarity():
    hashes = np.random.default_rng(3).integers(0, 2**63, 30_000, dtype=np.uint64) * np.uint64(2)
    for shared in (0, 5000, 9000):
        a, b = np.sort(hashes[:10_000]), np.sort(hashes[10_000 - shared:20_000 - shared])
        own = np.stack([hyperminhash.registers(a), hyperminhash.registers(b)])
        found, used = hyperminhash.estimates(own, np.array([len(a), len(b)]))
        assert abs(found[0, 1] - shared / (20_000 - shared)) < 0.12 and used[0, 1] == hyperminhash.BUCKETS


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for rows in (resampling.importance_ranks(spark, none, none), alignment.alignment_counts(spark, none),
                 hyperminhash.near_duplicate_components(spark, none)):
        assert rows.collect() == []
