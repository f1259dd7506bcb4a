"""Each operator against a brute-force version or an exact round trip.  All texts, turns and pages are made up here."""

import array
import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carefold.llm import chat, licenses, mixing, near_duplicates, packing, quality, token_shards, tokens, toxicity, vectors, warc

random.seed(4)
WORDS = ["".join(random.choices("abcdefgilmnoprst", k=random.randint(2, 9))) for _ in range(400)]
DOCS = "doc_id long, text string, lang string, source string, extra int"


def text(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = text(120)
    changed = base.split()
    changed[60] = "other"
    rows = [(i, text(random.randint(20, 300)), "en", f"s{i % 3}", i) for i in range(60)]
    rows += [(100, base, "en", "s0", 1), (101, base, "en", "s1", 1), (102, " ".join(changed), None, None, 1),
             (103, None, "en", "s0", None), (104, "", "en", None, 1), (105, " \n ", None, "s1", 1), (106, "!!! ???", "de", "s2", 1),
             (106, "!!! ???", "de", "s2", 1), (None, "no id " * 9, "en", "s0", 1), (107, "é😀 " * 3000 + base, "fr", "s0", 1)]
    return spark.createDataFrame(rows, DOCS).cache()


def test_near_duplicates_match_all_pairs(spark, docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = []
    for r in rows:
        w = re.findall(r"[^\W_]+", (r.text or "").lower()) or (r.text or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = Counter()
    for i, a in enumerate(sets):
        links[rows[i].doc_id] += sum(bool(a and b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if i != j)
    got = near_duplicates.near_duplicates(spark, docs.where("doc_id is not null"), block=2).collect()
    assert len(got) == len(rows)
    assert sum(r.n_links for r in got) == sum(links.values()) == 14
    assert {r.group_id for r in got if r.doc_id in (100, 101, 102)} == {100}


def test_quality_statistics(spark, docs):
    windows = lambda w: [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    got = {(r.doc_id, r.text): r for r in quality.with_verdict(spark, quality.with_text_statistics(docs)).collect()}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        n, covered = Counter(windows(w)), set()
        for i, x in enumerate(windows(w)):
            covered.update(range(i, i + 8) if n[x] > 1 else ())
        g = got[r.doc_id, r.text]
        assert (g.n_words, g.word_chars, g.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert g.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w)) and not (g.base_failed and g.kept)


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.with_takes(spark, docs).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in rows)) < 1
    mixed = mixing.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())


def test_packing_keeps_every_token(spark, docs):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = [(200, "a <|endoftext|> b <|endoftext|><|endoftext|>"), (201, " " * 1_000_000 + "x\n\n" + "\u3000" * 20_000)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = packing.packed_documents(spark, docs).collect()
    whole, filled = Counter(), {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset and len(r.ids) == 4 * r.length
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    for r in docs.collect():
        ids = array.array("I", own.encode(r.text or "", add_special_tokens=False).ids + [0]).tobytes()
        for i in range(0, len(ids), 4096):
            whole[r.doc_id, i // 4, zlib.crc32(ids[i:i + 4096])] += 1
    assert whole == Counter((r.doc_id, r.start, zlib.crc32(r.ids)) for r in rows)


def test_shards_hold_every_sequence_once(spark, docs):
    index = token_shards.write_shards(spark, docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"], per_shard=3)
    rows = token_shards.read_shards(index).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert all(r.slot == 3 * r.shard + r.offset // 2048 for r in rows)
    sequences = token_shards.token_sequences(docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"]).collect()
    assert Counter(r.ids_crc32 for r in rows) == Counter(zlib.crc32(zlib.decompress(r.ids)) for r in sequences)


def test_sequences_take_less_room_next_to_known_ids(spark, docs):
    docs, folder = docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"]
    known = token_shards.known_ids(docs, folder)
    alone, beside = (token_shards.token_sequences(docs, folder, known=k).agg(F.sum(F.length("ids"))).first()[0] for k in (None, known))
    assert 0 < len(known) <= token_shards.KNOWN and beside < 0.9 * alone


def test_texts_of_new_words_are_encoded_whole(monkeypatch):
    monkeypatch.setattr(tokens, "TRIAL", 50)
    own = tokens.Encoder(os.environ["TOKENIZER_DIR"])
    again, new = " ".join(WORDS[:40] * 20), " ".join(f"{a}{b}" for a, b in zip(WORDS, WORDS[1:]))
    for t, recurring in ((again, True), (again, True), (new, False), (again, False)):
        assert own.encode(t) == own.plain(t) and own.after_space(t) == own.plain(" " + t) and own.recurring == recurring


def test_chats_are_read_back(spark):
    marks = "<|im_end|>\n<|im_start|>assistant\nok <||"
    rows = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "assistant", "assistant"), (2, 0, None, None)]
    rows += [(3, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(100)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(df).collect()}
    for c in (1, 2, 3):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        loss = "".join(t for role, t in turns if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got[c].turns_sha256 == digest("".join(f"{a}\n{b}\n" for a, b in turns)) and got[c].n_turns == len(turns)
        assert got[c].loss_sha256 == digest(loss) and got[c].loss_chars == len(loss)


def test_templates_that_rewrite_history_are_found(spark):
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id long, turn int, role string, text string")
    row = chat.formatted_chats(df, lambda turns: f"{len(turns)}:" + chat.marked_turns(turns)).first()
    assert (row.stable, row.loss) == (False, [])


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "<p>é</p>\r\n\r\nx"), (2, None, None), (3, "http://b", "<p>é</p>\r\n\r\nx"), (4, "http://c", ""), (5, "u", "z" * 200_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_records(spark, warc.normalise(spark, warc.write_archives(spark, df, most=1000))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None)}
    assert [got[i].payload_bytes for i in range(1, 6)] == [len((h or "").encode()) for _, _, h in pages]


def test_licences_in_other_spellings(spark):
    known = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    df = spark.createDataFrame([(1, "Copyright 2020 A. Person\nlicensed under the  MIT Licence"), (2, "intro\nAll rights reserved!"),
                                (3, "not licensed under the MIT License"), (4, None)], "doc_id long, text string")
    assert sorted(map(tuple, licenses.license_matches(df, known).collect())) == [
        (1, 0, "MIT"), (1, 2, "MIT"), (2, 2, "LicenseRef-all-rights-reserved")]


def test_full_licences_and_wrapped_headers(spark):
    known = licenses.known_notices()
    body = lambda license, start: next(t.strip() for name, t in known if name == license and t.strip().startswith(start))
    mit, apache = body("MIT", "Permission is"), body("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the")
    narrow = lambda t, mark="": "\n".join(mark + x for part in re.split(r"\n\s*\n", t) for x in [*textwrap.wrap(part, 33, break_long_words=False), ""])
    rows = [(1, f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{narrow(mit)}"), (2, f"#!/bin/sh\n{narrow(apache, '# ')}\necho"),
            (3, "About\nMIT License"), (4, f"# Tool\n\nIt helps.\n\n{mit}\n\nThanks!"), (5, mit[:-30]), (None, "Released under\nthe MIT License.")]
    rows += [(10 + i, narrow(t)) for i, (name, t) in enumerate(known) if name in ("BSD-3-Clause", "MPL-2.0")]
    rows += [(10 + i, t.upper().replace("\n", "\n// ")) for i, (name, t) in enumerate(known) if name in ("GPL-3.0-only", "Apache-2.0")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in licenses.license_matches(df, spark.createDataFrame(known, "license string, text string")).collect()}
    assert {r for r in got if (r[0] or 0) < 10} == {
        (1, 0, "MIT"), (1, 1, "MIT"), (2, 2, "Apache-2.0"), (3, 2, "MIT"), (4, 5, "MIT"), (None, 0, "MIT"), (None, 1, "MIT")}
    assert {(10 + i, 0, name) for i, (name, _) in enumerate(known) if 10 + i in dict(rows)} <= got


def test_neighbours_reach_recall(spark):
    x = np.random.default_rng(1).normal(size=(3000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5001, None), (5002, [0.0] * 32), (5003, [float("nan")] * 32)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vectors.nearest(spark, df, lambda i: i % 100 == 0, block=50).collect()
    hits = 0
    for q in range(0, 3000, 100):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        found = {r.vec_id: r.score for r in got if r.query_id == q}
        assert len(found) == 10 and all(abs(d[i] - s) < 1e-12 for i, s in found.items())
        hits += len(found.keys() & set(np.argsort(d)[1:11].tolist()))
    assert hits >= 0.9 * 300


def test_toxicity_learns_words_and_reads_clauses(spark):
    rows = [(i, text(40) + (" you are a blarghish one." if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(400)] + [(900, None, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(spark, df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(df, model).where(toxicity.held_out(df.doc_id)).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored) and len(scored) > 40
    plain = toxicity.ToxicityModel({"idiot": 3.0}, toxicity.PRIOR).reader()
    kinds = {t: toxicity.KINDS[int(plain(t).argmax())] for t in ("an idiot", "you idiot", "not an idiot", "he wrote idiot")}
    assert list(kinds.values()) == ["insult", "aimed", "denied", "quoted"]
