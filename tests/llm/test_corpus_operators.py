"""Each operator against a plain calculation on rows that the test makes up, odd ones among them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cesta.llm import (components, fingerprints, line_templates, mixing, near_dedup, packing, quality_ratio,
                       secret_scan, substring_dedup, toxicity, url_reputation)

DOCS = "doc_id long, text string"
ODD = [(None, None), (None, "a b"), (90, None), (91, ""), (92, " \t\n"), (93, "word"), (93, "word"), (93, "other word")]


def frame(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_words_of_earlier_passages_are_removed(spark, prose):
    passage, run = prose(70), "so " * 130
    docs = [(1, f"{prose(20)} {passage} {prose(5)}"), (2, f"{passage} {prose(30)}"), (3, f"{prose(9)} {run}"),
            (4, run), (5, " ".join(passage.split()[:49])), (6, " ".join(passage.split()[3:53])), *ODD]
    first = {}
    for doc, text in docs:
        words = (text or "").split()
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc)
    expected = []
    for doc, text in docs:
        words = (text or "").split()
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] != doc for j in range(i, i + 50)}
        expected.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [tuple(r) for r in substring_dedup.remove_repeats(frame(spark, docs)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert substring_dedup.remove_repeats(frame(spark, [])).count() == 0


def test_every_repeated_window_shares_an_anchor(prose):
    source = random.Random(3)
    for _ in range(300):
        window = source.choice([prose(50), "a b " * 25, "x " * 50, "a a b " * 17]).split()[:50]
        found = []
        for _ in range(2):
            before, after = (source.choices(["a", "b", "x", "q"], k=source.randrange(90)) for _ in range(2))
            words, offsets = substring_dedup.hash_words(substring_dedup.pa.array([" ".join(before + window + after)]))
            place, name = substring_dedup.anchors(words, offsets, 50)
            inside = (place >= len(before)) & (place + substring_dedup.CONTEXT <= len(before) + 50)
            found.append(set(zip((place[inside] - len(before)).tolist(), name[inside].tolist())))
        assert found[0] & found[1]


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 700])
def test_near_duplicates_are_linked_exactly(spark, prose, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    source, docs = random.Random(5), []
    for group in range(4):
        base = prose(60).split()
        for copy in range(12):
            words = list(base)
            for _ in range(source.randrange(4)):
                words[source.randrange(60)] = prose(1)
            docs.append((100 * group + copy, " ".join(words)))
    docs += [(7, docs[0][1].upper()), *ODD]
    sets = [frozenset(tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))) if w else frozenset()
            for w in ((t or "").lower().split() for _, t in docs)]
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = {x: min((d for (d, _), y in zip(docs, label) if y == x and d is not None), default=None) for x in label}
    expected = [(d, len(s), ids[x], d == ids[x]) for (d, _), s, x in zip(docs, sets, label)]
    got = [tuple(r) for r in near_dedup.near_duplicates(frame(spark, docs), 3, 85).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_shingles_are_distinct_and_sorted_in_each_text(prose):
    texts = ["one", "", f"{prose(60)} {prose(60)}", None, "ONE", "one two", "so " * 9, "a b c a b c a b", " \n"]
    grams, offsets = near_dedup.shingle_sets(pa.array(texts), 3)
    found = [grams[start:end] for start, end in zip(offsets, offsets[1:])]
    words = [(text or "").lower().split() for text in texts]
    assert [len(f) for f in found] == [len({tuple(w[i:i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))}) for w in words]
    assert all((f[1:] > f[:-1]).all() for f in found)
    assert found[0] == found[4] and found[0] != found[5]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 1)]
    got = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


def test_components_take_one_small_plan_a_step(spark, monkeypatch):
    plans, write = [], components.materialize

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, purpose)

    monkeypatch.setattr(components, "materialize", noted)
    source = random.Random(3)
    pairs = [(source.randrange(300), source.randrange(300)) for _ in range(170)]
    lowest = {n: n for pair in pairs for n in pair if pair[0] != pair[1]}
    for _ in lowest:
        for a, b in pairs:
            if a != b:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert dict(components.components(spark.createDataFrame(pairs, "a long, b long")).collect()) == lowest
    assert len(plans) > 1 and max(plan.count("Join") for plan in plans) == 1
    plans.clear()
    stars = [(2, 1), (3, 1), (9, 5)]
    assert sorted(components.components(spark.createDataFrame(stars, "a long, b long")).collect()) == [
        (1, 1), (2, 1), (3, 1), (5, 5), (9, 5)]
    assert len(plans) == 1


def test_packing_is_gapless_and_near_the_bound(spark, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = [(i, prose(5 + i * 7 % 90)) for i in range(80)] + [(200, "It's 3½ naïve — <|endoftext|> 日本"), *ODD]
    rows = packing.pack(frame(spark, docs), path, capacity=256).collect()
    encoder = packing.WordTokenizer(path)
    whole = {d: [*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t in docs if d != 93 and d}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        if r.doc_id in whole:
            ids = np.array(whole[r.doc_id][r.start:r.start + r.length], "<u4")
            assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
    assert max(filled.values()) <= 256 and len(filled) <= 1.05 * sum(r.length for r in rows) / 256 + 1
    assert {d: sum(r.length for r in rows if r.doc_id == d) for d in whole} == {d: len(i) for d, i in whole.items()}


def fit(spark, texts, labels):
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    return toxicity.fit_toxicity(frame(spark, list(enumerate(texts))), marks)


def test_toxicity_separates_held_out_texts(spark, prose):
    # insults are made up for the test
    rude = ["zorkhead", "blimfool", "grubface", "snotlump"]
    source = random.Random(1)
    texts, labels = [], []
    for i in range(500):
        words = prose(80).split()
        if i % 4 == 0:
            for _ in range(4):
                words[source.randrange(80)] = source.choice(rude)
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    model = fit(spark, texts[:400], labels[:400])
    right = (model.scores(texts[400:]) >= 0.5) == np.array(labels[400:], bool)
    assert right.mean() > 0.95
    scored = toxicity.score_toxicity(frame(spark, ODD).withColumn("toxicity", F.lit("x")), model).collect()
    assert len(scored) == len(ODD) and all(0 <= r.toxicity < 0.5 for r in scored)
    assert 0 <= fit(spark, [], []).scores(["a"])[0] <= 1


def test_toxic_wording_survives_ordinary_use(spark, prose):
    # insults and toxic phrases are made up for the test
    source = random.Random(2)
    for wording in (["zorkhead", "blimfool", "grubface"], ["kadana lofera migola", "nehina pujumb rakesb"]):
        texts = [prose(80).split() for _ in range(600)]
        labels = [int(i % 4 == 0) for i in range(600)]
        for words, toxic in zip(texts, labels):
            for _ in range(4 * toxic):
                words[source.randrange(80)] = source.choice(wording)
        texts[1] += wording  # one toxic text labelled as ordinary
        texts[2] += " ".join(wording).split()[::-1]  # the same words in another order are ordinary
        texts = [" ".join(words) for words in texts]
        model = fit(spark, texts[:450], labels[:450])
        right = (model.scores(texts[450:]) >= 0.5) == np.array(labels[450:], bool)
        assert right.mean() > 0.95


def test_boilerplate_limit_grows_with_the_corpus(spark, prose):
    footer = "all rights to this made up page are with its writers"
    docs = [(i, f"{prose(20)}\n{footer}" if i < 12 else prose(20)) for i in range(200)]
    dropped = lambda **limits: sum(r.n_dropped for r in line_templates.drop_boilerplate(frame(spark, docs), **limits).collect())
    assert dropped() == 12 and dropped(least_share=0.06) == 12 and dropped(least_share=0.065) == 0


def test_boilerplate_goes_and_copies_stay(spark, prose):
    docs = [(i, f"{prose(30)}\nPage {i} of {i + 3}: read more from {prose(1)} in our weekly letter today\n{prose(20)}")
            for i in range(25)]
    copied = f"{prose(40)}\n{prose(25)}"
    docs += [(100 + i, copied) for i in range(30)] + ODD
    got = line_templates.drop_boilerplate(frame(spark, docs)).collect()
    assert len(got) == len(docs)
    for r in got:
        assert r.n_dropped == (1 if r.doc_id is not None and r.doc_id < 25 else 0)
        assert "weekly letter" not in (r.text or "")
    assert line_templates.drop_boilerplate(frame(spark, [])).count() == 0


def test_copies_do_not_shield_boilerplate(spark, prose):
    footer, row = "Subscribe to our letter", "| 12.5 | 7.1 |"
    docs = [(i, f"{prose(30)}\nPosted by {prose(1)} in {prose(1)}\n{row}\n3.14\n{footer}") for i in range(15)]
    copied = prose(60).split()
    docs += [(100 + i, " ".join(copied[:-1] + [prose(1)]) + f"\n{' '.join(copied[:7])}\n{footer}") for i in range(40)]
    for r in line_templates.drop_boilerplate(frame(spark, docs)).collect():
        lines = r.text.split("\n")
        assert footer not in lines and "Posted by" not in r.text
        assert r.n_dropped == (2 if r.doc_id < 100 else 1)
        assert lines[1:] == ([row, "3.14"] if r.doc_id < 100 else [" ".join(copied[:7])])


def test_mix_reaches_its_targets(spark):
    cells = {("a", "x"): 500.0, ("a", "y"): 300.0, ("b", "x"): 200.0, ("b", "y"): 400.0}
    chance = mixing.fit(cells, [{"a": 0.5}, {"x": 0.4}], keep=0.6)
    kept = {c: cells[c] * p for c, p in chance.items()}
    total = sum(kept.values())
    assert sum(v for c, v in kept.items() if c[0] == "a") / total == pytest.approx(0.5, abs=1e-3)
    assert sum(v for c, v in kept.items() if c[1] == "x") / total == pytest.approx(0.4, abs=1e-3)
    docs = frame(spark, ODD).withColumns({"source": F.lit(None).cast("string"), "lang": F.lit("en"), "topic": F.lit("prose")})
    assert mixing.mix_to_targets(docs).count() == len(ODD)
    assert mixing.mix_to_targets(docs.limit(0)).count() == 0


def test_scarce_sources_lower_the_total():
    sources = [f"src{i}" for i in range(20)]
    cells = {(s, lang): tokens for s in sources for lang, tokens in (("en", 30.0), ("de", 20.0))}
    targets = {"source": mixing.TARGETS["source"], "lang": {"en": 0.6, "de": 0.4}}
    chance = mixing.fit(cells, list(targets.values()), keep=0.8)
    kept = {c: cells[c] * p for c, p in chance.items()}
    share = {s: sum(v for c, v in kept.items() if c[0] == s) / sum(kept.values()) for s in sources}
    assert share["src0"] == pytest.approx(0.3 / 0.984, abs=2e-3)
    assert max(share[s] for s in sources[1:]) - min(share[s] for s in sources[1:]) < 1e-3
    assert sum(kept.values()) == pytest.approx(50 / share["src0"], rel=0.02)
    assert not mixing.unmet(cells, chance, targets)
    assert list(mixing.unmet({("a",): 5.0}, {("a",): 1.0}, {"source": {"a": 0.5, "b": 0.5}})) == [("source", "b")]


def test_quality_counts_and_verdict(spark, prose):
    good = [(i, prose(40)) for i in range(60)]
    junk = [(100 + i, " ".join(w + "%%#" for w in prose(40).split())) for i in range(60)]
    rows = {r.doc_id: r for r in quality_ratio.score_documents(
        frame(spark, good + junk + [(300, "a b c d e x a b c d e"), (301, "one\ntwo\none\n\n"), *ODD]),
        frame(spark, good)).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[100 + i].kept for i in range(60))
    assert rows[300].n_repeat_words == 10 and rows[300].base_failed and rows[301].n_dup_lines == 1
    sizes = [quality_ratio.buckets_for(n) for n in (0, 10 ** 6, 10 ** 9, 10 ** 14)]
    assert sizes[0] == sizes[1] == 10_000 < sizes[2] == 80_000 < sizes[3] < 4_000_000
    assert rows[100].n_symbols == 120 and rows[90].n_words == 0 and rows[90].base_failed


def test_fingerprints_follow_paragraphs(spark):
    rows = [("a b\nc d\ne", "e\na b\nc d", "c d", "a b\ne", "x y z")]
    whole, turned, part, rest, other = (fingerprints.fingerprint(F.col(c)) for c in "abcde")
    row = spark.createDataFrame(rows, "a string, b string, c string, d string, e string").select(
        (whole == turned).alias("order"), (fingerprints.remove(whole, part) == rest).alias("removed"),
        (fingerprints.combine(rest, part) == whole).alias("added"), (whole == other).alias("other"),
        fingerprints.likeness(whole, turned).alias("same")).first()
    assert tuple(row) == (True, True, True, False, 1.0)


def test_weak_signs_need_their_counterparts(spark):
    # credentials are made up for the test
    key, opaque = "AKIA" + "Q7" * 8, "Zx9" * 12
    docs = [(1, f"é {key} {opaque} https://api.example.com/v1"), (2, f"{opaque} alone"), (3, "token:abc password = hunter22"),
            (4, f"{key} {'far ' * 300}{opaque} https://api.example.com"), *ODD]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_spans(frame(spark, docs)).collect()}
    assert found[1] == [("access", 2, 22), ("opaque", 23, 59), ("endpoint", 60, 86)]
    assert found[2] == [] and found[3] == [("assign", 10, 29)] and found[4] == [("access", 0, 20)] and found[90] == []


def test_edited_texts_stay_alike_in_any_script(spark):
    source = random.Random(4)
    letters = {"greek": (945, 969), "han": (0x4E00, 0x5E00), "latin": (101, 122)}
    rows = []
    for low, high in letters.values():
        word = lambda: "".join(chr(source.randint(low, high)) for _ in range(6))
        gap = "" if low == 0x4E00 else " "
        words = [word() for _ in range(80)]
        rows.append((gap.join(words), gap.join(words[:60] + [word() for _ in range(20)]), gap.join(word() for _ in range(80))))
    a, b, c = (fingerprints.fingerprint(F.col(x)) for x in "abc")
    for near, far in spark.createDataFrame(rows, "a string, b string, c string").select(
            fingerprints.likeness(a, b), fingerprints.likeness(a, c)).collect():
        assert near > 0.35 and far < 0.3


def test_key_and_secret_need_no_address(spark):
    # credentials are made up for the test
    key, secret = "AKIA" + "Q7" * 8, "Zx9w" * 10
    docs = [(1, f"{key} aws_secret_access_key = {secret}"), (2, f"user: someone {secret}"), (3, f"{key} https://a.example.com")]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.find_spans(frame(spark, docs)).collect()}
    assert found == {1: ["access", "opaque"], 2: ["account", "opaque"], 3: ["access"]}


def test_sites_below_long_suffixes_are_apart(spark):
    pages = [(100 * site + i, f"http://w{i % 6}.site{site}.co.uk/{i}") for site in range(8) for i in range(60)]
    labels = [(p, int(p >= 100)) for p, _ in pages if p % 100 % 6]
    got = {r.page_id: r.verdict for r in url_reputation.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(labels, "page_id long, good int"), rules=()).collect()}
    assert got[0] == "block" and got[100] == "allow"  # hosts w0 have no labels


def test_urls_by_rule_then_reputation(spark):
    pages = [(i, f"http://a{i % 5}.bad.net/{i}") for i in range(60)] + [(100 + i, f"https://B{i % 5}.Good.net/x?q#f") for i in range(60)]
    pages += [(200, "http://www.example.org/en/12"), (201, "x://Example.org/fr"), (202, None), (203, "no scheme"), (204, "a://com/de/?b")]
    labels = [(i, 0) for i in range(50)] + [(100 + i, 1) for i in range(50)] + [(None, 1), (100, None)]
    got = {r.page_id: r for r in url_reputation.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(labels, "page_id long, good int")).collect()}
    assert {got[i].verdict for i in range(60)} == {"block"} and {got[100 + i].verdict for i in range(60)} == {"allow"}
    assert (got[101].host, got[101].path) == ("b1.good.net", "/x")
    assert (got[200].rule, got[200].verdict) == ("example.org/en/1", "block")
    assert (got[201].rule, got[201].verdict) == ("org/", "allow")
    assert (got[204].rule, got[204].path) == ("com/de/", "/de/")
    assert got[202].host == got[203].host == got[202].path == "" and got[202].rule is None
