"""The corpus operators against brute force, the tokenizer library, and odd rows.

All texts, names, numbers and keys here are made up for the tests.
"""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postflux.llm import bpe, decontaminate, html_text, licenses, near_join, pii, quality, shard, substrings, toxicity
from postflux.llm.components import components

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, shared passages, periodic and odd texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    out = [None, "", " ", "x" * 450, "ab " * 150, "one two three", *prose]
    for text in prose[:25]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        out += [text, " ".join(words), text[:50] + passage + text[50:]]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], "hot" if i % 3 else f"s{i % 7}") for i, t in enumerate(texts)]
    rows += [rows[8], (None, "no id", None, None), (8, "same id, other text", "en", "s1")]
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_substrings_match_brute_force(docs, texts, empty):
    seen, want = set(), {}
    for i, text in enumerate(texts[:8] + texts[9:]):
        i += i >= 8
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if (window := data[k : k + 100]) in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(window)
        want[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    alone = docs.where("doc_id != 8")
    got = {r.doc_id: bytes(r.kept) for r in substrings.remove_repeats(alone).collect()}
    assert got == want
    assert substrings.remove_repeats(empty).count() == 0
    assert substrings.remove_repeats(docs).count() == docs.count()


def test_texts_that_share_less_than_a_repeat_stay_whole(spark):
    """51 shared bytes lead to anchors in common, but to no repeated string."""
    common = "The committee agreed on this one short sentence here"
    numbers = lambda i: " ".join(str(k * k + i * 10**7) for k in range(40))
    texts = [numbers(i) + common + numbers(i + 50) for i in range(30)]
    got = substrings.remove_repeats(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == dict(enumerate(texts))


def test_runs_merge_in_order_with_shared_lengths():
    rng = random.Random(1)
    strings = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 9))) for _ in range(500)]
    runs = [sorted(strings[i::7]) for i in range(7)]
    streams, out = [iter(r) for r in runs], [b""]
    for run, shared in substrings.merge_runs([substrings.front_coded(r) for r in runs]):
        out.append(next(streams[run]))
        assert shared == len(os.path.commonprefix(out[-2:]))
    assert out[1:] == sorted(strings)


def test_token_ids_match_the_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, definition = Tokenizer.from_file(path), bpe.read_definition(path)
    encoder, rng = bpe.WordEncoder(definition), random.Random(2)
    letters = "abcdeABCé ß日本²\x1c\x85Σσς'İ🎉\n<|>_19"
    for text in ["<|endoftext|>x<|startoftext|>", "it's", *("".join(rng.choices(letters, k=30)) for _ in range(2000))]:
        assert np.frombuffer(encoder.text(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids
    for row in bpe.decode(bpe.encode(docs, definition), definition).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)
    assert bpe.digests(empty, definition).count() == 0


def test_near_links_match_all_pairs(docs, texts, empty):
    sets = {}
    for text in set(texts) - {None, "", " "}:
        words = decontaminate.words(text)
        sets[text] = set(zip(*(words[k:] for k in range(5)))) or {tuple(words)}
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    want = {t: sum(similar(s, o) for u, o in sets.items() if u != t) for t, s in sets.items()}
    got = near_join.join_near(docs)
    assert got.count() == docs.count()
    links = {r.doc_id: r.n_links for r in got.collect()}
    assert {i: links[i] for i, t in enumerate(texts) if i != 8} == {i: want.get(t, 0) for i, t in enumerate(texts) if i != 8}
    # Two classes begin with id 8, which two texts share.
    assert near_join.keep_one(docs).count() == got.select("class_id").distinct().count() + 1
    assert near_join.join_near(empty).count() == near_join.keep_one(empty).count() == 0


def test_links_spread_over_blocks(monkeypatch, docs):
    whole = sorted(map(tuple, near_join.join_near(docs).collect()), key=str)
    monkeypatch.setattr(near_join, "BLOCK_TEXTS", 1)
    assert sorted(map(tuple, near_join.join_near(docs).collect()), key=str) == whole


def test_a_common_passage_alone_makes_no_large_task(spark, monkeypatch):
    """Texts that are half boilerplate meet in few buckets; copies of them with one changed word are all linked."""
    rng = random.Random(5)
    prose = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    common, rows = prose(60), []
    for i in range(300):
        own = prose(70)
        rows += [(2 * i, " ".join(common + own)), (2 * i + 1, " ".join(common + own[:-1] + ["changed"]))]
    tasks, checked = [], near_join._checked
    monkeypatch.setattr(near_join, "_checked", lambda texts, least: tasks.append(texts) or checked(texts, least))
    got = near_join.join_near(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(i, i - i % 2, 1) for i, _ in rows}
    buckets = tasks[0].select("tid", F.explode("at.band").alias("band")).groupBy("band").agg(F.countDistinct("tid").alias("n"))
    assert buckets.agg(F.max("n")).first()[0] < 60


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(0, 20)] + [(40, 30), (35, 40), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 35: 30, 40: 30}


def test_leaks_match_brute_force(spark, docs, monkeypatch):
    rows = docs.where("length(text) > 150").limit(3).collect()
    bench = [(f"i{k}", " ".join(r.text.split()[5:25])) for k, r in enumerate(rows)] + [("short", "TWO three"), ("none", None), ("i9", "!")]
    benchmark = spark.createDataFrame(bench, "item_id string, text string")
    for block_bytes in (decontaminate.BLOCK_BYTES, 60):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
        for row in decontaminate.find_phrases(docs, benchmark).collect():
            words, hit, items = decontaminate.words(row.text), set(), set()
            for item, text in bench:
                own = decontaminate.words(text)
                size = min(10, len(own))
                for k in range(len(own) - size + 1 if own else 0):
                    for at in range(len(words) - size + 1):
                        if words[at : at + size] == own[k : k + size]:
                            hit.update(range(at, at + size))
                            items.add(item)
            assert (row.leaks.n_words, row.leaks.n_hit, row.leaks["items"]) == (len(words), len(hit), sorted(items))
    near = spark.createDataFrame([("n", "one three")], "item_id string, text string")
    assert decontaminate.find_phrases(docs, near, slack=1).where("size(leaks.items) > 0").count() == 1


def test_shards_are_even_and_mixed(docs, empty):
    rows = shard.interleave(docs.select("doc_id", "source"), F.col("source"), F.xxhash64("doc_id"), 4).collect()
    assert len(rows) == docs.count()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    hot = collections.Counter(r.shard for r in rows if r.source == "hot")
    assert max(hot.values()) - min(hot.values()) <= 2
    assert shard.interleave(empty.select("doc_id", "source"), F.col("source"), F.xxhash64("doc_id")).count() == 0


def test_quality_counts_match_brute_force(docs, empty):
    want = []
    for row in docs.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count = collections.Counter(windows)
        covered = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 8)}
        want.append((row.doc_id, len(words), sum(map(len, words)), len(covered)))
    got = quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_repeat_words").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert quality.judge(empty).count() == quality.keep_good(empty).count() == 0
    kept = quality.keep_good(docs.withColumn("quality", F.lit(1)))
    assert kept.columns == [*docs.columns, "quality"]
    assert kept.count() == quality.judge(docs).where("kept").count()


def test_tables_and_word_lists_are_far_from_usual_text(spark):
    rng = random.Random(3)
    rare = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 9))) for _ in range(3000)]
    prose = lambda: " ".join(rng.choice(rare if rng.random() < 0.6 else ["the", "of", "and", "to", "in", "is"]) for _ in range(200)).capitalize() + "."
    rows = [(i, prose(), "en", "s") for i in range(200)]
    rows += [(1000, " | ".join(rng.sample(rare, 200)), "en", "s"), (1001, " ".join(rng.sample(rare, 200)), "en", "s")]
    rows += [(2000 + i, rows[0][1], "en", "s") for i in range(600)]  # copies don't narrow what is usual
    kept = {r.doc_id for r in quality.judge(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert not kept & {1000, 1001}
    assert len([i for i in kept if i < 1000]) >= 198


def test_surrogates_keep_kind_and_distinctness(spark, docs):
    assert sorted(pii.permuted(i, 1000, b"k") for i in range(1000)) == list(range(1000))
    text = "Mrs. Anna Smith, a.b@mail.example.com, A.B@mail.example.com, +1 (988) 555-0185, 10.2.33.254, 4111 1111 1111 1111"
    new, found = pii.replaced(text, "key")
    assert [e["kind"] for e in found] == ["name", "email", "email", "phone", "ip", "card"]
    assert all(e["value"] not in new for e in found)
    assert [e["kind"] for e in pii.replaced(new, "key")[1]] == [e["kind"] for e in found]
    assert found[1]["surrogate"].lower() == found[2]["surrogate"].lower()
    assert new == pii.replaced(text, "key")[0] != pii.replaced(text, "other")[0]
    rows = [(i, f"call (0{i % 90 + 10}) 555-{i:04}") for i in range(500)] + [(1, None), (2, "")]
    done = pii.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key")
    assert done.select(F.explode("entities")).count() == 500
    assert pii.clashes(done).count() == 0
    assert pii.pseudonymise(docs, "key").drop("entities").exceptAll(docs).count() == 0  # clean texts stay


def test_notices_are_found_whole(spark, empty):
    filler = " ".join(f"w{i}" for i in range(300))
    rows = [(i, f"{filler[: 7 * i]} {text}. {filler}") for i, (_, text) in enumerate(licenses.NOTICES)]
    rows += [(99, filler), (98, None), (97, "MIT")]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(licenses.NOTICES)]
    assert licenses.find_notices(empty).count() == 0


def test_short_notices_headers_and_changed_license_texts_are_found(spark):
    header = "is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = dict(licenses.NOTICES)["BSD-3-Clause"].replace("the copyright holder nor", "Example Corp. nor")
    rows = [
        ("All-rights-reserved", "(c) Example Corp. All rights reserved."),
        ("MIT", "# SPDX-License-Identifier: MIT"),
        ("GPL-3.0-or-later", "// SPDX-License-Identifier: GPL-3.0-or-later"),
        ("SPDX-other", "SPDX-License-Identifier: Example-1.0"),
        ("GPL-2.0", "Example " + header.format("General Public License", 2)),
        ("LGPL-2.1", "This library " + header.format("Lesser General Public License", "2.1")),
        ("AGPL-3.0", "This program " + header.format("Affero General Public License", 3)),
        ("BSD-3-Clause", bsd),
    ]
    docs = spark.createDataFrame([(name, f"some words before {text} and after") for name, text in rows], "doc_id string, text string")
    assert sorted((r.doc_id, r.license) for r in licenses.find_notices(docs).collect()) == sorted((n, n) for n, _ in rows)


def test_toxicity_on_held_out_rows(spark, data_root, empty):
    folder = f"{data_root}/sf0.1"
    scored = toxicity.toxicity_scores(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    right = scored.join(labels, "doc_id").groupBy("toxic").agg(F.avg(F.col("predicted"))).collect()
    shares = {r[0]: r[1] for r in right}
    assert shares[1] > 0.8
    assert shares[0] < 0.02
    built_in = toxicity.score(spark.createDataFrame([(1, "You are an idiot"), (2, None)], "doc_id long, text string"), empty.select("text", F.lit(1).alias("toxic")))
    rows = {r.doc_id: r.score for r in built_in.collect()}
    assert rows[1] > rows[2]


def test_threats_and_insults_count_by_whom_they_are_meant_for():
    weight = lambda text: toxicity.Scorer([("kill", True, 5.0)])(text)[0]
    for threat in ("I will kill you", "We kill all of them tomorrow", "Ich werde dich töten", "Je vais te tuer"):
        assert weight(threat) > 5 * weight("You can kill the process")
    assert weight("I will not kill you") < weight("I will kill you")
    assert weight("You are an idiot") == weight("Idiot, you") > weight("An idiot light")


def test_main_text_without_surroundings(spark):
    page = (
        '<html><head><title>t</title></head><body><nav>Menu</nav><div class="cookie-banner">OK?</div><{tag}><h1>T&amp;{n}</h1>'
        "<p><b>First\n  {n}<br>line<p>Second {n} {long}</{tag}><div id=comments>c{n}</div><script>var t='</p>'</script><footer>f</footer></body>"
    )
    rows = [(n, f"https://{tag}.example/{n}", page.format(tag=tag, n=n, long="word " * 40)) for tag in ("article", "div") for n in range(4)]
    rows += [(8, None, None), (9, "x", "")]
    for row in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        n = row.page_id
        assert row.text == ("" if n > 7 else f"T&{n}\n\nFirst {n} line\n\nSecond {n} {('word ' * 40).strip()}")


def _texts_of_host(spark, page):
    rng = random.Random(5)
    story = lambda: " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(80))
    stories = [(story(), story()) for _ in range(6)]
    rows = [(n, f"https://news.example/{n}", page.format(n=n, a=a, b=b, teaser=story()[:60])) for n, (a, b) in enumerate(stories)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {r.page_id: r.text for r in found}, {n: f"Title {n}\n\n{a}\n\n{b}" for n, (a, b) in enumerate(stories)}


def test_template_decides_where_article_tags_mislead(spark):
    cards = "<article class=card><h3>Other {n}</h3><p>{teaser}</p></article>" * 2
    box = "<div class=box-x><p>Read our app</p><p>Now in all shops</p></div>"
    story = f"<h1>Title {{n}}</h1><p>{{a}}</p>{box}<p>{{b}}</p>"
    for page in (f"<body><div class=story>{story}</div>{cards}</body>", f"<body><article>{story}</article>{cards}</body>", f"<body><div>{story}</div></body>"):
        got, want = _texts_of_host(spark, page)
        assert got == want


def test_class_names_of_wrappers_and_headings_hide_no_text(spark):
    story = '<article><div class="entry-header"><h1>Title {n}</h1></div><p>{a}</p><p>{b}</p></article><div class=comments>c {n}</div>'
    for page in ('<body class="no-sidebar">%s</body>', '<body><div class="layout with-sidebar">%s</div></body>', "<body><form class=header>%s</form></body>"):
        got, want = _texts_of_host(spark, page % story)
        assert got == want
