"""The corpus operators against brute force, round trips and held-out labels, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tomekit.llm import contamination, language, licences, mainpage, packing, quality, setjoin, sketches, tokenfiles, toxicity
from tomekit.llm.coder import DamagedBlock, decode, encode
from tomekit.llm.components import connected_components
from tomekit.llm.scratch import Scratch
from tomekit.llm.tokens import Encoder, encoder, read_tokenizer
from tomekit.llm.training import labelled_texts

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Invented texts: originals, exact copies, copies with a few words changed, and odd rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "a b c d", "a b c d e", "a b c d e f g h", "a b c d e f g h i", "é É ß"]
    for size in (6, 9, 12, 20, 40, 70, 140, 600):
        for _ in range(4):
            base = [draw.choice(words) for _ in range(size)]
            for change in (0, 0, 1, 2, 3, size // 25):
                copy = list(base)
                for _ in range(change):
                    copy[draw.randrange(size)] = draw.choice(words)
                texts.append(" ".join(copy))
    texts.append("word " * 3000)
    draw.shuffle(texts)
    return texts


def documents(spark, texts):
    """Also holds columns whose names the operators use inside."""
    return spark.createDataFrame([(i * 3 + 1, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, score string, n long")


def test_sets_that_share_many_keys_meet_once(spark):
    holders = {**{key: (1, 2) for key in range(30)}, **{key: (1, 2, 3) for key in range(30, 50)}, 50: (4,), 51: (3, 5)}
    postings = spark.createDataFrame([(doc, key) for key, docs in holders.items() for doc in docs], "doc_id long, key long")
    met = setjoin._meetings(postings).groupBy("meeting", "n").agg(F.sort_array(F.collect_list("doc_id")).alias("docs")).collect()
    assert sorted((r.n, *r.docs) for r in met) == [(2, 1, 2), (2, 3, 5), (3, 1, 2, 3)]



@pytest.mark.parametrize("words, percent", [(5, 80), (2, 50)])
def test_near_duplicates_equal_brute_force(spark, words, percent):
    texts = made_up_texts()
    sets = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets[i * 3 + 1] = {tuple(found[j:j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    component = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and component[a] != component[b] and (
                        100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])):
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    rows = setjoin.near_duplicates(documents(spark, texts), words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {d: (len(s), component[d]) for d, s in sets.items()}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(setjoin, "BLOCK_SETS", 8)
    base = [f"t{i}" for i in range(60)]
    texts = [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(60)]
    rows = setjoin.near_duplicates(documents(spark, texts)).collect()
    assert {r.component_id for r in rows} == {1}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 100), (201, 200)], "a long, b long")
    found = dict(connected_components(edges, Scratch(spark), "chain").collect())
    assert found == {**{i: 0 for i in range(61)}, 200: 200, 201: 200}


def test_empty_tables(spark):
    docs = documents(spark, []).select("doc_id", "text")
    items = spark.createDataFrame([], "item_id long, text string")
    assert setjoin.near_duplicates(docs).count() == 0
    assert contamination.contaminated_words(docs, items).count() == 0
    assert mainpage.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert packing.pack_documents(docs, read_tokenizer(None, "byte_bpe_50k.json")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, label int")
    odd = documents(spark, [None, "", "some words"])
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)):
        assert all(0 <= r.score <= 1 for r in score(odd, fit(docs, labels)).collect())
    assert [r.lang_pred for r in language.identify_language(odd, language.fit_language(docs.withColumn("lang", F.lit("en")))).collect()] == ["und"] * 3


def test_contaminated_words_equal_brute_force(spark):
    draw = random.Random(5)
    pool = [f"k{i}" for i in range(30)]
    items = [" ".join(draw.choice(pool) for _ in range(n)) for n in (30, 25, 10, 9, 4, 1)] + ["É k1-K2", "", None, "k3, k4"]
    items.append(items[0])
    texts: list[str | None] = [None, "", "k9", "..."]
    for _ in range(60):
        own = [draw.choice(pool) for _ in range(draw.randrange(3, 60))]
        item = (items[draw.randrange(6)] or "").split()
        start = draw.randrange(len(item))
        at = draw.randrange(len(own))
        own[at:at] = item[start:start + draw.randrange(6, 20)]
        texts.append("; ".join(own).upper() if draw.random() < 0.3 else " ".join(own))
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: pattern.findall((text or "").translate(UPPER))
    want = {}
    for i, text in enumerate(texts):
        own, hit, named = split(text), set(), set()
        for number, item in enumerate(map(split, items)):
            size = min(10, len(item))
            spans = {tuple(item[j:j + size]) for j in range(len(item) - size + 1)} if size else set()
            for j in range(len(own) - size + 1):
                if size and tuple(own[j:j + size]) in spans:
                    hit.update(range(j, j + size))
                    named.add(str(number))
        want[i * 3 + 1] = (len(own), len(hit), sorted(named))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = contamination.contaminated_words(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == want


def test_sketches_estimate_and_merge(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    base = [draw.choice(words) for _ in range(1200)]
    half = " ".join(base[:600])
    rows = spark.createDataFrame([(" ".join(base), half, " ".join(base[596:])), ("", None, " \n"), ("a b", "A  b", "c")], "a string, b string, c string")
    a, b, c = (sketches.sketch(F.col(x)) for x in "abc")
    found = rows.select(sketches.resemblance(a, b).alias("near"), sketches.containment(b, a).alias("within"), sketches.distinct_shingles(a).alias("n"),
                        (sketches.merged(b, c) == a).alias("merges"), sketches.as_text(a).alias("text")).collect()
    assert abs(found[0].near - 0.5) < 0.15 and found[0].within > 0.8 and abs(found[0].n - 1196) < 300 and found[0].merges
    assert (found[1].near, found[1].text, found[2].near) == (1.0, "", 1.0)
    parts = rows.limit(1).select(F.lit(1).alias("id"), F.explode(F.array(b, c)).alias("sketch"))
    assert sketches.merge_groups(parts, ["id"]).first().sketch == rows.select(a).first()[0]


def test_packing_fills_sequences(spark):
    tokenizer = read_tokenizer(None, "byte_bpe_50k.json")
    texts = made_up_texts()
    docs = documents(spark, texts)
    plan = packing.pack_documents(docs, tokenizer, capacity=64)
    rows = sorted(plan.collect(), key=lambda r: (r.sequence_id, r.offset))
    ids = {i * 3 + 1: b + bytes(4) for i, b in enumerate(encoder(tokenizer).encode(texts))}
    end = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)])
    assert max(end.values()) <= 64 and len(end) <= 1.03 * sum(end.values()) / 64 + 1
    per_doc = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == per_doc.get(r.doc_id, 0) and (r.piece == 0 or r.length == 64)
        per_doc[r.doc_id] = r.start + r.length
    assert per_doc == {d: len(b) // 4 for d, b in ids.items()}
    written = packing.sequences(docs, plan, tokenizer, capacity=64).collect()
    assert {r.sequence_id: r.n_tokens for r in written} == end and all(len(r.ids) == 4 * r.n_tokens for r in written)


def test_two_large_documents_share_a_sequence():
    sequence, _ = packing.pack_lengths(np.array([60, 40, 55, 45, 30, 30, 40]), 100)
    assert sequence[0] == sequence[1] or sequence[0] == sequence[6]
    assert len(set(sequence)) == 3


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_library(name):
    own = encoder(read_tokenizer(None, name))
    texts = ["", "Don't  stop 'S it's\r\n\tx", "a\xa0 b  c\n\n d ", "x\x1cy z", "<|endoftext|> hi", "ΑΣ ΣΑΣ. é", "　 a", " Été, ÜBER! naïve?", "n" * 300]
    expected = own._tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in own.encode(texts)] == [e.ids for e in expected]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_between_marks_are_learned_once(name):
    own = Encoder(read_tokenizer(None, name))
    texts = [f"So house{mark} house\nhouse{mark}\nhouse" for mark in (".", "***", "$$", "!?", ")")]
    own.encode(texts)
    assert sorted(own._known) == sorted([b"So", b" house", b"house", b"\n", b".", b"***", b"$$", b"!?", b")"])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_have_the_ids_of_the_library(name):
    own = Encoder(read_tokenizer(None, name), cached=500)
    draw = np.random.default_rng(5)
    parts = ["a", "Word", " ", " ", "\n", "\t", "\r\n", "'", "'s", "'t", ".", "***", "<", "e\u0301", "\u0338", "\u00df", "\u0130", "\u6f22\u5b57", "12", "_", "-", "\x1c", "\xa0",
             "\u3000", "\u2019", "<|endoftext|>", "\xad", "</w>", "\0"]
    texts = ["".join(draw.choice(parts, size)) for size in draw.integers(0, 12, 5000)]  # made up, to join every pair of parts
    expected = [e.ids for e in own._tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for at in range(0, 5000, 100) for ids in own.encode(texts[at:at + 100])] == expected


def test_coder_round_trips():
    draw = np.random.default_rng(1)
    for ids in ([], [7], [0, 2 ** 32 - 1], [5] * 5000, draw.integers(0, 50_000, 9_000), draw.integers(0, 2 ** 32, 5_000), draw.zipf(1.4, 20_000) % 60_000):
        assert np.array_equal(decode(encode(np.array(ids, np.uint32))), np.array(ids, np.uint32))
    for ids in (np.array([], np.uint32), np.arange(5000, dtype=np.uint32) % 90):
        frame = encode(ids)
        for at in range(len(frame)) if len(frame) < 4000 else [*range(1200), *range(1200, len(frame), 37)]:
            damaged = bytearray(frame)
            damaged[at] ^= 1 << at % 8  # a deliberately damaged bit
            with pytest.raises(DamagedBlock):
                decode(bytes(damaged))
        for end in (0, 7, 15, len(frame) - 1):
            with pytest.raises(DamagedBlock):
                decode(frame[:end])


def test_frames_stay_the_same():
    """Files written earlier must stay readable: frames of more and of fewer than 65,536 distinct ids."""
    few, many = (np.arange(90_000, dtype=np.uint64) ** 2 % n for n in (977, 2 ** 31 - 1))
    assert [zlib.crc32(encode(ids.astype(np.uint32))) for ids in (few, many)] == [2882169022, 1757669943]


def test_texts_are_encoded_together(monkeypatch):
    """Short texts share one look-up of their words, however many they are; long ones are divided."""
    def portions(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])
        return [part.column(0).to_pylist() for part in tokenfiles._portions(batch)]

    assert portions(["a few words", None, ""] * 1000) == [list(range(3000))]
    monkeypatch.setattr(tokenfiles, "TEXT_BYTES", 10)
    assert portions(["x" * 4, None, "y" * 8, "z" * 30, "", "u"]) == [[0, 1, 2], [3], [4, 5]]
    assert portions([]) == []


def test_token_files_give_back_every_document(spark, monkeypatch):
    monkeypatch.setattr(tokenfiles, "FRAME_IDS", 500)
    tokenizer = read_tokenizer(None, "word_bpe_49k.json")
    texts = made_up_texts()
    path = f"{Scratch(spark).root}/tokens"
    tokenfiles.write_token_file(documents(spark, texts), path, tokenizer)
    rows = sorted(tokenfiles.read_token_file(spark, path).collect())
    expected, start = [], 0
    for i, ids in enumerate(encoder(tokenizer).encode(texts)):
        expected.append((i * 3 + 1, start, ids + b"\2\0\0\0"))
        start += len(ids) // 4 + 1
    assert [(r.doc_id, r.start, bytes(r.ids)) for r in rows] == expected


def test_licences_by_canonical_text(spark):
    known = licences.known_licences(spark)
    text = {r.licence: r.text for r in known.collect()}
    changed = "  * Copyright 2020, Someone\n" + text["MIT"].replace("sublicense", "sub-license").replace('"', "'").upper()
    docs = documents(spark, [text["ISC"], changed, text["MIT"] + " More.", None, "", "Copyright 2020"])
    found = {r.doc_id: r.licence for r in licences.find_licences(docs, known).collect()}
    assert found == {1: "ISC", 4: "MIT", 7: None, 10: None, 13: None, 16: None}


def test_wrapped_licences_are_found(spark):
    known = licences.known_licences(spark)
    wrapped = [(r.licence, "\n".join(line if re.search(r"\(c\) |copyright \[", line, re.I) else textwrap.fill(line, width, break_long_words=False) for line in r.text.split("\n")))
               for r in known.collect() for width in range(30, 100, 3)]
    found = {r.doc_id: r.licence for r in licences.find_licences(documents(spark, [text for _, text in wrapped]), known).collect()}
    assert [name for i, (name, _) in enumerate(wrapped) if found[i * 3 + 1] != name] == []


def test_long_licences_and_titles_are_known(spark):
    known = licences.known_licences(spark)
    texts = {}
    for r in known.collect():
        texts.setdefault(r.licence, r.text)
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0", "Artistic-1.0-Perl"} <= set(texts)
    untitled = texts["MIT"].split("\n\n", 1)[1]
    docs = documents(spark, [texts["GPL-3.0"], texts["Apache-2.0"].split("APPENDIX")[0], untitled, "The MIT License (MIT)\n\n" + untitled])
    found = {r.doc_id: r.licence for r in licences.find_licences(docs, known).collect()}
    assert found == {1: "GPL-3.0", 4: "Apache-2.0", 7: "MIT", 10: "MIT"}


def test_main_text_follows_the_host(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='post-{n}'><h1>Head {n}</h1><p>First&nbsp;&amp;\n last"
            "<br>line {n}<script>var a='</p>'</script><p>Second <b>bold</b></div><div class=comments><p>{comment}</p></div><footer>(c)</footer></body></html>")
    rows = [(i, "https://a.example/x", page.format(n=i, comment="Nice. " * 80 * (i == 3))) for i in range(5)]
    rows += [(5, None, None), (6, "odd", "plain  text"), (7, "https://a.example/", "<div class=ad>Buy</div>"), (8, "https://b.example", "")]
    found = {r.page_id: r.text for r in mainpage.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Head {i}\n\nFirst & last line {i}\n\nSecond bold" for i in range(5))
    assert (found[5], found[6], found[7], found[8]) == ("", "plain text", "", "")


def test_main_text_keeps_what_stands_around_the_largest_part(spark):
    body = "<p>{n} " + "long text " * 40 + "</p>"
    menu = "<div class=top><a href=x>Home</a> <a href=y>News</a></div>"
    page = ("<html><head><meta name=x><body>" + menu + "<form><main class='layout with-sidebar'><h1><a href=x>Title {n}</a></h1><p>Lead {n}</p>"
            "<div id=post-with-comments><section class=a>" + body + "</section><section class=b><p>End {n}</p></section></div></main></form>"
            "<div class=end><p>Some company</p></div><div class=site-footer>Imprint {n}</div></body></html>")
    extra = page.format(n=4).replace("<form>", "<form><div class=intro><p>Only here</p></div>")
    rows = [(i, "https://a.example/x", page.format(n=i)) for i in range(4)] + [(4, "https://a.example/y", extra)]
    rows += [(i, "https://copies.example/", page.format(n=0)) for i in (5, 6)]
    found = {r.page_id: r.text for r in mainpage.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = lambda n: f"Title {n}\n\nLead {n}\n\n{n} " + ("long text " * 40).strip() + f"\n\nEnd {n}"
    assert [found[i] for i in range(5)] == [*map(text, range(4)), "Only here\n\n" + text(4)]
    assert text(0) in found[5] and found[5] == found[6]


def test_main_text_drops_comments_and_keeps_repeated_paragraphs(spark):
    names = ["commentlist", "reader-comments", "user-comments", "cookie-consent", "ad-slot", "comment-list", "site-footer", "main-menu"]
    aside = "".join(f"<div class='{name}'><p>{name} on page {{n}}: {'word ' * 60}</p></div>" for name in names)
    page = ("<html><body><article class='has-sidebar'><h1>Title {n}</h1><div class=a><p>First part {n}</p></div><div class=note><p>Prices include tax.</p></div>"
            "<div class=b><p>Last part {n}</p></div></article>" + aside + "</body></html>")
    rows = [(i, "https://shop.example/", page.format(n=i)) for i in range(6)]
    found = {r.page_id: r.text for r in mainpage.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\nFirst part {i}\n\nPrices include tax.\n\nLast part {i}" for i in range(6)}


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = quality.fit_quality(docs, labels.filter(~held).select("doc_id", F.col("quality").alias("label")), steps=500)
    scored = quality.score_quality(docs.join(labels.filter(held), "doc_id"), model)
    assert scored.select(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.94
    model = toxicity.fit_toxicity(docs, labels.filter(~held).select("doc_id", F.col("toxic").alias("label")))
    scored = toxicity.score_toxicity(docs.join(labels.filter(held), "doc_id"), model).withColumn("found", (F.col("score") >= 0.5).cast("int"))
    clean, toxic = (r[1] for r in scored.groupBy("toxic").agg(F.avg("found")).orderBy("toxic").collect())
    assert clean < 0.01 and toxic > 0.6  # a third of the labels in these made-up tables mark texts without any toxic word
    named = language.identify_language(docs.filter(held), language.fit_language(docs.filter(~held)))
    assert named.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


@pytest.mark.parametrize("wrong", [0, 5])
def test_unknown_languages_are_rejected_and_known_ones_kept(spark, wrong):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).filter("length(text) > 100")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    labelled = docs.filter(~held).withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 100 < wrong,
                                                            F.when(F.col("lang") == "en", "fr").otherwise("en")).otherwise(F.col("lang")))
    model = language.fit_language(labelled)
    assert language.identify_language(docs.filter(held), model).select(F.avg(F.col("rejected").cast("int"))).first()[0] < 0.01
    draw = random.Random(4)  # made-up gibberish, and two languages that no document has
    odd = ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(500)) for _ in range(20)]
    odd += ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", "Все люди рождаются свободными и равными."]
    assert [(r.text, r.score, model.accepted) for r in language.identify_language(documents(spark, odd), model).filter("not rejected").collect()] == []


def test_training_samples_pass_over_texts_that_do_not_fit(spark):
    first = spark.range(20).orderBy(F.xxhash64("id")).first().id
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.when(F.col("id") == first, "x" * 500).otherwise("short text").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    assert labelled_texts(docs, labels, 20, 100)[0].to_pylist() == ["short text"] * 10
    assert labelled_texts(docs, labels, 20, 5)[0].to_pylist() == ["short text"]


def test_digest_is_of_the_canonical_form(spark):
    form = spark.range(1).select(licences.canonical(F.lit("A  Licence.\n(c) me\nhttp://x"))).first()[0]
    row = licences.find_licences(documents(spark, ["a license https x"]), licences.known_licences(spark)).first()
    assert row.digest == hashlib.sha256(form.encode()).hexdigest()


def test_scores_depend_on_the_text_alone(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    texts = ["", "a", "né", "the", *(r.text[:n] for r in docs.filter("length(text) > 3000").limit(20).collect() for n in (12, 508, 511, 512, 1024, 3000))]
    for scores in (quality.fit_quality(docs, labels, steps=30).scores, language.fit_language(docs).chances):
        alone = np.array([scores(pa.array([t]))[0] for t in texts])
        assert np.allclose(scores(pa.array(texts)), alone, atol=1e-5)
        assert np.allclose(scores(pa.array(texts[::-1]))[::-1], alone, atol=1e-5)
