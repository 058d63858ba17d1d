"""Answers to manual requests, scoped search and the curation job, on small made-up rows and the sf0.01 tables."""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import functions as F

from tomekit.operators import requests as Q
from tomekit.operators import retrieval as RT
from tomekit.operators import review as R
from tomekit.plans import agents

REQUEST = ("request_id long, tool string, edition int, target string, letter string, chapter string, part string, "
           "subheading string, source_type string, top_k int")


def _requests(spark, *rows):
    names = [c.split()[0] for c in REQUEST.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], REQUEST)


def _sections(spark):
    rows = [(2019, "2A1.1", "First Title", 2, "A", "2A1.", 5, "text one"), (2019, "2A1.10", "Tenth", 2, "A", "2A1.", 7, "ten"),
            (2019, "2A1.2", "Second", 2, "A", "2A1.", 6, "two"), (2019, "2A10.1", "Other", 2, "A", "2A10.", 9, "other"),
            (2020, "2A1.1", "First Title", 2, "A", "2A1.", 5, "newer")]
    return spark.createDataFrame(rows, "edition int, citation string, title string, chapter int, part string, prefix string, "
                                       "page_start int, text string")


def test_each_request_is_answered_by_its_tool(spark):
    codes = spark.createDataFrame([("b", 1, "diag", "A01.1", None), ("a", 2, "diag", "a011", None), ("a", 1, "section", "A011", None)],
                                  "path string, preorder int, kind string, code string, parse_error string")
    terms = spark.createDataFrame([("p", 1, 0, "A", "Abcess", None), ("p", 2, 0, "A", "abdomen", None), ("p", 3, 1, "A", "Abd sub", None),
                                   ("p", 4, 0, "B", "Bone", None)],
                                  "path string, preorder int, level int, letter string, title string, parse_error string")
    opened = [" § 2a1.1. ", "ussg|2019|2a1-1", "§2A1.1. FIRST  title", "first title", "ussg|2020|2a1-1", None, "§", "2A9.9"]
    rows = [dict(request_id=i, tool="open_section", edition=2019, target=t) for i, t in enumerate(opened)]
    rows += [dict(request_id=10, tool="list_sections", edition=2019, chapter="CHAPTER TWO", part="Part A - X", subheading="1. Y"),
             dict(request_id=11, tool="list_sections", edition=2019, chapter="two", part="a"),
             dict(request_id=12, tool="list_sections", edition=2019, chapter="2", part="a", subheading="?"),
             dict(request_id=20, tool="link_citation", edition=2020, target="under §2a1.1(b), see 2A1.2"),
             dict(request_id=21, tool="link_citation", edition=2020, target="nothing"),
             dict(request_id=30, tool="describe_code", target="a01.1"), dict(request_id=31, tool="describe_code", target="?"),
             dict(request_id=40, tool="browse_terms", target=" ABD ", letter="a "), dict(request_id=41, tool="browse_terms", top_k=2),
             dict(request_id=42, tool="browse_terms", top_k=-1), dict(request_id=43, tool="browse_terms", top_k=0),
             dict(request_id=44, tool="browse_terms", target="bo"), dict(request_id=50, tool="?"), dict(request_id=60, tool="search"),
             dict(request_id=61, tool="search", target="x")]
    searched = spark.createDataFrame([(60, 0, "error", None, None), (61, 2, "ok", "c2", 0.1), (61, 1, "ok", "c1", 0.2)],
                                     "request_id long, rank int, status string, chunk_id string, score double")
    found = {r.request_id: (r.status, r.results) for r in Q.answer(_requests(spark, *rows), _sections(spark), codes, terms, searched).collect()}
    none = ("not_found", [])
    assert [found[i] for i in range(8)] == [("ok", ["2A1.1"])] * 4 + [none] * 4
    assert found[10] == ("ok", ["2A1.1", "2A1.2", "2A1.10"]) and found[11] == ("ok", ["2A1.1", "2A1.2", "2A1.10", "2A10.1"])
    assert found[12] == none and found[20] == ("ok", ["2A1.1"]) and found[21] == none
    assert found[30] == ("ok", ["a011"]) and found[31] == none
    assert found[40] == ("ok", ["abdomen"]) and found[41] == ("ok", ["Abcess", "abdomen"]) and found[44] == ("ok", ["Bone"])
    assert found[42] == ("error", []) and found[43] == none
    assert found[50] == ("error", []) and found[60] == ("error", []) and found[61] == ("ok", ["c1", "c2"]) and len(found) == len(rows)


def test_searches_stay_in_their_edition_and_source(spark):
    chunks = spark.createDataFrame([(f"{s}{e}{i}", e, s, f"fraud loss {i}") for s in ("ussg", "usc_title18") for e in (2019, 2020) for i in range(2)],
                                   "chunk_id string, edition int, source string, text string")
    rows = _requests(spark, *[dict(request_id=i, tool="search", **r) for i, r in enumerate([
        dict(target="fraud", edition=2019, source_type=" USSG "), dict(target="fraud", source_type="ussg"), dict(target="fraud", edition=2020),
        dict(target="fraud", top_k=50), dict(target=" "), dict(target="fraud", source_type="icd"), dict(target="fraud", edition=2017),
        dict(target="fraud", source_type="", top_k=-1)])])
    hits: dict = {}
    for r in Q.search(rows, chunks).collect():
        hits.setdefault(r.request_id, []).append((r.rank, r.status, r.chunk_id))
    named = {i: {c for _, _, c in h} for i, h in hits.items()}
    assert named[0] == {"ussg20190", "ussg20191"} and named[1] == named[0] | {"ussg20200", "ussg20201"}
    assert named[2] == {"ussg20200", "ussg20201", "usc_title1820200", "usc_title1820201"} and len(named[3]) == 8
    assert hits[4] == hits[5] == [(0, "error", None)] and hits[6] == [(0, "ok", None)] and len(hits[7]) == 1


def test_vector_search_in_blocks_matches_numpy(spark, monkeypatch):
    rng = np.random.default_rng(3)
    held, asked = (rng.integers(0, 2, (n, 4)).astype(float) for n in (90, 25))
    frames = [spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(vectors)], f"{name} string, vec array<double>")
              for vectors, name in ((asked, "query_id"), (held, "chunk_id"))]
    want = {str(i): sorted((-float(held[j] @ v), str(j)) for j in range(len(held)))[:8] for i, v in enumerate(asked)}
    for size in (7, 1000):
        monkeypatch.setattr(RT, "QUERY_BLOCK", size)
        monkeypatch.setattr(RT, "CHUNK_BLOCK", 3 * size)
        got: dict = {}
        for r in RT.vector_top_k(*frames).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((-r.score, r.chunk_id))
        assert got == want
    assert RT.vector_top_k(frames[0], frames[1].limit(0)).count() == 0


def test_an_approval_publishes_the_newest_final_row(spark):
    state = spark.createDataFrame([("a", 0, "completed", " Approved ", " ", 5), ("b", 1, "completed", "rejected", "x", 5), ("c", 1, "completed", "approved", "x", 5),
                                   ("d", 1, "claimed", "approved", "x", 5)],
                                  "docket_id string, review_version int, claim_status string, review_decision string, reviewer_name string, t long"
                                  ).withColumn("updated_at", F.timestamp_seconds("t"))
    final = spark.createDataFrame([(d, v, "u", "g", "r", f"{d}{v}", v) for d, v in [("a", 0), ("a", 1), ("a", 1), ("b", 1), ("d", 1)]],
                                  "docket_id string, review_version int, updated_at_utc string, generated_at_utc string, source_run_id string, "
                                  "input_case_facts_text string, ground_truth_offense_level int")
    decided = R.decide_final_rows(final, state)
    assert {(r.docket_id, r.review_version): (r.approved, r.approved_by) for r in decided.collect()} == {
        ("a", 0): (True, "anonymous_reviewer"), ("a", 1): (None, None), ("b", 1): (False, "x"), ("d", 1): (None, None)}
    assert {(r.docket_id, r.review_version, r.input) for r in R.release_of_reviewed(decided, state).collect()} == {("a", 1, "a1"), ("c", None, None)}


def test_agents_look_up_guidelines_of_the_year_of_the_case(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    years = spark.createDataFrame([("old", 2018), ("new", 2020), ("any", None)], "case_id string, year int")
    tools = agents.manual_tools(spark, root, years)
    calls = years.select("case_id", F.lit(1).alias("step"), F.lit(1).alias("call_no"), F.lit("search_guidelines").alias("tool"),
                         F.lit("base offense level").alias("query"))
    found = {r.case_id: r.result for r in tools["search_guidelines"](calls).collect()}
    editions = {case: set(re.findall(r"(?m)^\[[0-9]\] (?:ussg\||usc-usc-)([0-9]+)", text)) for case, text in found.items()}
    assert editions["old"] == {"2018"} and editions["new"] == {"2020"} and len(editions["any"]) > 1
    assert "offense level" in found["old"].lower()
    opened = tools["open_section"](calls.withColumn("query", F.lit("2B1.1"))).collect()
    assert {r.case_id: r.status for r in opened} == {"old": "ok", "new": "ok", "any": "ok"}
