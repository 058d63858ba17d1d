"""Queries without SQL, checked against plain-Python versions on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import html
import math
import re
from collections import Counter, defaultdict

from tomekit.plans import retrieval, review, statutes
from tomekit.sources.tables import table

TOKEN = re.compile(r"[^\W_]+", re.UNICODE)


def _tokens(text: str) -> list[str]:
    return [t for t in TOKEN.findall(text.lower())]


def test_bm25_top_k_matches_python(spark, sf001):
    docs = {r.chunk_id: r.text for r in retrieval._docs(retrieval.statute_corpus(spark, sf001)).collect()}
    queries = {r.query_id: r.text for r in retrieval.case_queries(spark, sf001).collect()}
    toks = {c: _tokens(t) for c, t in docs.items()}
    n = len(toks)
    avgdl = sum(len(t) for t in toks.values()) / n
    df = Counter(term for t in toks.values() for term in set(t))
    tfs = {c: Counter(t) for c, t in toks.items()}
    want = {}
    for qid, text in queries.items():
        scores = []
        for c, tf in tfs.items():
            s = 0.0
            for term in set(_tokens(text)):
                if term in tf:
                    idf = math.log(1 + (n - df[term] + 0.5) / (df[term] + 0.5))
                    f = tf[term]
                    s += idf * f * 2.2 / (f + 1.2 * (1 - 0.75 + 0.75 * len(toks[c]) / avgdl))
            s = round(s, 6)
            if s > 0:
                scores.append((-s, c))
        want[qid] = [c for _, c in sorted(scores)[:8]]
    got = defaultdict(list)
    for r in retrieval.keyword_top_k(spark, sf001).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.chunk_id)
    assert dict(got) == {q: v for q, v in want.items() if v}


def _python_sections(content: str) -> list[tuple]:
    def clean(h: str) -> str:
        t = re.sub(r"(?s)<!--.*?-->", " ", h)
        t = re.sub(r"(?i)<(br|p|div|tr|li|h[1-6])\b[^>]*>", "\n", t)
        t = re.sub(r"(?i)</(p|div|tr|li|h[1-6])\s*>", "\n", t)
        t = re.sub(r"<[^>]*>", " ", t)
        t = html.unescape(t.replace("\r\n", "\n").replace("\r", "\n"))
        t = re.sub(r"[ \t]+", " ", t)
        t = re.sub(r"\n{3,}", "\n\n", t)
        return t.strip()

    pat = re.compile(r"(?is)<h([1-4])\b[^>]*?\bclass\s*=\s*[\"']([^\"']*)[\"'][^>]*>(.*?)</h\1\s*>")
    heads = list(pat.finditer(content))
    title = part = chapter = None
    out = []
    for i, m in enumerate(heads):
        cls = m.group(2).lower().split()
        end = heads[i + 1].start() if i + 1 < len(heads) else len(content)
        if "usc-title-head" in cls:
            title = clean(m.group(3))
        if "part-head" in cls:
            part, chapter = clean(m.group(3)), None
        if "chapter-head" in cls:
            chapter = clean(m.group(3))
        if "section-head" in cls:
            out.append((title, part, chapter, clean(m.group(3)), clean(content[m.end():end])))
    return out


def test_statute_sections_match_python(spark, sf001):
    files = table(spark, sf001, "manual_files").filter("media_type = 'text/html'").collect()
    want = sorted((f.edition, i + 1, *s) for f in files for i, s in enumerate(_python_sections(f.content)))
    got = sorted((r.edition, r.ordinal, r.title_heading, r.part_heading, r.chapter_heading, r.section_heading, r.body)
                 for r in statutes.segment_statute_html(spark, sf001).collect())
    assert got == want


def _replay(events) -> dict:
    seen, by_key = set(), defaultdict(list)
    for e in events:
        if e.event_id in seen:
            continue
        seen.add(e.event_id)
        by_key[(e.docket_id, e.review_version)].append(e)
    lease = dt.timedelta(minutes=45)
    out = {}
    for key, evs in by_key.items():
        st = {"status": "available", "token": None, "reviewer": None, "at": None, "decision": None,
              "notes": None, "updated": None}
        for e in sorted(evs, key=lambda e: (e.event_time, e.event_id)):
            if e.event_type == "submit":
                st = {"status": "completed", "token": e.claim_token, "reviewer": e.reviewer_name, "at": e.event_time,
                      "decision": e.review_decision, "notes": e.review_notes, "updated": e.event_time}
                continue
            if st["status"] == "completed":
                continue
            if st["status"] == "claimed" and st["token"] != e.claim_token and e.event_time - st["at"] < lease:
                continue
            if e.event_type == "claim":
                st = {**st, "status": "claimed", "token": e.claim_token, "reviewer": e.reviewer_name,
                      "at": e.event_time, "updated": e.event_time}
            elif e.event_type == "release":
                st = {"status": "available", "token": None, "reviewer": None, "at": None, "decision": None,
                      "notes": None, "updated": e.event_time}
        out[key] = (st["status"], st["reviewer"], st["token"], st["at"], st["decision"], st["notes"], st["updated"])
    return out


def test_event_replay_matches_python(spark, sf001):
    events = table(spark, sf001, "review_events").collect()
    got = {(r.docket_id, r.review_version): (r.claim_status, r.reviewer_name, r.claim_token, r.claimed_at,
                                             r.review_decision, r.review_notes, r.updated_at)
           for r in review.apply_review_events(spark, sf001).collect()}
    assert got == _replay(events)


def test_hybrid_is_reciprocal_rank_fusion(spark, sf001):
    kw = retrieval.keyword_top_k(spark, sf001).collect()
    vec = retrieval.vector_top_k(spark, sf001, method="exact").collect()
    fused = defaultdict(float)
    for r in kw + vec:
        fused[(r.query_id, r.chunk_id)] += 1.0 / (60 + r.rank)
    per = defaultdict(list)
    for (q, c), s in fused.items():
        per[q].append((-round(s, 9), c))
    want = {q: [c for _, c in sorted(v)[:8]] for q, v in per.items()}
    got = defaultdict(list)
    for r in retrieval.hybrid_top_k(spark, sf001).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.chunk_id)
    assert dict(got) == want
