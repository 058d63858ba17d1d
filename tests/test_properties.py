"""Properties over many generated inputs (all made up for the tests), checked in one job each."""

from __future__ import annotations

import json
import random

from tomekit.operators import filings as FL
from tomekit.operators import review as R

WORDS = ["sold", "Sold", "cars", "the", "offense level", "Base offense", "enhancement", "fraud", "  ", "wire",
         "guideline range", "Defendant", "admitted", "TOTAL OFFENSE", "restitution", " ", "U.S.S.G."]


def _fact(rng: random.Random) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 4)))


def test_sanitized_facts_keep_no_leak_and_no_case_repeat(spark):
    rng = random.Random(7)
    docs = [json.dumps({"docket_id": str(i), "case_facts": [{"fact": _fact(rng)} for _ in range(rng.randint(0, 8))]})
            for i in range(300)]
    rows = [(str(i), "2019", "2019", 2019, "supported", "q", 1, 0, 0, 0, 0, "r", d) for i, d in enumerate(docs)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(R.ARTIFACT_COLUMNS, [
        "string", "string", "string", "int", "string", "string", "int", "int", "int", "int", "int", "string", "string"]))
    out = {r.docket_id: r.facts for r in R.sanitize_case_facts(spark.createDataFrame(rows, schema)).collect()}
    for i, d in enumerate(docs):
        facts = out[str(i)]
        lowered = [f.lower() for f in facts]
        assert len(set(lowered)) == len(lowered)
        assert not any(p in f for f in lowered for p in R.LEAK_PHRASES)
        assert all(f == " ".join(f.split()) and f for f in facts)
        originals = [" ".join(x["fact"].split()) for x in json.loads(d)["case_facts"]]
        kept = iter(originals)
        assert all(any(f == o for o in kept) for f in facts)


def test_packing_keeps_every_block_in_order(spark):
    rng = random.Random(11)
    texts = ["\n\n".join("x" * rng.randint(1, 40) for _ in range(rng.randint(1, 12))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    pieces: dict = {}
    for r in FL.pack_texts(df, "k", "t", 60).collect():
        pieces.setdefault(r.k, []).append((r.part_no, r.text))
    for k, text in enumerate(texts):
        parts = [t for _, t in sorted(pieces[k])]
        assert "\n\n".join(parts).split("\n\n") == text.split("\n\n")
        if len(text) > 60:
            assert all(len(p) <= 60 or "\n\n" not in p for p in parts)
