"""Edge cases of the operators on small rows built by the tests (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tomekit.functions.html import html_to_text
from tomekit.operators import evaluate as E
from tomekit.operators import filings as FL
from tomekit.operators import guidelines as G
from tomekit.operators import review as R
from tomekit.operators.segment import extract_section_items
from tomekit.operators.statutes import estimated_tokens
from tomekit.sources.manuals import change_list_violations


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_revise_pair_with_another_code_is_a_violation(spark):
    files = spark.createDataFrame(
        [("icd/addenda/codes_addenda_2099.txt", 2099, "text/plain",
          "Revise from: A1 old\r\nRevise to: A2 new\r\nRevise from: B1 x\nRevise to: B1 y\nRevise from: C9 z\n", 1)],
        "path string, edition int, media_type string, content string, size_bytes long")
    got = sorted((r.line_no, r.kind, r.from_code, r.to_code) for r in change_list_violations(files).collect())
    assert got == [(2, "mismatched_revise", "A1", "A2"), (5, "unclosed_revise", "C9", None)]


def test_label_lists_from_text(spark):
    df = spark.createDataFrame([("i21.3; e11.9,,I21.3",), ('["a1", "b.2"]',), ("",), (None,)], "e string")
    got = [r.c for r in df.select(E.normalize_expected("e").alias("c")).collect()]
    assert got == [["I213", "E119", "I213"], ["A1", "B2"], [], []]


def _scored(spark, pred, exp):
    raw = json.dumps({"predicted_icd_codes": pred})
    df = spark.createDataFrame([("icd_rag", "ok", raw, json.dumps(exp))],
                               "method string, status string, raw_output string, expected string")
    return one(E.score_code_sets(E.parse_predictions(df)))


def test_set_scores(spark):
    r = _scored(spark, ["A", "B", "B"], ["B", "C", "D"])
    assert (r.precision, r.recall, r.f1, r.primary_accuracy) == (0.5, 0.333333, 0.4, 0.0)
    r = _scored(spark, [], [])
    assert (r.exact_match, r.precision, r.recall, r.f1, r.primary_accuracy) == (1.0, 0.0, 0.0, 0.0, 0.0)


def test_integer_offense_levels(spark):
    outs = ['{"offense_level": "+12"}', '{"offense_level": 12.0}', '{"offense_level": true}',
            '```json\n{"offense_level": 7}\n```', 'Answer: {"offense_level": -3} done', "{broken"]
    df = spark.createDataFrame([("legal_rag", "ok", o) for o in outs], "method string, status string, raw_output string")
    got = [(r.parse_status, r.offense_level) for r in E.parse_predictions(df).collect()]
    assert got == [("ok", 12), ("ok", None), ("ok", None), ("ok", 7), ("ok", -3), ("error", None)]


def test_greedy_block_packing(spark):
    text = "aaaa\n\nbbbb\n\ncccc\n\ndddd"
    df = spark.createDataFrame([(1, text)], "k int, t string")
    pieces = [r.text for r in FL.pack_texts(df, "k", "t", 10).orderBy("part_no").collect()]
    assert pieces == ["aaaa", "bbbb\n\ncccc", "dddd"]
    assert "\n\n".join(pieces).split("\n\n") == text.split("\n\n")


def test_token_estimate(spark):
    df = spark.createDataFrame([("",), ("abcd",), ("abcde",)], "t string")
    assert [r.n for r in df.select(estimated_tokens(F.col("t")).alias("n")).collect()] == [1, 1, 2]


def _artifact(facts, steps, total=12, status="supported"):
    return json.dumps({"docket_id": "1", "docket_support_status": status, "case_facts": [{"fact": f} for f in facts],
                       "offense_level_steps": steps, "final_total_offense_level": total, "selected_documents": []})


def _artifact_rows(spark, docs):
    rows = [(" 1", "2019-01-01", "2019-01-02", 2019, "supported", "q", 12, 0, 0, 0, None, f"run{i}", d)
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        R.ARTIFACT_COLUMNS, ["string", "string", "string", "int", "string", "string", "int", "int", "int", "int",
                             "int", "string", "string"])))


def test_fact_sanitizing_drops_leaks_and_case_repeats(spark):
    arts = _artifact_rows(spark, [_artifact(["Sold  cars", "sold cars", "Base offense is 6", "  "], [])])
    r = one(R.sanitize_case_facts(arts))
    assert (r.docket_id, r.version, r.facts, r.n_facts) == ("1", 0, ["Sold cars"], 1)


def test_gate_keeps_weak_step_outside_the_total(spark):
    weak_out = [{"included_in_total_offense_level": False, "support_strength": "weak"}]
    weak_in = [{"included_in_total_offense_level": True, "support_strength": " Weak "}]
    arts = _artifact_rows(spark, [_artifact(["A fact"], weak_out), _artifact(["A fact"], weak_in),
                                  _artifact(["A fact"], [], total=None)])
    rows = R.gate_artifacts(arts).collect()
    assert [r.source_run_id for r in rows] == ["run0"]
    assert rows[0].input_case_facts_text == "- A fact" and rows[0].input_case_facts_json == '["A fact"]'


CASE_SOURCES = ("docket_id long, year int, government_sm_doc_id long, acceptance_of_responsibility boolean, "
                "case_facts_summary string, offense_level_total int, charges_or_offense_json string")


def test_citation_prefix_must_not_continue_with_a_digit(spark):
    index = spark.createDataFrame([("m", 2019, "18 U.S.C. § 1546", ["2L2.1"])],
                                  "path string, edition int, statute_citation string, guideline_sections array<string>")
    req = spark.createDataFrame([("18 U.S.C. § 154",), ("154",), ("18 USC 1546",)], "request string")
    got = {r.request: (r.tier, r.variant_no) for r in G.match_citations(req, index).collect()}
    assert "18 U.S.C. § 154" not in got
    assert got["154"] == (3, 1)
    assert got["18 USC 1546"] == (1, 1)


def test_upsert_matches_null_version_to_zero_and_is_idempotent(spark):
    target = _artifact_rows(spark, [_artifact(["a"], [])])
    source = _artifact_rows(spark, [_artifact(["b"], [])]).withColumn("review_version", F.lit(0)) \
        .withColumn("updated_at_utc", F.lit("2020-05-05"))
    once = R.upsert_artifacts(target, source)
    rows = once.collect()
    assert len(rows) == 1 and rows[0].updated_at_utc == "2020-05-05"
    twice = R.upsert_artifacts(once, source)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, rows))


def test_claim_exactly_at_the_lease_is_not_stale(spark):
    queue = spark.createDataFrame([
        ("1", "Ann", "claimed", "2020-12-31T23:15:00Z"),
        ("2", "Ann", "claimed", "2020-12-31T23:14:59Z"),
        ("3", "Ann", "completed", None),
        ("4", None, "claimed", "bad time")], "docket_id string, reviewer_name string, claim_status string, claimed_at_utc string")
    team = spark.createDataFrame([("Bo", "tok-bo")], "reviewer_name string, claim_token string")
    got = sorted(r.docket_id for r in R.assign_claims(queue, team, "2021-01-01T00:00:00Z").collect())
    assert got == ["2", "4"]


def _final_rows(spark, rows):
    schema = ", ".join(f"{c} {t}" for c, t in zip(R.FINAL_COLUMNS, [
        "string", "string", "string", "int", "string", "string", "boolean", "string", "string", "string",
        "string", "string", "int", "int", "int", "string"]))
    return spark.createDataFrame(rows, schema)


def test_approval_at_one_version_publishes_the_newest_usable_row(spark):
    base = ["2019-01-01", "2019-01-01", 2019, "supported", "q", None, None, None, None, "[]"]
    final = _final_rows(spark, [
        ["7", *base, "- v1 fact", 1, 10, 1, "r1"],
        ["7", *base, "- v2 fact", 1, 11, 2, "r2"],
    ])
    reviews = spark.createDataFrame([("7", "Ann", "completed", "t", None, "2020-01-01", 1, "Approved", None, None)],
                                    ", ".join(f"{c} {'int' if c == 'review_version' else 'string'}"
                                              for c in R.REVIEW_COLUMNS))
    r = one(R.publish_release(final, reviews))
    assert (r.docket_id, r.input, r.output) == ("7", "- v2 fact", 11)


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id long, docket_id string, review_version int, event_type string, "
                                       "claim_token string, reviewer_name string, event_time timestamp, "
                                       "received_at timestamp, review_decision string, review_notes string")


def test_event_replay_honours_leases_and_keeps_completed_reviews(spark):
    t = dt.datetime(2020, 1, 1, 9, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        (1, "d", 1, "claim", "a", "Ann", t, t, None, None),
        (2, "d", 1, "claim", "b", "Bo", t + 10 * m, t + 10 * m, None, None),      # refused: fresh claim by a
        (3, "d", 1, "release", "b", "Bo", t + 20 * m, t + 20 * m, None, None),    # refused as well
        (4, "d", 1, "claim", "b", "Bo", t + 50 * m, t + 50 * m, None, None),      # a's claim is stale now
        (5, "e", 1, "submit", "c", "Cy", t, t, "approved", "ok"),
        (6, "e", 1, "release", "x", "Xi", t + 90 * m, t, None, None),             # never wipes a completed review
        (4, "d", 1, "claim", "b", "Bo", t + 50 * m, t + 50 * m, None, None),      # repeated event
    ]
    state = {r.docket_id: r for r in R.replay_events(_events(spark, rows)).collect()}
    assert (state["d"].claim_status, state["d"].claim_token, state["d"].updated_at) == ("claimed", "b", t + 50 * m)
    assert (state["e"].claim_status, state["e"].review_decision, state["e"].updated_at) == ("completed", "approved", t)


def test_discharge_diagnosis_items(spark):
    text = ("Chief Complaint:\nx\nDiagnosis:\nignored\nDischarge Diagnoses:\n- Sepsis;\n - sepsis\n Sepsis \n"
            "  Pneumonia\t\n\nLater line")
    other = "Final diagnoses\n\n\nA\nA\nB\nHospital course:\nC"
    df = spark.createDataFrame([(text,), (other,), ("no list here",)], "t string")
    got = [r.i for r in df.select(extract_section_items("t").alias("i")).collect()]
    assert got == [["Sepsis", "sepsis", "Pneumonia"], ["A", "B"], []]


def test_bundle_cuts_the_crossing_block(spark):
    pages = [{"page_number": 1, "text": "x" * 50}]
    rows = [("1", f"/corpus/dockets/1/f{i}.pdf", f"f{i}.pdf", "m", 1, 50, None, pages) for i in range(3)]
    filings = spark.createDataFrame(rows, "docket_id string, source_pdf_path string, source_file_name string, "
                                          "docintel_model string, page_count int, content_length int, full_text string, "
                                          "pages array<struct<page_number:int,text:string>>")
    r = one(FL.bundle_documents(filings, max_chars=150))
    blocks = r.summary.split("\n\n")
    first = "Document 1: f0.pdf\nSource PDF: /corpus/dockets/1/f0.pdf\nFull text:\n" + "x" * 50
    second = "Document 2: f1.pdf\nSource PDF: /corpus/dockets/1/f1.pdf\nFull text:\n" + "x" * 50
    assert r.n_documents == 2 and blocks[0] == first
    assert blocks[1] == second[:150 - (len(first) + 2)].rstrip()


def test_html_to_text(spark):
    html = "<h1 class='t'>A&amp;B</h1><!-- c --><p>x&#167;<b>y</b>&nbsp;z</p>\r\n\n\n<div>w</div>"
    df = spark.createDataFrame([(html,)], "h string")
    assert one(df.select(html_to_text("h").alias("t"))).t == "A&B\n \nx§ y \xa0z\n\nw"


def test_line_cleaning(spark):
    from tomekit.functions.text import clean_line
    df = spark.createDataFrame([("  “Quoted”\r\nnext\tline  ",)], "t string")
    assert one(df.select(clean_line("t").alias("c"))).c == '"Quoted" next line'


def test_corpus_listing_reads_metadata_only(spark):
    import os
    import tempfile
    root = tempfile.mkdtemp(prefix="corpus-")
    for key, name in [("101", "a.pdf"), ("101", "b.pdf"), ("202", "c.pdf"), ("x", "d.pdf")]:
        os.makedirs(os.path.join(root, key), exist_ok=True)
        with open(os.path.join(root, key, name), "wb") as fh:
            fh.write(b"%PDF made up for the test")
    from tomekit.sources.tables import list_corpus_files
    files = list_corpus_files(spark, root, "*.pdf")
    assert sorted(r.group_key for r in files.collect() if r.group_key is not None) == [101, 101, 202]
    keys = spark.createDataFrame([(202,)], "group_key long")
    assert [r.group_key for r in list_corpus_files(spark, root, "*.pdf", keys=keys).collect()] == [202]
