"""Comparisons of methods and editions, partial keys, stored assessments and quotes, on small made-up rows."""

from __future__ import annotations

import json

from tomekit.operators import evaluate, filings, review, statutes, traces


def test_assessments_become_rows(spark):
    infos = spark.createDataFrame([
        ("t", '[{"assessment_id": "1", "name": "n", "value": 0.50, "span_id": "s", "source": {"source_type": "HUMAN"}, "valid": true}, '
              '{"assessment_id": "2", "value": true, "error": {"error_code": "E"}}, {"value": "x", "span_id": "?"}]'),
        ("u", "[]"), ("v", None), ("w", '[{"value": 1}')], "trace_id string, assessments string")
    spans = spark.createDataFrame([("t", "s", "call"), ("t", "s", "call")], "trace_id string, span_id string, name string")
    rows = sorted(traces.flatten_assessments(infos, spans).collect(), key=lambda r: r.assessment_no)
    assert [(r.trace_id, r.assessment_no, r.value, r.span_name, r.source_type, r.valid, r.error_code) for r in rows] == [
        ("t", 1, "0.50", "call", "HUMAN", True, None), ("t", 2, "true", None, None, None, "E"), ("t", 3, "x", None, None, None, None)]


def test_assessments_keep_numbers_as_written(spark):
    values = ["1e3", "-12345678901234567890.125", "7", '"0.50"', '"say \\"value\\": 1.0"']
    infos = spark.createDataFrame([("t", "[" + ", ".join(f'{{"value":  {v}, "valid": true}}' for v in values) + "]")], "trace_id string, assessments string")
    spans = spark.createDataFrame([], "trace_id string, span_id string, name string")
    rows = sorted(traces.flatten_assessments(infos, spans).collect(), key=lambda r: r.assessment_no)
    assert [r.value for r in rows] == ["1e3", "-12345678901234567890.125", "7", "0.50", 'say "value": 1.0']


def test_methods_are_compared_on_shared_cases(spark):
    codes = spark.createDataFrame([("a", "1", 1.0), ("a", "1", 0.0), ("b", "1", 0.5), ("a", "2", 0.9), ("b", "2", 0.1), ("b", "3", 1.0)],
                                  "method string, case_id string, f1 double")
    levels = spark.createDataFrame([("c", "1", "7", True), ("d", "1", "7", False), ("d", "2", None, None)],
                                   "method string, case_id string, target string, match boolean")
    rows = {r.method_a: r for r in evaluate.compare_methods(codes, levels).collect()}
    assert (rows["a"].n_cases, round(rows["a"].mean_a, 6), round(rows["a"].mean_b, 6), rows["a"].wins_a, rows["a"].wins_b, rows["a"].ties) == (2, 0.7, 0.3, 1, 0, 1)
    assert (rows["c"].method_b, rows["c"].n_cases, rows["c"].wins_a) == ("d", 1, 1)


def test_editions_are_compared_with_the_next_one(spark):
    rows = [("u", 2018, "1", 1, "a  b"), ("u", 2018, "2", 1, "x"), ("u", 2018, "3", 2, "q"), ("u", 2018, "3", 1, "p"), ("u", 2020, "1", 1, "a\nb"),
            ("u", 2020, "3", 1, "p q"), ("u", 2020, "4", 1, "new"), ("u", 2021, "1", 1, "A b"), ("v", 2018, "1", 1, "alone"), ("u", 2021, None, 1, "?")]
    sections = spark.createDataFrame(rows, "source_type string, edition int, section string, place int, text string")
    found = {(r.from_edition, r.to_edition, r.section, r.change) for r in statutes.compare_editions(sections).collect()}
    assert found == {(2018, 2020, "1", "unchanged"), (2018, 2020, "2", "removed"), (2018, 2020, "3", "unchanged"), (2018, 2020, "4", "added"),
                     (2020, 2021, "1", "changed"), (2020, 2021, "3", "removed"), (2020, 2021, "4", "removed")}


def test_quotes_are_looked_up_in_the_filings_of_their_docket(spark):
    pages = lambda *texts: [(i, t) for i, t in reversed(list(enumerate(texts, 1)))]
    papers = spark.createDataFrame([("1", "/b", "b", pages("The court", "finds  THIS")), ("1", "/a", "a", pages(None, "other words")), ("2", "/c", "c", pages("elsewhere"))],
                                   "docket_id string, source_pdf_path string, source_file_name string, pages array<struct<page_number:int,text:string>>")
    facts = [(1, "1 ", "b", "finds\nthis"), (2, "1", "b", "court finds"), (3, "1", None, "Other Words"), (4, "1", "b", "elsewhere"), (5, "1", "b", " \n"), (6, "1", "b", None)]
    asked = spark.createDataFrame(facts, "fact_id long, docket_id string, source_document string, evidence_excerpt string")
    found = {r.fact_id: (r.status, r.source_pdf_path, r.page_no) for r in filings.verify_evidence(asked, papers).collect()}
    assert found == {1: ("found", "/b", 2), 2: ("found", "/b", None), 3: ("other_document", "/a", 2), 4: ("not_found", None, None),
                     5: ("no_evidence", None, None), 6: ("no_evidence", None, None)}


def test_answers_bear_the_cost_of_their_trace(spark):
    codes = spark.createDataFrame([("icd_rag", "v1", None, 2000, 0.5), ("icd_react_v2", "v1", "t", 4000, 0.5), ("icd_react_v2", "v1", "t", 2000, 1.0),
                                   ("icd_react_v2", "v1", "gone", 0, 0.0), ("icd_react_v2", "v2", "u", 1000, 0.0)],
                                  "method string, variant string, trace_id string, runtime_ms long, f1 double")
    levels = spark.createDataFrame([("legal_rag", "v1", None, 1000, "7", True), ("legal_rag", "v1", None, 9000, None, None)],
                                   "method string, variant string, trace_id string, runtime_ms long, target string, match boolean")
    turn = lambda i, o, calls: json.dumps({"usage": {"input_tokens": i, "output_tokens": o}, "outputs": {"tool_calls": [{"name": "x", "args": "{}"}] * calls}})
    spans = spark.createDataFrame([("t", "1", "CHAT_MODEL", turn(100, 10, 2)), ("t", "1", "CHAT_MODEL", turn(100, 10, 2)), ("t", "2", "CHAT_MODEL", turn(50, 5, 1)),
                                   ("t", "3", "TOOL", turn(999, 999, 0)), ("u", "1", "AGENT", "{}")], "trace_id string, span_id string, span_type string, attributes string"
                                  ).selectExpr("*", "1L as start_time_unix_nano", "2L as end_time_unix_nano")
    rows = {(r.method, r.variant): tuple(r)[2:] for r in evaluate.answer_cost(codes, levels, traces.trace_usage(spans)).collect()}
    assert rows == {("icd_rag", "v1"): (1, 0, 0.5, 2.0, None, None, None, None), ("icd_react_v2", "v1"): (3, 2, 0.5, 2.0, 150.0, 15.0, 3.0, 330 / 1.5),
                    ("icd_react_v2", "v2"): (1, 1, 0.0, 1.0, 0.0, 0.0, 0.0, None), ("legal_rag", "v1"): (1, 0, 1.0, 1.0, None, None, None, None)}


def test_rankings_are_scored_by_what_they_find(spark):
    rankings = spark.createDataFrame([("k", "a", 1, "x"), ("k", "a", 2, "1"), ("k", "a", 3, "1"), ("k", "b", 1, "1"), ("k", "c", 1, "1"), ("v", "a", 1, "1"), ("v", "a", 2, "2")],
                                     "method string, query_id string, rank int, item string")
    relevant = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "9")], "query_id string, item string")
    assert {tuple(r) for r in evaluate.score_rankings(rankings, relevant).collect()} == {("k", 2, 0.5, 0.25, 0.25), ("v", 2, 0.5, 0.5, 0.5)}


def test_review_cards_show_the_cited_text_and_add_up(spark):
    step = lambda name, adjustment, included, reference: {"step_name": name, "claim": "c", "proposed_adjustment": adjustment,
                                                          "included_in_total_offense_level": included, "guideline_reference": reference}
    steps = [step("base", 7, True, "§2B1.1(b)"), step("skip", 5, False, "none"), step("more", None, True, "2Z9.9"), step("less", -2, True, None)]
    texts = [json.dumps({"offense_level_steps": steps, "final_total_offense_level": 5}), json.dumps({"offense_level_steps": steps[:1]}), "{}", "broken"]
    artifacts = spark.createDataFrame([(f" {i}", "t", "t", 2019, "", "", None, 0, 0, 0, None, "r", t) for i, t in enumerate(texts)],
                                      "docket_id string, generated_at_utc string, updated_at_utc string, guideline_year int, docket_support_status string, queue_label string, "
                                      "final_total_offense_level int, selected_document_count int, offense_level_step_count int, case_facts_count int, review_version int, "
                                      "source_run_id string, artifact_json string")
    sections = spark.createDataFrame([(2019, "2B1.1", "(a) Seven. (b) More."), (2018, "2Z9.9", "old")], "edition int, citation string, text string")
    rows = {(r.docket_id, r.step_no): (r.step_name, r.included, r.citation, r.guideline_status, r.guideline_text, r.running_total, r.adds_up)
            for r in review.review_cards(artifacts, sections).collect()}
    assert rows == {("0", 1): ("base", True, "2B1.1", "ok", "(a) Seven. (b) More.", 7, True), ("0", 2): ("skip", False, None, "unsupported_query", None, 7, True),
                    ("0", 3): ("more", True, "2Z9.9", "section_not_found", None, 7, True), ("0", 4): ("less", True, None, "unsupported_query", None, 5, True),
                    ("1", 1): ("base", True, "2B1.1", "ok", "(a) Seven. (b) More.", 7, None)}
