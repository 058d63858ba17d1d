"""Rules of lookups, parsing and stored results, on small made-up rows."""

from __future__ import annotations

import json
import uuid
import weakref

import pytest
from pyspark.sql import functions as F

from tomekit.functions.text import parse_json
from tomekit.operators import evaluate, filings, guidelines, hierarchy, outline, retrieval
from tomekit.plans import agents
from tomekit.session import checkpoint_dir
from tomekit.sources.manuals import change_list_violations, page_numbers, paged_json_lines
from tomekit.sources.stored import derived_table
from tomekit.sources.tables import table


@pytest.mark.parametrize("text, value", [
    ('{"offense_level": 7} and {"offense_level": 9}', None), ('["A1"], B2', None), ("1, 2", None), ("", None), ("nul", None),
    (' ["A1", 2] ', '["A1",2]'), ('"x"', '"x"'), ("null", "null"), ('{"a": {"b": 1}}', '{"a":{"b":1}}')])
def test_json_is_the_whole_text(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(F.to_json(parse_json("t"))).first()[0] == value


@pytest.mark.parametrize("request_text, keys", [
    ("18 U.S.C. § 924(c)", ["18usc924c", "18usc924", "924"]), ("18 usc 1028A", ["18usc1028a", "1028a"]),
    ("18USC§§1341", ["18usc1341", "1341"]), ("§ 924 (c)(1)", ["924c1", "924"]), ("fraud", ["fraud"]), ("(a)", ["a"]),
    ("U.S.C.", ["usc"]), ("18 U. S. C. 5", ["18usc5"])])
def test_citation_variants(spark, request_text, keys):
    found = spark.createDataFrame([(request_text,)], "r string").select(guidelines.citation_variants(F.col("r"))).first()[0]
    assert found == keys


def test_citations_match_whole_then_beginning_then_part(spark):
    index = spark.createDataFrame([(2019, c, "m", ["2B1.1"]) for c in (
        "18 U.S.C. § 924", "18 U.S.C. § 924(c)", "18 U.S.C. § 9245", "26 U.S.C. § 77(a)")],
        "edition int, statute_citation string, path string, guideline_sections array<string>")
    asked = spark.createDataFrame([("18 U.S.C. § 924",), ("18 U.S.C. § 92",), ("26 USC 77",), ("245",), ("§ 245",)], "request string")
    found = {(r.request, r.statute_citation, r.tier) for r in guidelines.match_citations(asked, index).collect()}
    assert found == {("18 U.S.C. § 924", "18 U.S.C. § 924", 1), ("26 USC 77", "26 U.S.C. § 77(a)", 2), ("245", "18 U.S.C. § 9245", 3)}


def test_terms_are_found_by_a_prefix_of_any_length(spark):
    terms = spark.createDataFrame([("p", "A", i, 0, t, None, 0) for i, t in enumerate(["Abscess", "Abscond", "Ache"])],
                                  "path string, letter string, preorder int, level int, title string, code string, child_count int")
    terms = terms.withColumn("parse_error", F.lit(None).cast("string")).withColumn("kind", F.lit("main"))
    asked = spark.createDataFrame([("A", "absce"), ("a", "AB"), ("A", "")], "letter string, prefix string")
    rows = hierarchy.browse_terms(asked, terms).collect()
    assert {(r.prefix, r.title) for r in rows} == {("absce", "Abscess"), ("AB", "Abscess"), ("AB", "Abscond"), ("", "Abscess"),
                                                   ("", "Abscond"), ("", "Ache")}


def test_a_blank_revise_to_clears_the_pending_code(spark):
    text = "Revise from: A01 old\r\nRevise to:\r\nRevise to: B02 new\r\nRevise from: C03 x\r\nRevise to: D04 y\r\n"
    files = spark.createDataFrame([("icd/addenda/codes_addenda_2019.txt", 2019, "text/plain", text)],
                                  "path string, edition int, media_type string, content string")
    assert [(r.from_code, r.to_code) for r in change_list_violations(files).collect()] == [("C03", "D04")]


def test_only_the_last_turn_of_a_trace_answers(spark):
    def turn(number: int, text: str, calls: list[str]) -> tuple:
        attributes = {"outputs": {"content": text, "tool_calls": [{"name": "search", "args": json.dumps({"query": q})} for q in calls]}}
        return "t", f"s{number}", None, "model", "CHAT_MODEL", number, number + 1, "OK", json.dumps(attributes)

    spans = spark.createDataFrame([turn(1, "thinking", []), turn(2, "", ["a", "b"]), turn(3, "done", [])],
                                  "trace_id string, span_id string, parent_span_id string, name string, span_type string, "
                                  "start_time_unix_nano long, end_time_unix_nano long, status string, attributes string")
    found = {(r.step, r.action, r["query"] or r.answer) for r in agents.recorded_actions(spans).collect()}
    assert found == {(2, "tool", "a"), (2, "tool", "b"), (3, "answer", "done")}


def test_exports_are_stored_and_skipped_next_time(spark):
    files = spark.createDataFrame([("1", "/a.pdf", "x"), ("1", "/b.pdf", None), ("2", "/c.pdf", "yz")], "docket_id string, source_pdf_path string, page string")
    store = f"{checkpoint_dir(spark)}/export-{uuid.uuid4().hex}"

    def extract(row: dict) -> list[str]:
        if not row["page"]:
            raise ValueError("no page")
        return [row["page"], "end"]

    state = lambda rows: {(r.source_pdf_path, r.status, r.n_chars, r.failure) for r in rows.collect()}
    failed = ("/b.pdf", "failed", None, "ValueError: no page")
    assert state(filings.export_corpus(files, extract, store)) == {("/a.pdf", "exported", 6, None), ("/c.pdf", "exported", 7, None), failed}
    assert state(filings.export_corpus(files, extract, store)) == {("/a.pdf", "skipped_existing", 6, None), ("/c.pdf", "skipped_existing", 7, None), failed}
    kept = spark.read.parquet(store).filter("failure is null")
    assert {(r.source_pdf_path, *r.pages) for r in kept.collect()} == {("/a.pdf", "x", "end"), ("/c.pdf", "yz", "end")}


def test_export_holds_few_texts_at_a_time(spark):
    files = spark.range(600).selectExpr("'1' docket_id", "string(id) source_pdf_path").coalesce(1)

    def extract(row: dict) -> list[str]:
        held = extract.__dict__.setdefault("held", weakref.WeakSet())

        class Page(str):
            __hash__ = object.__hash__

        page = Page(row["source_pdf_path"])
        held.add(page)
        if len(held) > 100:
            raise MemoryError(len(held))
        return [page]

    done = filings.export_corpus(files, extract, f"{checkpoint_dir(spark)}/export-{uuid.uuid4().hex}")
    assert [tuple(r) for r in done.groupBy("status").count().collect()] == [("exported", 600)]


def test_derived_tables_follow_what_the_source_selects(spark):
    folder = f"{checkpoint_dir(spark)}/source-{uuid.uuid4().hex}"
    spark.range(10).write.parquet(folder)
    source = spark.read.parquet(folder)
    assert derived_table(spark, "kept", source.filter("id < 3"), same_rows).count() == 3
    assert derived_table(spark, "kept", source, same_rows).count() == 10
    with pytest.raises(ValueError, match="files"):
        derived_table(spark, "kept", spark.range(3), same_rows)


def same_rows(rows):
    return rows


def test_outline_markers_have_levels(spark):
    marks = ["Section I.", "Appendix I", "A.", "1.", "a.", "1)", "a)", "(1)", "(a)", "x"]
    rows = spark.createDataFrame(list(enumerate(marks)), "i int, m string").orderBy("i").select(outline.marker_level(F.col("m"))).collect()
    assert [r[0] for r in rows] == [1, 1, 2, 3, 4, 5, 6, 5, 6, None]


def test_one_manual_counts_for_each_edition(spark):
    lines = spark.createDataFrame([("guidelines/2019/a.json", 2019), ("guidelines/2019/manual.json", 2019), ("guidelines/2018/b.json", 2018),
                                   ("icd/2019/guidelines.json", 2019)], "path string, edition int")
    assert {r.path for r in outline.one_manual_per_edition(lines).collect()} == {"guidelines/2019/manual.json", "guidelines/2018/b.json"}


def test_the_newest_chunk_of_an_id_stays(spark):
    chunks = spark.createDataFrame([("a", 1, 2020, "x"), ("a", 2, 2018, "y"), ("a", 2, 2019, "z")], "chunk_id string, ordinal int, edition int, text string")
    assert [r.text for r in retrieval.newest_per_id(chunks).collect()] == ["z"]


def test_excerpts_reach_from_before_the_subsection_to_after_it(spark):
    sections = spark.createDataFrame([("2019", "2B1.1", "x" * 20 + "(b)" + "y" * 400)], "edition string, citation string, text string")
    texts = spark.createDataFrame([("1", "2019", "see 2b1.1(b)(2)"), ("2", "2019", "none")], "text_id string, edition string, text string")
    rows = {r.text_id: r for r in outline.link_citations(texts, sections).collect()}
    assert rows["1"].excerpt == "x" * 20 + "(b)" + "y" * 257 and rows["2"].status == "unsupported_query"


def test_paged_manuals_are_read_only_if_all_of_the_file_is_json(spark):
    files = spark.createDataFrame([("a", '{"pages": ["x\\ny", {"page_number": 7, "text": "z"}]}'), ("b", '{"pages":["a"]} trailing'), ("c", '{"pages": 3}'), ("d", "")],
                                  "path string, content string").withColumns({"edition": F.lit(2019), "media_type": F.lit("application/json")})
    assert [tuple(r) for r in paged_json_lines(files).orderBy("line_no").collect()] == [("a", 2019, 1, 1, "x"), ("a", 2019, 1, 2, "y"), ("a", 2019, 2, 3, "z")]
    assert {(r.path, r.page_no, r.page_number) for r in page_numbers(files).collect()} == {("a", 1, None), ("a", 2, 7)}


def test_the_last_value_of_a_repeated_key_counts(spark, tmp_path):
    spark.createDataFrame([('{"predicted_icd_codes": ["A1"], "predicted_icd_codes": ["B2"]}',)], "raw_output string").write.parquet(f"{tmp_path}/t.parquet")
    rows = table(spark, str(tmp_path), "t").withColumns({"method": F.lit("icd_rag"), "status": F.lit("ok"), "expected": F.lit("[]"), "variant": F.lit("v"), "case_id": F.lit("1")})
    found = evaluate.parse_predictions(rows).first()
    assert (found.parse_status, found.predicted_codes) == ("ok", ["B2"])


def test_section_titles_take_all_their_wrapped_lines(spark):
    lines = ["§2B1.1. Larceny, Embezzlement,", "and Other Forms of Theft;", "Offenses Involving Stolen Property;", "Property Damage", "(a) Base Offense Level: 7",
             "Text of the rule", "§2B1.1", "Goes on without a full stop", "§2B1.2", "Title below the number", "Commentary", "Words"]
    rows = spark.createDataFrame([("guidelines/2019/manual.json", 2019, 1 + (i > 5), i + 1, line) for i, line in enumerate(lines)],
                                 "path string, edition int, page_no int, line_no int, line string")
    found = {r.citation: (r.title, r.text) for r in outline.guideline_sections(rows).collect()}
    assert found == {"2B1.1": ("Larceny, Embezzlement, and Other Forms of Theft; Offenses Involving Stolen Property; Property Damage",
                               "(a) Base Offense Level: 7\nText of the rule\n\nGoes on without a full stop"),
                     "2B1.2": ("Title below the number", "Commentary\nWords")}
