"""The manuals' outline, searches that return text, and agents that browse, on small manuals that the tests make up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tomekit.operators import chunks, contents, inference
from tomekit.operators.statutes import statute_headings
from tomekit.plans import browsing, passages


def outline(spark):
    # A level may be left out (section 4 stands under no chapter), and a top entry may have nothing below it.
    headings = [("usc_title18", 2019, 10, 0, "Title 18"), ("usc_title18", 2019, 11, 1, "Part I"), ("usc_title18", 2019, 12, 2, "Chapter 1"),
                ("usc_title18", 2019, 13, 3, "§1. First"), ("usc_title18", 2019, 14, 3, "§2.  Second"), ("usc_title18", 2019, 15, 1, "Part II"),
                ("usc_title18", 2019, 16, 3, "§4. Fourth"), ("usc_title18", 2019, 17, 2, "Chapter 9"), ("usc_title18", 2019, 18, 3, "§1. First"),
                ("ussg", 2018, 1, 1, "Alone"), ("ussg", 2018, 2, 0, "Top"), ("ussg", 2019, 1, 0, "Top of 2019")]
    rows = spark.createDataFrame(headings, "manual string, edition int, place int, level int, heading string")
    return contents.nest(rows.repartition(4))


def test_every_subtree_is_a_range(spark):
    found = [(r.heading, r.pos, r.last_pos, r.parent_pos, r.depth) for r in outline(spark).filter("manual = 'usc_title18'").orderBy("pos").collect()]
    assert found == [("Title 18", 1, 9, None, 0), ("Part I", 2, 5, 1, 1), ("Chapter 1", 3, 5, 2, 2), ("§1. First", 4, 4, 3, 3), ("§2.  Second", 5, 5, 3, 3),
                     ("Part II", 6, 9, 1, 1), ("§4. Fourth", 7, 7, 6, 2), ("Chapter 9", 8, 9, 6, 2), ("§1. First", 9, 9, 8, 3)]
    other = {(r.edition, r.heading): (r.pos, r.last_pos, r.parent_pos, r.depth) for r in outline(spark).filter("manual = 'ussg'").collect()}
    assert other == {(2018, "Alone"): (1, 1, None, 0), (2018, "Top"): (2, 2, None, 0), (2019, "Top of 2019"): (1, 1, None, 0)}


def test_no_headings(spark):
    assert contents.nest(spark.createDataFrame([], "manual string, edition int, place int, level int, heading string")).count() == 0


def test_guideline_sections_stand_under_the_deepest_contents_entry(spark):
    tree = spark.createDataFrame([("chapter", 2, None, None, "CHAPTER TWO. OFFENSES", 1), ("part", 2, "A", None, "PART A - PERSONS", 2),
                                  ("subheading", 2, "A", 1, "1. HOMICIDE", 3), ("part", 2, "B", None, "PART B - THEFT", 5)],
                                 "kind string, chapter int, part string, subheading int, heading string, line_no int").withColumn("edition", F.lit(2019))
    sections = spark.createDataFrame([("2A1.1", "Murder", 1), ("2A10.1", "Odd", 2), ("2A1.2", None, 3), ("2C1.1", "Bribery", 4), ("9Z1.1", "Lost", 5)],
                                     "citation string, title string, place int").withColumn("edition", F.lit(2019))
    rows = contents.nest(contents.guideline_headings(tree, sections).withColumn("manual", F.lit("ussg"))).orderBy("pos").collect()
    assert [" > ".join(r.headings) for r in rows] == [
        "CHAPTER TWO. OFFENSES", "CHAPTER TWO. OFFENSES > PART A - PERSONS", "CHAPTER TWO. OFFENSES > PART A - PERSONS > 1. HOMICIDE",
        "CHAPTER TWO. OFFENSES > PART A - PERSONS > 1. HOMICIDE > §2A1.1. Murder", "CHAPTER TWO. OFFENSES > PART A - PERSONS > 1. HOMICIDE > §2A1.2",
        "CHAPTER TWO. OFFENSES > PART A - PERSONS > §2A10.1. Odd", "CHAPTER TWO. OFFENSES > PART B - THEFT", "CHAPTER TWO. OFFENSES > §2C1.1. Bribery", "§9Z1.1. Lost"]


def test_statute_headings_are_read_by_class(spark):
    html = ("<h1 class='usc-title-head'>TITLE 18</h1><h3 class=\"part-head\">PART I&mdash;X</h3><h4 class='note-head'>Notes</h4>"
            "<h4 class='section-head'>&#167;7. <b>Seven</b></h4><h2>plain</h2>")
    files = spark.createDataFrame([("a.htm", 2019, "text/html", html), ("b", 2019, "application/json", html)], "path string, edition int, media_type string, content string")
    assert [(r.level, r.heading) for r in statute_headings(files).orderBy("place").collect()] == [(0, "TITLE 18"), (1, "PART I—X"), (3, "§7. Seven")]


def test_entries_are_found_by_heading_and_by_way(spark):
    asked = spark.createDataFrame([(1, "§1. first"), (2, "CHAPTER  9 > §1"), (3, "part"), (4, " "), (5, "part ii > §1"), (6, None), (7, "§2. second")],
                                  "request_id int, target string").withColumns({"manual": F.lit("usc_title18"), "edition": F.lit(None).cast("int")})
    found = {}
    for r in contents.find_entries(asked, outline(spark)).collect():
        found.setdefault(r.request_id, set()).add(r.pos)
    assert found == {1: {4, 9}, 2: {9}, 3: {2, 6}, 7: {5}}


def library(spark):
    rows = outline(spark)
    texts = F.when(F.col("heading").startswith("§"), F.concat(F.lit("Text of "), "heading"))
    return contents.children(rows, rows).withColumn("text", texts).checkpoint(eager=True)


def test_entries_open_with_their_text_and_children(spark):
    asked = spark.createDataFrame([("a", "/", "sentencing", 2019), ("b", "part ii", None, None), ("c", "§4", "sentencing", 2001), ("d", "§4", "coding", None),
                                   ("e", "top", None, 2018)], "rid string, query string, domain string, year int")
    found = {r.rid: r.result for r in browsing.open_entries(asked, library(spark)).collect()}
    assert found == {"a": "- Title 18\n- Top of 2019", "b": "Title 18 > Part II\n- §4. Fourth\n- Chapter 9",
                     "c": "Title 18 > Part II > §4. Fourth\nText of §4. Fourth", "e": "Top"}
    listed = {r.rid: r.result for r in browsing.list_entries(asked, library(spark), most=1).collect()}
    assert listed == {"b": "Title 18 > Part II", "e": "Top"}


def test_agents_browse_until_they_answer(spark):
    held = library(spark)
    cases = spark.createDataFrame([("deep",), ("lost",), ("quick",)], "case_id string")
    way = ["/", "Title 18", "Part II", "Chapter 9", "§1"]

    def policy(open_cases, step, results):
        # made-up agent: follows a fixed way down; one case keeps asking for nothing, one answers at once
        rows = open_cases.withColumn("query", F.when(F.col("case_id") == "lost", "nowhere").otherwise(way[step - 1] if step <= len(way) else None))
        last = results.filter(F.col("step") == step - 1).select("case_id", "result")
        answer = F.when(F.col("case_id") == "quick", "at once").when(F.col("query").isNull(), F.col("result"))
        return rows.join(last, "case_id", "left").select("case_id", F.when(answer.isNull(), "tool").otherwise("answer").alias("action"),
                                                         F.lit("open_entry").alias("tool"), "query", answer.alias("answer"))

    def tool(requests):
        asked = requests.withColumns({"rid": F.col("case_id"), "domain": F.lit(None).cast("string"), "year": F.lit(2019)})
        return asked.join(browsing.open_entries(asked, held), "rid", "left").withColumn("status", F.when(F.col("result").isNull(), "not_found").otherwise("ok"))

    rows = {r.case_id: r for r in inference.retrieve_in_rounds(cases, policy, {"open_entry": tool}, 7, exhausted="error").collect()}
    assert (rows["deep"].outcome, rows["deep"].steps, rows["deep"].answer.split("\n")[-1]) == ("answered", 6, "Text of §1. First")
    assert [h.query for h in rows["deep"].history] == way
    assert (rows["quick"].answer, rows["quick"].steps, rows["quick"].history) == ("at once", 1, [])
    assert (rows["lost"].status, rows["lost"].answer, rows["lost"].steps, len(rows["lost"].history)) == ("error", None, 7, 7)


def test_main_terms_are_rendered_with_their_sub_terms(spark):
    terms = [("x", 0, "A", 0, "Abscess", None, "see Boil", None, 0), ("x", 1, "A", 1, "arm", "L02.4", None, "Arm", 0), ("x", 2, "A", 2, "left", "L02.41", None, None, 0),
             ("x", 3, "A", 1, "leg", None, None, None, 0), ("x", 4, "A", 0, "Ache", "R52", None, None, 4)]
    rows = spark.createDataFrame(terms, "path string, preorder int, letter string, level int, title string, code string, see string, see_also string, root_preorder int"
                                 ).withColumn("parse_error", F.lit(None).cast("string"))
    head = "Document: ICD-10-CM INDEX TO DISEASES and INJURIES\nLetter: A\nMain term: "
    whole = [tuple(r)[1:] for r in chunks.main_term_chunks(rows).orderBy("ordinal").collect()]
    assert whole == [(1, None, head + "Abscess\n\nAbscess (see=see Boil)\n arm (code=L02.4, see_also=Arm)\n left (code=L02.41)\n leg"), (2, "R52", head + "Ache\n\nAche (code=R52)")]
    split = [tuple(r)[1:] for r in chunks.main_term_chunks(rows, max_chars=90).orderBy("ordinal").collect()]
    assert split == [(1, "L02.4", head + "Abscess\n\narm (code=L02.4, see_also=Arm)\n left (code=L02.41)"), (2, None, head + "Abscess\n\nleg"), (3, "R52", head + "Ache\n\nAche (code=R52)")]


def test_passages_come_with_their_text_and_keep_to_their_domain(spark):
    held = spark.createDataFrame([("c1", "coding", 2019, "fracture of the left arm", "S42"), ("c2", "coding", 2019, "burn of the hand", "T23"),
                                  ("l1", "sentencing", 2018, "fracture of trust", None), ("l2", "sentencing", 2019, "fracture of trust and arm", None)],
                                 "chunk_id string, domain string, edition int, text string, code string").withColumns({"source_type": F.lit("s"), "searched": F.col("text")})
    asked = spark.createDataFrame([("q1", "Arm FRACTURE", "coding", None), ("q2", "arm fracture", "coding", None), ("q3", "fracture", "sentencing", 2018), ("q4", "arm", None, None)],
                                  "query_id string, text string, domain string, edition int")
    best = {r.query_id: (r.chunk_id, r.code, r.text) for r in passages.find_passages(asked, held).filter("rank = 1").collect()}
    assert best == {"q1": ("c1", "S42", "fracture of the left arm"), "q2": ("c1", "S42", "fracture of the left arm"), "q3": ("l1", None, "fracture of trust"),
                    "q4": ("c1", "S42", "fracture of the left arm")}
    every = passages.find_passages(asked, held).groupBy("query_id").agg(F.collect_set("chunk_id").alias("ids")).collect()
    assert {r.query_id: len(r.ids) for r in every} == {"q1": 2, "q2": 2, "q3": 1, "q4": 4}
