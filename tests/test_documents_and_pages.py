"""Lists of changes, views of documents and records of pages on small made-up inputs."""

from __future__ import annotations

import json

from dustline.plans import documents, extract


def test_changes_see_the_ones_before(spark):
    bodies = {"a": {"name": "Ä", "gpa": None}, "b": {"fullTime": True, "gpa": 3.5}, "c": {"gpa": 2}, "d": {"fullTime": False, "gpa": None},
              "e": {"fullTime": None}, "f": {"gpa": None, "x": {}}}
    docs = spark.createDataFrame([(k, json.dumps(v, ensure_ascii=False)) for k, v in bodies.items()], "doc_id string, body string")
    changed, counts = documents.apply_changes(docs, documents.STUDY_CHANGES)
    # a: fullTime false, then its null gpa goes, then it is the first part-time student and is deleted.
    assert {r.doc_id: json.loads(r.body) for r in changed.collect()} == {
        "b": {"fullTime": True, "gpa": 3.5}, "c": {"gpa": 2, "fullTime": True}, "d": {"fullTime": False, "gpa": None},
        "f": {"gpa": None, "x": {}, "fullTime": True}}
    assert counts == [("first without fullTime", 3, 1), ("others without fullTime", 2, 2), ("first null gpa", 3, 1),
                      ("first part-time", 2, 1), ("without gpa", 1, 1)]
    again, none = documents.apply_changes(changed.limit(0), documents.STUDY_CHANGES)
    assert again.count() == 0 and all(n == 0 for _, n, _ in none)


def test_changes_are_written_with_their_counts(spark, small_dir, tmp_path):
    root = str(tmp_path / "changes")
    documents.doc_apply_changes(spark, small_dir, root)
    assert spark.read.parquet(f"{root}/matches").count() == 5
    assert spark.read.parquet(f"{root}/student_docs").count() > 0


def test_field_views_reach_into_objects_and_arrays(spark):
    bodies = [{"name": "Żółć", "gpa": None, "address": {"street": "s", "zip": "1", "city": "c"}, "grades": [{"score": 1, "course": "m"}, 5, None]},
              {"address": {"zip": "1"}, "grades": {"score": 2}}, {"address": None, "grades": [[{"score": 1}]], "score": 1}, {}]
    docs = spark.createDataFrame([(str(i), json.dumps(b, ensure_ascii=False)) for i, b in enumerate(bodies)], "doc_id string, body string")
    got = {r.doc_id: (json.loads(r.included), json.loads(r.excluded))
           for r in documents.field_views(docs, ["name", "gpa"], ["address.street", "address.zip", "grades.score", "no.such"]).collect()}
    assert got["0"] == ({"name": "Żółć", "gpa": None},
                        {"name": "Żółć", "gpa": None, "address": {"city": "c"}, "grades": [{"course": "m"}, 5, None]})
    assert got["1"] == ({}, {"address": {}, "grades": {}})
    assert got["2"] == ({}, bodies[2]) and got["3"] == ({}, {})


def test_match_results_come_from_innermost_tables_with_a_venue(spark):
    match = ("<table><tr><td colspan=2>Chile</td><td>2&nbsp;– 1</td><th>Peru</th></tr><tr><td>Goals</td></tr><tr><td>Venue: Arena &amp; Park, Lima </td></tr></table>")
    page = f"<table class=wikitable><tr><td>Pos</td></tr></table><table><tr><td>Outer</td><td>{match}</td></tr></table><table><tr><td>A</td><td>v</td><td>B</td></tr><tr><td>Venue:</td></tr></table>"
    pages = spark.createDataFrame([(1, "http://x.org/cup/1998?a=1", page), (2, "http://1998", match.replace("– 1", "– 1 (aet)")),
                                   (3, "http://x.org/1998/", "<p>Venue: none</p>"), (4, "u", None)], "page_id bigint, url string, html string")
    assert sorted(map(tuple, extract.match_results(pages).collect())) == [
        (1, 0, 1998, "Chile", "2 – 1", "Peru", 2, 1, "Arena & Park, Lima"), (1, 1, 1998, "A", "v", "B", None, None, ""),
        (2, 0, None, "Chile", "2 – 1 (aet)", "Peru", None, None, "Arena & Park, Lima")]


def test_records_of_any_container(spark):
    page = '<ul><li class="job big"><h2>Cook</h2><a href="/1" title="t">see</a></li><li class="job"><b>x</b></li><li>other</li></ul>'
    pages = spark.createDataFrame([(1, "u", page)], "page_id bigint, url string, html string")
    got = extract.page_records(pages, "li", "job", {"title": ("h2", None), "link": ("a", "href")})
    assert sorted(map(tuple, got.collect())) == [(1, 0, "Cook", "/1"), (1, 1, None, None)]
