"""Unreadable records stop the job, or are set aside whole and counted. All records here are made up for the test."""

import json

import pytest

from tests.conftest import rows_of
from topicfolio import schemas
from topicfolio.plans.harvest import harvest_responses
from topicfolio.sources.responses import scan_work_records_json

RECORD = {"id": "w1", "publication_date": "2020-05-01", "updated_date": "2024-01-01T00:00:00.123456Z",
          "authorships": [{"author": {"id": "a1"}, "raw_affiliation_string": "Bee Lab", "institutions": [{"ror": "r1"}]}, None],
          "concepts": [{"id": "c1", "level": 2, "display_name": "Bees"}], "unknown_field": [1, {"x": None}]}


def test_lines(spark, tmp_path):
    good, broken = [json.dumps(RECORD), "{}", "  "], [json.dumps(RECORD)[:-1], "oops", '["w1"]', '{"id": "w2", "publication_year": "soon"}']
    (tmp_path / "good.json").write_text("\n".join(good))
    rows = scan_work_records_json(spark, str(tmp_path / "good.json")).collect()
    assert [(r.id, r.updated_date.microsecond, r.concepts[0].level) for r in rows if r.id] == [("w1", 123456, 2)] and len(rows) == 2
    (tmp_path / "all.json").write_text("\n".join(good + broken))
    with pytest.raises(Exception, match="unreadable text"):
        scan_work_records_json(spark, str(tmp_path / "all.json")).collect()
    kept = scan_work_records_json(spark, str(tmp_path / "all.json"), rejects=str(tmp_path / "rejects"))
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, rows))
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "rejects")).collect()) == sorted(broken)


def test_harvest_counts_what_to_fetch_again(spark, tmp_path):
    second = {**RECORD, "id": "w2", "authorships": [{"author": {"id": "a2"}}, {"author": {"id": "a1"}}]}
    newer = {**second, "updated_date": "2024-02-01T00:00:00Z", "concepts": [{"id": "c1", "level": 2}, {"id": "c2", "level": 0}]}
    page = json.dumps({"results": [RECORD, second]})
    responses = [("a1", page), ("a1", page[:-1]), ("a2", json.dumps({"results": [newer], "meta": {}})), ("a2", '{"results": null}'),
                 ("a3", "{}"), ("a3", None), (None, "<html>")]
    responses = spark.createDataFrame(responses, "author_openalex_id string, response string")
    roster = spark.createDataFrame([{"OpenAlexID": i} for i in ("a1", " a1 ", "a2", "a3", "a4", "nan")], schemas.ROSTER)
    rules, overrides = spark.createDataFrame([], schemas.ALIAS_RULES), spark.createDataFrame([], schemas.OVERRIDES)
    with pytest.raises(Exception, match="unreadable text"):
        harvest_responses(responses, roster, rules, overrides, str(tmp_path / "strict"))
    got = harvest_responses(responses, roster, rules, overrides, str(tmp_path / "out"), set_aside=True)
    assert rows_of(got) == [("a1", 2, 1, 2), ("a2", 2, 0, 1), ("a3", 2, 1, 0), ("a4", 0, 0, 0)]
    aside = spark.read.parquet(str(tmp_path / "out/unreadable_responses"))
    assert rows_of(aside) == sorted([("a1", page[:-1]), ("a3", None), (None, "<html>")], key=repr)
    assert spark.read.parquet(str(tmp_path / "out/works")).where("work_id = 'w2'").count() == 6  # a1 twice and a2, two concepts each
