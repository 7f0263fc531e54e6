"""Sources: JSON record dumps, delimited seeds with file order, works and totals as text, YAML taxonomy."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from topicfolio.operators import seeds
from topicfolio.sources import seeds_csv
from topicfolio.sources.responses import scan_work_records_json
from topicfolio.sources.tables import read_table
from topicfolio.sources.taxonomy_yaml import scan_taxonomy_yaml


def test_json_records_and_pages_round_trip(spark, data_root):
    d = data_dir(data_root, "odd")
    recs = read_table(spark, d, "work_records")
    out = tempfile.mkdtemp(prefix="json-")
    recs.write.json(f"{out}/lines")
    back = scan_work_records_json(spark, f"{out}/lines")
    assert back.count() == recs.count()
    assert rows_of(back.select("id", "publication_date", "concepts")) == rows_of(
        recs.select("id", "publication_date", "concepts"))
    pages = recs.groupBy((F.abs(F.hash("id")) % 7).alias("p")).agg(F.collect_list(F.struct(*recs.columns))
                                                                   .alias("results"))
    pages.select("results").write.json(f"{out}/pages")
    assert scan_work_records_json(spark, f"{out}/pages", pages=True).count() == recs.count()


def test_seed_csv_keeps_file_order_and_headers(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    # Rules made up for the test; headers in mixed case, one blank priority.
    with open(os.path.join(folder, "rules.csv"), "w") as f:
        f.write("Pattern,UNIT_ID,unit_name,Priority\n(?i)b,unit:b,B,5\n(?i)a,unit:a,A,5\n(,unit:bad,Bad,\n")
    rules = seeds_csv.read_alias_rules_csv(spark, os.path.join(folder, "rules.csv"))
    table = {r.unit_id: r for r in seeds.alias_rule_table(rules).collect()}
    assert table["unit:b"].rank == 1 and table["unit:a"].rank == 2
    assert table["unit:bad"].valid is False and table["unit:bad"].priority == 0
    with open(os.path.join(folder, "ovr.csv"), "w") as f:
        f.write("author_openalex_id,unit_id,unit_name\nA1,unit:x,X\nA1,unit:y,Y\n")
    ovr = seeds.override_table(seeds_csv.read_overrides_csv(spark, os.path.join(folder, "ovr.csv"))).collect()
    assert [(r.author_openalex_id, r.unit_id) for r in ovr] == [("A1", "unit:y")]
    assert seeds_csv.read_alias_rules_csv(spark, os.path.join(folder, "absent.csv")).count() == 0
    assert seeds_csv.read_overrides_csv(spark, os.path.join(folder, "absent.csv")).count() == 0


def test_works_and_totals_from_text(spark, data_root):
    d = data_dir(data_root, "sf0.001")
    works = read_table(spark, d, "authored_works")
    out = tempfile.mkdtemp(prefix="works-csv-")
    from topicfolio.sources.exports import write_csv

    write_csv(works, f"{out}/works")
    assert rows_of(seeds_csv.read_works_csv(spark, f"{out}/works")) == rows_of(works)
    with open(f"{out}/globals.csv", "w") as f:
        f.write("period,concept_id,global_works\n2020.0,C1,3.0\n,C2,1\n")
    got = sorted(tuple(r) for r in seeds_csv.read_globals_csv(spark, f"{out}/globals.csv").collect())
    assert got == [("C1", 2020, 3), ("C2", None, 1)]


def test_taxonomy_seed_csv(spark, data_root):
    from topicfolio.plans import catalog_jobs

    d = data_dir(data_root, "odd")
    out = tempfile.mkdtemp(prefix="seed-csv-")
    want = rows_of(catalog_jobs.taxonomy_seed(spark, d, out))
    assert rows_of(seeds_csv.read_taxonomy_seed_csv(spark, f"{out}/concept_taxonomy")) == want


def test_taxonomy_yaml(spark):
    folder = tempfile.mkdtemp(prefix="yaml-")
    # Topic nodes made up for the test.
    with open(os.path.join(folder, "a.yaml"), "w") as f:
        f.write("- id: TAX:A\n  label: Area A\n  level: 1\n  parents: []\n"
                "- id: C1\n  label: Topic 1\n  level: 2\n  parents: [TAX:A]\n  include_keywords: [cow*, herd]\n")
    with open(os.path.join(folder, "b.yaml"), "w") as f:
        f.write("- id: C2\n  level: 3\n  parents: [C1, TAX:A]\n")
    nodes = {r.id: r for r in scan_taxonomy_yaml(spark, folder).collect()}
    assert set(nodes) == {"TAX:A", "C1", "C2"}
    assert nodes["C1"].include_keywords == ["cow*", "herd"] and nodes["C2"].label is None
    assert nodes["C2"].parents == ["C1", "TAX:A"] and nodes["C2"].synonyms is None
