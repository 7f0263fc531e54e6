"""Roster, seed, taxonomy and curation jobs agree with their DuckDB statements."""

import pytest

from tests.conftest import data_dir, duck_rows, rows_of
from topicfolio.operators import catalog_sql as S
from topicfolio.plans import catalog_jobs as C
from topicfolio.plans import harvest_jobs as H

JOBS = {
    "roster_ids": H.roster_ids, "staged_authors": H.staged_authors, "override_table": H.override_table,
    "override_conflicts": H.override_conflicts, "taxonomy_seed": C.taxonomy_seed,
    "taxonomy_dangling_parents": C.taxonomy_dangling_parents, "taxonomy_ancestors": C.taxonomy_ancestors,
    "taxonomy_coverage": C.taxonomy_coverage, "concept_label_variants": C.concept_label_variants,
    "author_unit_moves": C.author_unit_moves, "unit_directory": C.unit_directory,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_root, folder, name):
    d = data_dir(data_root, folder)
    assert rows_of(JOBS[name](spark, d)) == duck_rows(d, getattr(S, name.upper() + "_SQL"))

