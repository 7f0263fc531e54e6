"""Curation lists checked against plain-Python counts."""

import pytest

from tests import brute
from tests.conftest import data_dir
from topicfolio.plans import catalog_jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unit_directory(spark, data_root, folder):
    d = data_dir(data_root, folder)
    want = {}
    for r in brute.load(d, "authored_works"):
        w = want.setdefault(r["unit_id_auto"], (set(), set(), set()))
        if r["unit_name_auto"] is not None:
            w[0].add(r["unit_name_auto"])
        w[1].add(r["author_openalex_id"])
        w[2].add(r["work_id"])
    got = {r.unit_id_auto: r for r in catalog_jobs.unit_directory(spark, d).collect()}
    assert set(got) == set(want)
    for unit, (names, authors, works) in want.items():
        g = got[unit]
        assert (g.names, g.authors, g.works) == (len(names), len(authors), len(works))
        assert g.name in names if names else g.name is None
