"""Key researchers agree with the critical mass of the marts and with a plain count of author years."""

from collections import defaultdict

from tests import brute
from tests.conftest import data_dir
from topicfolio.plans import comparison_jobs, marts_jobs


def test_hits_add_up(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = data_dir(data_root, name)
        authors = defaultdict(lambda: defaultdict(set))
        for w in brute.load(folder, "authored_works"):
            if w["institution_ror"] is not None and w["year"] is not None and w["concept_level"] in (2, 3):
                authors[w["institution_ror"], w["concept_id"]][w["year"]].add(w["author_openalex_id"])
        want = set()
        for r in marts_jobs.critical_mass(spark, folder).where("has_critical_mass").collect():
            years = authors[r.unit_id, r.concept_id]
            recent = [a for y in sorted(years, reverse=True)[:4] for a in years[y]]
            assert len(recent) == r.active_hits
            want |= {(r.unit_id, r.concept_id, a, len(recent), recent.count(a), len(recent) - recent.count(a))
                     for a in recent if len(recent) - recent.count(a) < 4}
        names = defaultdict(set)
        for r in brute.load(folder, "roster"):
            names[brute.clean(r["OpenAlexID"])].add((r["Name"] or "").strip())
        rows = comparison_jobs.key_researchers(spark, folder).collect()
        assert {(*r[:3], *r[4:]) for r in rows} == want and len(rows) == len(want) > 0
        assert all(r.name in names.get(r.author_openalex_id, {None}) for r in rows)
