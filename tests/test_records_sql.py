"""Record-side jobs agree with their DuckDB statements."""

import pytest

from tests.conftest import data_dir, duck_rows, rows_of
from topicfolio.operators import records_sql as S
from topicfolio.plans import harvest_jobs as H

QUERIES = ["record_dates", "records_since", "best_institutions", "roster_works", "roster_coverage",
           "record_quarantine"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, data_root, folder, name):
    d = data_dir(data_root, folder)
    assert rows_of(getattr(H, name)(spark, d)) == duck_rows(d, getattr(S, name.upper() + "_SQL"))
