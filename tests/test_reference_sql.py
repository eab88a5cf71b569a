"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from cnvloom.plans import queries as Q
from cnvloom.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue("odd" if folder == "odd" else "sf001")
    df = getattr(Q, name)(spark, data_dir)
    assert_same(df, data_dir, REFERENCE_SQL[name])
