"""Every query that has reference SQL returns what the SQL states, on the small and the odd tables."""

import pytest

from compare import diff, duckdb_for
from medsupply.plans import queries
from medsupply.plans import sql

NAMES = sorted(sql.queries_with_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    got = getattr(queries, name)(spark, data_dir).toPandas()
    want = duckdb_for(data_dir).execute(sql.composed(name)).df()
    assert diff(got, want) is None, diff(got, want)


def test_every_reference_sql_names_a_query():
    for name in NAMES:
        assert callable(getattr(queries, name))
