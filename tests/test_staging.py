import pytest

from estatemill.plans import staging
from estatemill.plans.staging_sql import STAGING_SQL
from tests.oracle import duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", sorted(STAGING_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_staging_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    cols, expected = duck(data_dir, STAGING_SQL[name])
    got = getattr(staging, name)(spark, data_dir)
    assert got.columns == cols
    assert spark_rows(got, cols) == duck_rows(expected)
