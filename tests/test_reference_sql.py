"""Every table with reference SQL equals it on the odd tables.

The odd tables hold nulls, repeated rows, corrected versions and repeated
keys, so they exercise every cleaning rule and tie.
"""

import pytest

from compare import assert_same, data_root, duck
from pollwise.plans import jobs, runs
from pollwise.plans.reference_sql import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = data_root(folder)
    expected = duck(root).execute(REFERENCE_SQL[name]).df()
    run = getattr(runs if hasattr(runs, name) else jobs, name)
    assert_same(run(spark, root), expected)
