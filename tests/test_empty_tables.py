"""Check that every query handles empty input, returning no rows or a zero grand total."""

import pytest

from opsflow.cli import QUERIES
from tests.support import assert_rows

GRAND_TOTAL_ROWS = {
    "login_totals": [(None, 0, 0, 0)],
    "commenter_reach_approx": [(None, 0, 0)],
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_dir, name):
    assert_rows(QUERIES[name](spark, empty_dir), GRAND_TOTAL_ROWS.get(name, []))
