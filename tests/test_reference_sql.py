"""Every analytics query matches its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from postlake import jobs
from postlake.operators import merge as MG

from .compare import same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_reference_sql_on_fixed_columns(spark, folder):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols = MG.MERGE_LATEST_COLUMNS
    sql = f"SELECT {', '.join(cols)} FROM ({MG.MERGE_LATEST_POSTS_SQL})"
    ok, why = same_rows(jobs.merge_latest_posts(spark, tables).select(*cols), tables, sql)
    assert ok, why
