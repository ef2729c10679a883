"""Every job with reference SQL returns the same bag of rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from sentiscope.reference_sql import all_reference_sql
from tests.compare import diff, duckdb_rows

JOBS = sorted(all_reference_sql())


def _job(name):
    from sentiscope.plans import (archive, feed, maintenance, rollout, searches, social, statuses, tokens, topics,
                                  trends)
    from sentiscope.streaming import archive_index, opinion
    from sentiscope.streaming import jobs as streams
    from sentiscope.streaming import trends as trend_streams
    for module in (archive, feed, maintenance, rollout, searches, social, statuses, tokens, topics, trends, streams, archive_index,
                   opinion, trend_streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    spark_rows = _job(name)(spark, data).collect()
    ref_rows = duckdb_rows(data, all_reference_sql()[name])
    problem = diff(spark_rows, ref_rows)
    assert not problem, problem
