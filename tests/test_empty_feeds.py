"""Test that every query runs on empty feeds, as it must for a newly launched venue."""

import pytest

from tests.support import LandingZone
from tickwarden.catalog import QUERIES
from tickwarden.sources.feeds import FEEDS


@pytest.mark.parametrize("name", list(QUERIES))
class TestEmptyFeeds:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, run_ahead, spark, tmp_path_factory):
        landing = LandingZone(tmp_path_factory.mktemp("empty"))
        for feed in FEEDS.values():
            landing.add(feed)
        return run_ahead(lambda name: QUERIES[name](spark, landing.dir).collect())

    def test_query_returns_no_rows(self, results, name):
        rows = results[name].result()
        if name == "monitor_ingest_streams":
            assert [
                (row.rows_read, row.rows_stored, row.rows_rejected, row.failures)
                for row in rows
            ] == [(0,) * 4] * 7
        else:
            assert rows == []
