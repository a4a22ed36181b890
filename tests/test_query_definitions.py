"""Tests that every query with a `.sql` definition matches the result of running that SQL in DuckDB."""

import pytest

from tests.support import assert_same_rows, data_dir, run_reference_query
from tickwarden.catalog import QUERIES
from tickwarden.plans.definitions import sql_definitions


@pytest.mark.parametrize("name", list(sql_definitions(QUERIES)))
class MatchesDefinition:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, run_ahead, setting):
        spark, input_dir = setting
        return run_ahead(
            lambda name: (
                QUERIES[name](spark, input_dir).toArrow(),
                run_reference_query(name, input_dir),
            )
        )

    def test_query(self, results, name):
        actual, expected = results[name].result()
        assert expected.num_rows > 0
        assert_same_rows(actual, expected)


class TestOnSampleData(MatchesDefinition):
    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, spark):
        return spark, data_dir("sf0.01")


class TestOnAwkwardDataAtScale(MatchesDefinition):
    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, spark_at_scale, awkward_dir):
        return spark_at_scale, awkward_dir
