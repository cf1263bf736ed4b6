"""Fixtures for the corpus operators."""

import pytest

from tablecraft.llm.lookups import BROADCAST_SETTING
from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture
def documents(table):
    """Return a factory for (doc_id, text, lang) DataFrames with at most three partitions."""
    return lambda rows: table(rows, DOCUMENT_SCHEMA).coalesce(3)


@pytest.fixture(params=["broadcast", "shuffle"])
def joining(request, spark):
    """Run a test with broadcast joins enabled, then disabled to force shuffle joins."""
    if request.param == "shuffle":
        spark.conf.set(BROADCAST_SETTING, "-1")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
