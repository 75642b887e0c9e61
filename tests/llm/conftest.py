from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import configured
from tests.llm.corpora import EXECUTION_CONFS


@pytest.fixture(params=EXECUTION_CONFS)
def any_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test on each code path: small corpus, large groups and large tables."""
    with configured(spark, EXECUTION_CONFS[request.param]):
        yield
