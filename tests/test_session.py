import pytest

from leadledger.session import run_concurrently
from tests.support import Stop


def test_run_concurrently_preserves_result_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "sales")
    try:
        assert run_concurrently(
            spark, spark.range(3).count, lambda: sc.getLocalProperty("team")
        ) == [3, "sales"]
    finally:
        sc.setLocalProperty("team", None)


def test_run_concurrently_propagates_first_error(spark):
    def fail():
        raise Stop

    with pytest.raises(Stop):
        run_concurrently(spark, lambda: None, fail, lambda: 1 / 0)
