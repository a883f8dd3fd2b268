"""Scratch storage that is shared by all executors and survives executor loss."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from leadledger.errors import LedgerError
from leadledger.sources.filesystem import TemporaryFolder

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. For as long as it runs, it gets a folder in
    ``$LEADLEDGER_SCRATCH_DIR``, or else in its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise LedgerError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        parent = os.environ.get("LEADLEDGER_SCRATCH_DIR") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
        sc.setCheckpointDir(TemporaryFolder(spark, parent).location)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, truncating the lineage.

    Downstream queries get column pruning and accurate size statistics, and executor loss causes a
    re-read instead of a recomputation. The files are deleted when the enclosing :func:`scratch_scope`
    exits or, if there is none, when the application ends.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(folder.remove)
    rows.write.mode("append").parquet(folder.location)
    return spark.read.schema(rows.schema).parquet(folder.location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in a block or decorated function on exit. Results must be published before then."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize_with_cleanup(
    build_fn: Callable[[], DataFrame],
    store_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Store the result of ``build_fn``, then delete the intermediate tables it materialized."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(store_fn, build_fn())
