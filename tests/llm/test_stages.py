import pyarrow as pa

from leadledger.llm.batches import iter_slices
from leadledger.llm.stages import bounded_sample, finish_stage
from tests.support import tuples


def test_slices_respect_size_limit_and_preserve_all_rows_in_order():
    values = pa.array(["x" * size for size in (5, 500, 0, 30, 30, 30, 30, 1)] + [None])
    batches = list(iter_slices(values, 100))
    assert pa.concat_arrays(batches) == values
    assert all(batch.nbytes <= 100 or len(batch) == 1 for batch in batches)


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS value")
    sample = tuples(bounded_sample(df, 50))
    assert sample.total() == len(sample) == 50
    assert tuples(bounded_sample(df.repartition(7), 50)) == sample


def test_finish_stage_writes_to_checkpoint_dir_without_changing_conf(spark):
    original_conf = spark.conf.getAll
    materialized_df = finish_stage(spark.range(10).repartition(2))
    assert materialized_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert spark.conf.getAll == original_conf
