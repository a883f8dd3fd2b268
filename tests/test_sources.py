from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from leadledger.errors import ConcurrentWriteError, LedgerError, SchemaError
from leadledger.functions.keys import slug_of
from leadledger.operators.records import filter_active_leads
from leadledger.operators.snapshot import build_snapshot
from leadledger.plans.extracts import SourceExtracts
from leadledger.queries import audits, cleaning, inputs, lake
from leadledger.schemas import HISTORY_SCHEMA, LEADS_SCHEMA, LONG, TEXT, columns
from leadledger.sources import catalog, workspace
from leadledger.sources.files import read_files
from leadledger.sources.published import BusinessPartitionedTable, PublishedTable
from leadledger.sources.tables import Sources
from tests import brute_force, odd_tables
from tests.odd_tables import BUSINESS_IDS
from tests.support import (
    RUN_TIME,
    create_arrow_table,
    to_multiset,
    day,
    collect_dicts,
    get_executed_plan,
    create_df,
    make_record,
    tuples,
    write_tables,
)

NUMBERED_SCHEMA = columns(business_id=TEXT, number=LONG)


@pytest.fixture(scope="module")
def odd():
    return odd_tables.generate_tables(seed=5)


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_recursive_read_resolves_columns_by_name(spark, tmp_path, file_format):
    root = str(tmp_path / "table")
    create_df(spark, "a string, b string, c string", [("a", "", None)]).write.save(
        root, file_format
    )
    create_df(spark, "extra int, b string, a string", [(1, "b", "a")]).write.save(
        f"{root}/x/c=folder", file_format
    )
    result_df = read_files(
        spark, root, columns(a=TEXT, b=TEXT, c=TEXT), file_format, recursive=True
    )
    assert tuples(result_df) == Counter([("a", "", None), ("a", "b", None)])


def test_source_validation_rejects_schema_mismatch(spark, tmp_path):
    create_df(spark, "id long", [(1,)]).write.parquet(
        str(tmp_path / "businesses.parquet")
    )
    for name in ("contacts", "leads", "invoices"):
        create_df(spark, name, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(
        SchemaError,
        match="businesses: id is bigint, expected string; mongo_id is missing",
    ):
        audits.source_validation(spark, str(tmp_path))


def test_naive_timestamps_are_read_as_utc(spark, tmp_path, settings):
    leads = create_arrow_table(LEADS_SCHEMA, [make_record("l", created_at=RUN_TIME)])
    naive_leads = leads.drop_columns("created_at").append_column(
        "created_at", leads["created_at"].cast(pa.timestamp("us"))
    )
    pq.write_table(naive_leads, f"{write_tables(tmp_path)}/leads.parquet")
    with settings({"spark.sql.session.timeZone": "Australia/Sydney"}):
        assert (
            collect_dicts(Sources.read_strictly(spark, str(tmp_path)).leads)
            == leads.to_pylist()
        )


def test_business_filter_is_pushed_down_to_every_file_scan(spark, sample_dir, settings):
    business_ids = inputs.get_largest_businesses(spark, sample_dir)
    filter_columns = {"businesses": "id", "invoices": "business_mongo_id"}
    with settings({"spark.sql.maxMetadataStringLength": 2000}):
        for name, df in vars(
            Sources.read(spark, sample_dir).only(business_ids)
        ).items():
            assert (
                f"PushedFilters: [In({filter_columns.get(name, 'business_id')}, "
                in get_executed_plan(df)
            )
        contacts = cleaning.tenant_filter(spark, sample_dir)
        assert "In(business_id, " in get_executed_plan(contacts)
    assert {row["business_id"] for row in collect_dicts(contacts)} == set(business_ids)


def test_extract_overwrites_previous_extract_and_yields_same_snapshot(
    spark, odd, tmp_path
):
    all_sources = Sources.read(spark, write_tables(tmp_path, **odd))
    root = str(tmp_path / "extracts")
    for run_time in (day(-3000), RUN_TIME):
        SourceExtracts(spark, root).write(all_sources, ["Shop", "007"], run_time)
    expected = [
        row
        for row in brute_force.build_expected_snapshot(odd, RUN_TIME)
        if row["business_id"] == "Shop"
    ]
    assert expected and to_multiset(
        collect_dicts(
            build_snapshot(SourceExtracts(spark, root).read("Shop"), RUN_TIME)
        )
    ) == to_multiset(expected)


def test_read_by_business_prunes_other_partitions(spark, tmp_path):
    rows = [(business_id, number) for number, business_id in enumerate(BUSINESS_IDS)]
    BusinessPartitionedTable(spark, str(tmp_path), NUMBERED_SCHEMA).replace(
        create_df(spark, NUMBERED_SCHEMA, rows)
    )
    table = BusinessPartitionedTable(spark, str(tmp_path), NUMBERED_SCHEMA)
    for business_id, number in rows:
        business_df = table.read([business_id, "unknown"])
        assert tuples(business_df) == Counter([(business_id, number)])
        assert [
            f"/business={slug_of(business_id)}/" in file
            for file in business_df.inputFiles()
        ] == [True]
    assert all(
        file.name.endswith(".snappy.parquet") for file in get_data_file_mtimes(tmp_path)
    )


def test_concurrent_write_from_stale_release_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        PublishedTable(spark, str(tmp_path), NUMBERED_SCHEMA) for _ in range(2)
    )
    first_writer.replace(create_df(spark, NUMBERED_SCHEMA, [("first", 1)]))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(create_df(spark, NUMBERED_SCHEMA, [("second", 2)]))
    table = PublishedTable(spark, str(tmp_path), NUMBERED_SCHEMA)
    assert tuples(table.read()) == Counter([("first", 1)])
    assert len(table.unused_folders()) == 1


def test_parquet_sink_is_idempotent_and_overwrites_changed_invoices(
    spark, odd, tmp_path
):
    spark.sql(f"CREATE SCHEMA finance LOCATION '{tmp_path}/my lake'")
    data_dir = write_tables(tmp_path, **odd)
    initial_rows = tuples(lake.parquet_sink(spark, data_dir, "finance"))
    mtimes = get_data_file_mtimes(tmp_path / "my lake" / "invoices")
    assert tuples(lake.parquet_sink(spark, data_dir, "finance")) == initial_rows
    assert mtimes and get_data_file_mtimes(tmp_path / "my lake" / "invoices") == mtimes

    write_tables(tmp_path, **odd | {"invoices": odd["invoices"][::2]})
    remaining_rows = tuples(lake.parquet_sink(spark, data_dir, "finance"))
    table_metadata = {
        row.col_name: row.data_type
        for row in spark.sql("DESCRIBE EXTENDED finance.invoices").collect()
    }
    location = Path(unquote(urlparse(table_metadata["Location"]).path))
    assert remaining_rows < initial_rows
    assert tuples(spark.read.parquet(str(location)).drop("business")) == remaining_rows
    assert tuples(spark.table("finance.invoices").drop("business")) == remaining_rows
    assert {partition_dir.name for partition_dir in location.glob("business=*")} == {
        f"business={slug_of(row[0])}" for row in remaining_rows
    }


def test_replace_table_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(LedgerError, match="managed"):
        catalog.replace_table(
            create_df(spark, NUMBERED_SCHEMA, []), "precious", str(tmp_path)
        )
    assert spark.table("precious").count() == 3


def test_tenant_views_contain_only_their_own_rows_after_rerun(spark, odd, tmp_path):
    businesses = [*odd["businesses"], {"id": "without_rows"}]
    lake.tenant_fanout(spark, write_tables(tmp_path, **odd), "tenants")
    history = odd["match_history"][::2]
    outputs_df = lake.tenant_fanout(
        spark,
        write_tables(tmp_path, businesses=businesses, match_history=history),
        "tenants",
    )
    outputs = collect_dicts(outputs_df)
    assert len(outputs) == len(businesses)
    for output in outputs:
        expected = [
            row for row in history if row["business_id"] == output["business_id"]
        ]
        assert to_multiset(
            collect_dicts(spark.table(output["output_name"]))
        ) == to_multiset(expected)
        assert output["versions"] == len(expected)


def test_external_table_append_is_idempotent_and_data_survives_drop(
    spark, odd, tmp_path
):
    extracts = odd["contact_extracts"]
    table_dir = tmp_path / "extracts"
    # Simulate an interrupted load that wrote only some of the rows for each date.
    catalog.append_missing_rows(
        create_df(spark, "contact_extracts", extracts[::2]),
        "extracts",
        str(table_dir),
        "extract_date",
    )
    partial_load_mtimes = get_data_file_mtimes(table_dir)

    data_dir = write_tables(tmp_path, **odd)
    assert to_multiset(
        collect_dicts(
            lake.external_table_write(spark, data_dir, "extracts", str(table_dir))
        )
    ) == to_multiset(extracts)
    mtimes = get_data_file_mtimes(table_dir)
    assert partial_load_mtimes.items() < mtimes.items()

    spark.sql("DROP TABLE extracts")
    assert to_multiset(
        collect_dicts(
            lake.external_table_write(spark, data_dir, "extracts", str(table_dir))
        )
    ) == to_multiset(extracts)
    assert get_data_file_mtimes(table_dir) == mtimes


def test_registering_partitions_updates_view_without_modifying_files(
    spark, odd, tmp_path
):
    history = create_df(spark, HISTORY_SCHEMA, odd["match_history"])
    table_dir = tmp_path / "it's stored"
    history.filter(col("business_id").isin("007", "7")).write.parquet(
        str(table_dir), partitionBy="business_id"
    )
    catalog.register_business_partitions(
        spark, "adopted", str(table_dir), HISTORY_SCHEMA
    )
    catalog.create_current_view(spark, "adopted_now", "adopted")

    history.filter(col("business_id").isin("", "Shop")).write.parquet(
        str(table_dir), "append", "business_id"
    )
    mtimes = get_data_file_mtimes(table_dir)
    expected = [
        row
        for row in odd["match_history"]
        if row["business_id"] in ("007", "7", "", "Shop")
    ]
    assert to_multiset(
        collect_dicts(
            catalog.register_business_partitions(
                spark, "adopted", str(table_dir), HISTORY_SCHEMA
            )
        )
    ) == to_multiset(expected)
    assert spark.table("adopted_now").count() == sum(
        row["valid_to"] is None for row in expected
    )
    assert get_data_file_mtimes(table_dir) == mtimes


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_files_materialized_in_scope(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        scoped_files = [
            Path(urlparse(file).path)
            for file in workspace.materialize(outer_df).inputFiles()
        ]
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []
    result_df = workspace.materialize_with_cleanup(
        lambda: intermediate_dfs.append(workspace.materialize(spark.range(3)))
        or intermediate_dfs[0]
    )
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )
    assert result_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(LedgerError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
