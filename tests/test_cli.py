import json
import os

from leadledger import cli
from leadledger.plans.history import History
from leadledger.schemas import SNAPSHOT_SCHEMA
from tests import brute_force
from tests.support import (
    RUN_TIME,
    to_multiset,
    day,
    collect_dicts,
    create_df,
    make_record,
    write_tables,
)

TABLES = {
    "contacts": [make_record("c", name="Ann")],
    "leads": [make_record("l", name="Ann")],
}


def test_blocked_business_is_reported_and_can_be_restated(spark, tmp_path, capsys):
    # Seed a deliberately corrupt history in which the only open version is duplicated.
    data_dir = write_tables(
        tmp_path, **TABLES, match_history=brute_force.refresh(TABLES, [], day(-1)) * 2
    )
    history_args = ["--history", str(tmp_path / "history")]
    job_args = [
        *history_args,
        "--sources",
        data_dir,
        "--run-time",
        "2024-02-02T00:00+11:00",
    ]

    assert cli.main(["audit", *history_args], spark) == cli.REFUSED
    assert (
        cli.main(
            ["refresh", *job_args, "--seed", f"{data_dir}/match_history.parquet"], spark
        )
        == cli.BLOCKED
    )
    assert (
        json.loads(capsys.readouterr().out)["blocked"]["b"]["detect_active_records"]
        == 1
    )

    assert cli.main(["restate", *job_args], spark) == cli.SUCCEEDED
    assert cli.main(["audit", *history_args], spark) == cli.SUCCEEDED
    assert to_multiset(
        collect_dicts(History.at(spark, history_args[1]).read())
    ) == to_multiset(brute_force.refresh(TABLES, [], RUN_TIME))


def test_catch_up_resumes_after_backfill(spark, tmp_path):
    name_change = make_record(
        "l",
        name="Bo",
        change_id=1,
        changed_at=day(0, hours=1),
        arrived_at=day(0, hours=2),
    )
    data_dir = write_tables(tmp_path, **TABLES, lead_feed=[name_change])
    history_dir = str(tmp_path / "history")
    job_args = [
        "--history",
        history_dir,
        "--sources",
        data_dir,
        "--first-day",
        "2024-01-30",
        "--last-day",
    ]

    assert cli.main(["backfill", *job_args, "2024-02-01"], spark) == cli.SUCCEEDED
    assert (
        cli.main(
            [
                "catch-up",
                *job_args,
                "2024-02-02",
                "--feed",
                f"{data_dir}/lead_feed.parquet",
            ],
            spark,
        )
        == cli.SUCCEEDED
    )
    assert cli.main(["compact", "--history", history_dir], spark) == cli.SUCCEEDED
    versions = {
        (row["lead_name"], row["valid_from"], row["valid_to"])
        for row in collect_dicts(History.at(spark, history_dir).read())
    }
    assert versions == {("ann", day(-2), day(1)), ("bo", day(1), None)}


def test_preview_does_not_write_history(spark, tmp_path, capsys):
    job_args = [
        "--history",
        str(tmp_path / "history"),
        "--sources",
        write_tables(tmp_path, **TABLES),
    ]
    assert (
        cli.main(["preview", *job_args, "--run-time", "2024-02-01T13:00"], spark)
        == cli.SUCCEEDED
    )
    assert json.loads(capsys.readouterr().out) == {"insert": 1}
    assert not (tmp_path / "history").exists()


def test_serve_creates_view_per_business_from_relative_path(spark, tmp_path):
    versions = brute_force.refresh(TABLES, [], RUN_TIME)
    History.at(spark, str(tmp_path)).table.replace(
        create_df(spark, "match_history", versions)
    )
    assert (
        cli.main(
            ["serve", "--history", os.path.relpath(tmp_path), "--view", "served"], spark
        )
        == cli.SUCCEEDED
    )
    assert to_multiset(collect_dicts(spark.table("served_b"))) == to_multiset(versions)


def test_history_supports_schema_evolution_erasure_and_retention(
    spark, tmp_path, capsys
):
    history_dir = str(tmp_path / "history")
    History.at(spark, history_dir).table.replace(
        create_df(spark, "match_history", brute_force.refresh(TABLES, [], RUN_TIME))
    )
    target_ddl = f"{SNAPSHOT_SCHEMA.toDDL()}, lead_created_at timestamp"
    strict_evolve_args = [
        "evolve",
        "--history",
        history_dir,
        "--on-destructive",
        "error",
        "--columns",
    ]
    assert cli.main([*strict_evolve_args, "business_id string"], spark) == cli.REFUSED
    assert cli.main([*strict_evolve_args, target_ddl], spark) == cli.SUCCEEDED

    assert (
        cli.main(
            ["erase", "--history", history_dir, "--sources", write_tables(tmp_path)],
            spark,
        )
        == cli.SUCCEEDED
    )
    assert len(json.loads(capsys.readouterr().out)["folders"]) == 2
    assert (
        cli.main(
            [
                "retain",
                "--history",
                history_dir,
                "--run-time",
                "2024-02-01",
                "--days",
                "9",
            ],
            spark,
        )
        == cli.SUCCEEDED
    )
    (version,) = collect_dicts(History.at(spark, history_dir).read())
    assert (version["lead_id"], version["lead_name"], version["lead_created_at"]) == (
        "l",
        None,
        None,
    )


def test_query_writes_result_to_parquet(spark, tmp_path):
    output_dir = str(tmp_path / "result")
    args = [
        "query",
        "normalize_leads",
        "--tables",
        write_tables(tmp_path, **TABLES),
        "--output",
        output_dir,
    ]
    assert cli.main(args, spark) == cli.SUCCEEDED
    assert [row.lead_name for row in spark.read.parquet(output_dir).collect()] == [
        "ann"
    ]
