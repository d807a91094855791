from datetime import timedelta

import pytest

from cartwake.catalog import QUERIES
from cartwake.cli import build_parser, main, settings
from cartwake.operators.metrics import FUNNEL
from cartwake.plans.audience.history import USER_HISTORY
from cartwake.sources import capture
from cartwake.sources.database import Database
from cartwake.sources.feeds import FileFeed, KafkaFeed
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.runner import RunOptions
from tests.support.rows import START, values

STREAM_COMMAND = "clean --source raw --warehouse lake --progress saved"


@pytest.fixture(scope="module")
def root(spark, data_dir, tmp_path_factory):
    """Create a directory containing a captured raw feed and a warehouse ingested from it."""
    root = tmp_path_factory.mktemp("deployment")
    messages_df = capture.messages(spark, str(data_dir / "sf0.001"), capture.RAW)
    FileFeed(f"{root}/raw").publish(messages_df, "all")
    run(
        root,
        f"ingest --source {root}/raw --progress {root}/progress --state-partitions 2",
    )
    return root


def run(root, command):
    main([*command.split(), "--warehouse", f"{root}/lake"])


def total(df, column):
    return sum(values(df, column))


def test_dashboard_analysis_and_monitor_counts_are_consistent(spark, root, tmp_path):
    time_range_args = "--now 2025-09-14T23:59:59.999999 --range 99999d"
    run(root, f"dashboard {time_range_args} --output {tmp_path}/panels")
    run(root, f"analyse cube --last-day 2025-09-14 --output {tmp_path}/cube")
    run(root, f"monitor rejects --source {root}/raw --progress {root}/progress")
    run(root, f"read-monitor rejects --output {tmp_path}/rejects")
    panels_df, cube_df, rejects_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("panels", "cube", "rejects")
    )
    valid_count = total(rejects_df, "messages") - total(rejects_df, "rejected")
    assert valid_count == Warehouse(f"{root}/lake").silver().read(spark).count()
    volume = total(panels_df.filter("panel = 'volume'"), "value")
    assert 0 < volume == total(cube_df.filter("level = 15"), "events") < valid_count


def test_sql_command_queries_serving_tables(spark, root, tmp_path):
    statement = """
        SELECT
            (SELECT count(*) FROM events_cleaned WHERE event_type = 'purchase') AS counted,
            (SELECT sum(events) FROM events_per_minute WHERE event_type = 'purchase') AS stored,
            (SELECT sum(purchases) FROM funnel_1m) AS delivered
    """
    main(
        [
            "sql",
            statement,
            "--warehouse",
            f"{root}/lake",
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    [(event_count, rollup_count, funnel_count)] = values(
        spark.read.parquet(f"{tmp_path}/answer")
    )
    assert funnel_count >= event_count == rollup_count > 0


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        (
            "changes traffic --since 2025-09-14T22:00 --until 2025-09-14T23:02",
            "direction",
            "spike",
        ),
        ("predict traffic --cutoff 2025-09-16 --last-day 2025-09-15", "actual", 0),
    ],
)
def test_reports_accept_time_arguments(
    spark, root, tmp_path, command, column, expected
):
    run(root, f"{command} --output {tmp_path}/answer")
    assert set(values(spark.read.parquet(f"{tmp_path}/answer"), column)) == {expected}


def test_audit_reads_feed_directly(spark, root, tmp_path):
    dead_letters_path = f"{root}/lake/feeds/dead_letters"
    main(
        f"audit dead-letters --source {dead_letters_path} --output {tmp_path}/answer".split()
    )
    violations = values(spark.read.parquet(f"{tmp_path}/answer"), "violations")
    assert {"event_type", "ts", "user_id"} <= set(violations) and "" not in violations


def test_recovered_dead_letters_can_be_merged_into_another_warehouse(
    spark, root, tmp_path
):
    recovered_args = f"--source {tmp_path}/recovered --batch repair"
    dead_letter_args = f"--source {root}/lake/feeds/dead_letters --batch repair"
    run(root, f"replay {dead_letter_args} --feed cleaned={tmp_path}/recovered")
    run(tmp_path, f"merge-events {recovered_args}")
    run(tmp_path, f"catch-up-funnel {recovered_args}")
    target_warehouse = Warehouse(f"{tmp_path}/lake")
    view_count = (
        target_warehouse.events().read(spark).filter("event_type = 'page_view'").count()
    )
    assert (
        total(target_warehouse.gold(FUNNEL.gold).read(spark), "page_views")
        == view_count
        > 0
    )


def test_erase_users_writes_warehouse_copy_that_supports_archiving(
    spark, root, tmp_path
):
    events_df = Warehouse(f"{root}/lake").events().read(spark)
    events_df.filter("hash(user_id) < 0").select("user_id").write.parquet(
        f"{tmp_path}/users"
    )
    run(
        root,
        f"erase-users --source {root}/raw --users {tmp_path}/users --target {tmp_path}/lake",
    )
    run(tmp_path, "archive-events --now 2025-09-16T00:00 --retention 1d")
    target = Warehouse(f"{tmp_path}/lake")
    live_count = target.events().read(spark).count()
    archived_count = target.archive().read(spark).count()
    assert (
        live_count
        and archived_count
        and live_count + archived_count
        == events_df.filter("hash(user_id) >= 0").count()
    )


def test_catalog_queries_can_be_listed_and_run_by_name(spark, sample_capture, capsys):
    main(["list-queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "purchase_count", sample_capture])
    assert "|purchases|" in capsys.readouterr().out


def test_builds_run_options_from_args():
    command = (
        f"{STREAM_COMMAND} --start 2024-01-01T01:00+01:00 --interval 30s --lateness 0m"
    )
    assert settings.run_options_from_args(
        build_parser().parse_args(command.split())
    ) == RunOptions(
        "saved", start=START, interval=timedelta(seconds=30), lateness=timedelta(0)
    )


def test_builds_warehouse_from_args_and_env_credentials(monkeypatch):
    # The addresses and credentials are dummy test values.
    monkeypatch.setenv(settings.USER_ENV_VAR, "tester")
    monkeypatch.setenv(settings.PASSWORD_ENV_VAR, "not-real")
    url = "jdbc:postgresql://db.test/shop"
    command = f"{STREAM_COMMAND} --database {url} --feed cleaned=kafka://broker.test:9092/clean"
    warehouse = settings.warehouse_from_args(build_parser().parse_args(command.split()))
    assert warehouse.database == Database(url, "tester", "not-real")
    assert warehouse.feed("cleaned") == KafkaFeed("broker.test:9092", "clean")


@pytest.mark.parametrize(
    "mistake", ["--interval soon", "--start never", "--feed other=x"]
)
def test_rejects_invalid_arguments(mistake):
    with pytest.raises(SystemExit):
        build_parser().parse_args(f"{STREAM_COMMAND} {mistake}".split())
