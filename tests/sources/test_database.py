"""Tests for database tables, using an embedded Derby database."""

import re
from contextlib import closing
from dataclasses import replace
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from cartwake import schemas
from cartwake.session import overriding
from cartwake.sources import capture
from cartwake.sources import database as database_module
from cartwake.sources.database import Database, DatabaseTable
from cartwake.sources.periods import Period
from tests.support.rows import at, event, make_events_df, make_df, values
from tests.support.streams import Crash


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def events(database):
    return DatabaseTable(database, schemas.EVENTS)


@pytest.fixture
def rows_visited(monkeypatch):
    """Collect Derby's rows-visited count for each scan in an INSERT or DELETE."""
    counts = []

    def execute_with_stats(database, spark, *statements):
        with database._transaction(spark) as conn, closing(
            conn.createStatement()
        ) as stmt:
            stmt.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
            for sql in statements:
                stmt.executeUpdate(sql)
                if sql.startswith(("INSERT", "DELETE")):
                    stats = stmt.executeQuery(
                        "VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()"
                    )
                    stats.next()
                    counts.extend(
                        map(int, re.findall(r"rows visited=(\d+)", stats.getString(1)))
                    )

    monkeypatch.setattr(Database, "execute", execute_with_stats)
    return counts


def test_edge_case_values_round_trip(spark, events):
    nulls = dict.fromkeys(schemas.EVENT_DETAILS)
    events_df = make_events_df(
        spark,
        [
            event(
                "e1", time=at(microseconds=1), page="/" + "é😀" * 20_000, amount=-0.01
            ),
            event("e1 ", page="'; --", **nulls),
            event(""),
        ],
    )
    events.load(events_df)
    assert values(events.read(spark)) == values(events_df)


def test_nul_characters_are_replaced_when_unsupported_by_dialect(
    spark, events, monkeypatch
):
    monkeypatch.setattr(
        Database, "dialect", replace(events.database.dialect, stores_nul=False)
    )
    events.load(make_events_df(spark, [event("e1", page="/a\0b", referrer=None)]))
    assert values(events.read(spark), "page", "referrer") == [("/a\ufffdb", None)]


def test_insert_new_does_not_update_existing_rows(spark, events):
    events.insert_new(make_events_df(spark, [event("e1", page="/first")]), "first")
    events.insert_new(
        make_events_df(spark, [event("e1", page="/other"), event("e2")]), "second"
    )
    assert values(events.read(spark), "event_id", "page") == [
        ("e1", "/first"),
        ("e2", "/"),
    ]


def test_upsert_deduplicates_rows_from_task_retries(spark, events):
    events_df = make_events_df(spark, [event("e1"), event("e2")])
    events.upsert(events_df.union(events_df), "retried")
    assert values(events.read(spark), "event_id") == ["e1", "e2"]


def test_upserts_and_loads_replace_rows_by_key(spark, database):
    table = DatabaseTable(database, schemas.FUNNEL_METRICS)

    def make_metrics_df(*views):
        rows = [
            (at(n), at(n + 1), count, 0, 0, 0, Decimal(0))
            for n, count in enumerate(views)
        ]
        return make_df(spark, rows, table.spec.columns)

    table.upsert(make_metrics_df(1, 1, 1), "first")
    table.upsert(make_metrics_df(2, 2), "second")
    table.load(make_metrics_df(3, 2))
    assert values(table.read(spark)) == values(make_metrics_df(3, 2, 1))
    assert values(table.read(spark, Period(at(1), at(1))), "page_views") == [2]


def test_failed_write_leaves_no_rows_or_staging_table(spark, database, events):
    with pytest.raises(Py4JJavaError, match="NULL"):
        events.upsert(
            make_events_df(spark, [event("e1"), event("e2", page=None)]), "broken"
        )
    tables_query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') listed"
    assert values(events.read(spark)) == []
    assert values(spark.read.jdbc(database.url, tables_query)) == ["EVENTS_CLEANED"]


def test_load_merges_each_date_in_separate_transaction(spark, events, monkeypatch):
    original_execute, merges = Database.execute, []

    def fail_on_second_date(database, session, *statements):
        merges.extend(
            statement for statement in statements if statement.startswith("INSERT")
        )
        if len(merges) == 2 and statements[-1] is merges[-1]:
            raise Crash
        original_execute(database, session, *statements)

    events_df = make_events_df(
        spark, [event("monday"), event("tuesday", time=at(days=1))]
    )
    monkeypatch.setattr(Database, "execute", fail_on_second_date)
    with pytest.raises(Crash):
        events.load(events_df)
    assert values(events.read(spark), "event_id") == ["monday"]
    events.load(events_df)
    assert values(events.read(spark)) == values(events_df)


def test_merging_one_date_does_not_scan_other_dates(spark, events, rows_visited):
    row_count = 4_000
    for page in ("/new", "/changed"):
        rows = [
            event(f"e{n}", time=at(days=n % 40), page=page) for n in range(row_count)
        ]
        rows_visited.clear()
        events.load(make_events_df(spark, rows))
        assert values(events.read(spark), "page") == [page] * row_count
        assert row_count <= sum(rows_visited) <= 10 * row_count


def test_load_replaces_rows_whose_date_has_changed(spark, events):
    def make_dated_df(**days):
        return make_events_df(
            spark, [event(name, time=at(days=n)) for name, n in days.items()]
        )

    events.load(make_dated_df(later=0, earlier=3, before_1970=-30_000, untouched=3))
    updates_df = make_dated_df(later=1, earlier=1, before_1970=1, new=1)
    events.load(updates_df.union(updates_df))
    assert values(events.read(spark)) == values(
        updates_df.union(make_dated_df(untouched=3))
    )


def test_schema_and_connections_are_read_from_session_config(spark):
    conf = {"schema": "shop", "connections": "2"}
    with overriding(
        spark, {f"spark.cartwake.database.{key}": conf[key] for key in conf}
    ):
        database = Database.of_session(spark)
    assert (database.schema, database.connections) == ("shop", 2)
    with pytest.raises(ValueError, match="plain name"):
        replace(database, schema="shop; DROP")


def test_database_uses_session_config_and_repr_hides_password(spark):
    # The URL and credentials are dummy test values.
    conf = {
        "url": "jdbc:postgresql://db.test/shop",
        "user": "tester",
        "password": "not-real",
    }
    with overriding(
        spark, {f"spark.cartwake.database.{key}": conf[key] for key in conf}
    ):
        database = Database.of_session(spark)
    assert database == Database(**conf)
    assert "not-real" not in repr(database)


def test_unsupported_database_is_rejected():
    with pytest.raises(ValueError, match="postgresql"):
        Database("jdbc:other://db.test/shop")


def test_embedded_database_requires_local_mode(spark, monkeypatch):
    monkeypatch.setattr(database_module, "runs_in_one_process", lambda session: False)
    with pytest.raises(RuntimeError, match="shared"):
        Database.of_session(spark)
