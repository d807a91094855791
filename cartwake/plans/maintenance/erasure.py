"""User data erasure for the event table and stored messages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.clock import utc_date
from cartwake.functions.payloads import parse_json_payload
from cartwake.schemas import BOOLEAN, TEXT
from cartwake.scratch import materialize_as_parquet
from cartwake.sources import files
from cartwake.sources.capture import DEAD_LETTERS, STORED_EVENTS
from cartwake.sources.warehouse import Warehouse

_IDENTITY_COLUMNS = {"user_id": TEXT, "session_id": TEXT}


def find_opted_out_users(raw_messages: DataFrame) -> DataFrame:
    """Return the distinct user IDs from payloads, valid or not, whose `consent` is false."""
    fields = parse_json_payload(
        F.col("msg_value").cast("string"), {"user_id": TEXT, "consent": BOOLEAN}
    )
    opt_outs = raw_messages.select(fields).filter(
        ~F.col("consent") & (F.col("user_id") != "")
    )
    return opt_outs.select("user_id").distinct()


def erase_users(
    tables: Mapping[str, DataFrame], users: DataFrame, target: Warehouse
) -> dict[str, DataFrame]:
    """Copy tables to a new warehouse, excluding the given users' rows, and return the copies.

    `tables` holds the event table and feeds, keyed by their capture names. Rows with a null
    `user_id` are also excluded if their session ID or message key matches one of those users'
    sessions in any table. Erased rows are never written. The source tables are not modified and
    must be decommissioned afterwards. Idempotent: rerunning with the same users completes an
    interrupted copy and changes nothing else.
    """
    spark, users = users.sparkSession, materialize_as_parquet(
        users.select("user_id").distinct()
    )
    batch = f"erasure-{users.agg(F.bit_xor(F.xxhash64('user_id'))).first()[0]}"
    if files.names(spark, target.root) and not files.exists(
        spark, f"{target.root}/_{batch}"
    ):
        raise FileExistsError(f"{target.root} holds something other than this erasure")
    files.create_if_absent(spark, f"{target.root}/_{batch}")

    tables_with_ids = {
        name: _with_identity_columns(name, df) for name, df in tables.items()
    }
    identities = reduce(
        DataFrame.union,
        (df.select(*_IDENTITY_COLUMNS) for df in tables_with_ids.values()),
    )
    user_sessions = (
        identities.filter(F.col("session_id") != "").distinct().join(users, "user_id")
    )
    sessions_to_erase = materialize_as_parquet(
        user_sessions.select("session_id").distinct()
    )

    def write_filtered_copy(table_name: str, df: DataFrame) -> DataFrame:
        # Each join has its own shuffle on both sides, so AQE can split skewed partitions.
        identified = df.filter(F.isnotnull("user_id")).join(
            users, "user_id", "left_anti"
        )
        anonymous = df.filter(F.isnull("user_id"))
        for join_key in ("session_id", "key"):
            anonymous = anonymous.join(
                sessions_to_erase.toDF(join_key), join_key, "left_anti"
            )
        retained = identified.unionByName(anonymous)
        if table_name == STORED_EVENTS:
            target.events().append(retained, batch, regroup=True)
            return target.events().read(spark)
        target.feed(table_name).publish(retained, batch)
        return target.feed(table_name).read(spark)

    return {name: write_filtered_copy(name, df) for name, df in tables_with_ids.items()}


def build_erasure_report(
    tables: Mapping[str, DataFrame], copies: Mapping[str, DataFrame]
) -> DataFrame:
    """Count erased rows, retained rows and retained users per table and day."""

    def select_audit_columns(
        table_name: str, df: DataFrame, is_retained: bool
    ) -> DataFrame:
        day = utc_date("event_ts" if table_name == STORED_EVENTS else "broker_ts")
        user_id = F.col("user_id") if is_retained else F.lit(None)
        return df.select(F.lit(table_name), day, F.lit(is_retained), user_id)

    audit_dfs = [
        select_audit_columns(name, _with_identity_columns(name, df), True)
        for name, df in copies.items()
    ]
    audit_dfs += [select_audit_columns(name, df, False) for name, df in tables.items()]
    audit_rows = reduce(DataFrame.union, audit_dfs).toDF(
        "table_name", "day", "kept", "user_id"
    )
    return audit_rows.groupBy("table_name", "day").agg(
        (F.count_if(~F.col("kept")) - F.count_if("kept")).alias("erased_rows"),
        F.count_if("kept").alias("kept_rows"),
        F.count_distinct("user_id").alias("kept_users"),
    )


def _with_identity_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return the table with `user_id`, `session_id` and message `key` columns."""
    if table_name == STORED_EVENTS:
        return df.withColumn("key", F.col("session_id"))
    payload = F.col("msg_value").cast("string")
    if table_name == DEAD_LETTERS:
        df = df.select("*", parse_json_payload(payload, {"raw_json": TEXT}))
        payload = F.col("raw_json")
    key = F.col("msg_key").cast("string").alias("key")
    return df.select("*", key, parse_json_payload(payload, _IDENTITY_COLUMNS))
