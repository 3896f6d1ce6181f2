"""Jobs at the storage edge: the current-version table and the users files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import threads
from threadlens.plans.common import THREAD_COLUMNS, comments, versions
from threadlens.plans.threads import USER_PIVOT_SQL
from threadlens.schemas import COMMENT_COLUMNS
from threadlens.session import new_work_dir
from threadlens.sources.files import read_users, write_json_lines
from threadlens.sources.tables import read_keyed, upsert_latest_versions


def comments_latest_versions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert the dump into a table of current versions (one row per id) and read it back.

    ``table`` defaults to a fresh folder under the checkpoint root; an
    existing table at that path is merged into, never replaced.
    """
    table = table or new_work_dir(spark, "comments_latest_versions")
    upsert_latest_versions(spark, comments(spark, folder), table)
    return read_keyed(spark, table).select(*COMMENT_COLUMNS)


def users_json_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the users table as JSON lines (nulls omitted) and read it back under the fixed schema."""
    users = threads.user_pivot(versions(spark, folder, THREAD_COLUMNS))
    output = output or new_work_dir(spark, "users_json")
    write_json_lines(users, output)
    return read_users(spark, output)


# ---------------------------------------------------------------- SQL checks

COMMENTS_LATEST_VERSIONS_SQL = """
SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
"""

USERS_JSON_ROUNDTRIP_SQL = USER_PIVOT_SQL
