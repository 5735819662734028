"""An incremental load as data files and a script for the ``mysql`` client.

Where Spark can't reach the database, or nobody may write to it unseen, the load is computed
here and applied there: Spark writes the new and changed rows as files that ``LOAD DATA`` reads,
and a script that stages them in temporary tables and applies them in one transaction. Run it
from its folder with ``mysql --local-infile=1 <database> < load.sql``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.operators.ids import next_id_base
from feedsync.plans.database import SUB_VALUES, change_sets
from feedsync.plans.loads import staged_feeds, within
from feedsync.schemas import MESSAGES, SUBSCRIPTIONS, USER_ATTRIBUTES, USERS
from feedsync.session import join_path, scratch_path
from feedsync.sources.tables import TableFolder

# The database's own names for the three tables and their columns.
TABLES = {"users": "users", "subscriptions": "subscription", "messages": "message"}
COLUMNS = {
    "users": {
        "user_id": "userId",
        "user_key": "Hash_column",
        "created_at": "createdAt",
        "updated_at": "updatedAt",
        "zip_code": "zipcode",
        "is_smoking": "issmoking",
    },
    "subscriptions": {
        "user_key": "Hash_column",
        "created_at": "createdAt",
        "start_date": "startDate",
        "end_date": "endDate",
    },
    "messages": {"message_id": "Id", "created_at": "createdAt", "sender_id": "senderId", "receiver_id": "receiverId"},
}
TYPES = {"bigint": "BIGINT", "timestamp": "DATETIME(6)", "boolean": "VARCHAR(5)", "string": "LONGTEXT"}

# The database's text columns hold this many characters.
TEXT_LIMIT = 50

SCRIPT = "step int, statement string"


def field(column: Column, data_type: str) -> Column:
    r"""A value as ``LOAD DATA`` reads it by default: NULL is ``\N``, and ``\`` escapes.

    Times are UTC; flags are the texts ``True`` and ``False``, as the database keeps them.
    """
    if data_type == "timestamp":
        text = F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif data_type == "boolean":
        text = F.initcap(column.cast("string"))
    else:
        text = column.cast("string")
    for sign, escaped in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0")):
        text = F.replace(text, F.lit(sign), F.lit(escaped))
    return F.coalesce(text, F.lit("\\N"))


def write_rows(rows: DataFrame, path: str) -> list[str]:
    """Write ``rows`` as tab-separated lines to a new folder and return its files' names."""
    line = F.concat_ws("\t", *[field(F.col(name), kind) for name, kind in rows.dtypes])
    rows.select(line.alias("line")).write.option("lineSep", "\n").text(path)
    spark = rows.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(f.getPath().getName() for f in files if f.getLen() and f.getPath().getName().startswith("part-"))


def staging_statements(name: str, rows: DataFrame, files: list[str]) -> list[str]:
    """Create the temporary table ``name`` with the columns of ``rows`` and fill it from ``files``."""
    columns = ", ".join(f"`{column}` {TYPES[kind]}" for column, kind in rows.dtypes)
    keys = "".join(f", INDEX (`{column}`)" for column in ("user_id", "p_created_at") if column in rows.columns)
    create = f"CREATE TEMPORARY TABLE `{name}` ({columns}{keys}) CHARACTER SET utf8mb4"
    load = "LOAD DATA LOCAL INFILE '{}/{}' INTO TABLE `{}` CHARACTER SET utf8mb4 LINES TERMINATED BY '\\n'"
    return [create, *(load.format(name, file, name) for file in files)]


def apply_statements(text_limit: int = TEXT_LIMIT) -> list[str]:
    """Apply the staged rows to the database's tables in one transaction."""
    texts = {f.name for schema in (USERS, SUBSCRIPTIONS) for f in schema.fields if f.dataType.simpleString() == "string"}

    def value(column: str) -> str:
        return f"LEFT(s.`{column}`, {text_limit})" if column in texts else f"s.`{column}`"

    def named(table: str, column: str) -> str:
        return f"`{COLUMNS[table].get(column, column)}`"

    def insert(table: str, source: str, columns: list[str]) -> str:
        names = ", ".join(named(table, c) for c in columns)
        return f"INSERT INTO `{TABLES[table]}` ({names}) SELECT {', '.join(map(value, columns))} FROM `{source}` s"

    def update(table: str, source: str, match: str, columns: list[str]) -> str:
        sets = ", ".join(f"t.{named(table, c)} = {value(c)}" for c in columns)
        return f"UPDATE `{TABLES[table]}` t JOIN `{source}` s ON {match} SET {sets}"

    same_sub = "t.`Hash_column` = s.`p_key` AND t.`createdAt` = s.`p_created_at`"
    return [
        "START TRANSACTION",
        update("users", "users_upd", "t.`userId` = s.`user_id`", USER_ATTRIBUTES),
        insert("users", "users_new", USERS.fieldNames()),
        update("subscriptions", "subs_upd", same_sub, SUB_VALUES),
        insert("subscriptions", "subs_new", SUBSCRIPTIONS.fieldNames()),
        insert("messages", "msgs_new", MESSAGES.fieldNames()),
        "COMMIT",
    ]


def write_load_script(
    user_feed: DataFrame, message_feed: DataFrame, users: DataFrame, subscriptions: DataFrame, messages: DataFrame, path: str
) -> DataFrame:
    """Write the next load's data files and ``load.sql`` to the new folder ``path``.

    ``users``, ``subscriptions`` and ``messages`` are the database's tables as they stand; the
    changes are those of an incremental load (:mod:`feedsync.plans.loads`). Nothing in the
    database changes before all rows are staged, and a failure leaves it as it was. Text longer
    than the database's columns is cut to fit. Returns the script's statements in order.
    """
    feeds, message_ids = staged_feeds(user_feed, message_feed)
    sets = change_sets(feeds, users, subscriptions, within(messages, message_ids), next_id_base(users))
    statements = ["SET NAMES utf8mb4"]
    for name, rows in sets.items():
        statements += staging_statements(name, rows, write_rows(rows, join_path(path, name)))
    statements += apply_statements()
    spark = user_feed.sparkSession
    script = spark.createDataFrame(list(enumerate(statements, 1)), SCRIPT)
    _write_text(spark, join_path(path, "load.sql"), "".join(f"{own};\n" for own in statements))
    return script


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def mysql_load_script_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the next load as a script to the new folder ``out``, or to one in the shared scratch folder."""
    t = TableFolder(spark, tables)
    stored = (t.stored_users(), t.stored_subscriptions(), t.stored_messages())
    return write_load_script(t.user_feed(), t.message_feed(), *stored, out or scratch_path(spark, "mysql-load"))
