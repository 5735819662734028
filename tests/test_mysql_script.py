"""The load script's files, read as LOAD DATA reads them, hold the load's change sets."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from feedsync.plans import loads, mysql_script
from tests.conftest import duck, rows_of_duck, table_dir

UNESCAPED = {"t": "\t", "n": "\n", "r": "\r", "0": "\0", "\\": "\\"}


def read_file(path: Path) -> list[list[str | None]]:
    """Rows of a file by MySQL's default rules for fields and escapes."""
    text = path.read_bytes().decode()
    assert text.endswith("\n")
    return [
        [None if own == "\\N" else re.sub(r"\\(.)", lambda m: UNESCAPED[m[1]], own) for own in line.split("\t")]
        for line in text[:-1].split("\n")
    ]


def test_fields_survive(spark, tmp_path):
    # Made-up values with every sign that the format treats specially.
    rows = [
        (1, "a\tb\\N\nc\r\0'\"", True, dt.datetime(2024, 3, 31, 2, 30, 0, 5)),
        (2, "\\", False, None),
        (3, "", None, None),
        (4, "ünï 🎉", None, None),
        (None, None, None, None),
    ]
    frame = spark.createDataFrame(rows, "i bigint, s string, b boolean, t timestamp").coalesce(1)
    (file,) = mysql_script.write_rows(frame, str(tmp_path / "rows"))
    found = read_file(tmp_path / "rows" / file)
    assert found == [
        ["1", rows[0][1], "True", "2024-03-31 02:30:00.000005"],
        ["2", "\\", "False", None],
        ["3", "", None, None],
        ["4", "ünï 🎉", None, None],
        [None] * 4,
    ]
    assert mysql_script.write_rows(frame.limit(0), str(tmp_path / "none")) == []


def test_script_holds_the_next_load(spark, tmp_path):
    folder = table_dir("odd")
    script = mysql_script.mysql_load_script_job(spark, folder, out=str(tmp_path / "load"))
    statements = [r.statement for r in script.orderBy("step").collect()]
    assert (tmp_path / "load" / "load.sql").read_text() == "".join(f"{own};\n" for own in statements)
    begin, end = statements.index("START TRANSACTION"), statements.index("COMMIT")
    assert end == len(statements) - 1
    # Statements that would end the transaction early all come before it.
    assert all(own.split()[0] in ("INSERT", "UPDATE") for own in statements[begin + 1 : end])

    staged: dict[str, list] = {}
    for own in statements:
        if found := re.match(r"LOAD DATA LOCAL INFILE '(\w+)/([^']+)' INTO TABLE `(\w+)`", own):
            assert found[1] == found[3]
            staged.setdefault(found[1], []).extend(read_file(tmp_path / "load" / found[1] / found[2]))
    counts = {row[0]: row[1:] for row in rows_of_duck(duck(folder), loads.INCREMENTAL_LOAD_SQL)}
    assert (len(staged["users_new"]), len(staged["users_upd"])) == counts["users"][:2]
    assert len(staged["subs_new"]) == counts["subscriptions"][0] and len(staged["subs_upd"]) > 0
    assert len(staged["msgs_new"]) == counts["messages"][0]
    assert len({row[0] for row in staged["users_new"]}) == len(staged["users_new"])


def test_statements_name_the_database_columns():
    begin, users_upd, users_new, subs_upd, subs_new, messages, commit = mysql_script.apply_statements()
    assert users_upd.startswith("UPDATE `users` t JOIN `users_upd` s ON t.`userId` = s.`user_id` SET t.`createdAt` = s.`created_at`")
    assert "t.`city` = LEFT(s.`city`, 50)" in users_upd
    assert subs_new.startswith("INSERT INTO `subscription` (`Hash_column`, `createdAt`, `startDate`, `endDate`, `status`, `amount`)")
    assert messages == (
        "INSERT INTO `message` (`Id`, `createdAt`, `senderId`, `receiverId`) "
        "SELECT s.`message_id`, s.`created_at`, s.`sender_id`, s.`receiver_id` FROM `msgs_new` s"
    )
