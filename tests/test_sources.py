"""Feed files, fetched endpoints and store views."""

from __future__ import annotations

import json
import os

from feedsync.session import join_path, local_path, scratch_path
from feedsync.sources.feeds import read_json_feed
from feedsync.sources.store import Store

# Records below are made up for the test.
USERS = [
    {"createdAt": "2024-01-01T00:00:00Z", "firstName": "Ada", "zipcode": "123", "zipCode": "00042",
     "profile": {"gender": "female", "isSmoking": True}, "subscription": [{"status": "Active", "amount": "9.99"}],
     "extra": 1},
    {"createdAt": None, "subscription": []},
]
MESSAGES = [{"id": "1", "senderId": 7, "receiverId": "2", "createdAt": "2024-01-01 10:00:00", "message": "hi"}]


def _folder(spark):
    path = local_path(scratch_path(spark, "feeds"))
    os.makedirs(path)
    return path


def test_read_array_and_lines_files(spark):
    folder = _folder(spark)
    with open(os.path.join(folder, "users.json"), "w") as fh:
        json.dump(USERS, fh)
    with open(os.path.join(folder, "messages.jsonl"), "w") as fh:
        fh.write("\n".join(json.dumps(m) for m in MESSAGES))
    users = read_json_feed(spark, os.path.join(folder, "users.json"), "users").collect()
    assert len(users) == 2
    assert users[0]["zipCode"] == "00042" and users[0]["profile"]["isSmoking"] is True
    assert users[1]["subscription"] == []
    msgs = read_json_feed(spark, os.path.join(folder, "messages.jsonl"), "messages", json_lines=True).collect()
    assert [(m["id"], m["senderId"]) for m in msgs] == [("1", "7")]


def test_store_views(spark):
    store = Store.create(spark, scratch_path(spark, "views"))
    names = store.register_views(prefix="v0_")
    assert names == ["v0_users", "v0_subscriptions", "v0_messages"]
    assert spark.sql("SELECT COUNT(*) FROM v0_users").first()[0] == 0
    assert join_path("a", "b") == "a/b"
