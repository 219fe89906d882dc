"""Account documents: whole-file stores and JSON lines."""

import datetime as dt
import json

from wrenchlake.sources.documents import read_account_lines, read_account_store


def test_store_file_drops_secrets_and_fills_missing(spark, scratch):
    # Made-up accounts; the password hash is fake and must not be read.
    store = {
        "alice": {"role": "user", "real_name": "测试甲", "phone": "13800000001",
                  "email": "a@example.cn", "created_at": "2024-01-02T03:04:05.123456",
                  "last_login": None, "password": "not-a-real-hash"},
        "bob": {"role": "employee", "created_at": "2024-02-01T00:00:00"},
    }
    with open(f"{scratch}/users.json", "w", encoding="utf-8") as out:
        json.dump(store, out, ensure_ascii=False, indent=2)
    rows = {r.username: r for r in read_account_store(spark, f"{scratch}/users.json").collect()}
    assert set(rows) == {"alice", "bob"}
    assert "password" not in rows["alice"].asDict()
    assert rows["alice"].created_at == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert rows["bob"].phone is None and rows["bob"].last_login is None
    with open(f"{scratch}/lines.json", "w", encoding="utf-8") as out:
        for name, record in store.items():
            out.write(json.dumps({name: record}, ensure_ascii=False) + "\n")
    lines = sorted(read_account_lines(spark, f"{scratch}/lines.json").collect())
    assert lines == sorted(rows.values())
