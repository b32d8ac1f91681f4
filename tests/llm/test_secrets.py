import hashlib
import random
import re

from leaseflow.llm import secrets

# All credentials here are made up for the tests.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def slow(text):
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [x[2] for x in sorted(found)]


def run(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    return {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}


def test_base_kinds_match_plain_search(spark, tmp_path):
    rng = random.Random(6)
    bits = ["token", "secret", "Api_Key", "=", ": ", " ", '"', "AKIA", "ABCD1234", "0123456789ab", "x", "é", "\U0001f600", "\n", "ab.c", "password=", "="]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "secret=token: abcdefgh"), (903, "f" * 100_000), (904, "a" * 24 + " AKIA" + "Z" * 15)]
    got = run(spark, tmp_path, rows + rows[:3])
    for doc_id, text in rows:
        want, row = slow(text or ""), got[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(x.startswith(k) for x in want) for k in ("assign", "access", "hex")]
        assert set(want) <= set(row.spans.split(",")) | {""}


def test_weak_parts_need_company(spark, tmp_path):
    key = "aB3" + "xYz9" * 10
    host = "https://db.example.com/x"
    far = " word" * 200
    got = run(
        spark,
        tmp_path,
        [
            (1, f"see {key}"),
            (2, f"login: admin {key}"),
            (3, f"login: admin {far} {key}"),
            (4, f"visit {host} now"),
            (5, f"{host} login=admin password=hunter22"),
            (6, f"{host} password=hunter22"),
            (7, f"AKIA{'Q' * 16} {key} {host}"),
            (8, "login: admin"),
        ],
    )
    kinds = {i: [x.split(":")[0] for x in r.spans.split(",") if x] for i, r in got.items()}
    assert kinds == {
        1: [],
        2: ["login", "random"],
        3: [],
        4: [],
        5: ["endpoint", "login", "assign"],
        6: ["assign"],
        7: ["access", "random", "endpoint"],
        8: [],
    }


def test_long_parts_reach_from_their_ends(spark, tmp_path):
    key = "aB3" + "xYz9" * 200
    host = "https://db.example.com/" + "x/" * 400
    far = " word" * 101
    got = run(
        spark,
        tmp_path,
        [
            (1, f"{key} login: admin"),
            (2, f"login: admin {key}"),
            (3, f"{host} login=admin password=hunter22"),
            (4, f"{key}{far} login: admin"),
        ],
    )
    kinds = {i: [x.split(":")[0] for x in r.spans.split(",") if x] for i, r in got.items()}
    assert kinds == {1: ["random", "login"], 2: ["login", "random"], 3: ["endpoint", "login", "assign"], 4: []}


def test_empty_table(docs):
    assert secrets.find_secrets(docs([])).collect() == []
