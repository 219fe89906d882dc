"""Personal data and secrets against Python's re on made-up texts, and what context adds.

All addresses, numbers and credentials here are invented for the tests.
"""

import random
import re
import time

from pyspark.sql import functions as F

from wrenchlake.llm.native import spans
from wrenchlake.llm.personal_data import CANDIDATE, DIGITS, PATTERNS, find_personal_data
from wrenchlake.llm.secret_links import find_secrets, linked_parts


def luhn(text):
    d = [int(c) for c in reversed(re.sub("[^0-9]", "", text))]
    return sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(d)) % 10 == 0


n_digits = lambda s: len(re.sub("[^0-9]", "", s))
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= n_digits(m[0]) <= 19 and luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n_digits(m[0]) <= 15),
}
SECRET = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def by_hand(text, patterns):
    return sorted((m.start(), k, m.end()) for k, (p, ok) in patterns.items()
                  for m in re.finditer(p, text or "") if ok(m))


def noise(pieces, n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 40))) for _ in range(n)]


PIECES = ["a", "é😀", "@", ".", "1", "23", "255", "256.", "+1", " ", "-", "(", ")", "4111111111111111",
          "4111 1111-1111 1111", "x.y@z-1.co", "_d@e.f", "10.0.0.1", "\n", "+49 (30) 555-123", "%", "0010.1.1.1"]
KEYS = ["token", "SECRET", "api_key", "apikey", "Password", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678",
        "0123456789abcdef", "ab", "xyz", "/", "\n", "é", "-", "deadbeef"]


def test_known_personal_data(spark):
    texts = [None, "", "7" * 30000, "a" * 50000, "1.2.3.4.5.6.7.8", "a@b.c_d@e.f"] + noise(PIECES, 1500, 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: sorted((s.start, s.kind, s.end) for s in r.known) for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i] == by_hand(t, PERSONAL), t


def test_passing_over_words_without_marks_changes_no_span(spark):
    blanks = ["\t", "\x0b", "\r\n", "\x85", "\u00a0", "\u3000", "漢字", "word", "two words "]
    texts = [None, "", " ", "a" * 50000, "漢" * 50000 + "@", " " * 50000, " @" * 20000] + noise(PIECES + blanks, 3000, 3)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for pattern, marks in ((PATTERNS["email"], "@"), (CANDIDATE, DIGITS + "@")):
        both = [spans(F.col("text"), "x", pattern, 60, m) for m in ("", marks)]
        assert docs.where(~both[0].eqNullSafe(both[1])).count() == 0


def test_plain_secrets(spark):
    texts = [None, "", "secret: token: abcdefgh", "f" * 50000] + noise(KEYS, 1500, 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: sorted((s.start, s.kind, s.end) for s in r.plain) for r in find_secrets(docs).collect()}
    for i, t in enumerate(texts):
        assert got[i] == by_hand(t, SECRET), t


def test_context_reveals_identifiers_that_no_pattern_knows(spark):
    rows = [(i, f"log in at host 10.0.{i}.1 today") for i in range(9)]
    rows += [(20, "log in at host 10.0.900.1 today"), (21, "see chapter 10.0.900.2 there"), (22, "room b1234567 is free")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.revealed] for r in find_personal_data(docs).collect()}
    assert got[20] == [(15, 25)] and got[21] == got[22] == got[1] == []


def test_context_of_whole_addresses_reveals_one_without_digits(spark):
    rows = [(i, f"please write to {name}.doe@example.org soon") for i, name in enumerate(["jane", "kim", "lou", "max"])]
    rows += [(10, "please write to jöhn.doe@exämple.org soon"), (11, "the sign @home means this, a@b too"), (12, "call at +1 (743) 555-3824")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.revealed] for r in find_personal_data(docs).collect()}
    assert got == {**{i: [] for i in (0, 1, 2, 3, 11, 12)}, 10: [(16, 36)]}


def test_texts_full_of_matches(spark):
    """Spans must not take time with the square of their number."""
    numbers = " ".join(f"10.0.{k % 256}.{k % 199}" for k in range(100_000))
    secrets = " ".join(f"token={k:06d}" for k in range(60_000))
    docs = spark.createDataFrame([(1, numbers), (2, secrets)], "doc_id bigint, text string")
    start = time.monotonic()
    assert [[(s.start, s.end) for s in r.known] for r in find_personal_data(docs.where("doc_id = 1")).collect()] == [
        [m.span() for m in re.finditer(r"\S+", numbers)]]
    assert [[(s.start, s.end) for s in r.plain] for r in find_secrets(docs.where("doc_id = 2")).collect()] == [
        [m.span() for m in re.finditer(r"\S+", secrets)]]
    assert time.monotonic() - start < 90


def test_links_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    rows, want = [], set()
    for doc in range(60):
        parts = []
        for kind in ("identifier", "weak_secret", "endpoint"):
            at = 0
            for _ in range(rng.randrange(6)):
                start = at + rng.randrange(120)
                at = start + rng.randrange(1, 60)
                parts.append((doc, kind, start, at))
        rows += parts
        want |= {p for p in parts for q in parts if (p[1] == "weak_secret") != (q[1] == "weak_secret")
                 and abs(p[2] - q[2]) <= 50 and (p[3] <= q[2] or q[3] <= p[2])}
    table = spark.createDataFrame(rows, "doc_id bigint, kind string, start int, end int")
    assert set(map(tuple, linked_parts(table, 50).collect())) == want


def test_a_part_is_no_partner_of_what_it_overlaps(spark):
    secret = "Zx9Kq2Lm7Pn4Rt6Vw8Yb1"  # made up
    long = "a" * 90 + "B7" + "c" * 9  # made up; its first capital comes late
    texts = [f"app_id = {secret}", f"https://video.example/watch?v={secret}", f"app_id = {secret} https://api.example/{secret}",
             f"{long} and client_id = robot-7"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: len(r.linked) for r in find_secrets(docs).collect()} == {0: 0, 1: 0, 2: 4, 3: 2}


def test_weak_parts_are_reported_only_together(spark):
    secret, name, url = "Zx9Kq2Lm7Pn4Rt6Vw8Yb1", "client_id = robot-7", "https://api.example/v1"
    texts = [f"{secret} and {name}", secret, name, f"{name} {url}", f"{url} {secret}",
             f"{secret} {'word ' * 60} {name}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: sorted(s.kind for s in r.linked) for r in find_secrets(docs).collect()}
    assert got == {0: ["identifier", "weak_secret"], 1: [], 2: [], 3: [], 4: ["endpoint", "weak_secret"], 5: [], 6: []}


def test_an_access_id_reveals_the_secret_beside_it(spark):
    access, secret = "AKIA" + "B7" * 8, "Zx9Kq2Lm7Pn4Rt6Vw8Yb1" + "c3D/" * 4 + "e5F"  # both made up
    docs = spark.createDataFrame([(1, f"{access}, {secret}"), (2, access), (3, secret)], "doc_id bigint, text string")
    got = {r.doc_id: [[(s.kind, s.start, s.end) for s in x] for x in (r.plain, r.linked)] for r in find_secrets(docs).collect()}
    assert got == {1: [[("access", 0, 20)], [("weak_secret", 22, 62)]], 2: [[("access", 0, 20)], []], 3: [[], []]}
