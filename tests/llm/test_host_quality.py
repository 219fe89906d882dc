"""Quality rules against a plain Python count, and the pull of the prior on hosts."""

import re
from collections import Counter

from wrenchlake.llm.host_quality import judge_hosts, rate_documents

GAP = re.compile(r"[\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = [w for w in GAP.split(text) if w]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if GAP.sub("", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered), failed)


TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h",
    "x " * 40, "the cat | sat #1\nthe cat | sat #1\n\nÉté 😀 über alles\n \n", " ".join(map(str, range(30))),
    " ".join(map(str, range(30))) + " " + " ".join(map(str, range(9))), "ab " * 30000,
    " ".join(map(str, range(60))) + "\n" + " ".join(map(str, range(20, 35))),
]


def test_statistics_match_a_plain_count(spark):
    rows = [(i, t, "a" if i % 2 else None, "mine") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words string")
    got = {r.doc_id: r for r in rate_documents(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == by_hand(text), i


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert rate_documents(docs).count() == 0


def test_small_hosts_are_pulled_to_the_mean_and_bad_hosts_fail(spark):
    rows = [(f"h{h}", d < 2) for h in range(20) for d in range(40)]
    rows += [("bad", True)] * 40 + [("tiny", True)]
    hosts = {r.source: r for r in judge_hosts(
        spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    assert hosts["bad"].host_failed and not hosts["h0"].host_failed
    assert hosts["tiny"].host_rate < hosts["bad"].host_rate
