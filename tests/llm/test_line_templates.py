"""Boilerplate goes from all documents but the first; own lines and layout stay."""

from wrenchlake.llm.line_templates import drop_recurring_lines

FOOTER = "Page printed on day {} by user number {} of the town library, all rights reserved"
NAMED = "This notice was sent to you by the office of the town on behalf of {} {} {}"


def test_templates_with_varying_fields(spark):
    names = [f"{a} {b} {c}".split() for a in ("Ann", "Bo", "Cy") for b in ("Day", "Eve") for c in ("Fox", "Gil")]
    rows = [(i, "\n".join([f"own line of text number {'x' * i} here", "", FOOTER.format(i, i * 7), NAMED.format(*names[i]),
                           "Yes.", f"own end {'y' * i} of it"])) for i in range(12)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, rows[0][1]), (103, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert got[0].text == rows[0][1] and got[0].n_dropped == 0
    for i in range(1, 12):
        own = rows[i][1].split("\n")
        assert got[i].text == "\n".join([own[0], "", "Yes.", own[5]]) and got[i].n_dropped == 2
    assert got[100].text is None and got[101].text == "" and got[102].text == "\n\n"
    assert got[103].n_dropped == 2


def test_columns_of_any_name_pass_through(spark):
    names = ["own", "lines", "dropped", "_lines", "id", "line", "n"]
    docs = spark.createDataFrame([(i, "the same line of words again", *names) for i in range(12)], ", ".join(
        ["doc_id bigint", "text string", *[f"{n} string" for n in names]]))
    got = drop_recurring_lines(docs, columns=docs.columns)
    assert got.columns == docs.columns and {tuple(r)[2:] for r in got.collect()} == {tuple(names)}
    assert got.where("text = ''").count() == 11


def test_repeats_within_few_documents_stay(spark):
    text = "\n".join(["the same line of words again"] * 50)
    docs = spark.createDataFrame([(i, text) for i in range(9)], "doc_id bigint, text string")
    assert {r.n_dropped for r in drop_recurring_lines(docs).collect()} == {0}
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_long_lines_stay_in_the_first_document_only(spark):
    passage = " ".join(f"word{'x' * i}" for i in range(51))
    figures = " ".join(["{0}"] * 60)
    rows = [(i, f"own line of text {'x' * i} here\n{passage}\n{figures.format(i)}") for i in (1, 2)]
    rows += [(3, passage.rsplit(" ", 1)[0]), (4, passage.rsplit(" ", 1)[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(docs).collect()}
    own = rows[1][1].split("\n")
    assert got == {1: (rows[0][1], 0), 2: (f"{own[0]}\n{own[2]}", 1), 3: (rows[2][1], 0), 4: (rows[3][1], 0)}


def test_lines_that_only_begin_alike_stay(spark):
    own = lambda i, n: " ".join(f"{c}{'x' * i}" for c in "abcdefgh"[:n])
    rows = [(i, f"On the other hand we {own(i, 5)}\nIt has been said many times before that {own(i, 8)}") for i in range(12)]
    filler = spark.range(100, 20_100).selectExpr("id as doc_id", "'' as text")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").unionByName(filler)
    assert drop_recurring_lines(docs).where("n_dropped > 0").count() == 0
