"""Repeated lines against a plain count over all documents."""

from collections import Counter, defaultdict

from tests.llm.conftest import LOWER
from topicfolio.llm.line_dedup import without_repeated_lines


def plain(rows):
    def compared(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    docs, last = Counter(), defaultdict(lambda: None)
    for key, text in rows:
        for line in {compared(line) for line in (text or "").split("\n")}:
            docs[line] += 1
            last[line] = key if last[line] is None else max(key, last[line]) if key is not None else last[line]
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(compared(x)) < 20 or docs[compared(x)] < 3 or last[compared(x)] == key]
        yield key, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_lines_match_a_plain_count(spark, odd_docs):
    menu, twice, short = "Home | News | Contact | Über uns", "This line is in two documents only", "x" * 19
    made = [f"{menu if k % 2 else '  ' + menu.lower() + chr(9)}\nown line of document number {k}\n{short}\n{menu}" for k in range(12)]
    made += [twice, twice + "\n", menu + "\r\n" + "é" * 20, "é" * 20, "É" * 20 + "\n" + "é" * 20, menu]
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + k, t, "m", 0, 0, "r") for k, t in enumerate(made)], odd_docs.schema))
    got = Counter(tuple(r) for r in without_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept").collect())
    want = Counter(plain([(r.doc_id, r.text) for r in docs.collect()]))
    assert got == want and sum(r[2] > 0 for r in want) >= 12
    assert without_repeated_lines(docs.where("false")).count() == 0
