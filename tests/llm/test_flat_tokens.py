"""Token counts from flat files, with blocks that cut documents anywhere."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicfolio.llm import flat_tokens
from topicfolio.llm.flat_tokens import count_tokens, write_token_files
from topicfolio.session import fresh_dir, stored


@pytest.mark.parametrize("block", [3, 50, 1 << 20])
def test_counts_match_the_tokenizer(odd_docs, tokenizer, block):
    folder = fresh_dir(odd_docs.sparkSession, "tokens")
    places = write_token_files(odd_docs.where("doc_id is null or doc_id <> 11"), folder, tokenizer, 49407)
    counts = count_tokens(places.select("path"), folder, 49407, block)
    got = Counter((r.key, r.n_tokens) for r in places.join(counts, ["path", "place"]).collect())
    plain = Tokenizer.from_file(tokenizer)
    rows = [r for r in odd_docs.collect() if r.doc_id != 11]
    assert got == Counter((r.doc_id, len(plain.encode(r.text or "", add_special_tokens=False).ids)) for r in rows)
    assert counts.count() == len(rows)


def test_file_without_a_last_separator(spark, tmp_path):
    for name, ids in (("a", [9, 1, 2, 9, 9, 3, 4, 5, 6, 7]), ("b", []), ("c", [1] * 11), ("d", [1, 9])):
        np.array(ids, "<u2").tofile(tmp_path / name)
    files = spark.createDataFrame([(str(tmp_path / n),) for n in "abcd"], "path string")
    got = {(r.path[-1], r.place): r.n_tokens for r in count_tokens(files, str(tmp_path), 9, block=4).collect()}
    assert got == {("a", 0): 0, ("a", 1): 2, ("a", 2): 0, ("a", 3): 5, ("c", 0): 11, ("d", 0): 1}


def test_one_file_is_scanned_by_many_tasks(spark, tmp_path, monkeypatch):
    """Every task writes a file of its own, so the files of the stored blocks tell how many tasks there were."""
    written = {}
    keep = lambda df, name: written.setdefault(name, stored(df, name))
    monkeypatch.setattr(flat_tokens, "stored", keep)
    np.array(([5] * 9 + [1]) * 100, "<u2").tofile(tmp_path / "a")
    files = spark.createDataFrame([(str(tmp_path / "a"),)], "path string")
    counts = count_tokens(files, str(tmp_path), 1, block=30).collect()
    assert sorted((r.place, r.n_tokens) for r in counts) == [(k, 9) for k in range(100)]
    assert written["token-blocks"].select(F.input_file_name()).distinct().count() > 1
    monkeypatch.undo()
    assert count_tokens(files.where("false"), str(tmp_path), 1).count() == 0
