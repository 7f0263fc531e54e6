"""Packed sequences hold every token of every document once."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from topicfolio.llm.packing import pack_lengths, packed


def test_every_length_is_placed_without_overlap():
    counts = {2048: 3, 1500: 4, 1024: 5, 500: 7, 48: 10, 1: 600}
    used = Counter()
    for length, rank, many, first, offset in pack_lengths(counts, 2048):
        for k in range(many):
            assert used[first + k] == offset
            used[first + k] += length
    assert max(used.values()) <= 2048 and sum(used.values()) == sum(n * size for size, n in counts.items())


def test_pieces_match_the_tokenizer(odd_docs, tokenizer):
    size = 50
    rows = packed(odd_docs, tokenizer, size=size).collect()
    plain = Tokenizer.from_file(tokenizer)
    docs = [tuple(plain.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in odd_docs.collect()]
    pieces = Counter(t[k : k + size] for t in docs for k in range(0, len(t), size))
    assert Counter(tuple(np.frombuffer(r.ids, "<i4").tolist()) for r in rows) == pieces
    assert Counter((r.doc_id, r.doc_tokens) for r in rows if r.start == 0) == Counter(
        zip([r.doc_id for r in odd_docs.collect()], map(len, docs)))
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= size
    assert len(sequences) == len(set(sequences)) and np.mean(list(sequences.values())) > 0.9 * size


def test_empty_table(odd_docs, tokenizer):
    assert packed(odd_docs.where("false"), tokenizer).count() == 0
