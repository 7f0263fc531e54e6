"""Token ids, and their checksums in the packing job, are those of the tokenizer itself. The texts are made up."""

import random
import zlib
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from topicfolio.llm import jobs
from topicfolio.llm.token_ids import WordEncoder

PARTS = ["BİTTİ", "İ", "ı", "ß", "ẞ", "Σ", "ΟΔΟΣ", "word", "Straße", "É", "é", "̇", "你好", "١٢", "12", "²", "ª", "ﬁ", "<|endoftext|>",
         "<|", ".", ",", "'s", "!", "-", "_", " ", " ", "  ", "\n", "\t", " ", "​", "😀", "\x00", "Ⅷ", "ญ", "K"]


def test_random_texts(tokenizer):
    plain, encoder, draw = Tokenizer.from_file(tokenizer), WordEncoder(Path(tokenizer).read_text()), random.Random(11)
    for _ in range(6000):
        text = "".join(draw.choices(PARTS, k=draw.randrange(1, 9)))
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_checksums_of_packed_documents(spark, tokenizer, tmp_path):
    texts = [(1, "BİTTİ. Bitti, İyi."), (2, None), (3, "Plain words.")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plain = Tokenizer.from_file(tokenizer)
    ids = {key: [*plain.encode(text or "", add_special_tokens=False).ids, 1] for key, text in texts}
    assert ids[1][:6] == [3035, 16384, 5237, 136, 229, 269]
    got = {r.doc_id: (r.start, r.ids_crc32, r.doc_tokens) for r in jobs.packed_documents(spark, str(tmp_path), tokenizer).collect()}
    assert got == {key: (0, zlib.crc32(np.array(x, "<u4").tobytes()), len(x)) for key, x in ids.items()}
