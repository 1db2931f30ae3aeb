"""Sequences of power-of-two lengths against the tokenizer itself."""

import os
import struct

import pytest
from tokenizers import Tokenizer

from pitchside.llm import length_buckets


@pytest.mark.parametrize("longest", [1, 64, 4096])
def test_sequences_rebuild_every_document(spark, odd_documents, tmp_path, longest):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = str(tmp_path / "buckets")
    docs = odd_documents.where("length(text) < 1000 OR text IS NULL") if longest == 1 else odd_documents
    length_buckets.write_length_buckets(docs, model, path, longest)
    rows = length_buckets.read_length_buckets(spark, path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(len(r.ids) == 4 * r.length and r.length <= longest and not r.length & r.length - 1
               for r in rows)
    tokenizer = Tokenizer.from_file(model)
    for doc_id, text in docs.select("doc_id", "text").collect():
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = b"".join(r.ids for r in own)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == want
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(want)}
        assert len(own) == len(want) // longest + bin(len(want) % longest).count("1")


def test_no_documents_and_bad_length(spark, no_documents, tmp_path):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    length_buckets.write_length_buckets(no_documents, model, str(tmp_path / "none"))
    assert length_buckets.read_length_buckets(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(ValueError):
        length_buckets.write_length_buckets(no_documents, model, str(tmp_path / "bad"), 100)
