import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesmart.llm.packing import OpenSequences, WordEncoder, pack_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer files")


@needs_tokenizer
def test_ids_equal_the_tokenizer(odd_rows):
    tokenizer = Tokenizer.from_file(FILE)
    encoder = WordEncoder(open(FILE, encoding="utf-8").read())
    texts = [r[1] or "" for r in odd_rows]
    # Made-up text with contractions, special-token strings and rare spaces.
    texts += ["It's WE'LL 'tis 12³ ½x", "a<|endoftext|>b", "Wait-'. It's.' (so)!? 3.5. ok... 'S. \n.,", "x y z\x85q", "ÀÉ é İΣΑΣ"]
    wanted = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == wanted
    latin = [i for i, t in enumerate(texts) if all(ord(c) < 256 for c in t)]
    found = encoder.encode(pa.array([texts[i] for i in latin]))
    assert [x.tolist() for x in found] == [wanted[i] for i in latin]


@needs_tokenizer
def test_pieces_rebuild_documents_and_fill_sequences(documents, odd_rows):
    tokenizer = Tokenizer.from_file(FILE)
    rows = [*odd_rows, *[(100 + i, "cat " * (i % 61)) for i in range(400)]]
    found = pack_documents(documents(rows), FILE, size=64, open_sequences=8).collect()
    for doc_id, text, *_ in rows:
        pieces = sorted((r for r in found if r["id"] == doc_id), key=lambda r: r["piece"])
        ids = [i for r in pieces for i in np.frombuffer(r["tokens"], "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert all(r["length"] == 64 for r in pieces[:-1])
        assert all(r["start"] == 64 * r["piece"] for r in pieces)
    sequences = {}
    for r in sorted(found, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64
    assert pack_documents(documents([]), FILE).count() == 0


def test_best_fit_and_the_fullest_closes_first():
    bins = OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert bins.place(3) == (1, 7)
    assert bins.place(5) == (2, 0)
    # Three are open: sequence 3, with 1 free token, is the fullest and closes.
    assert bins.place(9) == (3, 0)
    assert bins.place(1) == (0, 6)
