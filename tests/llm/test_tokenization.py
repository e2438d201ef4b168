import os

import numpy as np
import pytest
import sentencepiece

from keyflow.llm.merge_dropout import Encoder, Pieces
from keyflow.llm.tokenization import decode_texts, default_model, encode_and_check, encode_texts

ODD = ["", "a", "  a   b ", "a▁b", "▁", "日本語 text", "x\n\ty  ", "😀é\u0000", " " * 100, "aaaa" * 50, "The quick brown fox, unbelievably: internationalization!",
       "ab" * 5000, "word " * 20000, "\r\n", "é" * 70]


@pytest.fixture(scope="module")
def pieces():
    return Pieces(default_model())


def encode(pieces, texts, dropout, seed=1):
    ids, at = Encoder(pieces, dropout, seed).encode(texts, np.arange(len(texts)).astype(np.uint64))
    return [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]


def test_without_dropout_equals_sentencepiece(pieces):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [t for t in ODD if "▁" not in t]
    assert encode(pieces, texts, 0.0) == [model.encode(t) for t in texts]


def test_dropout_varies_and_decodes(pieces):
    runs = [encode(pieces, ODD, rate, seed) for rate, seed in ((0.1, 1), (0.1, 1), (0.1, 2), (0.5, 1), (1.0, 1))]
    assert runs[0] == runs[1] != runs[2]
    assert sum(map(len, runs[0])) < sum(map(len, runs[3])) < sum(map(len, runs[4]))
    assert len(runs[4][10]) == len(ODD[10]) + 1
    for run in runs:
        assert [pieces.decode(np.array(ids, np.int32)).tobytes().decode()[1:] for ids in run] == ODD


def test_agenda_and_turns_give_the_same_pieces(pieces, monkeypatch):
    texts = ["internationalization unbelievably " * 3, "ab" * 30, "aaaaaaaaaaab"]
    turns = encode(pieces, texts, 0.3)
    monkeypatch.setattr("keyflow.llm.merge_dropout.LONG_RUN", 1)
    assert encode(pieces, texts, 0.3) == turns


def test_whole_tables(make, pieces):
    docs = make([*enumerate(ODD), (None, None), (3, "a"), (3, "a")])
    got = encode_and_check(docs).collect()
    assert len(got) == len(ODD) + 3 and all(r.lossless for r in got)
    assert encode_texts(make([]), pieces).count() == 0
    clashing = encode_texts(docs.selectExpr("*", "1 as ids", "'x' as decoded"), pieces)
    assert {r.decoded for r in decode_texts(clashing, pieces).collect()} == {*ODD}
