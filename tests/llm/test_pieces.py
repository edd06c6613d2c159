"""SentencePiece ids, spans and decoded texts against the library's own."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tunelake.llm import piece_encoding

ODD = [None, "", " ", "a  b\n\n c", "▁x ▁", "don't 12½ éß_🙂 中文\0", "<s></s>", "z" * 70_000, "á" * 9]
POOL = [*" \n\t\x85\xa0　'strelm019.!²٣éŁ中🙂̈ªZ▁́\xad​ﬁ㌀ᄀ\0", "the", " of", "  ", "½", "ガ", "ﾊﾟ"]


@pytest.fixture(params=["identity", "nmt_nfkc"])
def model_file(request, scratch_dir):
    """The public vocabulary, once as it is and once with a character map of many replacements."""
    if request.param == "identity":
        return piece_encoding.default_model_file()
    model, rules = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    with open(piece_encoding.default_model_file(), "rb") as file:
        model.ParseFromString(file.read())
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=request.param).serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    path = f"{scratch_dir}/mapped.model"
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    return path


def test_ids_and_spans_equal_the_library(model_file):
    encoder = piece_encoding.PieceEncoder(model_file)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(4)
    for text in [t or "" for t in ODD] + ["".join(rng.choices(POOL, k=rng.randint(1, 12))) for _ in range(3000)]:
        ids, bounds = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        spans = [(piece.begin, piece.end) for piece in library.encode(text, return_type="proto").pieces]
        assert list(zip(bounds[1:-2].tolist(), bounds[2:-1].tolist())) == spans


def test_documents_round_trip(spark):
    rows = [(i % 7, text, b"x") for i, text in enumerate(ODD + ODD[:3])] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary")
    encoded = piece_encoding.decode_documents(piece_encoding.encode_documents(docs)).toPandas()
    library = sentencepiece.SentencePieceProcessor(model_file=piece_encoding.default_model_file())
    expected = [library.encode(text or "", add_bos=True, add_eos=True) for _, text, _ in rows]
    assert sorted(np.frombuffer(ids, "<u4").tolist() for ids in encoded["token_ids"]) == sorted(expected)
    assert sorted(encoded["decoded"]) == sorted(library.decode(ids) for ids in expected)
    assert sorted(b[-1] for b in encoded["piece_bounds"]) == sorted(len((t or "").encode()) for _, t, _ in rows)
    assert piece_encoding.encode_documents(docs.limit(0)).count() == 0
