import os
import random

import pytest
from corpus import DOCS, documents, prose
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tidewater.llm.piece_codec import (Pieces, chunk_places, decode_documents, encode_documents, settle_states, trace_chunk,
                                       transfer_matrix)
from tidewater.llm.queries import read_piece_model


@pytest.fixture(scope="module")
def model():
    return read_piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_in_chunks(text, model, chunk_chars):
    pieces, text = Pieces(model), SentencePieceProcessor(model_proto=model).normalize(text)
    chunks = chunk_places(text, chunk_chars)
    states = settle_states([transfer_matrix(text, *c, pieces) for c in chunks])
    return [i for c, s in zip(chunks, states) for i in trace_chunk(text, *c, s, pieces)]


@pytest.mark.parametrize("seed", range(12))
def test_chunks_give_the_library_ids(model, seed):
    rng = random.Random(seed)
    alphabet = ["abcdefghij", "aab", "theringon  ", "漢字かな交じり", "=-", "é𝄞x1"][seed % 6]
    text = "".join(rng.choice(alphabet) for _ in range(400))
    assert encode_in_chunks(text, model, 37) == SentencePieceProcessor(model_proto=model).encode(text)


def test_unigram_model_reaches_the_library_score(model):
    """The same pieces read as a unigram model, with made-up scores that favour long pieces."""
    proto = ModelProto.FromString(model)
    proto.trainer_spec.model_type = 1
    rng = random.Random(1)
    for p in proto.pieces:
        if p.type == p.NORMAL:
            p.score = -8 - rng.random() * 4
    model = proto.SerializeToString()
    codec = SentencePieceProcessor(model_proto=model)
    for text in ("therearenospacesinthistextatallandnonewillcome" * 3, "some words and somelongerwordswithoutspaces " * 4):
        assert encode_in_chunks(text, model, 29) == codec.encode(text)


@pytest.mark.parametrize("chunk_chars", [5, 64, 1_000])
def test_cuts_inside_words_of_ordinary_prose(model, chunk_chars):
    text = prose(3, 1_200) + "  naïve\tcafé — 漢字かな " + prose(4, 300)
    assert encode_in_chunks(text, model, chunk_chars) == SentencePieceProcessor(model_proto=model).encode(text)


def test_documents_of_all_lengths(spark, model):
    codec = SentencePieceProcessor(model_proto=model)
    texts = ["", None, " ", "  two  spaces ", "<s> [INST] \n\t", prose(1, 50), prose(2, 3_000), "nospace" * 900, "漢字" * 1_500, prose(2, 3_000)]
    docs = documents(spark, [(None if i == 3 else i, t) for i, t in enumerate(texts)]).withColumnRenamed("source", "ids")
    encoded = encode_documents(docs, model, chunk_chars=1_000)
    rows = encoded.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == (None if r.document.text is None else codec.encode(r.document.text))
        assert r.restored == (None if r.document.text is None else True)
    assert all(r.text == r.document.text for r in decode_documents(encoded, model).collect())


def test_empty_table(spark, model):
    assert encode_documents(spark.createDataFrame([], DOCS), model).count() == 0
