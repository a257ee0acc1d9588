"""Token counts and ids against the tokenizers' own libraries."""

import os
import random

import sentencepiece
import tiktoken
from sentencepiece import sentencepiece_model_pb2

from catalog_engine.llm import byte_bpe, unigram_counts

ODD = [None, "", " ", "a", "  two  blanks ", "line\n\nline \n end\n", "don't 漢字 😀 naïve", "x" * 5000, "<|endoftext|> \t\x1c\xa0b"]


def made_up_texts(count):
    rng = random.Random(3)
    return ["".join(rng.choice("abdeinorst   '.,1é\n\t漢😀") for _ in range(rng.randint(0, 60))) for _ in range(count)]


def test_byte_bpe_gives_the_librarys_ids_and_the_text_back(spark, documents, tokenizer_dir):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir, byte_bpe.RANK_FILE))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + made_up_texts(300)
    encoder = byte_bpe.Encoder(ranks)
    rows = byte_bpe.decode(byte_bpe.encode(documents(texts), encoder), encoder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == own.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_perfect_hash_gives_every_key_a_place_of_its_own():
    for count in (1, 2, 1000):
        keys = [b"key%d" % i for i in range(count)]
        assert byte_bpe.PerfectHash(keys).find(keys).tolist() == list(range(count))


def test_unigram_counts_match_the_tokenizer(spark, documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, unigram_counts.VOCABULARY_FILE)
    vocabulary = unigram_counts.read_vocabulary(path)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = vocabulary.scores.get(piece.piece, piece.score)
    own = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for row in unigram_counts.count_tokens(documents(ODD[:7] + made_up_texts(300)), vocabulary).collect():
        assert row.n_tokens == len(own.encode(row.text or "")), row.text
