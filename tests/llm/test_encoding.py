"""Token and piece ids against the libraries, the file format, and length totals."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.llm import lengths, pieces, rans, token_files, tokens

#: White space, marks and scripts that a tokenizer treats in ways of its own.
ODD_TEXTS = [
    "", " ", "a ", " a", "a  b", "a \n b", "\n", "\na", "a\n\nb.", "Don't stop, it's 3.14, ok?", "a\tb c\t d", ". , .\n.", "x.,y ,z",
    "é, ü. ñ\nß", "日本 語。 𝔘", "a\x1cb \x1c c", "\x01. a", "<|endoftext|> <s> <0x0A>", "a   b     c" + " " * 40 + "d", "aaaa aaaaa aaaaaa",
    "\x00a", "A. \nB", "trail  ", "a<|endoftext|>b", "so  <|endoftext|>\n x,<|endoftext|>. No.<|endoftext|>", " <|endoftext|> <|endoftext",
]


@pytest.fixture(scope="module")
def token_encoder():
    return tokens.TextEncoder()


@pytest.fixture(scope="module")
def piece_encoder():
    return pieces.PieceEncoder()


def split(ids: np.ndarray, counts: np.ndarray) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def library_ids(texts) -> list[list[int]]:
    """Ids from a tokenizer of its own, as the library loads it."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def library_pieces(texts) -> list[list[int]]:
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    return SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])


def test_token_ids_equal_the_library(token_encoder, documents):
    texts = ODD_TEXTS + [d[1] for d in documents]
    assert split(*token_encoder.encode(pa.array(texts, pa.string()))) == library_ids(texts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t.,'ab1é日 #", max_size=30), min_size=1, max_size=5))
def test_token_ids_of_any_spacing(token_encoder, texts):
    assert split(*token_encoder.encode(pa.array(texts, pa.string()))) == library_ids(texts)


def test_pieces_forgotten_between_blocks_give_the_same_ids(monkeypatch, documents):
    monkeypatch.setattr(tokens.TextEncoder, "remembered", 20)
    encoder, texts = tokens.TextEncoder(), [d[1] for d in documents]
    first = split(*encoder.encode(pa.array(texts, pa.string())))
    assert split(*encoder.encode(pa.array(texts, pa.string()))) == first == library_ids(texts)


def test_piece_ids_equal_the_library_and_decode(piece_encoder, documents):
    texts = ODD_TEXTS + [d[1] for d in documents]
    ids, counts = piece_encoder.encode(pa.array(texts, pa.string()))
    assert split(ids, counts) == library_pieces(texts)
    assert piece_encoder.decode(ids, counts).to_pylist() == [t or "" for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" \nabeinrst.é=", max_size=40), min_size=1, max_size=4))
def test_piece_ids_of_any_spacing(piece_encoder, texts):
    assert split(*piece_encoder.encode(pa.array(texts, pa.string()))) == library_pieces(texts)


def test_piece_columns_round_trip(docs):
    decoded = pieces.decode_texts(pieces.encode_texts(docs), into="again")
    assert decoded.columns == [*docs.columns, "piece_ids", "again"]
    assert decoded.count() == docs.count()
    assert decoded.filter(~F.col("again").eqNullSafe(F.col("text"))).count() == 0
    assert decoded.filter("text is null and piece_ids is not null").count() == 0
    assert pieces.encode_texts(docs.limit(0)).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=3 * 300), st.integers(1, 40))
def test_coder_round_trip(symbols, repeat):
    symbols = np.array(symbols * repeat)
    freq = rans.make_table(np.bincount(symbols))
    assert freq.sum() == 1 << rans.SCALE_BITS and (freq[symbols] > 0).all()
    assert (rans.Decoder(freq).decode(*rans.encode(symbols, freq), len(symbols)) == symbols).all()


def test_table_of_more_rare_symbols_than_room():
    counts = np.ones(rans.SCALE_BITS * 20_000, np.int64)
    counts[:3] = 10**9
    freq = rans.make_table(counts)
    assert freq.sum() == 1 << rans.SCALE_BITS and freq.min() == 1


def test_damaged_block_is_noticed():
    ids = np.arange(5000, dtype=np.uint32) % 70
    row = token_files.pack_segment(0, 0, [1], np.array([5000]), ids)
    assert (token_files.unpack_segment(row) == ids).all()
    row["blocks"][0]["crc32"] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.unpack_segment(row)


def test_files_hold_all_documents_in_order(spark, docs, documents, token_encoder, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 30_000)
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 5_000)
    token_files.write_tokens(docs, f"{scratch}/tokens")
    got = sorted(token_files.list_documents(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((d[0] for d in documents), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    ids = [np.array(x + [0], "<u4") for x in library_ids([d[1] for d in documents])]
    want = sorted((-1 if d[0] is None else d[0], len(x), zlib.crc32(x.tobytes())) for d, x in zip(documents, ids, strict=True))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want


def test_empty_table_has_no_tokens(spark, docs, scratch):
    token_files.write_tokens(docs.limit(0), f"{scratch}/tokens")
    assert token_files.list_documents(spark, f"{scratch}/tokens").count() == 0


def test_length_totals_answer_every_limit(docs, documents, token_encoder):
    sizes = [len(x) for x in library_ids([d[1] for d in documents])]
    totals = lengths.context_totals(lengths.length_histogram(docs)).collect()
    assert sorted(r.context_limit for r in totals) == sorted(set(sizes))
    for r in totals:
        limit = r.context_limit
        assert r.fitting_docs == sum(n <= limit for n in sizes)
        assert r.quantile == r.fitting_docs / len(sizes)
        assert r.total_tokens == sum(sizes)
        assert r.kept_tokens == sum(min(n, limit) for n in sizes)
        assert r.cut_tokens == sum(max(0, n - limit) for n in sizes)


def test_array_column_of_no_texts():
    encoder = pieces.PieceEncoder()
    ids, counts = encoder.encode(pa.array([], pa.string()))
    assert len(ids) == len(counts) == 0
    assert encoder.decode(ids, counts).equals(pa.array([], pa.large_string()))
