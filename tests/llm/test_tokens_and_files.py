"""Exact round trips of token ids, sequences, pieces and web archives."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nestnorm.llm.hashing import buffers
from nestnorm.llm.merge_dropout import Pieces, decode_pieces, encode_with_dropout
from nestnorm.llm.packing import pack, pack_documents
from nestnorm.llm.token_files import read_token_files, write_token_files
from nestnorm.llm.tokens import WordEncoder
from nestnorm.llm.warc_bundles import read_archives, write_archives

ODD = ["a  b", " x\n\n  y ", "don't stop.Now,then", "a\x1cb \x85 c", "½², x³.", "日本語 テキスト。", "<|endoftext|> a", "a <|endoftext|> b<|endoftext|>.c", "a\u00a0 b \u3000 c", "wait...what?!, no", "\ttab\r\nline"]


def expected(path: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_word_encoder_gives_the_tokenizers_ids(texts, tokenizers):
    plain = [t or "" for _, t, _ in texts] + ODD
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizers, name)
        encoder, want = WordEncoder(path, 2, max_words=500), [[*ids, 2] for ids in expected(path, plain)]
        for a in range(0, len(plain), 10):  # more words than are kept
            ids, lengths = encoder.encode(*buffers(pa.chunked_array([pa.array(plain[a : a + 10])])))
            assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == want[a : a + 10]


def test_known_words_take_little_memory(tokenizers):
    # Made-up words. The first encoder grows arrays that all share.
    text = buffers(pa.chunked_array([pa.array([" ".join(f"w{k:x}" for k in range(100_000))])]))
    for encoder in [WordEncoder(os.path.join(tokenizers, "byte_bpe_50k.json"), 2) for _ in range(2)]:
        tracemalloc.start()
        encoder.encode(*text)
        held = tracemalloc.get_traced_memory()[0]
        tracemalloc.stop()
    assert held < 64 * 100_000


def test_token_files_hold_documents_in_order(spark, corpus, texts, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    write_token_files(corpus, str(tmp_path / "ids"), path)
    rows = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda x: (x is not None, x))
    at = 0
    for r in rows:
        assert r.start == at and r.n_tokens == len(r.ids)
        at += r.n_tokens
    want = expected(path, [t or "" for _, t, _ in texts])
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((t[0], (*x, 2)) for t, x in zip(texts, want))


def test_packing_holds_every_token_once(corpus, texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = pack_documents(corpus, path, capacity=512).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= 512
    ids = {t[0]: [*x, 2] for t, x in zip(texts, expected(path, [t or "" for _, t, _ in texts]))}
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    assert sum(r.length for r in rows) == sum(len(ids[t[0]]) for t in texts)


def test_loose_sequences_become_powers_of_two():
    sizes = [sum(n for _, _, n in s) for s in pack([5, 7, 30], 16, 1)]
    assert sum(sizes) == 42 and all(n >= 15 or n & (n - 1) == 0 for n in sizes)


def test_dropout_pieces_decode_to_the_text(corpus, texts, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    rows = decode_pieces(encode_with_dropout(corpus, model, dropout=0.3), model).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((k, t or "") for k, t, _ in texts)


def test_no_dropout_is_the_models_own_segmentation(texts, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    own, pieces = SentencePieceProcessor(model_file=model), Pieces(model)
    plain = [t or "" for _, t, _ in texts] + ODD
    for text, ids in zip(plain, pieces.encode(plain, 1, 0.0), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == own.encode(text)
    text = plain[:1]
    assert pieces.encode(text, 1, 0.3) == pieces.encode(text, 1, 0.3) != pieces.encode(text, 2, 0.3)
    assert pieces.decode(np.frombuffer(pieces.encode(["a ▁b"], 1, 0.3)[0], np.int32).tolist()) == "a ▁b"


def test_words_segmented_together_are_segmented_as_alone(texts, tokenizers):
    pieces = Pieces(os.path.join(tokenizers, "piece_bpe_32k.model"))
    words = {f" {w}" for _, t, _ in texts for w in (t or "").split()} | {"▁", " ", "    ", "\n", " a\0b", " 日本語", " " + "ab" * 60}
    rng = random.Random(3)
    for dropout in (0.0, 0.1, 0.6, 1.0):
        skipped = [{k for k in range(64) if rng.random() < dropout} for _ in words]
        found, steps = pieces.segment_all(list(words), np.array([sum(1 << k for k in s) for s in skipped], np.uint64))
        assert [(np.frombuffer(x, np.int32).tolist(), n) for x, n in zip(found, steps)] == [pieces.segment(w, s) for w, s in zip(words, skipped)]


def test_every_occurrence_of_a_word_is_drawn_anew(tokenizers):
    pieces = Pieces(os.path.join(tokenizers, "piece_bpe_32k.model"))
    text = " ".join(["a"] * 10_000)  # a space and a letter, with one possible merge
    for dropout in (0.1, 0.5):
        ids = np.frombuffer(pieces.encode([text], 1, dropout)[0], np.int32)
        assert abs(len(ids) / 10_000 - 1 - dropout) < 0.02
    line_end = pieces.segment("\n")[0][0]
    for word in ("international", "international" * 3):
        found = set()
        for k in range(500):
            ids = np.frombuffer(pieces.encode([f"{word}\n{k}"], 1, 0.1)[0], np.int32).tolist()
            assert pieces.decode(ids) == f"{word}\n{k}"
            found.add(tuple(ids[: ids.index(line_end)]))
        assert len(found) > 20


def test_archives_round_trip(spark, tmp_path):
    large = "<p>é</p>" * 200
    rows = [(1, "http://a.example/", large), (2, None, large), (3, "http://b.example/\nx", "small"), (4, "u", "small"), (5, "v", None), (None, "w", large), (6, "z", "other" * 400)]
    path = str(tmp_path / "warc")
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2), path, "2024-01-01T00:00:00Z", frame_bytes=2000)
    found = {r.page_id: r for r in read_archives(spark, path).collect()}
    for page_id, _, html in rows:
        r, data = found[page_id], (html or "").encode()
        revisit = html == large and page_id != 2
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == data
    assert [r.page_id for r in read_archives(spark, path, page_ids=[6]).collect()] == [6]
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name), "rb") as f:
                assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")


def test_empty_tables(spark, corpus, tokenizers, tmp_path):
    none = corpus.where("false")
    write_token_files(none, str(tmp_path / "ids"), os.path.join(tokenizers, "byte_bpe_50k.json"))
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0
    assert pack_documents(none, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
