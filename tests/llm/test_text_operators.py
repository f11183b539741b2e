"""Encoding, packing, quality rules, license notices, chat format and archives."""

from __future__ import annotations

import math
import os
import random
import struct
import time

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimsight.llm import (chat_format, license_scan, packing, piece_encoding, quality_rules,
                            token_counts, warc)
from claimsight.llm.word_bpe import WordEncoder


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


ODD_TEXTS = ["", "Don't STOP it's 1234 a--b!?", "élan Ünder ǅ ß İx", "中文 字 🙂", "a\x00b \x1c c d",
             "é ́x", "we'll they've 'quoted' 's", "<|endoftext|> tail", "x" * 300, "ΣΑΣ ς"]


def test_word_encoder_equals_the_tokenizer():
    spec = tokenizer_file("word_bpe_49k.json")
    encoder, plain = WordEncoder(spec), Tokenizer.from_str(spec.decode())
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices("abcé'.,19 \n-AZ", k=80)) for _ in range(200)]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


def unigram_model(pieces: list[tuple[str, float, int]]) -> bytes:
    """A SentencePiece model file with the given pieces, scores and types."""
    def field(number: int, value: bytes) -> bytes:
        return bytes([number << 3 | 2, *([len(value)] if len(value) < 128 else
                                         [len(value) & 127 | 128, len(value) >> 7])]) + value
    listed = b"".join(field(1, field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
                            + bytes([0x18, t])) for p, s, t in pieces)
    trainer = bytes([0x18, 1]) + bytes([0x98, 0x02, 1])  # unigram, with bytes for the unknown
    normalizer = field(1, b"identity") + bytes([0x18, 1, 0x20, 0, 0x28, 1])
    return listed + field(2, trainer) + field(3, normalizer)


def test_pieces_equal_those_of_a_unigram_model():
    rng = random.Random(7)
    plain = {"".join(rng.choices("ab", k=rng.randrange(1, 6))) for _ in range(30)}
    plain |= {"▁" + p for p in list(plain)[:15]} | {"a", "b", "▁"}
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3),
              *((f"<0x{b:02X}>", 0.0, 6) for b in range(256)),
              *((p, -rng.uniform(1, 9), 1) for p in sorted(plain))]
    model = unigram_model(pieces)
    theirs = sentencepiece.SentencePieceProcessor(model_proto=model)
    ours = piece_encoding.PieceEncoder(model)
    for _ in range(300):
        text = "".join(rng.choices("aabb c", k=rng.randrange(1, 40)))
        ids = np.frombuffer(ours.encode(text.encode()), "<i4").tolist()
        assert ids == theirs.encode(text)


def test_pieces_decode_to_the_same_text():
    encoder = piece_encoding.PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    for text in [*ODD_TEXTS, " lead  and trail  ", "a▁b", "\n\n x\n"]:
        ids = np.frombuffer(encoder.encode(text.encode()), "<i4").tolist()
        assert encoder.decode(ids).decode() == text


def test_length_table(spark):
    lengths = [0, 0, 3, 3, 5, 1500, 4000]
    table = token_counts.length_table(spark.createDataFrame(
        [(i, n) for i, n in enumerate(lengths)], "doc_id long, n_tokens long")).cache()
    for row in table.collect():
        assert row.documents_at_least == sum(n >= row.n_tokens for n in lengths)
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
    for row in token_counts.at_limits(table, [0, 4, 1500, 9999]).collect():
        assert row.truncated_tokens == sum(min(n, row["limit"]) for n in lengths)
        assert row.documents_cut == sum(n > row["limit"] for n in lengths)
    assert [r.n_tokens for r in token_counts.quantiles(table, [0.5, 1.0]).collect()] == [3, 4000]


@pytest.mark.parametrize("max_open", [4, 512])
def test_packing_is_gapless_and_unpadded(max_open):
    rng = random.Random(1)
    packer, sizes, windows = packing.SumOfSquaresPacker(64, max_open), {}, []
    for i in range(500):
        sizes[i] = rng.choice([1, 5, 40, 41, 63, 64, 150])
        ids = np.arange(sizes[i], dtype="<u4").tobytes()
        windows += packer.add(packing.Piece(i, 0, ids, sizes[i]))
    windows += packer.finish()
    lengths = [sum(map(len, w)) for w in windows]
    assert all(n == 64 or n & (n - 1) == 0 for n in lengths) and sum(lengths) == sum(sizes.values())
    seen = {i: [] for i in sizes}
    for piece in (p for w in windows for p in w):
        assert np.frombuffer(piece.ids, "<u4")[0] == piece.start
        seen[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(sorted(ids) == list(range(sizes[i])) for i, ids in seen.items())


def test_binomial_bound_is_exact():
    direct = lambda k, n, p: sum(
        math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
    for k, n, p in [(0, 10, 0.1), (3, 100, 0.05), (50, 60, 0.5), (7, 300, 0.01)]:
        assert quality_rules.binomial_at_most(k, n, p) == pytest.approx(direct(k, n, p))


def test_cutoffs_keep_good_documents(spark):
    """Invented documents: good ones hold few symbols, poor ones many."""
    text = lambda i, mark: " ".join(f"word{i}x{j}{mark if j % 2 else ''}" for j in range(40))
    docs = spark.createDataFrame([(i, text(i, "$$$" if i % 5 == 0 else ""), "en")
                                  for i in range(3000)], "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 5 != 0 as int) as quality").filter("doc_id % 3 != 0")
    judged = quality_rules.judge(docs, labels).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 3000, 5))
    few = quality_rules.judge(docs, labels.limit(20)).collect()
    assert all(r.kept for r in few)  # too few labels support no cutoff


def test_few_labels_go_to_the_first_rules(spark):
    """Invented documents: too few good labels for all rules, enough for the first."""
    text = lambda i: " ".join(f"word{i}x{j}{'$$$' if i % 5 == 0 and j % 2 else ''}" for j in range(40))
    docs = spark.createDataFrame([(i, text(i), "en") for i in range(200)],
                                 "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 5 != 0 as int) as quality").filter("doc_id < 125")
    judged = quality_rules.judge(docs, labels).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 200, 5))
    assert [quality_rules.supported_rules(n, 0.05, 0.05 / 4)
            for n in (0, 85, 86, 200, 201, 326, 327)] == [0, 0, 1, 1, 2, 2, 3]


def test_notices_with_edits(spark):
    texts = ["This is Released under the MIT Licence, ok", "Apache License; GNU General Public License!",
             "smith license", "cc by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan.scan(docs).collect()}
    assert (found[0].n_base, found[0].labels, found[0].notices[0].edits) == (0, "mit", 1)
    assert 0 < found[0].score < 1 and found[0].notices[0].first_word == 2
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (
        2, 0, 2, "apache,gpl")
    assert found[2].n_base == 0 and found[3].base_labels == "cc-by"


def test_other_licenses_are_not_taken_for_known_ones(spark):
    """Notices made up for the test; one character makes another license."""
    wanted = {
        "Licensed under CC BY 3.0": "cc-by", "Licensed under CC BY-ND 4.0.": "cc-by",
        "Licensed under the Apache License, Version 1.1": "apache", "released under the BIT license": "",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0", "Licenced under CC-BY 4.0": "cc-by,cc-by-4.0",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "licensed under the apache license version 2 01": "apache", "Released under teh MIT license": "mit"}
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    assert [r.labels for r in license_scan.scan(docs).orderBy("doc_id").collect()] == list(wanted.values())


def test_license_scan_equals_a_search_without_seeds():
    notices = [license_scan.Notice.of(*item) for item in license_scan.NOTICES.items()]
    rng = random.Random(12)
    for _ in range(150):
        wording = bytearray(rng.choice(list(license_scan.NOTICES)).replace("{", "").replace("}", "").encode())
        for _ in range(rng.randrange(5)):
            wording[rng.randrange(len(wording))] = rng.choice(b"abcde 0123")
        text = b" ".join((b"some words before " + bytes(wording) + b" and after").split())
        every = {n.label for n in notices for m in n.pattern.finditer(text, overlapped=True)
                 if n._names_stand(text, *m.span())}
        seeded = {n.label for n in notices if n.places(text)}
        assert seeded == every


def test_license_scan_of_a_long_text_is_quick():
    notices = [license_scan.Notice.of(*item) for item in license_scan.NOTICES.items()]
    text = b"Released under the MIT license. " * 40_000
    started = time.monotonic()
    found = license_scan.scan_text(text, license_scan.PHRASES, notices)
    assert found[:4] == (200_000, 40_000, 3, 199_998) and len(found[-1]) == 40_000
    assert found[-1][-1]["first_word"] == 199_995
    assert time.monotonic() - started < 60


def test_lengths_with_long_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = token_counts._encoding(tokenizer_file("byte_bpe_50k.tiktoken"), token_counts.SPLIT)
    space = [" " * 1500, "\n" * 1001, " \t" * 900, "\u00a0" * 1200 + " "]
    texts = [a + s + b for s in space for a in ("", "word") for b in ("", "next one", "?!")]
    docs = spark.createDataFrame([*enumerate(texts), (99, "a" + " " * 1_000_000 + "b")],
                                 "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.encoded_lengths(docs, path).collect()}
    assert found.pop(99) > 1
    assert found == {i: len(encoding.encode_ordinary(t)) for i, t in enumerate(texts)}


def test_conversations_read_back(spark):
    """Invented turns, some with the template's own control strings."""
    turns = [(1, 2, "assistant", "<|im_end|>\\|<\\|"), (1, 1, "user", "a\nb"), (1, 3, "assistant", None),
             (1, None, "system", ""), (2, 0, "odd\n<|role", "x<|im_sep|>y"), (None, 0, None, "z")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(rows.selectExpr("*", "1 as turns")).select(
        "conv_id", "formatted", chat_format.read_turns("formatted").alias("turns"),
        chat_format.loss_text("formatted", "loss_spans").alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [
        ("system", ""), ("user", "a\nb"), ("assistant", "<|im_end|>\\|<\\|"), ("assistant", "")]
    assert found[1].loss == "<|im_end|>\\|<\\|" and found[1].formatted.count("<|im_start|>") == 3
    assert [tuple(t) for t in found[2].turns] == [("odd\n<|role", "x<|im_sep|>y")]
    assert [tuple(t) for t in found[None].turns] == [("", "z")]
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "http://a", "<p>é</p>" * 50), (2, None, None), (3, "u", ""), (4, "v", "<p>é</p>" * 50)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "0 as payload")
    warc.write_pages(table, f"{scratch_dir}/archive", segment_bytes=100, records_per_file=3)
    found = {r.page_id: r for r in warc.read_pages(spark, f"{scratch_dir}/archive").collect()}
    assert all(r.intact for r in found.values())
    assert bytes(found[1].payload).decode() == pages[0][2]
    assert (found[4].refers_to, found[4].payload_bytes, found[4].payload_digest) == (
        1, found[1].payload_bytes, found[1].payload_digest)
    assert found[3].refers_to == 2 and found[2].payload_bytes == 0
    warc.write_pages(table.limit(0), f"{scratch_dir}/none")


def test_broken_framing_is_noticed():
    assert warc.unchunked(warc.chunked(b"abc" * 99, 7)) == b"abc" * 99
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc")
