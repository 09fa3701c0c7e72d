"""Packing: ids equal the tokenizer's own, every id lies in one piece, sequences are full and gapless."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm.packing import default_tokenizer, pack, plan_patterns
from tests.llm.rows import corpus, odd_rows

HARD = ["It's they'll 'tis don''t a.'b x'", "a1b22c3.5,6", "<|endoftext|> x<|endoftext|>Y", "<|ENDOFTEXT|>", "é́á.b—.c",
        "ΑΣ ΣΑΣ. İstanbul", "tab nbsp em\u0085x", "emoji 👩‍👩‍👧 ok🙂.", "ſtart K", "\x00 nul\x00l", "#hash ##tag <|x|>"]


def test_pieces_hold_the_tokenizers_ids(spark):
    rows = [(i, t, s) for i, (_, t, s) in enumerate(odd_rows())] + [(100 + i, t, "a") for i, t in enumerate(HARD)]
    own = Tokenizer.from_file(default_tokenizer())
    got = defaultdict(list)
    packed = pack(corpus(spark, rows), default_tokenizer(), with_ids=True).collect()
    for r in packed:
        got[r.doc_id].append(r)
    for doc_id, text, _ in rows:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted(got[doc_id], key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == ids.tobytes(), repr(text)[:80]
        end = 0
        for r in pieces:
            assert r.start == end and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
            end += r.length
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack(corpus(spark, []), default_tokenizer()).count() == 0


def test_patterns_hold_all_pieces_with_little_waste():
    rng = np.random.default_rng(2)
    for demand in (rng.integers(0, 5000, 128), rng.integers(0, 3, 128), np.eye(128, dtype=int)[70] * 999):
        plan = plan_patterns(demand)
        sizes = np.arange(1, 129)
        assert (sum(p * n for p, n in plan) == demand).all()
        assert all(p @ sizes <= 128 for p, _ in plan)
        least = max(-(-int(demand @ sizes) // 128), int(demand[64:].sum()))
        assert sum(n for _, n in plan) <= 1.02 * least + 5
