"""Token alignment against a plain search over the bytes of whole texts."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from cadastre.llm import token_alignment
from cadastre.llm.token_alignment import Aligner, align_tokens, score_alignments
from cadastre.session import new_work_dir

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id bigint, text string, count string, a int"  # the last two names also occur inside the operator


def tokens(own, text):
    """Ids with their byte ranges, from whole texts; none where the bytes differ."""
    if not text:
        return [], []
    sides = []
    assert SentencePieceProcessor(model_file=FILES[1]).encode(text) == own.second.encode(f" {text}")
    for ids, table in ((own.first.encode(f" {text}", add_special_tokens=False).ids, own.first_bytes), (own.second.encode(f" {text}"), own.second_bytes)):
        at, side = 0, []
        for i in ids:
            side.append((i, at, at := at + len(table[i])))
        if b"".join(table[i] for i in ids) != f" {text}".encode():
            return [], []
        sides.append(side)
    return sides


def by_hand(texts):
    own = Aligner(*FILES)
    both = [tokens(own, text) for text in texts]
    links = [[(a, b) for a, s, e in left for b, t, f in right if max(s, t) < min(e, f)] for left, right in both]
    counts = Counter(pair for pairs in links for pair in pairs)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = []
    for (left, right), pairs in zip(both, links):
        ends, groups = sorted({e for *_, e in left} & {e for *_, e in right}), []
        for low, high in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (left, right)))
        n_best = sum(counts[p] == best[p[1]] for p in pairs)
        rows.append((len(left), len(right), len(groups), ";".join(groups), len(pairs), n_best, sum(counts[p] for p in pairs)))
    return rows


@pytest.mark.parametrize("limit", [1_000_000, 10])
def test_alignments_equal_a_plain_search(spark, limit):
    rng = random.Random(5)
    parts = ["the", "lamp,", "Lamp.\nNext", "(lit)\n\nup", "×,", " ", " ", " ", "  ", "\n", "\t", "'s", "7", "é", "é", "漢字", "🦄", "　", "\x85", "▁", "\x00", "<|endoftext|>", "<s>", "<0x41>"]
    weights = [1 if p == "▁" else 20 for p in parts]
    texts = ["".join(rng.choices(parts, weights, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", " ", "x ", " x", "same text", "same text", "漢" * 3000]
    rows = [(i if i % 40 else None, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[5], "x", 1)]
    aligned = align_tokens(spark.createDataFrame(rows, SCHEMA), *FILES)
    got = score_alignments(aligned, new_work_dir(spark, "alignment"), limit).collect()
    want = [(row[0], *found) for row, found in zip(rows, by_hand([t for _, t, _, _ in rows]))]
    order = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert sum(r.n_a == 0 for r in got) < 100


def test_an_empty_table_has_no_alignments(spark):
    aligned = align_tokens(spark.createDataFrame([], SCHEMA), *FILES)
    assert score_alignments(aligned, new_work_dir(spark, "alignment")).count() == 0


def test_parts_keep_their_alignments_when_others_are_dropped(monkeypatch):
    monkeypatch.setattr(token_alignment, "CACHED_PARTS", 20)
    own, whole, rng = Aligner(*FILES), Aligner(*FILES), random.Random(7)
    whole.in_parts = False
    for _ in range(30):
        texts = [" ".join(rng.choices(["lamp", "lamps,", "×", "<s>", "Straße.", str(rng.random())], k=9)) for _ in range(5)]
        assert own.documents(texts).equals(whole.documents(texts))
        assert len(own.numbers) == len(own.known) < 200
