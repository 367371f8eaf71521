"""Removal of repeated word sequences against a plain search over all windows."""

import random
import re

import pytest

from cadastre.llm.repeated_spans import Repeats, remove_repeats
from cadastre.session import new_work_dir

SCHEMA = "doc_id bigint, text string, n int, key string"  # the last two names also occur inside the operator


def by_hand(rows, window):
    """Rows in order, with distinct ids."""
    seen, results = set(), []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        removed = set()
        for i in range(len(words) - window + 1):
            words_here = tuple(words[i : i + window])
            if words_here in seen:
                removed.update(range(i, i + window))
            seen.add(words_here)
        results.append((doc_id, len(words), len(removed), " ".join(w for i, w in enumerate(words) if i not in removed)))
    return results


@pytest.mark.parametrize("repeats", [Repeats(), Repeats(window=6, anchor=3), Repeats(window=4, anchor=4), Repeats(window=3, anchor=1)])
def test_repeats_equal_a_plain_search(spark, repeats):
    rng = random.Random(6)
    word = lambda: rng.choice(["a", "b", "é", "plumless", "buckeroo", "c\x85d", "漢字", "x" * 40])
    passages = [[word() for _ in range(rng.randint(5, 60))] for _ in range(12)]
    texts = []
    for _ in range(200):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randint(0, 30))] for _ in range(rng.randint(0, 5))]
        texts.append("".join(w + rng.choice([" ", "\n", "\t ", " "]) for part in parts for w in part))
    texts += [None, "", " ", "a " * 3000, texts[3], texts[3], " ".join(passages[0]), "b " * 20, "only one long text " * 100_000]
    rows = list(enumerate(texts))
    shuffled = rng.sample([(i, t, 1, "x") for i, t in rows], len(rows))
    got = remove_repeats(spark.createDataFrame(shuffled, SCHEMA), new_work_dir(spark, "repeats"), repeats).collect()
    assert sorted(map(tuple, got)) == by_hand(rows, repeats.window)


def test_repeated_and_missing_ids(spark):
    passage = " ".join(f"word{i}" for i in range(30))
    rows = [(None, passage, 1, "x"), (1, passage, 1, "x"), (1, passage, 1, "x"), (1, f"{passage} more", 1, "x"), (None, None, 1, "x")]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), new_work_dir(spark, "repeats")).collect()
    removed = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got)
    # Equal rows are one document; between it and the other text with its id either may come first.
    assert removed in ([(0, 0, 0), (0, 30, 30), (1, 30, 0), (1, 30, 0), (1, 31, 30)], [(0, 0, 0), (0, 30, 30), (1, 30, 30), (1, 30, 30), (1, 31, 0)])


def test_an_empty_table_has_no_repeats(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA), new_work_dir(spark, "repeats")).count() == 0
