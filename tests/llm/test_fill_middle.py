"""Fill-in-the-middle examples against the same rule written for one text at a time."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cadastre.llm.fill_middle import Draw, fill_in_middle, restored

SCHEMA = "doc_id bigint, text string, n string, output int"  # the last two names also occur in the result


def by_hand(doc_id, text, draw):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"{draw.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(lines[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= draw.percent:
        return doc_id, len(lines), "plain", None, None, text or ""
    if h[3] % 100 < draw.suffix_first_percent:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("draw", [Draw(), Draw(seed=1, percent=60, suffix_first_percent=20)])
def test_examples_equal_the_rule_and_restore_the_text(spark, draw):
    rng = random.Random(4)
    parts = ["a", "b c", "\n", "\n", "\r", "é", "漢", "🦄", "<", "<S", "P>", " ", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "\n", "\n\n", "x <M> y\nz", "long line\n" * 900_000, "same\ntext", "same\ntext"]
    rows = [(i if i % 50 else None, t, "x", 1) for i, t in enumerate(texts)] + [(407, "same\ntext", "x", 1)]
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA), draw)
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted(map(tuple, made.collect()), key=key) == sorted((by_hand(i, t, draw) for i, t, _, _ in rows), key=key)
    back = made.select("doc_id", restored(F.col("form"), F.col("output")).alias("text")).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, back), key=key) == sorted(((i, t or "") for i, t, _, _ in rows), key=key)


def test_an_empty_table_gives_no_examples(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
