"""Turns documents into fill-in-the-middle examples, as columns of Arrow arrays.

A text is cut into lines, two of the cuts between them divide it into prefix, middle and
suffix, and the middle moves to the end behind markers. Which cuts and which order is drawn
from a hash of the document's id, so it never depends on partitions or on other documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


@dataclass(frozen=True)
class Draw:
    """Seed of the hash, and how many of a hundred documents are rearranged, and suffix first."""

    seed: int = 7
    percent: int = 100
    suffix_first_percent: int = 50

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("percentages must be between 0 and 100")

    def numbers(self, doc_id: Column) -> list[Column]:
        """Four numbers below 2**32, the same for equal ids; a null id counts as empty text."""
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
        return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(4)]


def _remainder(number: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))


def _joined(units: pa.Array, counts: pa.Array) -> pa.Array:
    """The units put together again, as many per text as `counts` says."""
    ends = pc.cumulative_sum(counts).cast(pa.int32())
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units), "")


def _rearrange(rows: pa.RecordBatch, draw: Draw) -> pa.RecordBatch:
    text = pc.fill_null(rows.column("text"), "")

    # Lines with their line ends, one after the other, each with its text and its place in it.
    parts = pc.split_pattern(text, "\n")
    sizes = pc.list_value_length(parts).cast(pa.int64())
    line, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    first = pc.subtract(pc.cumulative_sum(sizes), sizes)
    ordinal = pc.subtract(pa.array(np.arange(len(line))), pc.take(first, owner))
    last = pc.equal(ordinal, pc.subtract(pc.take(sizes, owner), 1))
    line = pc.binary_join_element_wise(line, pc.if_else(last, "", "\n"), "")
    n = pc.subtract(sizes, pc.or_(pc.ends_with(text, "\n"), pc.equal(text, "")).cast(pa.int64()))

    cuts = [_remainder(rows.column(h), pc.add(n, 1)) for h in ("h1", "h2")]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    before, until = pc.less(ordinal, pc.take(low, owner)), pc.less(ordinal, pc.take(high, owner))
    inside = pc.less(ordinal, pc.take(n, owner))
    prefix = _joined(line.filter(before), low)
    middle = _joined(line.filter(pc.and_not(until, before)), pc.subtract(high, low))
    suffix = _joined(line.filter(pc.and_not(inside, until)), pc.subtract(n, high))

    plain = pc.or_(pc.equal(text, ""), pc.greater_equal(_remainder(rows.column("h3"), pa.scalar(100)), draw.percent))
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(text, marker))
    suffix_first = pc.less(_remainder(rows.column("h4"), pa.scalar(100)), draw.suffix_first_percent)
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    output = pc.if_else(plain, text, pc.if_else(suffix_first, spm, psm))
    chars = [pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), n, form, *chars, output], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    )


def fill_in_middle(docs: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """One row per document: doc_id, n (lines), form, prefix_chars, middle_chars and output.

    `form` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain. Plain are
    texts that are empty, not drawn, or hold a marker already; their output is the text, and
    their lengths are null. A null text is empty. Rows with equal ids are cut by the same
    numbers, and repeated rows give repeated results. Other columns are ignored.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            yield _rearrange(rows, draw)

    return docs.select("doc_id", "text", *draw.numbers(docs["doc_id"])).mapInArrow(rearrange, SCHEMA)


def restored(form: Column, output: Column) -> Column:
    """The original text of an example."""
    _, first, second, last = (F.get(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}"), F.lit(i)) for i in range(4))
    return F.when(form == "psm", F.concat(first, last, second)).when(form == "spm", F.concat(second, last, first)).otherwise(output)
