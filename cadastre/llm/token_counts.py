"""Exact token counts of whole texts, also of documents too long to encode at once.

A long text is encoded in overlapping chunks. Two neighbours are joined at a word
boundary that both see inside their overlap: from a boundary on, the words depend
only on the text after it, so the right chunk goes on exactly as the whole text
would. If the overlap holds no common boundary it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.llm.tokens import TextEncoder, text_encoder

COUNT_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"


def _encoded(encoder: TextEncoder, text: str, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets in the whole text and token counts of the words of a chunk that starts at `at`."""
    lengths, ids = encoder.pieces(text)
    ends = np.cumsum(np.fromiter(lengths, np.int64, len(lengths)))
    return at + ends - lengths, np.fromiter(map(len, ids), np.int64, len(ids)) // 4


def count_tokens(encoder: TextEncoder, text: str, chunk_chars: int = 16_384, overlap_chars: int = 256) -> int:
    """Tokens of the whole text, equal to encoding it in one call."""
    if len(text) <= chunk_chars or not encoder.separable:
        return len(encoder.encode(text)) // 4
    # A boundary this close to the chunk's end may be an effect of the cut.
    margin = encoder.special_chars + 2
    total, known, end = 0, 0, chunk_chars
    starts, counts = _encoded(encoder, text[:end], 0)
    while end < len(text):
        overlap = overlap_chars
        while True:
            begin = max(known, end - overlap)
            stop = min(len(text), begin + max(chunk_chars, 2 * overlap))
            right_starts, right_counts = _encoded(encoder, text[begin:stop], begin)
            # The right chunk's own start is a boundary only because it was cut there.
            common = np.intersect1d(starts[starts <= end - margin], right_starts[1:], assume_unique=True)
            if len(common) or begin == known:
                break
            overlap *= 2
        if len(common):
            known = int(common[0])
            total += int(counts[starts < known].sum())
            keep = right_starts >= known
            starts, counts, end = right_starts[keep], right_counts[keep], stop
        else:  # no boundary since the last join: the chunk itself has to grow
            end = min(len(text), end + max(chunk_chars, end - known))
            starts, counts = _encoded(encoder, text[known:end], known)
    return total + int(counts.sum())


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """UTF-8 bytes and tokens per row, and whether the tokens exceed the limit.

    A null text counts as empty and has no tokens. Rows with equal or null ids each give
    their own row. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            tokens, sizes = [], []
            for value in batch.column(1):
                text = value.as_py()
                tokens.append(count_tokens(encoder, text))
                sizes.append(len(text.encode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens])],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return rows.mapInArrow(count, COUNT_SCHEMA)
