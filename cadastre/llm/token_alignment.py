"""Aligns the tokens of two tokenizers over the same text, and counts which ids meet.

The decoded bytes of the tokens tell where each of them ends, and a text is cut where a token
of each tokenizer does. Texts whose bytes a tokenizer changes have no alignment.

Neither tokenizer joins a visible character with a following space, or a letter with the
punctuation after it, so a text is aligned in parts, and parts seen before are looked up. If
one of the tokenizers could join them, both get whole texts.
"""

from __future__ import annotations

import gc
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, compress, count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.llm.batches import slices
from cadastre.llm.tokens import splits_at_spaces
from cadastre.operators.joins import BROADCAST_ROW_LIMIT, fits_broadcast

CACHED_PARTS = 1 << 18  # beyond it, parts that were met only once since the last time are dropped
SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<a:int,b:int>>"
_PARTS_AT_ONCE = 2048  # the libraries' results take far more memory than the parts
_SPACE = "▁"  # stands for a space in the second tokenizer's pieces
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_PART_END = re.compile(rf"(?<=\S)(?= \S)|(?<=[{_LATIN}])(?=[.,;:!?)\n])|(?<=\S\n)(?=[{_LATIN}])")
_WORD = re.compile(r" \S+")  # words in a row have the tokens that each has alone
_SEPARATORS = pa.array([",", "|", ";", ""])

# Alignments of parts or texts, a row each. `changed` marks those whose bytes a tokenizer changes.
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32())])
_ALIGNED = pa.schema([
    ("changed", pa.bool_()), ("n_a", pa.int32()), ("n_b", pa.int32()), ("n_groups", pa.int32()),
    ("groups", pa.string()), ("links", pa.list_(_LINK)),
])


def _byte_level(token: str) -> bytes:
    """The bytes of a byte-level token, in which bytes without a visible form are shifted up."""
    return bytes(_shifted_bytes()[c] for c in token)


@lru_cache(maxsize=1)
def _shifted_bytes() -> dict[str, int]:
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers of one worker; use `aligner` to share it."""

    def __init__(self, byte_bpe: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_bpe)
        self.first.encode_special_tokens = True
        added = set(self.first.get_added_tokens_decoder())
        self.first_bytes = {i: t.encode() if i in added else _byte_level(t) for t, i in self.first.get_vocab().items()}

        # The space before the text is given explicitly, so that parts without one can be encoded too.
        model = sentencepiece_model_pb2.ModelProto()
        with open(pieces, "rb") as handle:
            model.ParseFromString(handle.read())
        model.normalizer_spec.add_dummy_prefix = False
        self.second = SentencePieceProcessor()
        self.second.LoadFromSerializedProto(model.SerializeToString())
        is_byte = self.second.is_byte
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(n[3:5], 16)]) if is_byte(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]

        joined = {pair for name in names if not re.fullmatch("<.*>", name) for pair in pairwise(name)}
        self.in_parts = splits_at_spaces(byte_bpe) and not any(
            (right == _SPACE and left != _SPACE) or left == "\n" or (left.isalpha() and right in ".,;:!?)\n") for left, right in joined
        )
        self.first_sizes, self.second_sizes = _sizes(self.first_bytes), _sizes(dict(enumerate(self.second_bytes)))

        # Each part seen has a number, which is its row in `known`; a new one gets the next number.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.known = pa.RecordBatch.from_pylist([], _ALIGNED)
        self.times = np.zeros(0, np.int64)
        gc.freeze()  # the tables stay as long as the worker, so collections needn't visit them

    def documents(self, texts: list[str]) -> pa.RecordBatch:
        """The alignment of each text; empty if a tokenizer changes its bytes."""
        if self.in_parts:
            split = [_PART_END.split(f" {text}") if text else [] for text in texts]
            parts = self._looked_up(list(chain.from_iterable(split)))
        else:
            split = [[f" {text}"] if text else [] for text in texts]
            parts = self._aligned(list(chain.from_iterable(split)))
        sizes = np.array(list(map(len, split)), np.int64)
        changed = parts["changed"].to_numpy(zero_copy_only=False)
        if changed.any():
            owner = np.repeat(np.arange(len(texts)), sizes)
            whole = np.bincount(owner[changed], minlength=len(texts)) == 0
            parts, sizes = parts.filter(pa.array(whole[owner])), sizes * whole
        return _together(parts, np.concatenate([[0], np.cumsum(sizes)]))

    def _looked_up(self, parts: list[str]) -> pa.RecordBatch:
        """The parts' alignments, of which only those of new parts are made."""
        if len(self.numbers) > CACHED_PARTS:
            again = self.times > 1
            self.known = self.known.filter(pa.array(again))
            self.numbers = defaultdict(count(len(self.known)).__next__, zip(compress(self.numbers, again.tolist()), count()))
            self.times = np.zeros(len(self.known), np.int64)
        numbers = np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts))
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.known)))[::-1]
        if new:
            self.known = pa.concat_batches([self.known, self._aligned(new)])
        times = np.bincount(numbers, minlength=len(self.known))
        times[: len(self.times)] += self.times
        self.times = times
        return self.known.take(pa.array(numbers))

    def _aligned(self, texts: list[str]) -> pa.RecordBatch:
        """The texts' alignments, for which single words go to the tokenizers together."""
        words = np.array([_WORD.fullmatch(text) is not None for text in texts], bool) & self.in_parts
        order = np.argsort(~words, kind="stable")
        found = [pa.RecordBatch.from_pylist([], _ALIGNED)]
        for joined in (True, False):
            for some in batched(compress(texts, (words == joined).tolist()), _PARTS_AT_ONCE if self.in_parts else 1):
                found += self._align(list(some), joined)
        return pa.concat_batches(found).take(pa.array(np.argsort(order)))

    def _align(self, texts: list[str], joined: bool) -> list[pa.RecordBatch]:
        """Aligns each text; with `joined` the tokenizers get all as one, which is far quicker for single words."""
        line = "".join(texts)
        calls, whole = [line] if joined else texts, line.encode()
        a = list(chain.from_iterable(found.ids for found in self.first.encode_batch_fast(calls, add_special_tokens=False)))
        b = list(chain.from_iterable(self.second.encode(calls, num_threads=1)))
        if any(b"".join(map(table.__getitem__, ids)) != whole for table, ids in ((self.first_bytes, a), (self.second_bytes, b))):
            if len(texts) == 1:
                return [pa.RecordBatch.from_pylist([{"changed": True, "n_a": 0, "n_b": 0, "n_groups": 0, "groups": "", "links": []}], _ALIGNED)]
            half = len(texts) // 2
            return self._align(texts[:half], joined) + self._align(texts[half:], joined)
        a, b = np.array(a, np.int32), np.array(b, np.int32)
        text_ends = np.cumsum(list(map(len, map(str.encode, texts))))
        return [_link(a, np.cumsum(self.first_sizes[a]), b, np.cumsum(self.second_sizes[b]), text_ends)]


def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
    """How many bytes the token of each id has."""
    sizes = np.zeros(max(tokens) + 1, np.int64)
    sizes[list(tokens)] = list(map(len, tokens.values()))
    return sizes


def _link(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray) -> pa.RecordBatch:
    """Alignments of texts that lie one after the other, from the ids and ends of all their tokens.

    Every stretch between two neighbouring ends lies in one token of each side, and these are linked.
    """
    a_cut, b_cut = np.zeros((2, text_ends[-1] + 1), bool)
    a_cut[a_ends] = b_cut[b_ends] = True
    ends, common = np.flatnonzero(a_cut | b_cut), np.flatnonzero(a_cut & b_cut)
    links = pa.StructArray.from_arrays([pa.array(ids[np.searchsorted(own, ends)]) for ids, own in ((a, a_ends), (b, b_ends))], fields=list(_LINK))
    until = [np.concatenate([[0], np.searchsorted(cuts, text_ends, side="right")]).astype(np.int32) for cuts in (a_ends, b_ends, common, ends)]

    # The tokens group by group, first side first, each followed by its separator.
    a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    after = np.concatenate([b_cut[a_ends].astype(np.int8), 2 * a_cut[b_ends].astype(np.int8)])[order]
    bounds = until[0] + until[1]
    after[bounds[1:] - 1] = 3
    written = pc.binary_join_element_wise(pa.array(np.concatenate([a, b])[order]).cast(pa.string()), _SEPARATORS.take(pa.array(after)), "")
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), written), "")
    counts = [pa.array(np.diff(numbers)) for numbers in until[:3]]
    links = pa.ListArray.from_arrays(pa.array(until[3]), links)
    return pa.RecordBatch.from_arrays([pa.array(np.zeros(len(text_ends), bool)), *counts, groups, links], schema=_ALIGNED)


def _together(parts: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
    """One alignment for the parts between each two neighbouring bounds."""
    sums = [np.concatenate([[0], np.cumsum(parts[name].to_numpy(), dtype=np.int64)])[bounds] for name in ("n_a", "n_b", "n_groups")]
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts["groups"]), ";")
    sizes = pc.list_value_length(parts["links"]).to_numpy()
    link_bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[bounds]
    links = pa.ListArray.from_arrays(pa.array(link_bounds, pa.int32()), parts["links"].flatten())
    return pa.RecordBatch.from_arrays([*(pa.array(np.diff(s)) for s in sums), groups, links], names=["n_a", "n_b", "n_groups", "groups", "links"])


@lru_cache(maxsize=2)
def aligner(byte_bpe: str, pieces: str) -> Aligner:
    return Aligner(byte_bpe, pieces)


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, groups and links.

    `byte_bpe` is a tokenizers file of a byte-level tokenizer that encodes the text with a
    space before it, `pieces` a sentencepiece model that adds that space itself. A group are
    the tokens between two offsets where tokens of both end, written `a1,a2|b1`, and groups
    are joined by `;`. `links` are the id pairs whose tokens overlap, in order. A null or
    empty text, or one whose bytes a tokenizer changes, has no tokens. Rows with equal or
    null ids are aligned each on its own. Other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_bpe, pieces)
        for rows in slices(batches, "text", 1 << 20):
            found = own.documents([t or "" for t in rows.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *found.columns], names=["doc_id", *found.schema.names])
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how often ids are linked in all documents; `best` is the most that b has."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("count"))
    best = counts.groupBy("b").agg(F.max("count").alias("best"))
    return counts.join(best, "b")


def score_alignments(aligned: DataFrame, folder: str, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The rows of `align_tokens` with n_links, n_best and count_sum instead of the links.

    n_best counts the links whose id pair is the most frequent of its b in all documents, ties
    included; count_sum adds up the pairs' counts. Alignments and counts are written under
    `folder`, which every executor must reach. The counts of all id pairs go to every task
    only up to `broadcast_limit` rows; beyond that both sides are shuffled.
    """
    spark = aligned.sparkSession
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    link_counts(aligned).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    if fits_broadcast(counts, broadcast_limit):
        counts = F.broadcast(counts)
    else:  # a pair is looked up once per document, however often it occurs there
        links = links.groupBy("row", "a", "b").agg(F.count("*").alias("times"))
    times = F.col("times") if "times" in links.columns else F.lit(1)
    best = F.sum(F.when(F.col("count") == F.col("best"), times).otherwise(0)).alias("n_best")
    sums = links.join(counts, ["a", "b"]).groupBy("row").agg(best, F.sum(times * F.col("count")).alias("count_sum"))
    n_links = F.size("links").cast("bigint").alias("n_links")
    kept = [c for c in aligned.columns if c not in ("links", "row")]
    return aligned.select("row", *kept, n_links).join(sums, "row", "left").select(
        *kept, "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum")
    )
