"""Toxicity scores from a weighted finite-state grammar of insults and threats.

Small transducers each read one aspect of a clause: whom it addresses, whether it negates,
whether it reports what others said, and which words insult or threaten. Composed, they
weigh an insult by its surroundings. The insults are word starts learned from labelled
documents; the function words of the other transducers are given.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Function words of English, German, French and Spanish.
TARGETS = frozenset("you your u du dich dir ihr euch dein deine tu te toi vous ton ta tus ti usted ustedes vosotros".split())
NEGATIONS = frozenset("not no never nor isn't aren't nicht kein keine nie niemals pas jamais ni nunca jamás tampoco".split())
REPORTS = frozenset("said says wrote called quoted sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó".split())
THREATS = frozenset("kill hurt destroy beat töten umbringen schlagen vernichten tuer frapper détruire matar golpear destruir".split())
_STARTS = (4, 5, 6)
_WORDS = re.compile(r"\w+(?:'t)?")
_CLAUSE = re.compile(r"[^.,;:!?\n]+")
_SCOPE = 3  # words that a target or a negation reaches


class Transducer:
    """Arcs map (state, symbol) to (next state, factor on the symbol's weight); others keep the state."""

    def __init__(self, arcs: dict, start=0):
        self.arcs, self.start = arcs, start

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), (state, 1.0))

    def factors(self, symbols: tuple[str, ...]) -> list[float]:
        """The factor of each symbol, read from the first to the last."""
        state, found = self.start, []
        for symbol in symbols:
            state, factor = self.step(state, symbol)
            found.append(factor)
        return found


SYMBOLS = ("word", "insult", "threat", "target", "negation", "report")


def within_reach(trigger: str, near: dict[str, float], far: dict[str, float] | None = None) -> Transducer:
    """Factors for symbols up to a few words after the trigger, and for those further off."""
    arcs = {}
    for left in range(_SCOPE + 1):
        for symbol in SYMBOLS:
            factors = near if left else far or {}
            arcs[left, symbol] = (_SCOPE if symbol == trigger else max(0, left - 1), factors.get(symbol, 1.0))
    return Transducer(arcs)


def rest_of_clause(trigger: str, factors: dict[str, float]) -> Transducer:
    """Factors for symbols anywhere after the trigger."""
    arcs = {(1, symbol): (1, factor) for symbol, factor in factors.items()}
    return Transducer(arcs | {(0, trigger): (1, 1.0)})


def compose(*machines: Transducer) -> Transducer:
    """One transducer that runs all of them side by side and multiplies their factors."""
    start = tuple(m.start for m in machines)
    arcs, todo, seen = {}, [start], {start}
    while todo:
        states = todo.pop()
        for symbol in SYMBOLS:
            steps = [m.step(s, symbol) for m, s in zip(machines, states)]
            after = tuple(s for s, _ in steps)
            arcs[states, symbol] = (after, float(np.prod([f for _, f in steps])))
            if after not in seen:
                seen.add(after)
                todo.append(after)
    return Transducer(arcs, start)


# A threat needs someone to threaten, before or after it; the clause is read in both directions.
AIMED = within_reach("target", near={"insult": 1.5}, far={"threat": 0.0})
GRAMMAR = compose(
    within_reach("negation", near={"insult": 0.6, "threat": 0.2}),
    rest_of_clause("report", {"insult": 0.7, "threat": 0.3}),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insulting word starts, and the line that turns evidence into a probability.

    The line has an intercept, a slope for the whole evidence and one for its density.
    """

    insults: dict[str, float] = field(default_factory=dict)
    line: tuple[float, float, float] = (-3.0, 2.0, 0.0)
    threat: float = 3.0

    def insult(self, word: str) -> float:
        return max([self.insults.get(word[:n], 0.0) for n in _STARTS])

    def symbol(self, word: str) -> tuple[str, float]:
        """What the word is to the grammar, and its weight."""
        if weight := self.insult(word):
            return "insult", weight
        if word in THREATS:
            return "threat", self.threat
        return "target" if word in TARGETS else "negation" if word in NEGATIONS else "report" if word in REPORTS else "word", 0.0

    def evidence(self, text: str) -> tuple[float, float]:
        """Sum of the weights that the grammar gives to the clauses with an insult or a threat,
        for the whole text and per hundred words."""
        text, total = text.lower(), 0.0
        starts, words = self.insults, _WORDS.findall(text)
        if not any(w[:4] in starts or w[:5] in starts or w[:6] in starts or w in THREATS for w in words):
            return total, total
        for clause in _CLAUSE.findall(text):
            symbols, weights = zip(*map(self.symbol, _WORDS.findall(clause) or [""]))
            if any(weights):
                aimed = map(max, AIMED.factors(symbols), AIMED.factors(symbols[::-1])[::-1])
                total += sum(map(math.prod, zip(weights, GRAMMAR.factors(symbols), aimed)))
        return total, 100 * total / len(words)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.line, [1.0, *np.log1p(self.evidence(text))]))))


def _word_starts(text: str) -> set[tuple[str, int]]:
    """The text's word starts, each with a hash of the words around it."""
    words = ["", *_WORDS.findall(text.lower()), ""]
    found = set()
    for before, word, after in zip(words, words[1:], words[2:]):
        if len(word) >= _STARTS[0]:
            around = zlib.crc32(f"{before} {after}".encode())
            found.update((word[:n], around) for n in _STARTS if len(word) >= n)
    return found


def learn_insults(
    sample: DataFrame, least_uses: int = 5, least_odds: float = 10.0, words_per_use: int = 200
) -> dict[str, float]:
    """Word starts that mark toxic documents, with their log odds less one standard error.

    `sample` has columns text and toxic. A start has to occur in several different
    surroundings, so the words of a text that was copied many times don't count as insults.
    A document counts for a start that it has at least once in `words_per_use` words: in a
    long text, a harmless word may begin like an insult by chance.
    """

    def toxic_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set().union(*(_word_starts(t) for t in batch.column(0).to_pylist()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["start", "around"])

    uses = sample.where("toxic = 1").select("text").mapInArrow(toxic_uses, "start string, around bigint")
    often = uses.distinct().groupBy("start").agg(F.count("*").alias("n")).where(F.col("n") >= least_uses).toPandas()
    candidates = sample.sparkSession.sparkContext.broadcast(frozenset(often["start"]))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _WORDS.findall(text.lower())
                uses = Counter(w[:n] for w in words for n in _STARTS if len(w) >= n and w[:n] in candidates.value)
                counts.update((s, toxic) for s, n in uses.items() if n * words_per_use >= len(words))
        if counts:
            columns = [*zip(*counts), list(counts.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64()))], names=["start", "toxic", "n"])

    counted = sample.select("text", F.col("toxic").cast("int")).mapInArrow(documents, "start string, toxic int, n bigint")
    counts = {(r["start"], r["toxic"]): r["n"] for r in counted.groupBy("start", "toxic").agg(F.sum("n").alias("n")).collect()}
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    insults = {}
    for start, used in zip(often["start"], often["n"].tolist()):
        n, other = min(used, counts.get((start, 1), 0)), counts.get((start, 0), 0)
        odds = np.log((n + 0.5) / (sizes[1] + 1)) - np.log((other + 0.5) / (sizes.get(0, 0) + 1))
        weight = odds - np.sqrt(1 / (n + 0.5) + 1 / (other + 0.5))
        if n >= least_uses and weight >= np.log(least_odds):
            insults[start] = float(weight)
    return insults


def fit_line(evidence: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, ...]:
    """Intercept and slopes of a logistic regression on log(1 + evidence), lightly held to 0.

    `evidence` has a column per slope. More evidence never lowers a score: a column whose
    slope would be negative is left out.
    """
    x = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])
    used = np.ones(x.shape[1], bool)
    while True:
        part, line = x[:, used], np.zeros(used.sum())
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-part @ line))
            slope = part.T @ (toxic - p) - 0.01 * line
            line = line + np.linalg.solve((part * (p * (1 - p))[:, None]).T @ part + 0.01 * np.eye(len(line)), slope).clip(-2, 2)
        whole = np.zeros(x.shape[1])
        whole[used] = line
        if (whole[1:] >= 0).all():
            return tuple(whole.tolist())
        used[1 + int(np.argmin(whole[1:]))] = False


def fit_toxicity(docs: DataFrame, labels: DataFrame, folder: str, max_labels: int = 20_000) -> ToxicityModel:
    """Learn the insults and the score's line from at most `max_labels` labelled documents.

    The sample is taken by a hash of the id, and is written under `folder` as it is read
    more than once. Without toxic labels the model knows no insults.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id", F.lit(11)), "doc_id").limit(max_labels)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs.join(F.broadcast(sample), "doc_id").select("text", "toxic").write.parquet(f"{folder}/labelled")
    sample = docs.sparkSession.read.parquet(f"{folder}/labelled")
    if sample.where("toxic = 1").isEmpty():
        return ToxicityModel()
    model = ToxicityModel(learn_insults(sample))
    found = _evidence(sample, model).select("evidence", "toxic").toPandas()
    return ToxicityModel(model.insults, fit_line(np.stack(found["evidence"]), found["toxic"].to_numpy(float)))


def _evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(model)
    evidence = F.pandas_udf(lambda texts: texts.map(known.value.evidence).map(list), "array<double>")
    return docs.withColumn("evidence", evidence("text"))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """`docs` with columns score (0 to 1) and predicted (1 from the threshold on).

    Only the text is read; a null text counts as empty and scores as clean text does.
    Columns of those names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:  # one text at a time, so memory doesn't follow the batch
        return pa.array([known.value.score(text.as_py()) for text in texts], pa.float64())

    scored = docs.withColumn("score", score(F.coalesce(F.col("text"), F.lit(""))))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
