"""Toxicity scores from a weighted finite-state pattern grammar.

A text is read as a string of word classes (insult, threat, target, negation,
reported speech, other word, clause end).  One small transducer per phenomenon
rewrites that string; their composition labels every insult or threat with the
clause it stands in: plain, aimed at someone, denied or quoted.  A document's
score is a logistic function of the evidence in its clauses.

What counts as an insult, and how much each kind of clause weighs, is learned
from labelled rows.  Insults are stored as word beginnings, so that inflected
forms and compounds match.  A short general word list covers the case of few
or no labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.plans.common import write_table
from carefold.sources.tables import read_table

INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting", "trottel", "abschaum",
           "dummkopf", "imbécile", "connard", "salaud", "imbécil", "estúpid", "gilipollas")
THREATS = ("kill you", "hurt you", "beat you", "bring dich um", "te tuer", "te mataré")
TARGETS = ("you", "your", "he", "she", "they", "du", "dich", "ihr", "tu", "toi", "vous", "tú", "usted")
NEGATIONS = ("not", "never", "no", "isn't", "nicht", "kein", "keine", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

KINDS = ("insult", "aimed", "denied", "quoted", "threat")
#: Weights before any label is seen: bias, then one for each kind of clause.
PRIOR = np.array([-2.5, 2.0, 2.5, 0.7, 0.7, 2.5])
SEED_WEIGHT = 3.0


class Transducer:
    """Rewrites a string of symbols; an arc that is not listed keeps the state and copies the symbol."""

    def __init__(self, arcs: dict[tuple[object, str], tuple[object, str]], start: object = 0):
        self.arcs, self.start = arcs, start

    def step(self, state, symbol: str):
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: "Transducer", symbols: tuple[str, ...]) -> "Transducer":
        """The composition: ``other`` reads what this one writes."""
        start, arcs = (self.start, other.start), {}
        todo, seen = [start], {start}
        while todo:
            a, b = state = todo.pop()
            for symbol in symbols:
                a2, middle = self.step(a, symbol)
                b2, out = other.step(b, middle)
                arcs[state, symbol] = ((a2, b2), out)
                if (a2, b2) not in seen:
                    seen.add((a2, b2))
                    todo.append((a2, b2))
        return Transducer(arcs, start)


SYMBOLS = ("insult", "threat", "target", "not", "report", "word", "end")


def clause_grammar() -> Transducer:
    """Negation reaches three words ahead, reported speech and targets to the end of their clause."""
    words = ("target", "report", "word")
    negation = Transducer(
        {(s, "not"): (3, "word") for s in range(4)} | {(s, "end"): (0, "end") for s in range(4)}
        | {(s, w): (s - 1, w) for s in (1, 2, 3) for w in words} | {(s, "insult"): (s, "denied") for s in (1, 2, 3)})
    reported = Transducer({(0, "report"): (1, "word"), (1, "end"): (0, "end"), (1, "insult"): (1, "quoted"),
                           (1, "threat"): (1, "quoted")})
    aimed = Transducer({(0, "target"): (1, "word"), (1, "end"): (0, "end"), (1, "insult"): (1, "aimed")})
    return negation.then(reported, SYMBOLS).then(aimed, SYMBOLS)


@dataclass
class ToxicityModel:
    """``stems``: weight by word beginning; ``weights``: the logistic function's bias and weight by clause kind."""

    stems: dict[str, float]
    weights: np.ndarray

    def reader(self):
        """A function from a text to its evidence by kind of clause."""
        grammar = clause_grammar()
        beginnings = "|".join(map(re.escape, sorted(self.stems, key=len, reverse=True)))
        hit = re.compile(rf"\b(?:({beginnings})\w*|({'|'.join(THREATS)})\b)")
        classes = dict.fromkeys(TARGETS, "target") | dict.fromkeys(NEGATIONS, "not") | dict.fromkeys(REPORTS, "report")
        token = re.compile(r"[\w']+|[.!?;\n]")

        def evidence(text: str | None) -> np.ndarray:
            out = np.zeros(len(KINDS))
            text = (text or "").lower()
            state, done = grammar.start, 0
            for m in hit.finditer(text):
                # Only the clause in front of a hit can change how it reads.
                begin = max(done, max(text.rfind(c, done, m.start()) for c in ".!?;\n"))
                if begin > done:
                    state, _ = grammar.step(state, "end")
                for w in token.findall(text, begin, m.start()):
                    state, _ = grammar.step(state, classes.get(w, "word") if w[0] not in ".!?;\n" else "end")
                state, kind = grammar.step(state, "insult" if m[1] else "threat")
                out[KINDS.index(kind)] += self.stems[m[1]] if m[1] else SEED_WEIGHT
                done = m.end()
            return np.log1p(out)

        return evidence

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + evidence @ self.weights[1:])))


def learn_stems(words: Sequence[Sequence[str]], toxic: np.ndarray, shortest: int = 4, longest: int = 12) -> dict[str, float]:
    """Word beginnings that mark toxic rows.

    Greedy cover: each step takes the beginning that explains most toxic rows
    not yet explained, so the other words of copied toxic texts gain nothing.
    Ties go to the longer beginning.
    """
    beginnings = lambda ws: {w[:k] for w in ws for k in range(shortest, min(len(w), longest) + 1)}
    least, seen = max(3, int(0.004 * toxic.sum())), Counter()
    for i in np.flatnonzero(toxic):
        seen.update(beginnings(words[i]))
    rows = {b: set() for b, n in seen.items() if n >= least}  # few of all beginnings, so rows are kept for these alone
    del seen
    for i in np.flatnonzero(toxic):
        for b in beginnings(words[i]) & rows.keys():
            rows[b].add(i)
    clean = Counter()
    for i in np.flatnonzero(~toxic):
        clean.update(b for b in beginnings(words[i]) if b in rows)
    rows = {b: r for b, r in rows.items() if clean[b] <= 0.1 * len(r)}
    out, open_rows = {}, set(np.flatnonzero(toxic))
    while rows:
        rows = {b: left for b, r in rows.items() if len(left := r & open_rows) >= least}
        if not rows:
            break
        best = max(rows, key=lambda b: (len(rows[b]) - 5 * clean[b], len(b), b))
        odds = (len(rows[best]) + 0.5) / (clean[best] + 0.5) * ((~toxic).sum() + 1) / (toxic.sum() + 1)
        out[best] = float(np.clip(np.log(odds), 1, 6))
        open_rows -= rows.pop(best)
    return out


def fit_weights(evidence: np.ndarray, toxic: np.ndarray, steps: int = 60) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards ``PRIOR``; clause weights stay at 0 or above."""
    x, y, b = np.c_[np.ones(len(evidence)), evidence], toxic.astype(float), PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ b))
        gradient = x.T @ (p - y) + (b - PRIOR)
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.eye(len(b))
        b = b - 0.5 * np.linalg.solve(hessian, gradient)
        b[1:] = np.maximum(b[1:], 0)
    return b


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled rows (those with the smallest hash of their id), held-out ids excluded.

    Rows without an id, a text or a label are not used.  Without any labelled
    row the general word list and ``PRIOR`` remain.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    # The sample's size is bounded by max_rows, so it may go to every task.
    sample = write_table(spark, texts.join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]), "toxicity-sample")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]{3,}"), F.lit(0)))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"toxic": [], "words": []}), *batches]).reset_index(drop=True)
        stems = learn_stems(rows["words"].to_numpy(), rows["toxic"].to_numpy() == 1)
        yield pd.DataFrame({"stem": list(stems), "weight": list(stems.values())}).astype({"stem": "object", "weight": "float64"})

    # The sample is small enough for one task, and the driver gets the word beginnings alone.
    learned = sample.select("toxic", words.alias("words")).coalesce(1).mapInPandas(learn, "stem string, weight double").collect()
    stems = dict.fromkeys(INSULTS, SEED_WEIGHT) | {r["stem"]: r["weight"] for r in learned}
    model = ToxicityModel(stems, PRIOR)

    @F.pandas_udf("array<double>")
    def evidence(text: pd.Series) -> pd.Series:
        return text.map(model.reader())

    seen = sample.select("toxic", evidence("text").alias("e")).toPandas()
    if not len(seen):
        return model
    return ToxicityModel(stems, fit_weights(np.stack(seen["e"].to_numpy()), seen["toxic"].to_numpy() == 1))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) from the whole text; a null or empty text gets the score of a text without evidence."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        read = model.reader()
        return pd.Series([float(model.score(read(t))) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score(F.col(text)))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score, with whether its id was held out of training."""
    docs = read_table(spark, source_dir, "documents")
    model = train_toxicity(spark, docs, read_table(spark, source_dir, "labels"))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
