"""Toxicity categories predicted in a chain of linear classifiers.

Each category's model reads the terms of a text and the probabilities of the
categories before it.  While training, those probabilities come from models that
have not seen the row, so later models learn from the errors that earlier ones
will really make.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents used for training at most; they are drawn by a hash of the id.
MAX_LABELLED = 20_000
#: Terms that the models know at most, and documents that must hold a term.
MAX_TERMS, MIN_DOCS = 2_000, 3
#: Least z-score of the difference between a term's shares of toxic and other documents.
MIN_Z = 5.0
#: A toxic document with so many of the terms that mark toxic documents is severe.
SEVERE_TERMS = 5
CATEGORIES = ("toxic", "severe")
FOLDS = 5


def terms(text: Column) -> Column:
    """Hashes of the distinct words of letters in a text, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


@dataclass
class Linear:
    """A logistic model over known terms and earlier probabilities, with the threshold of best F1."""

    weights: np.ndarray
    bias: float
    threshold: float = 0.5

    def __call__(self, x: Rows, earlier: np.ndarray) -> np.ndarray:
        n_terms = len(self.weights) - earlier.shape[1]
        total = np.bincount(x.row, self.weights[x.term], x.size) + earlier @ self.weights[n_terms:] + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


@dataclass
class Rows:
    """Documents as pairs of a row number and a term number."""

    row: np.ndarray
    term: np.ndarray
    size: int

    def take(self, keep: np.ndarray) -> Rows:
        at = keep[self.row]
        return Rows((np.cumsum(keep) - 1)[self.row[at]], self.term[at], int(keep.sum()))


def fit(x: Rows, earlier: np.ndarray, y: np.ndarray, n_terms: int, penalty: float = 1.0, steps: int = 200) -> Linear:
    """Fits a ridge-penalised logistic model by accelerated gradient steps."""
    w = last = np.zeros(n_terms + earlier.shape[1])
    rate = np.clip(y.mean(), 1e-4, 1 - 1e-4) if len(y) else 0.5
    b = last_b = float(np.log(rate / (1 - rate)))
    # A bound of the curvature: rows times columns of the design, each entry being 0 to 1.
    curve = 0.25 * (np.bincount(x.row, minlength=x.size).max(initial=0) + earlier.shape[1] + 1) * max(1.0, np.bincount(x.term).max(initial=0) ** 0.5) + penalty
    for i in range(steps):
        push = i / (i + 3)
        at, at_b = w + push * (w - last), b + push * (b - last_b)
        gap = Linear(at, at_b)(x, earlier) - y
        slope = np.concatenate([np.bincount(x.term, gap[x.row], n_terms), earlier.T @ gap]) + penalty * at
        last, last_b = w, b
        w, b = at - slope / curve, at_b - gap.sum() / (curve + len(y) / 4)
    return Linear(w, b)


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability above which F1 is best."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(p) + 1) + max(1, y.sum()))
    return float(p[order][int(np.argmax(f1))]) if y.any() else 1.0


@dataclass
class Chain:
    """The known terms (sorted hashes) and one model for each category."""

    known: np.ndarray
    models: list[Linear]

    def rows(self, found: pa.Array) -> Rows:
        """The known terms of each row of a column of term hashes."""
        sizes = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = found.flatten().to_numpy(zero_copy_only=False)
        if not len(self.known):
            return Rows(np.zeros(0, int), np.zeros(0, int), len(found))
        at = np.minimum(np.searchsorted(self.known, flat), len(self.known) - 1)
        hit = self.known[at] == flat
        return Rows(np.repeat(np.arange(len(found)), sizes)[hit], at[hit], len(found))

    def __call__(self, x: Rows) -> np.ndarray:
        """A column of probabilities for each category."""
        out = np.zeros((x.size, 0))
        for model in self.models:
            out = np.column_stack([out, model(x, out)])
        return out


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Chain:
    """Trains the chain on labelled documents; rows without a label are left out.

    The labels know one category, toxic.  A second one, severe, is derived: a
    toxic document with SEVERE_TERMS or more of the terms that mark toxic ones.
    Without labelled documents nothing is toxic.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("double").alias("y")).dropna()
    share = min(1.0, MAX_LABELLED / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = docs.select(docs[id_col].alias("id"), terms(docs[text_col]).alias("terms")).join(drawn, "id").checkpoint()
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    counts = sample.select("y", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("y").alias("pos"))
    p = F.col("n") / F.lit(float(max(n, 1)))
    spread = F.sqrt(p * (1 - p) * F.lit(1 / max(toxic, 1) + 1 / max(n - toxic, 1)))
    z = (F.col("pos") / F.lit(max(toxic, 1.0)) - (F.col("n") - F.col("pos")) / F.lit(max(n - toxic, 1.0))) / spread
    marked = counts.filter(F.col("n") >= MIN_DOCS).withColumn("z", z).filter(F.abs("z") >= MIN_Z)
    chosen = np.array([(r[0], r[1] > 0) for r in marked.orderBy(F.desc(F.abs("z")), "term").select("term", "z").limit(MAX_TERMS).collect()], np.int64).reshape(-1, 2)
    chosen = chosen[np.argsort(chosen[:, 0])]
    chain = Chain(chosen[:, 0], [])
    keep = F.array_intersect("terms", F.array(*[F.lit(int(t)) for t in chain.known]).cast("array<bigint>"))
    table = sample.select("id", "y", keep.alias("terms")).orderBy("id").toArrow().combine_chunks()
    x = chain.rows(table["terms"].combine_chunks())
    y = table["y"].to_numpy()
    severe = y * (np.bincount(x.row, chosen[x.term, 1], x.size) >= SEVERE_TERMS)
    fold = np.arange(len(y)) % FOLDS
    earlier = np.zeros((len(y), 0))
    for target in (y, severe):
        unseen = np.zeros(len(y))
        for f in range(FOLDS):
            out = fold == f
            unseen[out] = fit(x.take(~out), earlier[~out], target[~out], len(chain.known))(x.take(out), earlier[out])
        model = fit(x, earlier, target, len(chain.known))
        model.threshold = best_threshold(unseen, target)
        chain.models.append(model)
        earlier = np.column_stack([earlier, unseen])
    return chain


def score(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of each category and whether it is reached, one row for each document.

    Columns: the id, ``p_<category>`` and ``<category>``.  A NULL or empty text
    gets the probabilities of a text without known terms.
    """

    @F.arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(list(chain(chain.rows(batch))), pa.list_(pa.float64()))

    scored = docs.select(docs[id_col].alias(id_col), predict(terms(docs[text_col])).alias("_p"))
    return scored.select(
        id_col,
        *[F.col("_p")[i].alias(f"p_{c}") for i, c in enumerate(CATEGORIES)],
        *[(F.col("_p")[i] >= m.threshold).alias(c) for i, (c, m) in enumerate(zip(CATEGORIES, chain.models))],
    )
