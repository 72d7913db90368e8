"""Toxicity scores by weak supervision.

Many small voters (insults, phrases, patterns) say "toxic" or abstain. The
insults are English; words typical of toxic texts in any language are learned
from labelled documents and vote as well. A generative label model estimates how often each voter is right, and which
voters repeat each other, from the agreements of the votes over all documents
it may learn from. Its posterior labels train a linear classifier.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.texts import stored

#: Insulting words; each is a voter.
INSULTS = (
    "idiot", "moron", "stupid", "dumb", "imbecile", "fool", "loser", "clown", "scum", "trash", "garbage", "worthless",
    "pathetic", "disgusting", "useless", "vermin", "parasite", "retard", "bastard", "bitch", "asshole", "shit", "fuck",
    "fucking", "whore", "slut", "pig", "ugly", "coward", "freak", "degenerate", "subhuman",
)
#: Threats and wishes of harm; each is a voter.
PHRASES = ("kill yourself", "go to hell", "shut up", "i hate you", "you disgust me", "hope you die", "drop dead")
#: Patterns over the whole text.
PATTERNS = {
    "addressed": re.compile(r"\b(?:you|this|that|these|what a)\s+(?:are\s+|is\s+)?(?:an?\s+|such\s+)?(?:%s)" % "|".join(INSULTS)),
    "doubled": re.compile(r"\b(%s)\b\W+\1\b" % "|".join(INSULTS)),
}
TERMS = INSULTS + PHRASES
VOTERS = (*TERMS, *PATTERNS, "several_terms", "dense_terms", "typical_word", "several_typical_words")
WORD = re.compile(r"[^\W\d_]{3,}")
#: Letters at the start of a word that stand for all its forms.
STEM = 5
#: Labelled documents that typical words are learned from, at most.
LABELLED = 20_000
#: A typical word is so many times as frequent in toxic documents as in others,
TYPICAL_RATIO = 10
#: occurs in so many toxic documents, and in this share of them, at least,
TYPICAL_DOCUMENTS, TYPICAL_SHARE = 5, 0.002
#: and differs from others by a likelihood ratio (G squared) that chance won't reach among 100,000 words.
SIGNIFICANT = 20
#: Odd multipliers; each orders a text's runs of three words anew, and near copies mostly share the first run of an order.
ORDERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
#: Different words that a task counts before it passes them on.
COUNTED = 300_000
#: Documents the classifier is fitted on, about, chosen by a hash of their id.
FIT_ROWS = 20_000
#: Class share assumed when no labels are given.
PRIOR = 0.1


class Model(NamedTuple):
    """The label model's accuracies and the classifier's weights."""

    hit_rate: np.ndarray
    false_rate: np.ndarray
    independence: np.ndarray
    weights: np.ndarray
    intercept: float


def _automaton(typical: Iterable[str] = ()) -> ahocorasick.Automaton:
    """Finds all terms and typical words. Each has its length, its voter, and whether a typical word may go on."""
    entries: dict[str, list[tuple[int, bool]]] = {term: [(k, False)] for k, term in enumerate(TERMS)}
    for word in typical:
        entries.setdefault(word.rstrip(), []).append((len(VOTERS) - 2, not word.endswith("\x20")))
    found = ahocorasick.Automaton()
    for term, voters in entries.items():
        found.add_word(term, (len(term), voters))
    found.make_automaton()
    return found


def count_votes(text: str, terms: ahocorasick.Automaton) -> list[int]:
    """How often each voter fires; a term counts where no letter or digit adjoins it, a stem where none stands before it."""
    low, counts, typical = text.lower(), [0] * len(VOTERS), set()
    for end, (size, voters) in terms.iter(low):
        if end >= size and low[end - size].isalnum():
            continue
        inside = low[end + 1 : end + 2].isalnum()
        for k, goes_on in voters:
            if goes_on or not inside:
                counts[k] += 1
                if k >= len(TERMS):
                    typical.add(low[end - size + 1 : end + 1])
    total, kinds = sum(counts[: len(TERMS)]), sum(map(bool, counts[: len(TERMS)]))
    if total:
        for k, pattern in enumerate(PATTERNS.values(), len(TERMS)):
            counts[k] = len(pattern.findall(low))
        counts[-4] = int(kinds >= 2)
        counts[-3] = int(100 * total >= len(low.split()))
    counts[-1] = int(len(typical) >= 2)
    return counts


def votes(text: Column, typical: Iterable[str] = ()) -> Column:
    """The counts of all voters for a text column."""
    @F.pandas_udf("array<int>")
    def counted(texts: pd.Series) -> pd.Series:
        terms = _automaton(typical)
        return texts.map(lambda text: count_votes(text, terms))

    return counted(F.coalesce(text, F.lit("")))


def words_and_stems(text: str) -> set[str]:
    """A text's different words, each with a space behind it, and the stems of those that are long enough."""
    words = set(WORD.findall(text.lower()))
    return {f"{word}\x20" for word in words} | {word[:STEM] for word in words if len(word) >= STEM}


def _counted_words(batches):
    """In how many toxic and other documents each word and stem occurs; a word may come several times."""
    counts = Counter(), Counter()

    def batch():
        words = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_pydict({
            "word": pa.array(words, pa.string()), "toxic": pa.array([counts[1][w] for w in words], pa.int64()),
            "other": pa.array([counts[0][w] for w in words], pa.int64())})

    for part in batches:
        for text, toxic in zip(part.column("text"), part.column("toxic").to_pylist()):
            counts[toxic].update(words_and_stems(text.as_py()))
            if len(counts[0]) + len(counts[1]) >= COUNTED:
                yield batch()
                counts[0].clear()
                counts[1].clear()
    yield batch()


def labelled_sample(labels: DataFrame) -> DataFrame:
    """Up to ``LABELLED`` labelled documents, chosen by a hash of their ids: ``doc_id``, ``toxic``, and a third to be ``tried`` on.

    So few ids go to every task, and no text moves to meet them.
    """
    marks = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    return stored(marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED).withColumn(
        "tried", F.pmod(F.xxhash64("doc_id", F.lit("tried")), F.lit(3)) == 0), "labelled")


def first_runs(text: str | None) -> list[int]:
    """The smallest hash of a text's runs of three words, in each of the ``ORDERS``."""
    words = WORD.findall((text or "").lower())
    runs = np.array([zlib.crc32("\x20".join(words[i : i + 3]).encode()) for i in range(max(len(words) - 2, 1))], np.uint64)
    return [int((runs * order >> np.uint64(20)).min()) for order in ORDERS]


def without_copies(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The labelled sample with one document of each group of equal or nearly equal texts.

    Otherwise every rare word of a toxic text that was copied often would
    look typical of toxic texts.
    """
    runs = F.pandas_udf(lambda texts: texts.map(first_runs), "array<long>")
    known = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("doc_id", F.posexplode(runs("text")).alias("order", "run"))
    # The document with the smallest id of its group comes first in every order.
    firsts = known.groupBy("order", "run").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    return stored(marks.join(firsts.filter(F.col("count") >= len(ORDERS)), "doc_id", "left_semi"), "labelled")


def typical_words(docs: DataFrame, marks: DataFrame) -> list[str]:
    """Words and stems that documents marked as toxic have far more often than others. Whole words end in a space.

    ``docs`` has ``doc_id`` and ``text``; ``marks`` is (part of) a labelled sample. Only the typical words return.
    """
    known = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(marks.select("doc_id", "toxic")), "doc_id")
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counts = known.select("text", "toxic").mapInArrow(_counted_words, "word string, toxic long, other long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # One more document on the other side keeps a word that was met by chance from looking certain.
    typical = counts.filter(F.col("toxic") >= max(TYPICAL_DOCUMENTS, TYPICAL_SHARE * toxic)).filter(
        F.col("toxic") * (other + 1) >= TYPICAL_RATIO * (F.col("other") + 1) * (toxic + 1)).filter(
        _likelihood_ratio(F.col("toxic"), F.col("other"), toxic / max(toxic + other, 1)) >= SIGNIFICANT)
    found = {row["word"] for row in typical.select("word").collect()}
    return sorted(word for word in found if len(word) <= STEM or word[:STEM] not in found)


def _likelihood_ratio(toxic: Column, other: Column, share: float) -> Column:
    """How far a word's documents are from holding the usual share of toxic ones."""
    part = lambda n, usual: F.when(n > 0, n * F.log(n / (toxic + other) / usual)).otherwise(0.0)
    return 2 * (part(toxic, share) + part(other, 1 - share))


def _moments(table: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents and, for each pair of voters, in how many both fire. One row per voter pair returns."""
    fired = table.select(F.expr("filter(transform(votes, (v, i) -> if(v > 0, i, -1)), i -> i >= 0)").alias("on"))
    pairs = (
        fired.select("on", F.explode("on").alias("i")).select("i", F.explode("on").alias("j"))
        .groupBy("i", "j").agg(F.count(F.lit(1)).alias("n"))
    )
    both = np.zeros((len(VOTERS), len(VOTERS)))
    for row in pairs.collect():
        both[row["i"], row["j"]] = row["n"]
    return table.count(), both


def fit_label_model(total: int, both: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each voter's rate of firing on toxic and on other documents, and its weight among correlated voters.

    If voters are independent given the label, the covariance of two voters is
    the product of one factor each, so every third voter k gives
    ``factor_i**2 = c_ij * c_ik / c_jk``; the median over the pairs (j, k) is
    robust to some dependence. Covariance beyond the product shows voters that
    repeat each other; they share one vote.
    """
    rate = np.diag(both) / max(total, 1)
    cov = both / max(total, 1) - np.outer(rate, rate)
    size = len(rate)
    factor = np.zeros(size)
    for i in range(size):
        others = [j for j in range(size) if j != i and cov[i, j] > 0 and both[i, j] >= 3]
        found = [cov[i, j] * cov[i, k] / cov[j, k] for n, j in enumerate(others) for k in others[:n] if cov[j, k] > 0]
        factor[i] = np.sqrt(np.median(found)) if found else 0.0
    spread = np.sqrt(prior * (1 - prior))
    # The difference of both rates is factor / spread; a voter seen too seldom is taken to be mostly right.
    gap = np.where(factor > 0, factor / spread, 0.8 * np.minimum(rate / prior, 1.0))
    gap = np.minimum(gap, rate / prior)
    false_rate = np.clip(rate - prior * gap, 1e-5, 0.5)
    hit_rate = np.clip(false_rate + gap, 1e-4, 0.99)
    scale = np.sqrt(np.outer(np.diag(cov), np.diag(cov))) + 1e-9
    extra = np.clip((cov - np.outer(factor, factor)) / scale, 0, 1)
    np.fill_diagonal(extra, 1.0)
    return hit_rate, false_rate, 1.0 / np.where(extra > 0.3, extra, 0).sum(1)


def posterior(fired: np.ndarray, model: tuple, prior: float, first_silent: int = 0) -> np.ndarray:
    """The label model's probability that a document is toxic, from which voters fired.

    Silence says something only for the voters from ``first_silent`` on.
    """
    hit, false, weight = model
    on, off = np.log(hit / false), np.log((1 - hit) / (1 - false))
    off[:first_silent] = 0
    odds = np.log(prior / (1 - prior)) + (np.where(fired > 0, on, off) * weight).sum(1)
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w, keep = np.zeros(x.shape[1]), np.append(np.full(features.shape[1], ridge), 1e-3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (target - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _features(counts: np.ndarray) -> np.ndarray:
    return np.log1p(np.minimum(counts, 20))


def _typical_rates(docs: DataFrame, marks: DataFrame) -> np.ndarray:
    """How often the two voters on typical words fire on toxic documents, and on others.

    On the documents that words are learned from they look better than they
    are, so words from two thirds of the sample are tried on the last third.
    """
    words = typical_words(docs, marks.filter("not tried"))
    tried = docs.join(F.broadcast(marks.filter("tried")), "doc_id").select("toxic", votes(F.col("text"), words).alias("votes"))
    fired = [F.sum((F.element_at("votes", k) > 0).cast("long")) for k in (-2, -1)]
    rows = {r[0]: r[1:] for r in tried.groupBy("toxic").agg(*fired, F.count(F.lit(1))).collect()}
    return np.array([[(n + 1) / (total + 2) for n in fired] for *fired, total in (rows.get(toxic, (0, 0, 0)) for toxic in (1, 0))])


def fit(voted: DataFrame, prior: float = PRIOR, fit_rows: int = FIT_ROWS, typical_rates: np.ndarray | None = None) -> Model:
    """Fit both models on voted documents: all of them for the label model, about ``fit_rows`` for the classifier.

    With ``typical_rates`` the voters on typical words cover every language, so that a text without an English
    insult no longer counts as harmless for that.
    """
    total, both = _moments(voted)
    labels, first_silent = fit_label_model(total, both, prior), 0
    if typical_rates is not None:
        labels[0][-2:], labels[1][-2:] = typical_rates
        first_silent = len(VOTERS) - 2
    # Half of the sample has a vote, or nearly all of it would be silent documents.
    heard, rows = F.exists("votes", lambda v: v > 0), []
    for part in (voted.filter(heard), voted.filter(~heard)):
        share = min(1.0, fit_rows / 2 / max(part.count(), 1))
        chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)
        rows += [r["votes"] for r in part.filter(chosen).select("votes").collect()]
    counts = np.array(rows, float).reshape(-1, len(VOTERS))
    counts = np.vstack([counts, np.zeros((1, len(VOTERS)))])
    return Model(*labels, *fit_linear(_features(counts), posterior(counts, labels, prior, first_silent)))


def score(counts: Column, model: Model) -> Column:
    """The classifier's probability for a column of votes."""
    terms = F.zip_with(counts, F.array(*map(F.lit, model.weights.tolist())), lambda v, w: F.log1p(F.least(v, F.lit(20))) * w)
    return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(model.intercept), lambda a, x: a + x)))


def _learned(docs: DataFrame, labels: DataFrame | None, learn_from: Column | None) -> tuple[DataFrame, list[str], Model]:
    """The votes on all documents, the typical words among the voters, and the model."""
    known = F.lit(True) if learn_from is None else learn_from
    labels = None if labels is None else labels.filter(known)
    marks = None if labels is None else without_copies(docs, labelled_sample(labels))
    typical = [] if marks is None else typical_words(docs, marks)
    voted = stored(docs.select("doc_id", votes(F.col("text"), typical).alias("votes")), "votes")
    share = None if labels is None else labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    model = fit(voted.filter(known), PRIOR if share is None else min(max(share, 0.01), 0.5),
                typical_rates=_typical_rates(docs, marks) if typical else None)
    return voted, typical, model


def toxicity_scores(docs: DataFrame, labels: DataFrame | None = None, learn_from: Column | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document a toxicity ``score`` from 0 to 1 and ``predicted``, 1 from a score of one half.

    Only documents for which ``learn_from`` (a condition on ``doc_id``) holds
    are learned from. ``labels`` (``doc_id``, ``toxic``) gives the share of
    toxic documents and the words typical of them; without it ``PRIOR`` is
    assumed and only English insults are known. A NULL or empty text gets the
    score of a text without any vote. An empty table gives an empty result.
    """
    voted, _, model = _learned(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), labels, learn_from)
    return voted.select("doc_id", score(F.col("votes"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame | None = None, learn_from: Column | None = None) -> DataFrame:
    """The documents scored under one half, all columns kept and no row moved."""
    _, typical, model = _learned(docs.select("doc_id", "text"), labels, learn_from)
    return docs.filter(score(votes(F.col("text"), typical), model) < 0.5)
