"""Toxicity scores from weak supervision.

Many simple voters look at each training text: insults known in several languages, words and word stems mined
from labelled texts, and patterns such as masked swear words. A generative model with a hidden label explains
their votes: it estimates how often each voter fires on toxic and on clean texts, and how far voters merely
repeat each other, and gives every text a posterior probability. A linear classifier over the same voters is
trained on these posteriors and scores whole texts. Known insults and patterns count even where no training text
holds them; the rarer a mined term, the more its weight is held back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.logistic import fit_sparse_logistic, sigmoid

#: Common insults by language; each list is one voter.
INSULTS = {
    "english": "idiot moron stupid loser scum trash pathetic worthless disgusting imbecile dumbass bastard",
    "german": "idiot dummkopf arschloch abschaum versager trottel missgeburt hurensohn schwachkopf",
    "french": "idiot crétin connard salaud ordure abruti imbécile minable débile",
    "spanish": "idiota imbécil estúpido basura cabrón gilipollas escoria inútil patético",
}

#: Patterns that hint at abuse whatever the vocabulary; each is one voter.
PATTERNS = {
    "address": r"\byou(?: are|'re)? (?:an?|such an?|all) (?:\w+ )?(?:idiot|moron|loser|clown|fool|liar|pig)s?\b",
    "masked": r"\b[a-z][*@#$]{2,}[a-z]+\b",
    "threat": r"\b(?:kill|hurt|hunt|beat) (?:you|him|her|them|yourself)\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|get lost)\b",
}

#: Words of which a text must hold one to match a pattern; looking them up is faster than searching the text.
_PATTERN_WORDS = {
    "address": {"you"},
    "threat": {"kill", "hurt", "hunt", "beat"},
    "dismissal": {"shut", "go", "drop", "get"},
}
_MASK = re.compile(r"[*@#$]{2}")
_LEXICONS = [frozenset(words.split()) for words in INSULTS.values()]
_SEARCHES = [(re.compile(p), _PATTERN_WORDS.get(name)) for name, p in PATTERNS.items()]
#: Listed voters; their numbers come before those of the mined terms.
_LISTED = len(_LEXICONS) + len(_SEARCHES)
#: Made-up training rows for each listed voter, and how many of ten texts with only its sign count as toxic at first.
_EXAMPLES = 20
_TOXIC_OF_TEN = 8

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """Mined terms and the weights of all voters; a term is a word, or a stem marked by a final hyphen."""

    terms: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        return sigmoid(np.array([self.weights[text_votes(t, self.terms)].sum() for t in texts]) + self.bias)


def text_votes(text: str, terms: dict[str, int]) -> list[int]:
    """The numbers of the voters that find something in a text, listed ones first, each once."""
    low = text.lower()
    words = set(_WORD.findall(low))
    votes = [i for i, own in enumerate(_LEXICONS) if not words.isdisjoint(own)]
    for i, (pattern, needed) in enumerate(_SEARCHES, len(_LEXICONS)):
        if (_MASK.search(low) if needed is None else not words.isdisjoint(needed)) and pattern.search(low):
            votes.append(i)
    found = words.intersection(terms)
    for size in _STEMS:
        found |= {f"{w[:size]}-" for w in words}.intersection(terms)
    return votes + [terms[t] for t in sorted(found)]


def telling_terms(labelled: DataFrame, size: int) -> list[tuple[str, int, int]]:
    """Words and stems seen in several toxic texts and in few others, the most frequent first, at most ``size``.

    Each comes with the number of toxic and of other texts that hold it. A telling stem stands for all longer
    terms that begin with it.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    stems = [F.expr(f"transform(words, w -> concat(substring(w, 1, {n}), '-'))") for n in _STEMS]
    every = labelled.select("toxic", words.alias("words")).select(
        "toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term")
    )
    counted = every.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    telling = counted.where("toxic >= 2 and toxic >= 0.9 * n")
    telling = telling.select("term", "toxic", (F.col("n") - F.col("toxic")).alias("other"))
    rows = [tuple(r) for r in telling.orderBy(F.desc("toxic"), "other", "term").limit(20 * size).collect()]
    stems_found = {term for term, _, _ in rows if term.endswith("-")}
    covered = {t for t, _, _ in rows for n in _STEMS if n < len(t.rstrip("-")) and f"{t[:n]}-" in stems_found}
    return [row for row in rows if row[0] not in covered][:size]


def posterior_labels(votes: list[np.ndarray], right: np.ndarray, wrong: np.ndarray, rounds: int = 40) -> np.ndarray:
    """The probability that each row is toxic, from the numbers of the voters that fired there.

    A voter speaks for toxicity or abstains. Expectation-maximisation estimates how often each is right,
    starting from ``right`` and ``wrong``, the votes already known as such. Voters that fire together beyond what
    the hidden label explains are correlated and share their weight in the texts where they do.
    """
    rows, voters = len(votes), len(right)
    if not rows or not voters:
        return np.zeros(rows)
    voter = np.concatenate(votes)
    row = np.repeat(np.arange(rows), [len(v) for v in votes])
    fired = np.bincount(voter, minlength=voters)
    spoken = np.bincount(row, minlength=rows) > 0
    shared = np.ones(len(voter))
    accuracy = np.clip(right / (right + wrong), 0.01, 0.995)
    posterior = spoken * 0.9
    for step in range(rounds):
        base = np.clip(posterior.mean(), 0.01, 0.5)
        # An accuracy already holds the base rate, so only what it adds counts as evidence.
        added = np.log(accuracy / (1 - accuracy)) - np.log(base / (1 - base))
        evidence = np.bincount(row, added[voter] / shared, rows)
        posterior = np.where(spoken, sigmoid(np.log(base / (1 - base)) + evidence), 0.01)
        explained = np.bincount(voter, posterior[row], voters)
        accuracy = np.clip((explained + right) / (fired + right + wrong), 0.01, 0.995)
        if step == rounds // 2:
            shared = np.maximum(1, _correlated_votes(votes, fired, explained, posterior))
    return posterior


def _correlated_votes(votes: list[np.ndarray], fired: np.ndarray, explained: np.ndarray, posterior: np.ndarray) -> np.ndarray:
    """For each vote, the summed correlation of its voter with all that fired in the same row."""
    together = np.zeros((len(fired), len(fired)), np.float32)
    for own in votes:
        together[np.ix_(own, own)] += 1
    rate = explained / max(posterior.sum(), 1)
    square = (posterior**2).sum()
    spread = np.sqrt(np.maximum(fired - 2 * rate * explained + rate**2 * square, 0)) + 1e-6
    sums = []
    for own in votes:
        r, e, s = rate[own], explained[own], spread[own]
        rest = together[np.ix_(own, own)] - np.outer(e, r) - np.outer(r, e) + np.outer(r, r) * square
        sums.append(np.clip(rest / np.outer(s, s), 0, 1).sum(0))
    return np.concatenate(sums)


def train_toxicity(labelled: DataFrame, max_rows: int = 20_000, max_terms: int = 3000) -> ToxicityModel:
    """Learn from ``labelled`` (text, toxic 0 or 1), at most ``max_rows`` of its different texts.

    Which texts these are depends on their content alone. Rows without a text or label are left out; with no
    usable row only the listed insults and patterns count.
    """
    usable = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    order = F.xxhash64("text")
    usable = usable.groupBy(order.alias("order")).agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    count = usable.count()
    if count > max_rows:
        border = int((2 * max_rows / count - 1) * (1 << 63))
        usable = usable.where(F.col("order") < border)
    terms = telling_terms(usable, max_terms)
    numbers = {t: i for i, (t, _, _) in enumerate(terms, _LISTED)}

    def describe(batches):
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "votes": [text_votes(t, numbers) for t in batch["text"]]})

    rows = usable.select("text", "toxic").mapInPandas(describe, "toxic int, votes array<int>").collect()
    votes = [np.array(r.votes, np.int64) for r in rows]
    voters = _LISTED + len(terms)
    voter = np.concatenate([*votes, np.zeros(0, np.int64)])
    row = np.repeat(np.arange(len(rows)), [len(v) for v in votes]).astype(np.int64)
    toxic = np.array([r.toxic for r in rows], np.float64)
    right = np.bincount(voter, toxic[row], voters)
    wrong = np.bincount(voter, minlength=voters) - right
    posterior = posterior_labels(votes, right + 0.1, wrong + 0.1)
    # Rows with the sign of one listed voter, and as many without any, stand in for texts that training lacks.
    share = (right[:_LISTED] + _TOXIC_OF_TEN) / (right + wrong + 10)[:_LISTED]
    examples = np.arange(_EXAMPLES * _LISTED)
    weights, bias = fit_sparse_logistic(
        np.append(row, len(rows) + examples),
        np.append(voter, examples % _LISTED),
        voters,
        np.concatenate([posterior, np.tile(share, _EXAMPLES), np.full(len(examples), 0.01)]),
        penalty=2e-5,
        steps=2000,
    )
    return ToxicityModel(numbers, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to the rows of ``docs``, from whole texts.

    A null text counts as empty. Columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([t or "" for t in texts]))

    return docs.withColumn("score", score(text)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def in_held_out_fold(key: str = "doc_id") -> "F.Column":
    """Whether a row is kept from training: one of five folds by the key's CRC-32."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0
