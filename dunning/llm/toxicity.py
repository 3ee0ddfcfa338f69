"""Score texts for abuse with a learned lexicon that also catches misspelled terms.

A *term* is a word beginning that is far more frequent in texts labelled toxic.  All terms
form a trie.  Words are run through its intersection with a Levenshtein automaton of one
edit: a single pass over a word tells whether it begins with a term, or with a term
misspelled by one letter.

What a hit says depends on its context.  Near quotation marks or words that report speech
it counts half, next to other hits it counts more.  A logistic model turns the sums of a
text into a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.common import read_table

#: Labelled documents that a model learns from at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Lengths of word beginnings and terms kept at most.
SHORTEST, LONGEST, MOST_TERMS = 3, 12, 500
#: Toxic documents that must hold a term: so many, and this share of them.
LEAST_DOCUMENTS, LEAST_SHARE = 4, 0.01
#: A term's share of toxic documents against its share of others.
LEAST_RATIO = 20.0
#: Terms shorter than this must be spelled right.
FUZZY_LENGTH = 5
CONTEXT = 6
TOKEN = re.compile(r"\w+|[\"“”„«»]")
QUOTING = frozenset('"“”„«»') | {"said", "says", "called", "quote", "quoted", "reported", "wrote", "word", "term"}


def beginnings(text: str | None) -> set[str]:
    """All word beginnings of a text; a whole word also has one that ends in a blank."""
    found = set()
    for word in set(re.findall(r"\w+", (text or "").lower())):
        word = word[:LONGEST - 1] + " " if len(word) < LONGEST else word[:LONGEST]
        found.update(word[:n] for n in range(SHORTEST, len(word) + 1))
    return found


class TermAutomaton:
    """Deterministic automaton of a term trie and at most one edit, built as it is used.

    A state is the set of trie nodes that a word's letters so far can lead to, each with
    the edits spent.  The first letter must be right.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.depth = [0]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
            self.ends[node] = len(term)
        self.states = {frozenset({(0, 0)}): 0}
        self.members = [frozenset({(0, 0)})]
        self.steps: list[dict[str, int]] = [{}]
        self.verdicts: list[int | None] = [None]

    def _next(self, state: int, letter: str) -> int:
        found = set()
        for node, edits in self.members[state]:
            children = self.children[node]
            if letter in children:
                found.add((children[letter], edits))
            if node and not edits:
                found.add((node, 1))  # a letter too many
                for child in children.values():
                    found.add((child, 1))  # a wrong letter
                    if letter in self.children[child]:
                        found.add((self.children[child][letter], 1))  # a letter left out
        key = frozenset(found)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            reached = [edits for node, edits in key if node in self.ends and (not edits or self.ends[node] >= FUZZY_LENGTH)]
            self.verdicts.append(min(reached, default=None))
        self.steps[state][letter] = self.states[key]
        return self.states[key]

    def match(self, word: str) -> int | None:
        """0 if the word begins with a term, 1 if with a misspelled one, else None."""
        state, best = 0, None
        for letter in word + " ":
            step = self.steps[state].get(letter)
            state = self._next(state, letter) if step is None else step
            verdict = self.verdicts[state]
            if verdict == 0:
                return 0
            best = verdict if best is None else best
            if not self.members[state]:
                break
        return best


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: list[float] = field(default_factory=lambda: [0.0] * 5)

    def features(self, texts: pd.Series) -> np.ndarray:
        """Per text: constant, right and misspelled hits, hits near others, length."""
        automaton, known = TermAutomaton(self.terms), {}
        rows = np.zeros((len(texts), 5))
        rows[:, 0] = 1
        for i, text in enumerate(texts):
            words = TOKEN.findall((text or "").lower())
            for word in set(words):
                if word not in known:
                    known[word] = automaton.match(word)
            if len(known) > 500_000:
                known = {word: known[word] for word in set(words)}
            hits = [k for k, word in enumerate(words) if known[word] is not None]
            sums, last = [0.0, 0.0], -CONTEXT - 1
            for k in hits:
                quoted = not QUOTING.isdisjoint(words[max(0, k - CONTEXT):k + CONTEXT + 1])
                sums[known[words[k]]] += 0.5 if quoted else 1.0
                rows[i, 3] += k - last <= CONTEXT
                last = k
            rows[i, 1:4] = np.log1p([*sums, rows[i, 3]])
            rows[i, 4] = np.log1p(len(words)) / 10
        return rows

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression with a small penalty, by Newton's method."""
        weights, penalty = np.zeros(features.shape[1]), 0.05 * np.eye(features.shape[1])
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
            slope = features.T @ (toxic - chance) - penalty @ weights
            step = np.linalg.solve((features * (chance * (1 - chance))[:, None]).T @ features + penalty, slope)
            weights += np.clip(step, -3, 3)
            if np.abs(step).max() < 1e-6:
                break
        self.weights = weights.tolist()

    def score(self, text: Column) -> Column:
        """The chance that a text is toxic; a null text counts as empty."""
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                sums = self.features(texts) @ np.array(self.weights)
                yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

        return F.pandas_udf(scores, "double")(text)


def choose_terms(counts: dict[str, tuple[int, int]], n_toxic: int, n_other: int) -> list[str]:
    """The shortest word beginnings that mark toxic texts, from document counts.

    A beginning that nearly always goes on in one way is taken in its longer form, so that
    "disg" stands for "disgusting" and not for all words in "dis".
    """
    def marks(term: str) -> bool:
        toxic, other = counts[term]
        return toxic >= max(LEAST_DOCUMENTS, LEAST_SHARE * n_toxic) and toxic / n_toxic >= LEAST_RATIO * (other + 0.5) / n_other

    closed = {term for term in counts if marks(term)}
    for term in list(closed):
        if len(term) > SHORTEST and term[:-1] in closed and counts[term][0] >= 0.9 * counts[term[:-1]][0]:
            closed.discard(term[:-1])
    shortest = [t for t in closed if not any(t[:n] in closed for n in range(SHORTEST, len(t)))]
    return sorted(shortest, key=lambda t: (-counts[t][0], t))[:MOST_TERMS]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model to at most ``rows`` labelled documents.

    Without toxic or without other examples the model knows no terms and gives every text
    the share of toxic examples, or 0 if there are none at all.
    """
    sample = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .where("id is not null and toxic is not null").orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {kind: Counter() for kind in (0, 1)}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[int(toxic == 1)].update(beginnings(text))
                counts[int(toxic == 1)][""] += 1
            yield pd.DataFrame([(t, counts[1][t], counts[0][t]) for t in counts[0].keys() | counts[1].keys()],
                               columns=["term", "toxic", "other"])

    table = texts.mapInPandas(count, "term string, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Beginnings as frequent in other texts mark nothing; what is left is bounded by the toxic sample.
    useful = table.where(f"term = '' or toxic >= {LEAST_DOCUMENTS} and toxic > other")
    counts = {r["term"]: (r["toxic"], r["other"]) for r in useful.collect()}
    n_toxic, n_other = counts.pop("", (0, 0))
    model = ToxicityModel([])
    if not n_toxic or not n_other:
        model.weights[0] = 30.0 if n_toxic else -30.0
        return model
    model.terms = choose_terms(counts, n_toxic, n_other)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(model.features(batch["text"]), columns=list("abcde")).assign(toxic=batch["toxic"].to_numpy())

    found = texts.mapInPandas(describe, "a double, b double, c double, d double, e double, toxic int").toPandas()
    found = found.sort_values(list("abcde"))  # sums in a fixed order
    model.fit(found[list("abcde")].to_numpy(), (found["toxic"] == 1).to_numpy(float))
    return model


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by their id, that models never learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with a model learned from labels outside the held-out part."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = learn_toxicity(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
