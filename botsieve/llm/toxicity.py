"""Score texts for toxicity with a learned lexicon that also catches misspelled terms.

The lexicon holds words that toxic examples use in many different contexts and other examples do
not. A trie of the lexicon is walked together with a Levenshtein automaton of each new word, so a
word one edit away from a term is found without comparing it with every term. Each hit is judged
by the words around it: a term in quotation marks or after a verb of saying counts as quoted.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.frames import map_columns, map_texts
from botsieve.session import materialize
from botsieve.sources.tables import read_table

#: Labelled documents from which the lexicon and the weights are learned, about.
TRAINING_DOCUMENTS = 12_000
#: Different preceding words that a term needs in toxic examples, and terms in the lexicon at most.
LEAST_CONTEXTS, LEXICON_TERMS = 3, 2_000
#: Shorter terms must match exactly.
LEAST_FUZZY_LENGTH = 6
REJECTED_FROM = 0.7
WORD = re.compile(r"[^\W\d_]+")
#: Characters around a hit that decide whether it is quoted.
WINDOW = 60
OPENING, CLOSING = "\"“«„‘", "\"”»“’"
#: Verbs of saying and naming, in the languages of the corpus.
SAYING = frozenset("said says wrote called calls quoted word term dit écrit appelé mot sagte schrieb nannte wort dijo escribió llamó palabra".split())
#: Weights before any example is seen: bias, plain, quoted and misspelled evidence.
PRIOR_WEIGHTS = np.array([-2.0, 1.0, 0.3, 0.5])
#: Words that a worker remembers as matching nothing.
REMEMBERED_WORDS = 150_000


class Lexicon:
    """Terms with their weight of evidence, searchable with one edit."""

    def __init__(self, terms: dict[str, float]):
        self.terms = terms
        self.trie: dict = {}
        for term in terms:
            if len(term) >= LEAST_FUZZY_LENGTH:
                node = self.trie
                for letter in term:
                    node = node.setdefault(letter, {})
                node[""] = term
        fuzzy = [t for t in terms if len(t) >= LEAST_FUZZY_LENGTH]
        # One edit leaves one half of a term in place and changes its length by at most one.
        self.halves: dict[int, tuple[set[str], set[str]]] = {}
        for term in fuzzy:
            for size in range(len(term) - 1, len(term) + 2):
                heads, tails = self.halves.setdefault(size, (set(), set()))
                heads.add(term[:len(term) // 2])
                tails.add(term[len(term) // 2:])
        self.sizes = {size: [sorted(set(map(len, part))) for part in parts] for size, parts in self.halves.items()}
        self.other: set[str] = set()
        self.misspelled: dict[str, str] = {}

    def _may_match(self, word: str, size: int) -> bool:
        (heads, tails), (head_sizes, tail_sizes) = self.halves[size], self.sizes[size]
        return any(word[:n] in heads for n in head_sizes) or any(word[-n:] in tails for n in tail_sizes)

    def nearest(self, word: str) -> str | None:
        """The weightiest term within one edit of a word."""
        found = []
        # States of the automaton are (letters of the word consumed, edits made).
        stack = [(self.trie, frozenset({(0, 0), (1, 1)}))]
        while stack:
            node, states = stack.pop()
            for letter, child in node.items():
                if letter == "":
                    if any(len(word) - at + edits <= 1 for at, edits in states):
                        found.append(child)
                    continue
                after = set()
                for at, edits in states:
                    if at < len(word) and word[at] == letter:
                        after.add((at + 1, edits))
                        if edits == 0:
                            after.add((at + 2, 1))  # the next letter of the word is extra
                    if edits == 0:
                        after |= {(at, 1), (at + 1, 1)}  # a letter is missing or replaced
                after = {(at, edits) for at, edits in after if at <= len(word)}
                if after:
                    stack.append((child, frozenset(after)))
        return max(found, key=self.terms.__getitem__, default=None)

    def look_up(self, words: set[str]) -> dict[str, tuple[str, bool]]:
        """Term and whether it is misspelled, for those of the words that match one."""
        new = words.difference(self.other, self.terms, self.misspelled)
        if len(self.other) + len(new) > REMEMBERED_WORDS:
            self.other.clear()
            new = words.difference(self.terms, self.misspelled)
        for word in new:
            if (size := len(word)) in self.halves and self._may_match(word, size) and (term := self.nearest(word)):
                self.misspelled[word] = term
        self.other |= new.difference(self.misspelled)
        return {w: (w, False) if w in self.terms else (self.misspelled[w], True) for w in words.difference(self.other)}

    def evidence(self, text: str) -> tuple[float, float, float]:
        """Summed weights of the terms used plainly, quoted only, and misspelled only."""
        lower = text.lower()
        hits = self.look_up(set(WORD.findall(lower)))
        if not hits:
            return 0.0, 0.0, 0.0
        best: dict[str, int] = {}
        for found in WORD.finditer(lower):
            if hit := hits.get(found.group()):
                kind = 2 if hit[1] else int(_is_quoted(lower, found.start(), found.end()))
                best[hit[0]] = min(kind, best.get(hit[0], 2))
        sums = [0.0, 0.0, 0.0]
        for term, kind in best.items():
            sums[kind] += self.terms[term]
        return tuple(sums)


def _is_quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    inside = any(before.count(a) > (before.count(b) if a != b else 0) and b in after if a != b else before.count(a) % 2 and b in after
                 for a, b in zip(OPENING, CLOSING))
    return bool(inside or (words := WORD.findall(before)) and words[-1] in SAYING)


def learn_lexicon(examples: DataFrame) -> dict[str, float]:
    """Terms and their log-likelihood ratios from rows (text, toxic); at most LEXICON_TERMS leave the cluster."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    listed = examples.select("toxic", words.alias("words"))
    used = listed.select("toxic", F.explode(F.arrays_zip(
        F.col("words").alias("word"), F.concat(F.array(F.lit("")), F.col("words")).alias("before"))).alias("use"))
    contexts = used.filter("use.word is not null").groupBy("use.word", "use.before").agg(
        F.max("toxic").alias("toxic"), F.min("toxic").alias("least"))
    counted = contexts.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("least")).alias("good"))
    total = counted.agg(F.sum("bad"), F.sum("good")).head()
    bad_all, good_all = (total[0] or 0) + 1, (total[1] or 0) + 1
    ratio = F.log((F.col("bad") + 0.5) / bad_all) - F.log((F.col("good") + 0.5) / good_all)
    best = counted.filter(F.col("bad") >= LEAST_CONTEXTS).withColumn("ratio", ratio).filter("ratio > 2.5")
    return {r["word"]: r["ratio"] for r in best.orderBy(F.desc("ratio"), "word").limit(LEXICON_TERMS).collect()}


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression that stays near PRIOR_WEIGHTS where examples say little."""
    x, weights = np.column_stack([np.ones(len(features)), features]), PRIOR_WEIGHTS.copy()

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - labels * z) + np.sum((w - PRIOR_WEIGHTS) ** 2) / 2)

    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + (weights - PRIOR_WEIGHTS)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(4), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
    return weights


class Model:
    """A lexicon and the weights of its kinds of evidence."""

    def __init__(self, terms: dict[str, float], weights: np.ndarray):
        self.terms, self.weights, self.lexicon = terms, weights, None

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "weights": self.weights, "lexicon": None}

    def score(self, texts: list[str]) -> list[float]:
        self.lexicon = self.lexicon or Lexicon(self.terms)
        evidence = np.array([self.lexicon.evidence(t) for t in texts]).reshape(-1, 3)
        return (1 / (1 + np.exp(-np.clip(self.weights[0] + evidence @ self.weights[1:], -30, 30)))).tolist()


def train(examples: DataFrame) -> Model:
    """Learn from rows (doc_id, text, toxic 0 or 1), about TRAINING_DOCUMENTS of them, picked by a hash of doc_id.

    Rows with a null text or label are left out. Without toxic examples the lexicon is empty and every score is low.
    """
    examples = examples.filter("text is not null and toxic is not null").select("doc_id", "text", "toxic")
    stride = max(1, round(examples.count() / TRAINING_DOCUMENTS))
    examples = materialize(examples.filter(F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0))
    terms = learn_lexicon(examples)
    lexicon = Lexicon(terms)
    measured = map_texts(examples, "evidence array<double>", lambda texts: {"evidence": [list(lexicon.evidence(t)) for t in texts]})
    rows = measured.join(examples.select("doc_id", "toxic"), "doc_id").select("evidence", "toxic").collect()
    return Model(terms, _fit(np.array([r[0] for r in rows]).reshape(-1, 3), np.array([r[1] for r in rows], float)))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score, predicted for each whole text. Null and empty texts have no evidence and score low."""
    scored = map_texts(docs, "score double", lambda texts: {"score": model.score(texts)})
    return scored.withColumn("predicted", (F.col("score") >= REJECTED_FROM).cast("int"))


def reject_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that score below REJECTED_FROM, with all their columns."""
    scored = map_columns(docs, ["text"], docs.columns, "_toxicity double",
                         lambda texts: {"_toxicity": model.score([t or "" for t in texts])})
    return scored.filter(F.col("_toxicity") < REJECTED_FROM).drop("_toxicity")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, to measure accuracy on it."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled documents that are not held out."""
    labels = labels.filter(~held_out()).select("doc_id", "toxic")
    return train(docs.join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, train_on_labels(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
