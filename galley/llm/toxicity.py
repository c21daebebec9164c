"""Score documents for toxicity with a weighted grammar over clauses.

Three finite-state steps are composed.  The first maps words to classes: insults with
their weights, threats, targets (you, they), negations and verbs of reported speech.  The
insult lexicon of words and word beginnings is learned from labelled documents.  The
second reads each clause with an insult or threat in word order and matches every one to a
pattern: plain, aimed at a target, negated or reported.  The third adds up each pattern's weights over the document,
and a logistic model fitted to the labels turns the sums into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.labelled_samples import sample_labels
from galley.llm.text_batches import with_text_columns
from galley.sinks import materialize

PATTERNS = ("plain", "aimed", "negated", "reported", "threat")
# Function words of the grammar in English, German, French and Spanish.
TARGETS = frozenset("you your yours he she they him her them du dich dir ihr euch sie tu toi te vous il elle ils "
                    "usted ustedes ellos ellas vosotros".split())
NEGATIONS = frozenset("not no never isn't aren't nicht kein keine nie pas jamais non nunca jamás".split())
REPORTS = frozenset("said says called calls wrote claimed sagte sagt nannte dit disait appelé dijo dice llamó".split())
THREATS = frozenset("kill hurt destroy beat murder töten schlagen umbringen tuer frapper matar golpear".split())
_WORDS = re.compile(r"[\w']+|[.!?;\n]+")
_WORDS_AND_COMMAS = re.compile(r"[\w']+|[.!?;\n]+|,")
_PREFIXES = range(3, 9)
_REMEMBERED_WORDS = 500_000


# Word classes, and what each machine does on them; a class that a state does not name goes to the state's OTHER.
OTHER, TARGET, NEGATION, REPORT, COMMA = range(5)
CLASSES = {**dict.fromkeys(TARGETS, TARGET), **dict.fromkeys(NEGATIONS, NEGATION), **dict.fromkeys(REPORTS, REPORT),
           ",": COMMA}
# 1: a target was named.
_AIM = [{OTHER: 0, TARGET: 1}, {OTHER: 1}]
# 1: negated, up to the next comma; 2: the negation was the last word.
_NEGATE = [{OTHER: 0, NEGATION: 2}, {OTHER: 1, NEGATION: 2, COMMA: 0}, {OTHER: 1, NEGATION: 2, COMMA: 0}]
# 2: the verb was the last word, and a comma may open the speech; 1: within the speech, which a comma ends.
_SPEAK = [{OTHER: 0, REPORT: 2}, {OTHER: 1, REPORT: 2, COMMA: 0}, {OTHER: 1, REPORT: 2, COMMA: 2}]


def compose(*machines: list[dict[int, int]]) -> tuple[list[tuple[int, ...]], list[list[int]]]:
    """One machine that runs all ``machines`` at once: what states each of its states stands for, and its moves."""
    states, moves = [(0,) * len(machines)], []
    for state in states:
        row = []
        for kind in range(5):
            after = tuple(m[at].get(kind, m[at][OTHER]) for m, at in zip(machines, state))
            if after not in states:
                states.append(after)
            row.append(states.index(after))
        moves.append(row)
    return states, moves


_STATES, _MOVES = compose(_AIM, _NEGATE, _SPEAK)


def word_features(word: str) -> list[str]:
    """A word and its beginnings (marked by a star) of 3 to 8 letters."""
    return [word, *(word[:n] + "*" for n in _PREFIXES if n <= len(word))]


def learn_lexicon(labelled: DataFrame, text_col: str, label_col: str, least_documents: int = 3) -> dict[str, float]:
    """Words and beginnings typical of toxic documents, with their log-odds.

    Spark counts the documents of each word first, and adds those counts up for the words'
    beginnings.  Every feature with enough evidence (log-likelihood ratio) is kept, except where a
    shorter beginning of it weighs as much: a word has the weight of its heaviest feature.
    """
    def start():
        return lambda texts: [pa.array([list(set(_WORDS.findall(t.lower()))) for t in texts], pa.list_(pa.string()))]

    texts = with_text_columns(labelled, [label_col], "words array<string>", text_col, start)
    toxic = F.col(label_col) == 1
    words = (texts.select(toxic.alias("toxic"), F.explode("words").alias("word"))
             .groupBy("word").agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("n")))
    lengths = F.filter(F.array(*map(F.lit, _PREFIXES)), lambda n: n <= F.length("word"))
    beginnings = F.transform(lengths, lambda n: F.concat(F.substring(F.col("word"), F.lit(1), n), F.lit("*")))
    total = labelled.agg(F.count_if(toxic).alias("p"), F.count_if(~toxic).alias("n")).first()
    if not total.p or not total.n:
        return {}
    share, clean_share = (F.col("p") + 0.5) / (total.p + 1.0), (F.col("n") + 0.5) / (total.n + 1.0)
    overall = (F.col("p") + F.col("n") + 1.0) / (total.p + total.n + 2.0)
    found = (words.select("p", "n", F.explode(F.concat(F.array("word"), beginnings)).alias("feature"))
             .groupBy("feature").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
             .where((F.col("p") >= least_documents) & (share > 3 * clean_share))
             .where(F.col("p") * F.log(share / overall) + F.col("n") * F.log(clean_share / overall) > 3)
             .select("feature", F.log(share / clean_share).alias("weight")))
    found = materialize(found)
    # A word is compared with all its beginnings, a beginning (which ends in a star) with shorter ones.
    shorter = F.filter(F.array(*map(F.lit, _PREFIXES)), lambda n: n <= F.length("feature")
                       - F.when(F.endswith("feature", F.lit("*")), 2).otherwise(0))
    others = found.select("feature", "weight", F.explode(F.transform(
        shorter, lambda n: F.concat(F.substring(F.col("feature"), F.lit(1), n), F.lit("*")))).alias("other"))
    idle = (others.join(found.select(F.col("feature").alias("other"), F.col("weight").alias("least")), "other")
            .where(F.col("least") >= F.col("weight")).select("feature"))
    return {r.feature: r.weight for r in found.join(idle, "feature", "left_anti").collect()}


class ClauseGrammar:
    """Sums of matched pattern weights of a text."""

    def __init__(self, lexicon: dict[str, float]):
        self._lexicon = lexicon
        self._weights: dict[str, float] = {}

    def _insult(self, word: str) -> float:
        if len(self._weights) >= _REMEMBERED_WORDS:
            self._weights.clear()
        weight = self._weights[word] = max((self._lexicon.get(f, 0.0) for f in word_features(word)), default=0.0)
        return weight

    def sums(self, text: str) -> list[float]:
        """Per pattern the sum of its matches' weights, then the strongest match and the sum per word."""
        words = _WORDS_AND_COMMAS.findall(text.lower())
        known, insult = self._weights.get, self._insult
        weights = [insult(w) if (x := known(w)) is None else x for w in words]
        totals, strongest, done = dict.fromkeys(PATTERNS, 0.0), 0.0, 0
        for place, weight in enumerate(weights):
            if place < done or not weight and words[place] not in THREATS:
                continue
            first = last = place
            while first > done and words[first - 1][0] not in ".!?;\n":
                first -= 1
            while last < len(words) and words[last][0] not in ".!?;\n":
                last += 1
            done = last + 1
            for pattern, found in self._matches(words[first:done], weights[first:done]):
                totals[pattern] += found or 1.0
                strongest = max(strongest, found)
        total = sum(totals.values())
        size = len(words) - words.count(",")
        return [*(math.log1p(v) for v in totals.values()), strongest, math.log1p(100 * total / max(size, 1))]

    @staticmethod
    def _matches(words: list[str], weights: list[float]) -> Iterator[tuple[str, float]]:
        """The pattern and weight of each insult and threat of a clause, with the mark that ends it."""
        state, found = 0, []
        for word, weight in zip(words, weights):
            if word[0] not in ".!?;\n":
                state = _MOVES[state][CLASSES.get(word, OTHER)]
            if weight or word in THREATS:
                found.append((weight, word in THREATS, state))
        # A target counts wherever it stands; a negation or a verb of speech that ends the clause covers all of it.
        aimed, negated_after, reported_after = _STATES[state]
        for weight, threat, at in found:
            _, negated, reported = _STATES[at]
            if weight or aimed:
                yield ("reported" if reported or reported_after == 2 else "negated" if negated or negated_after == 2
                       else "threat" if threat else "aimed" if aimed else "plain"), weight


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model, the intercept first, by Newton's method with a ridge penalty."""
    inputs = np.column_stack([np.ones(len(rows)), rows])
    weights, penalty = np.zeros(inputs.shape[1]), np.diag([1e-6] + [ridge] * rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - penalty @ weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        weights += (step := np.linalg.solve(curve, slope))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          per_label: int = 10_000) -> Callable[[], Callable[[str], float]]:
    """Learn from the texts that ``labels`` marks; returns what makes a scorer (text to probability) in a task.

    About ``per_label`` documents of each label are used, chosen by a hash of their id, so what is learned,
    collected and sent to tasks does not grow with the tables.  The chance is corrected for the shares taken.
    Rows without a label are ignored.  Without texts of both labels every score is 0.
    """
    chosen, shares = sample_labels(labels, id_col, label_col, per_label)
    # The ids are few enough to be sent to every task, so no text is shuffled to find its label.
    labelled = materialize(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, label_col))
    lexicon = learn_lexicon(labelled, text_col, label_col)

    def start():
        grammar = ClauseGrammar(lexicon)
        return lambda texts: [pa.array([grammar.sums(t) for t in texts], pa.list_(pa.float64()))]

    sums = with_text_columns(labelled, [label_col], "sums array<double>", text_col, start)
    rows = sums.collect() if lexicon else []
    weights = fit_logistic(np.array([r.sums for r in rows]), np.array([r[label_col] for r in rows], dtype=float)) \
        if rows else None
    if weights is not None:
        weights[0] -= math.log(shares[1] / shares[0])

    def scorer() -> Callable[[str], float]:
        grammar = ClauseGrammar(lexicon)
        if weights is None:
            return lambda text: 0.0
        return lambda text: 1 / (1 + math.exp(-max(-30.0, min(30.0, float(weights[0] + weights[1:] @ grammar.sums(text))))))
    return scorer


def score_documents(docs: DataFrame, scorer: Callable[[], Callable[[str], float]], columns: Sequence[str],
                    text_col: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with score, 0 to 1.

    A null text scores like an empty one.  Null ids, repeated rows and empty tables pass
    through, and a column named score is replaced.
    """
    def start():
        score = scorer()
        return lambda texts: [pa.array([score(t) for t in texts], pa.float64())]

    return with_text_columns(docs, columns, "score double", text_col, start)
