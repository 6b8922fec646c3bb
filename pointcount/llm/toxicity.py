"""Toxicity by a learned lexicon that also catches misspelled terms.

Labelled documents give each term a weight: how much likelier it is in toxic texts. The
terms form a trie. Scanning a word walks the trie and a Levenshtein automaton at once:
a state is the set of trie nodes still reachable with the errors spent, and states and
steps are kept, so most words cost a few look-ups. An error is a letter too many, left out
or wrong, or two neighbours swapped. Letters kept apart by single signs are read as one
word too. Hits then count within a window of words, and terms that stand within a
quotation or after a reporting word count less.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.llm.common import bounded_sample, checked_broadcast, saved
from pointcount.llm.simhash import drop_near_copies

WORD = re.compile(r"[^\W\d_](?:[\w]*[^\W\d_])?")
# Stems of these lengths count as terms too, since other forms of a word share them.
STEMS = range(5, 9)
# Words at least this long are also matched with one error.
FUZZY_LENGTH = 5
# Share of a term's uses that are expected to be misspelled.
MISSPELLED = 0.05
LEAST_WEIGHT = 3.0
WINDOW = 12
QUOTED = 0.25
REPORTING = frozenset("called calls said says word words quote quoted term".split())
# Signs that may part the letters of a disguised word; the second kind stands for a letter.
PARTING, MASKING = frozenset("-._+~·"), frozenset("*@#$!%&")
# Closing marks by opening mark.
QUOTES = {'"': '"', "'": "'", "`": "`'", "“": "”", "”": "”", "„": "“”", "‘": "’", "’": "’", "‚": "‘’", "«": "»", "»": "«"}
MARK = re.compile("[\\n" + "".join(QUOTES) + "]")
REMEMBERED, REMEMBERED_LENGTH = 200_000, 40


@dataclass
class Node:
    """A trie node: the next nodes by letter, and the term that ends here (stems match any ending)."""
    next: dict[str, Node] = field(default_factory=dict)
    term: str | None = None
    stem: str | None = None
    fuzzy: bool = False

    __hash__ = object.__hash__
    __eq__ = object.__eq__


class TermScanner:
    """Finds the lexicon term that a word is, or nearly is: (term, errors), or None."""

    def __init__(self, words: list[str], stems: list[str] = ()) -> None:
        self.root = Node()
        for text, is_stem in [(w, False) for w in words] + [(s, True) for s in stems]:
            node, path = self.root, []
            for ch in text:
                node = node.next.setdefault(ch, Node())
                path.append(node)
            if is_stem:
                node.stem = text
            else:
                node.term = text
                if len(text) >= FUZZY_LENGTH:
                    for n in [self.root, *path]:
                        n.fuzzy = True
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.known: dict[str, tuple[str, int] | None] = {}

    def _step(self, state: frozenset, ch: str) -> frozenset:
        """The states after one more letter. A state is a node, the errors so far, and the letter that must come next, if any."""
        reached = set()
        for node, errors, due in state:
            if due:
                if ch == due:
                    reached.add((node, errors, None))
                continue
            if ch in node.next and (not errors or node.next[ch].fuzzy):
                reached.add((node.next[ch], errors, None))
            if not errors and node.fuzzy:
                reached.add((node, 1, None))  # a letter too many
                for letter, other in node.next.items():
                    if other.fuzzy:
                        reached.add((other, 1, None))  # a wrong letter
                        if ch in other.next and other.next[ch].fuzzy:
                            reached.add((other.next[ch], 1, None))  # a letter left out
                            reached.add((other.next[ch], 1, letter))  # two letters swapped
        return frozenset(reached)

    def find(self, word: str) -> tuple[str, int] | None:
        if word in self.known:
            return self.known[word]
        state, stem = frozenset([(self.root, 0, None)]), None
        for ch in word:
            steps = self.steps.setdefault(state, {})
            if ch not in steps:
                steps[ch] = self._step(state, ch)
            state = steps[ch]
            if not state:
                break
            stem = next((n.stem for n, e, _ in state if n.stem and not e), stem)
        ends = [(1, n.term) if e else (0, n.term) for n, e, due in state if n.term and not due and (not e or n.fuzzy)]
        # A last letter left out leaves the walk one step short of a term.
        ends += [(1, m.term) for n, e, _ in state if not e and n.fuzzy for m in n.next.values() if m.term and m.fuzzy]
        best = min(ends, default=None)
        if best and best[0] == 0:
            found = best[1], 0
        else:
            found = (stem + "*", 0) if stem else (best[1], 1) if best else None
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(word) <= REMEMBERED_LENGTH:
            self.known[word] = found
        return found


def _opens(text: str, i: int) -> bool:
    after = text[i + 1:i + 2]
    return text[i] in QUOTES and not text[max(i - 1, 0):i].isalnum() and (after.isalnum() or after in QUOTES or text[i] == "«")


def _closes(text: str, i: int, opening: str) -> bool:
    return text[i] in QUOTES[opening] and not text[i + 1:i + 2].isalnum() and (
        not text[i - 1].isspace() or text[i] == "»")


def quotations(text: str) -> list[tuple[int, int]]:
    """Start and end of every quotation, from its opening mark to its closing mark on the same line.

    Apostrophes within words are no marks. Quotations may lie within each other.
    """
    spans: list[tuple[int, int]] = []
    opened: list[int] = []
    for m in MARK.finditer(text):
        i = m.start()
        if text[i] == "\n":
            opened = []
            continue
        # Only the latest opening mark of each kind is kept, so few are open at a time.
        start = next((o for o in reversed(opened) if _closes(text, i, text[o])), None)
        if start is not None:
            spans.append((start, i))
            opened = [o for o in opened if o < start]
        elif _opens(text, i):
            opened = [o for o in opened if text[o] != text[i]] + [i]
    return spans


def reported(text: str, start: int) -> bool:
    """Whether the word before `start` is a reporting word."""
    words = WORD.findall(text[max(start - 30, 0):start])
    return bool(words) and words[-1] in REPORTING


@dataclass
class ToxicityModel:
    """Weights (log likelihood ratios) of exact terms and of their misspellings, and the prior log odds.

    Words in `ordinary` are near a term, but are words of their own.
    """
    exact: dict[str, float]
    fuzzy: dict[str, float]
    prior: float
    ordinary: frozenset[str] = frozenset()

    def scanner(self) -> TermScanner:
        return TermScanner([t for t in self.exact if t[-1] != "*"], [t[:-1] for t in self.exact if t[-1] == "*"])

    def weight(self, word: str, scanner: TermScanner) -> tuple[str, float] | None:
        """The term that a word stands for and its weight, if it has any."""
        if found := scanner.find(word):
            term, errors = found
            weight = (self.fuzzy if errors else self.exact).get(term, 0.0)
            if weight and not (errors and word in self.ordinary):
                return term, weight
        return None

    def terms(self, text: str, scanner: TermScanner) -> Iterator[tuple[int, int, str, float]]:
        """Each term in a text: its place among the words, where it starts, and its weight.

        Words that only single signs part are also read as one, when none of them is a term:
        parting signs are left out, and masking signs stay, as one wrong letter each.
        """
        place = parts = start = end = first = 0
        hit = False
        for m in chain(WORD.finditer(text), [None]):
            if not (m and parts and m.start() == end + 1 and (text[end] in PARTING or text[end] in MASKING)):
                if parts > 1 and not hit:
                    letters = "".join(ch for ch in text[start:end] if ch not in PARTING)
                    if weight := self.weight(letters, scanner):
                        yield first, start, *weight
                if m is None:
                    return
                start, first, parts, hit = m.start(), place + 1, 0, False
            place, end = place + 1, m.end()
            parts += 2 if "_" in m[0] else 1
            if weight := self.weight(m[0], scanner):
                hit = True
                yield place, m.start(), *weight

    def score(self, text: str | None, scanner: TermScanner) -> float:
        """The chance that a text is toxic: the prior, and the strongest window of distinct terms."""
        text = (text or "").lower()
        hits = []
        if found := list(self.terms(text, scanner)) if scanner.root.next else []:
            # Quotations in order of their start, each with the furthest end so far.
            spans = sorted(quotations(text))
            starts, ends = [start for start, _ in spans], list(accumulate((end for _, end in spans), max))
            for place, at, term, weight in found:
                before = bisect_left(starts, at)
                quoted = before and ends[before - 1] > at or reported(text, at)
                hits.append((place, term, weight * (QUOTED if quoted else 1.0)))
        best, first = 0.0, 0
        window: Counter = Counter()
        weights: dict[str, list[float]] = {}
        for at, term, weight in hits:
            window[term] += 1
            weights.setdefault(term, []).append(weight)
            while hits[first][0] <= at - WINDOW:
                old = hits[first][1]
                window[old] -= 1
                weights[old].pop(0)
                first += 1
            best = max(best, sum(max(weights[t]) for t, n in window.items() if n))
        return 1 / (1 + math.exp(-max(min(self.prior + best, 700.0), -700.0)))


def _document_terms(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}


def phrases_before(texts: DataFrame, terms: set[str]) -> dict[str, int]:
    """After how many different words each term stands in the texts."""
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            found = set()
            for text in df["text"]:
                words = WORD.findall(text.lower())
                for before, word in zip(["", *words], words):
                    found.update((t, before) for t in (word, *(word[:n] + "*" for n in STEMS)) if t in terms)
            if found:
                yield pd.DataFrame(list(found), columns=["term", "before"])

    rows = texts.select("text").mapInPandas(pairs, "term string, before string").distinct().groupBy("term").count()
    return {r["term"]: r["count"] for r in rows.collect()}


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_documents: int = 20_000) -> ToxicityModel:
    """Learn the lexicon from labelled documents, `max_documents` of them at most.

    Labels other than 0 and 1 are ignored. Without toxic examples the lexicon is empty.
    """
    marked = saved(bounded_sample(labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("toxic"))
                                  .where("toxic IN (0, 1) AND doc_id IS NOT NULL"), max_documents, "doc_id"), "labels")
    # A text that was copied many times would make all of its words look toxic.
    texts = saved(drop_near_copies(saved(
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(checked_broadcast(marked), "doc_id").groupBy("text").agg(F.min(F.struct("doc_id", "toxic")).alias("first"))
        .select("first.doc_id", "text", "first.toxic"), "labelled-texts")), "distinct-texts")
    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    prior = math.log((toxic + 0.5) / (clean + 0.5))
    tasks = texts.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def counted(terms_of) -> DataFrame:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen = Counter(), Counter()
            for df in batches:
                for text, label in zip(df["text"], df["toxic"]):
                    seen[int(label)].update(terms_of(text))
            both = list(seen[0].keys() | seen[1].keys())
            if both:
                yield pd.DataFrame({"term": both, "toxic": [seen[1][t] for t in both], "clean": [seen[0][t] for t in both]})
        return (tasks.mapInPandas(count, "term string, toxic long, clean long").groupBy("term")
                .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    def weight(in_toxic: float, in_clean: float) -> float:
        return math.log((in_toxic + 0.5) / (toxic + 1)) - math.log((in_clean + 0.5) / (clean + 1))

    # A term must be much likelier in toxic texts, and so often that none of all the terms
    # would get there by chance: its log likelihood ratio exceeds the log of their number.
    terms = saved(counted(_document_terms), "term-counts")
    usual, share = (toxic + 0.5) / (toxic + clean + 1), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(share / usual) + F.when(F.col("clean") == 0, 0.0).otherwise(
        F.col("clean") * F.log((1 - share) / (1 - usual)))
    ratio = math.exp(LEAST_WEIGHT) * (toxic + 1) / (clean + 1)
    strong = (terms.where((F.col("toxic") > 0) & (F.col("toxic") + 0.5 >= ratio * (F.col("clean") + 0.5)))
              .where(evidence >= math.log(terms.count() + 1)).collect())
    # Looser copies share their phrases, so uses after different words must reach the same evidence.
    after = phrases_before(tasks.where("toxic = 1"), {r["term"] for r in strong})
    needed = math.log(terms.count() + 1) / -math.log(usual)
    strong = [r for r in strong if after.get(r["term"], 0) >= needed]
    uses = {r["term"]: r["toxic"] for r in strong}
    exact = {r["term"]: weight(r["toxic"], r["clean"]) for r in strong}
    model = ToxicityModel(exact, {}, prior)

    def near_words(text: str) -> set[str]:
        if "scanner" not in own:
            own["scanner"] = model.scanner()
        return {w for w in set(WORD.findall(text.lower())) if (f := own["scanner"].find(w)) and f[1]}

    own: dict[str, TermScanner] = {}
    near = counted(near_words).collect() if exact else []
    # A near match that clean texts hold too is a misspelling only if it is as telling as a
    # term must be. Otherwise it is a word of its own, and says nothing about other spellings.
    model.ordinary = frozenset(r["term"] for r in near if r["clean"] and not (
        r["toxic"] and r["toxic"] + 0.5 >= ratio * (r["clean"] + 0.5)))
    # Where one clean text holds an ordinary word near a term, others will hold ones not seen here:
    # as many as there are words seen once (Good and Turing's estimate).
    scanner, misspelled = model.scanner(), {t: [MISSPELLED * uses[t], 0] for t in exact}
    for r in near:
        counts = misspelled[scanner.find(r["term"])[0]]
        if r["term"] not in model.ordinary:
            counts[0] += r["toxic"]
            counts[1] += r["clean"]
        elif r["clean"] == 1:
            counts[1] += 1
    model.fuzzy = {t: weight(*misspelled[t]) for t in exact if t[-1] != "*" and len(t) >= FUZZY_LENGTH}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """`docs` with a double column `toxicity` from 0 to 1; at 0.5 and above a text counts as toxic.

    Null and empty texts get the prior chance. A column named toxicity is replaced; all
    others are carried along and not read.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = model.scanner()
        for texts in batches:
            yield pd.Series(np.array([model.score(t, scanner) for t in texts], dtype=float))

    return docs.withColumn("toxicity", score(F.col(text_col)))
