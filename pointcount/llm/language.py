"""Language identification by mixture inference over letter trigrams.

A document may mix languages. Expectation-maximisation estimates the share of each
learned language from the likelihoods of the document's trigrams. Each language costs a
penalty, so a language stays in the mixture only if it explains enough of the text. The
prediction is the language with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.llm.common import bounded_sample

UNDETERMINED = "und"
# Trigrams are hashed into this many bins.
BINS = 1 << 15
ROUNDS = 12
# Trigrams of several documents that are weighed together; one document has BINS at most.
TOGETHER = 100_000
# Characters handled at a time within a long text.
CHUNK = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Bins and counts of the trigrams around each letter of the whole text; empty without letters.

    Case is ignored, and everything but letters counts as a gap between words.
    """
    total = np.zeros(BINS, dtype=np.int64)
    text = text or ""
    for i in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[i:i + CHUNK].lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        letter = _letters()[codes]
        padded = np.zeros(len(codes) + 2, dtype=np.uint32)
        padded[1:-1] = np.where(letter, codes, 0)
        mixed = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA6B)) ^ (
            padded[2:] * np.uint32(0xC2B2AE35))
        total += np.bincount((mixed >> np.uint32(17))[letter], minlength=BINS)
    bins = np.flatnonzero(total)
    return bins, total[bins]


@dataclass
class LanguageModel:
    """Names of the learned languages and the probability of each trigram bin in each."""
    names: list[str]
    chance: np.ndarray

    def mixtures(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Shares of the languages, one row per document; every document needs a trigram."""
        lengths = np.array([len(b) for b, _ in docs])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        count = np.concatenate([c for _, c in docs]).astype(float)
        chance = self.chance[np.concatenate([b for b, _ in docs])]
        words = np.add.reduceat(count, starts)
        k = len(self.names)

        def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            share = allowed / allowed.sum(axis=1, keepdims=True)
            for _ in range(ROUNDS):
                part = chance * np.repeat(share, lengths, axis=0)
                part *= (count / part.sum(axis=1))[:, None]
                share = np.add.reduceat(part, starts) / words[:, None]
            fitted = (chance * np.repeat(share, lengths, axis=0)).sum(axis=1)
            return share, np.add.reduceat(count * np.log(fitted), starts)

        alone = np.add.reduceat(count[:, None] * np.log(chance), starts)
        best = np.eye(k)[alone.argmax(axis=1)]
        score = alone.max(axis=1)
        if k == 1:
            return best
        order = np.argsort(-fit(np.ones((len(docs), k)))[0], axis=1, kind="stable")
        for size in range(2, k + 1):
            allowed = np.zeros((len(docs), k))
            np.put_along_axis(allowed, order[:, :size], 1.0, axis=1)
            share, likelihood = fit(allowed)
            penalised = likelihood - (size - 1) * np.log(words + 1)
            better = penalised > score
            if not better.any():
                break
            best[better], score[better] = share[better], penalised[better]
        return best

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Columns lang_pred and score, the share of that language; `und` and 0 without letters."""
        names = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        held: list[tuple[int, tuple[np.ndarray, np.ndarray]]] = []

        def weigh() -> None:
            for (j, _), share in zip(held, self.mixtures([c for _, c in held])):
                names[j], scores[j] = self.names[int(share.argmax())], share.max()
            held.clear()

        size = 0
        for j, text in enumerate(texts if self.names else []):
            counted = trigram_counts(text)
            if held and size + len(counted[0]) > TOGETHER:
                weigh()
                size = 0
            if len(counted[0]):
                held.append((j, counted))
                size += len(counted[0])
        if held:
            weigh()
        return pd.DataFrame({"lang_pred": names, "score": np.minimum(scores, 1.0)})


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", max_documents: int = 20_000) -> LanguageModel:
    """Learn trigram frequencies from labelled documents, about `max_documents` of each language at most.

    A rare language is thus learned however many documents the others have. Null labels are ignored. Without any labelled text the model knows no language and
    answers `und` throughout.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("lang IS NOT NULL")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for df in batches:
            for lang, text in zip(df["lang"], df["text"]):
                bins, n = trigram_counts(text)
                totals.setdefault(lang, np.zeros(BINS, dtype=np.int64))[bins] += n
        for lang, n in totals.items():
            bins = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bin": bins, "n": n[bins]})

    counts = (bounded_sample(rows, max_documents, "doc_id", "text", per="lang").select("lang", "text")
              .mapInPandas(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
              .toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((BINS, len(names)), 0.1)
    table[counts["bin"], [names.index(x) for x in counts["lang"]]] += counts["n"]
    return LanguageModel(names, table / table.sum(axis=0) if names else table)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """`docs` with a struct column `language` of (lang_pred, score).

    Null texts and texts without a letter get `und` and score 0. A column named language
    is replaced; all others are carried along and not read.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(list(texts))

    return docs.withColumn("language", predict(F.col(text_col)))
