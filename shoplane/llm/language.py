"""Identify the language of documents: the family first, then the language in it.

Linear support vector machines, one for every pair, vote on the family and
then on the languages of the winning family, so each machine only has to tell
two alternatives apart.  They see hashed letter trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shoplane.llm.storage import saved

# Language families by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "semitic": "ar he mt",
    "indo-aryan": "bn gu hi mr ne pa ur",
}
BUCKETS = 2048
UNDETERMINED = "und"
# Characters handled at once, times the number of machines.
CHUNK = 4_000_000


def _letters(last: int) -> np.ndarray:
    """For each code point up to ``last``, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(last + 1)), bool, last + 1)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in a row, and where each text begins.

    A trigram stands for its middle letter; other characters are all alike as
    neighbours and get the bucket ``BUCKETS`` themselves.
    """
    lowered = [t.lower() for t in texts]
    starts = np.cumsum([0] + [len(t) + 2 for t in lowered])[:-1]
    joined = "".join(f" {t} " for t in lowered)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters(int(codes.max()))[codes], codes, np.uint32(0))
    mixed = codes * np.uint32(2654435761)
    mixed[1:] ^= codes[:-1] * np.uint32(2246822519)
    mixed[:-1] ^= codes[1:] * np.uint32(3266489917)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2654435769) >> np.uint32(21)
    return np.where(codes > 0, mixed, np.uint32(BUCKETS)), starts


def _chunks(texts: list[str], size: int) -> Iterator[list[str]]:
    part, length = [], 0
    for text in texts:
        if part and length + len(text) > size:
            yield part
            part, length = [], 0
        part.append(text)
        length += len(text)
    if part:
        yield part


@F.pandas_udf(ArrayType(FloatType()))
def _frequencies(texts: pd.Series) -> pd.Series:
    """Share of each trigram bucket among a text's letters, scaled by the number of buckets."""
    rows = []
    for text in texts:
        found = np.bincount(_trigrams([text])[0], minlength=BUCKETS + 1)[:BUCKETS]
        rows.append((found * (BUCKETS / max(1, found.sum()))).astype(np.float32))
    return pd.Series(rows)


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, and the machines ``(a, b)`` whose positive side is ``a``."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # one row per bucket and one for other characters, one column per machine
    offsets: np.ndarray

    def _vote(self, margins: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The winning name of each row, and the least certainty it won a pair with."""
        votes = np.zeros((len(margins), len(names)))
        sure = np.ones((len(margins), len(names)))
        for k, (a, b) in enumerate(self.pairs):
            if a in names and b in names:
                chance = 1 / (1 + np.exp(-np.clip(4 * margins[:, k], -50, 50)))
                for name, own in ((a, chance), (b, 1 - chance)):
                    i = names.index(name)
                    votes[:, i] += (own > 0.5) + own / 1000
                    sure[:, i] = np.minimum(sure[:, i], own)
        best = votes.argmax(axis=1)
        return best, sure[np.arange(len(best)), best]

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Columns ``lang_pred`` and ``score``; ``und`` and 0 without a letter or a model."""
        totals = []
        for part in _chunks([t or "" for t in texts], CHUNK // (1 + len(self.pairs))):
            buckets, starts = _trigrams(part)
            totals.append(np.add.reduceat(self.weights[buckets], starts, axis=0, dtype=np.float64))
        found = np.concatenate(totals) if totals else np.zeros((0, 1 + len(self.pairs)))
        letters = found[:, -1]
        margins = found[:, :-1] * (BUCKETS / np.maximum(letters, 1))[:, None] + self.offsets
        names = sorted(self.families)
        lang, score = np.full(len(found), UNDETERMINED, object), np.zeros(len(found))
        family, sure = self._vote(margins, names) if names else (np.full(len(found), -1), score)
        for i, name in enumerate(names):
            own = (family == i) & (letters > 0)
            best, inner = self._vote(margins[own], self.families[name])
            lang[own] = np.array(self.families[name], object)[best]
            score[own] = np.minimum(sure[own], inner)
        return pd.DataFrame({"lang_pred": lang, "score": score})


def train_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit the machines on ``doc_id, text, lang`` rows.

    About ``per_language`` documents of each language are used, chosen by a
    hash of ``doc_id``; that many suffice however large the corpus is.  Rows
    without a language or a letter are ignored.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
    families: dict[str, list[str]] = {}
    for lang in sorted(sizes):
        families.setdefault(family_of.get(lang.lower().split("-")[0], f"only {lang}"), []).append(lang)
    pairs = [*combinations(sorted(families), 2), *(p for own in families.values() for p in combinations(own, 2))]
    weights, offsets = np.zeros((BUCKETS + 1, len(pairs) + 1), np.float32), np.zeros(len(pairs))
    weights[:BUCKETS, -1] = 1
    if pairs:
        steps = 1_000_000
        share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, -(-steps * per_language // n))])
        chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share[F.col("lang")])
        sample = saved(chosen.select("lang", _frequencies("text").alias("shares")), "language-sample")
        sample = sample.select("lang", array_to_vector("shares").alias("features")).cache()
        for k, (a, b) in enumerate(pairs):
            left, right = families.get(a, [a]), families.get(b, [b])
            side = F.when(F.col("lang").isin(left), 1.0).when(F.col("lang").isin(right), 0.0)
            rows = sample.withColumn("label", side).where("label IS NOT NULL")
            fitted = LinearSVC(maxIter=20, regParam=0.01, standardization=False).fit(rows)
            weights[:BUCKETS, k], offsets[k] = fitted.coefficients.toArray(), fitted.intercept
        sample.unpersist()
    return LanguageModel(families, pairs, weights, offsets)


def language_column(model: LanguageModel) -> Callable[[str], Column]:
    """A function of a text column that gives ``struct<lang_pred, score>``."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())

    return predict


def held_out(doc_id: Column) -> Column:
    """Every fifth document by the CRC-32 of its id; never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """The predicted language of every document.

    Returns ``doc_id, held_out, lang_pred, score``.  The machines learn from the
    labelled documents that are not held out; a prediction sees the text only.
    A text that is null or has no letter gets ``und`` with score 0, and so do
    all if no document is labelled.  An empty table gives no rows.
    """
    model = train_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_column(model)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text has no identifiable language.

    If no language could be learned, because no document that is not held out
    has both a label and a letter, only texts that are null or have no letter
    are left out.
    """
    model = train_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_column(model)("text")["lang_pred"] != UNDETERMINED)
