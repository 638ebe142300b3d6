"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit reads the
text's character n-grams and votes for or against it; the codeword that loses
least against all votes names the language, so a few wrong bits do no harm.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.ngrams import SPACE, letters, profile
from tallystar.sources.extract import read_table

UNDETERMINED = "und"
LONGEST, BITS = 3, 12
#: How much a bit's loss grows as its vote turns from right to wrong.
STEEPNESS = 4.0
#: Texts whose profiles are held at once; each takes 16 KiB.
AT_ONCE = 500
#: Share of half-and-half texts that should count as unclear, and the most of other texts that may.
MIXED_FOUND, OTHERS_LOST = 0.95, 0.01


@dataclass(frozen=True)
class LanguageModel:
    """languages: names in order; codewords: languages x bits, -1 or 1; weights: n-gram places x bits.

    A text is unclear if its best language leads the next by no more than ``unclear_below`` in score.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    unclear_below: float = 0.0

    def scores(self, profiles: np.ndarray) -> np.ndarray:
        """Every language's share, from 0 to 1, for each row of profiles."""
        loss = np.log1p(np.exp(-STEEPNESS * (profiles @ self.weights)[:, None, :] * self.codewords[None])).sum(2)
        likely = np.exp(loss.min(1, keepdims=True) - loss)
        return likely / likely.sum(1, keepdims=True)


def lead(scores: np.ndarray) -> np.ndarray:
    """By how much the best score of each row exceeds the next."""
    ranked = np.sort(np.pad(scores, ((0, 0), (1, 0))), 1)
    return ranked[:, -1] - ranked[:, -2]


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """n codewords of -1 and 1 that lie far apart.

    Up to six languages get every way to split them in two, which is the best
    code there is; more get the best of many random codes.
    """
    if n <= 6:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        bits = (splits[None, :] >> np.arange(n - 1, -1, -1)[:, None]) & 1
        return np.where(bits == 0, 1, -1).astype(np.float32)
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    tried = (rng.choice(np.array([-1, 1], np.float32), (n, width)) for _ in range(200))
    return max(tried, key=lambda c: -(c @ c.T - 2 * width * np.eye(n, dtype=np.float32)).max())


def unpacked(profiles: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(p, np.float16).astype(np.float32) for p in profiles])


def fit(sample: pd.DataFrame, ridge: float = 1e-2) -> LanguageModel:
    """A model from (lang, profile) rows; each bit's classifier is a least-squares fit in which languages weigh alike."""
    languages = tuple(sorted(sample["lang"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((0, 1), np.float32), np.zeros((1 << BITS, 1), np.float32))
    code = codewords(len(languages))
    row = np.searchsorted(languages, sample["lang"])
    x = unpacked(sample["profile"])
    weight = np.sqrt(1 / np.bincount(row)[row])[:, None].astype(np.float32)
    x, y = x * weight, code[row] * weight
    dual = np.linalg.solve(x @ x.T + ridge * np.eye(len(x), dtype=np.float32) / len(languages), y)
    return LanguageModel(languages, code, x.T @ dual)


def unclear_lead(sample: pd.DataFrame) -> float:
    """The lead up to which a text is unclear, from (lang, profile) rows; 0 if they do not have two languages.

    Every fifth row is kept out of a fit and scored by it, as it is and mixed
    half and half with a row of another language. ``MIXED_FOUND`` of the mixed
    ones lie below the lead, or fewer if more than ``OTHERS_LOST`` of the rows
    themselves would too.
    """
    sample = sample.sort_values(["lang", "profile"], ignore_index=True)
    aside = sample.index % 5 == 4
    model = fit(sample[~aside])
    kept_out = sample[aside & sample["lang"].isin(model.languages)]
    if kept_out["lang"].nunique() < 2:
        return 0.0
    x, lang = unpacked(kept_out["profile"]), kept_out["lang"].to_numpy()
    other = np.random.default_rng(0).permutation(len(x))
    pairs = lang != lang[other]
    if not pairs.any():
        return 0.0
    mixed = np.sqrt((x[pairs] ** 2 + x[other][pairs] ** 2) / 2)  # profiles are roots of shares
    own = np.sort(lead(model.scores(x)))
    most = np.nextafter(own[int(OTHERS_LOST * len(own))], np.float32(0))
    return float(min(np.quantile(lead(model.scores(mixed)), MIXED_FOUND), most))


def train(docs: DataFrame, per_language: int = 600, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on a sample of the labelled documents: about ``per_language`` of each language, chosen by a hash of the key.

    Rows without a label or a letter are ignored. The sample is the only part
    of the corpus that reaches the driver, as one profile per text.
    """
    known = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = dict(known.groupBy("lang").count().collect())
    if not counts:
        return fit(pd.DataFrame({"lang": [], "profile": []}))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    chosen = known.where(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def profiles(batches):
        for b in batches:
            yield pd.DataFrame({"lang": b["lang"], "profile": [profile(letters(t), LONGEST, BITS).astype(np.float16).tobytes() for t in b["text"]]})

    rows = chosen.limit(2 * per_language * len(counts)).select("lang", "text").mapInPandas(profiles, "lang string, profile binary")
    sample = rows.toPandas()
    return replace(fit(sample), unclear_below=unclear_lead(sample))


def language_of(model: LanguageModel, text: str | Column = "text", unclear_below: float | None = None) -> Column:
    """Struct (lang_pred, score, ambiguous) for each whole text.

    score is the chosen language's share after weighing every codeword by its
    loss, from 0 to 1; ambiguous says that the best codeword leads the next by
    no more than ``unclear_below`` in score, by default the model's own lead, as
    in texts that mix languages. Null texts, and texts without a letter, are
    ``und`` with score 0 and ambiguous.
    """
    least = model.unclear_below if unclear_below is None else unclear_below

    def named(texts: pd.Series) -> pd.DataFrame:
        found = np.stack([np.zeros(1 << BITS, np.float32) if t is None or (c := letters(t)).max() == SPACE else profile(c, LONGEST, BITS) for t in texts])
        scores = model.scores(found)
        none = ~found.any(1)
        return pd.DataFrame({
            "lang_pred": np.where(none, UNDETERMINED, np.array(model.languages, object)[scores.argmax(1)]),
            "score": np.where(none, 0.0, scores.max(1)).astype(float),
            "ambiguous": none | (lead(scores) <= least),
        })

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([named(texts.iloc[i:i + AT_ONCE]) for i in range(0, max(1, len(texts)), AT_ONCE)], ignore_index=True)

    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return predict(F.col(text) if isinstance(text, str) else text)


def fold(key: str = "doc_id") -> Column:
    """0, 1 or 2 by the key's checksum; 1 is held out from learning."""
    return F.crc32(F.col(key).cast("string")) % 3


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    model = train(docs.where(fold() != 1))
    held_out = F.coalesce(fold() == 1, F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, language_of(model).alias("_found")).select("doc_id", "held_out", "_found.*")
