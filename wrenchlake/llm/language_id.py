"""Language identification by sparse multinomial logistic regression.

Features are character n-grams (one to three bytes of lower-cased text, letters
only, words apart), hashed and weighted by TF-IDF.  Weights are trained with
follow-the-regularised-leader and elastic-net penalties, which leaves most of
them at zero, and a temperature makes the scores match how often they are right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchlake.llm.arrays import LOWER, text_slices

BITS = 15
UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def has_letter(low: np.ndarray) -> bool:
    """Whether lower-cased UTF-8 bytes hold a letter of any script."""
    return bool(((low > 96) & (low < 123)).any()) or any(c.isalpha() for c in low.tobytes().decode("utf-8", "replace"))


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every text the hashed n-grams it holds and how often.

    Runs of anything but letters count as one space, so digits, signs and layout
    say nothing about the language.
    """
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        low = LOWER[data[a:b]]
        letter = _LETTER[low]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        x = np.where(letter, low, 32)[keep].astype(np.uint32)
        if not (letter.any() and has_letter(low)):
            yield np.zeros(0, np.int64), np.zeros(0)
            continue
        x = np.concatenate([[32], x, [32]]).astype(np.uint32)
        pairs = x[:-1] * 256 + x[1:]
        grams = np.concatenate([x, pairs + 256, (pairs[:-1] * 256 + x[2:]) + 65792])
        codes = (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)
        counts = np.bincount(codes, minlength=1 << BITS)
        found = np.flatnonzero(counts)
        yield found, counts[found] / len(x)


def _document_frequencies(batches):
    total = np.zeros(1 << BITS, np.int64)
    n = 0
    for _, data, offsets in text_slices(batches):
        for found, _ in gram_counts(data, offsets):
            total[found] += 1
            n += 1
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(total[held], n))], ["gram", "n"])


def _features(batches):
    for rows, data, offsets in text_slices(batches):
        grams = list(gram_counts(data, offsets))
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id").cast(pa.int64()), rows.column("lang"), pa.array([g.tolist() for g, _ in grams], pa.list_(pa.int64())),
            pa.array([c.tolist() for _, c in grams], pa.list_(pa.float64()))], ["doc_id", "lang", "grams", "shares"])


def _softmax(z):
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _weigh(grams, shares, idf):
    x = np.sqrt(shares) * idf[grams]
    return x / (np.linalg.norm(x) or 1.0)


def fit_ftrl(samples, n_classes, epochs=3, alpha=0.5, beta=1.0, l1=0.02, l2=0.01):
    """FTRL-Proximal: samples are (features, values, class); returns sparse weights."""
    z = np.zeros((1 << BITS, n_classes))
    n = np.zeros_like(z)

    def weights(rows):
        s = z[rows]
        return np.where(np.abs(s) <= l1, 0.0, (np.sign(s) * l1 - s) / ((beta + np.sqrt(n[rows])) / alpha + l2))

    for _ in range(epochs):
        for rows, values, label in samples:
            w = weights(rows)
            error = _softmax(values @ w)
            error[label] -= 1
            g = values[:, None] * error[None, :]
            sigma = (np.sqrt(n[rows] + g * g) - np.sqrt(n[rows])) / alpha
            z[rows] += g - sigma * w
            n[rows] += g * g
    return weights(slice(None))


def fit_temperature(logits, labels):
    """The divisor of the logits under which held-back samples are likeliest."""
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(docs: DataFrame, max_samples: int = 4000) -> dict:
    """Fit on documents with a ``lang`` and a text.

    Document frequencies come from all of them, weights from a random sample of
    about ``max_samples`` documents, whole texts each; a fifth of the sample sets
    the temperature.  The sample is shared out evenly over the languages.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    totals = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    langs = sorted(totals)
    if not langs:
        return {"langs": [], "idf": np.ones(1 << BITS), "weights": np.zeros((1 << BITS, 0)), "temperature": 1.0}
    df = known.select("text").mapInArrow(_document_frequencies, "gram bigint, n bigint").groupBy("gram").agg(
        F.sum("n").alias("n")).toPandas()
    idf = np.zeros(1 << BITS)
    n_docs = float(df.n[df.gram < 0].sum())
    held = df[df.gram >= 0]
    idf[held.gram.to_numpy()] = np.log(1 + n_docs / held.n.to_numpy(float))
    share = F.lit(0.0)
    for lang, n in totals.items():
        share = F.when(F.col("lang") == lang, max_samples / len(langs) / n).otherwise(share)
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)
    sample = known.where(chosen).select("doc_id", "lang", "text").mapInArrow(
        _features, "doc_id bigint, lang string, grams array<bigint>, shares array<double>").toPandas()
    sample = sample[sample.grams.map(len) > 0].sort_values("doc_id").sample(frac=1.0, random_state=7)
    rows = [(np.asarray(g), _weigh(np.asarray(g), np.asarray(s), idf), langs.index(lang))
            for lang, g, s in zip(sample.lang, sample.grams, sample.shares, strict=True)]
    held_back, learn = rows[: len(rows) // 5], rows[len(rows) // 5:]
    weights = fit_ftrl(learn, len(langs))
    logits = np.array([v @ weights[g] for g, v, _ in held_back]).reshape(-1, len(langs))
    temperature = fit_temperature(logits, np.array([y for *_, y in held_back])) if held_back else 1.0
    return {"langs": langs, "idf": idf, "weights": weights, "temperature": temperature}


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """Per document: doc_id, ``lang_pred`` and ``score``, the calibrated probability.

    ``und`` with score 0 where the text is null or holds no letter, or where the
    model knows no language.
    """
    # The model is 2^15 rows of a few numbers for each language.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        m = shared.value
        for rows, data, offsets in text_slices(batches):
            names, scores = [], []
            for grams, shares in gram_counts(data, offsets):
                if not len(grams) or not m["langs"]:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                p = _softmax(_weigh(grams, shares, m["idf"]) @ m["weights"][grams] / m["temperature"])
                names.append(m["langs"][int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(
                scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double")
