"""Toxicity by a subsequence string kernel and a support vector machine.

Two words are alike as far as they share subsequences of three characters, which
may have gaps: each gap weakens a subsequence by half.  So insults with endings,
inserted or left-out characters stay close to the plain form; letters that stand
alone are read together first.  Words typical of
texts labelled toxic serve as landmarks.  A text is described by how close its
closest word comes to every landmark; the Nystroem map of the landmarks' own
kernel turns this into features for a linear machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchlake.llm.arrays import SPACE, text_slices, word_bounds, word_hashes

SYMBOLS = 32
DECAY = 0.5
GAPS = [(a, b) for a in range(1, 5) for b in range(1, 6 - a)]  # steps between the three characters
FLOOR = 0.35  # words that are less like every landmark count as unlike

# a-z are 1 to 26, other letters share 27 to 31; 0 stands for signs and digits, which are skipped.
_SYMBOL = np.zeros(256, np.uint16)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:192] = 27 + np.arange(64) % 5


def _letters(data, starts, lengths):
    """The letters of the given words in one array, and where each word begins."""
    first = np.cumsum(lengths) - lengths
    x = _SYMBOL[data[np.repeat(starts - first, lengths) + np.arange(int(lengths.sum()))]]
    sizes = np.add.reduceat(x > 0, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
    return x[x > 0].astype(np.int32), sizes


def _subsequences(x, sizes):
    """(code, word, weight) arrays of all gapped subsequences, one set for each pair of steps."""
    word = np.repeat(np.arange(len(sizes)), sizes)
    for a, b in GAPS:
        n = len(x) - a - b
        if n <= 0:
            continue
        same = word[:n] == word[a + b:]
        code = (x[:n] * SYMBOLS + x[a:a + n]) * SYMBOLS + x[a + b:]
        yield code[same], word[:n][same], DECAY ** (a + b - 2)


def _profile(texts: list[str]) -> np.ndarray:
    """Normalised subsequence vectors of a few words, one row for each."""
    out = np.zeros((len(texts), SYMBOLS ** 3), np.float32)
    for i, text in enumerate(texts):
        x = _SYMBOL[np.frombuffer(text.encode(), np.uint8)]
        x = x[x > 0].astype(np.int32)
        for code, _, weight in _subsequences(x, np.array([len(x)])):
            np.add.at(out[i], code, weight)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _upper_bound(x, sizes, profile, together):
    """The most that any landmark can share with each word, from the largest weights
    of ``together`` landmarks at a time."""
    tops = np.stack([profile[i:i + together].max(0) for i in range(0, len(profile), together)])
    bound = np.zeros((len(tops), len(sizes)))
    for code, word, weight in _subsequences(x, sizes):
        for top, total in zip(tops, bound, strict=True):
            total += np.bincount(word, top[code] * weight, len(sizes))
    return bound.max(0)


def _spelled_out(data, offsets):
    """The bytes of the texts with the spaces between single letters turned into signs, so that
    a word written letter by letter is one word."""
    letter = np.concatenate([[False], ~SPACE[data], [False]])
    before, after = letter[:-2].copy(), letter[2:].copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = False  # texts lie side by side
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    single = np.concatenate([[False], letter[1:-1] & ~before & ~after, [False]])
    return np.where(~letter[1:-1] & single[:-2] & single[2:], ord("."), data).astype(np.uint8)


def closeness(data: np.ndarray, offsets: np.ndarray, profile: np.ndarray) -> np.ndarray:
    """For every text and landmark: the kernel value of the text's closest word."""
    out = np.zeros((len(offsets) - 1, len(profile)), np.float32)
    data = _spelled_out(data, offsets)
    starts, lengths = word_bounds(data, offsets)
    if not len(starts) or not len(profile):
        return out
    hashes = word_hashes(data, starts, lengths)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    x, sizes = _letters(data, starts[first], lengths[first])
    norm = np.sqrt(1e-9 + sum(np.maximum(sizes - a - b, 0) * DECAY ** (2 * (a + b - 2)) for a, b in GAPS))
    # Exact values are worth computing only for words that some landmark may be near.
    near = np.ones(len(first), bool)
    for together in (len(profile), 12):
        near[near] = _upper_bound(x[np.repeat(near, sizes)], sizes[near], profile, together) >= FLOOR * norm[near]
    kept = np.flatnonzero(near)
    if not len(kept):
        return out
    place = np.full(len(first), -1)
    place[kept] = np.arange(len(kept))
    values = np.zeros((len(kept), len(profile)), np.float32)
    table, held = np.ascontiguousarray(profile.T), profile.any(0)
    for code, word, weight in _subsequences(x[np.repeat(near, sizes)], sizes[near]):
        shared = held[code]  # what no landmark holds adds nothing
        code, word = code[shared], word[shared]
        if len(code):
            edges = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            for part in np.array_split(np.arange(len(edges)), len(code) // 50_000 + 1):
                if len(part):
                    a, b = edges[part[0]], edges[part[-1] + 1] if part[-1] + 1 < len(edges) else len(code)
                    values[word[edges[part]]] += weight * np.add.reduceat(table[code[a:b]], edges[part] - a, axis=0)
    values /= norm[kept][:, None]
    used = np.flatnonzero(near[which])
    text = np.searchsorted(offsets, starts[used], "right") - 1
    order = np.unique(text * len(kept) + place[which[used]])
    text, word = order // len(kept), order % len(kept)
    edges = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    for a, b in zip(edges, np.append(edges[1:], len(text)), strict=True):
        out[text[a]] = values[word[a:b]].max(0)
    return np.where(out < FLOOR, 0, out)


def _words_once(batches):
    """Every different word of a text, lower-cased, with the text's label."""
    for rows in batches:
        for text, toxic in zip(rows.column("text").to_pylist(), rows.column("toxic").to_pylist(), strict=True):
            found = sorted({w.strip(".,;:!?\"'()") for w in (text or "").lower().split()} - {""})
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())], ["word", "toxic"])


def choose_landmarks(sample: DataFrame, most: int = 96, apart: float = 0.85) -> list[str]:
    """Words that stand in many toxic texts and hardly in others, no two nearly alike."""
    counts = sample.select("text", "toxic").mapInArrow(_words_once, "word string, toxic int").where(
        "length(word) between 3 and 40").groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    typical = [r.word for r in counts.where("t >= 3 and t > 5 * c").orderBy(
        F.desc(F.col("t") - 5 * F.col("c")), "word").limit(6 * most).collect()]
    profile, chosen = _profile(typical), []
    for i in range(len(typical)):
        if len(chosen) < most and (not chosen or (profile[chosen] @ profile[i]).max() < apart):
            chosen.append(i)
    return sorted(typical[i] for i in chosen)  # neighbours are alike, which keeps their common bound low


def _fit_machine(x, y, importance, penalty=1e-3, steps=2000):
    """Squared-hinge support vector machine by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    importance = importance / importance.sum()
    w = v = np.zeros(x.shape[1])
    rate = 1 / (2 * np.linalg.norm((x * np.sqrt(importance)[:, None]), 2) ** 2 + penalty)
    for k in range(steps):
        short = np.maximum(0, 1 - y * (x @ v))
        new = v - rate * (penalty * np.append(v[:-1], 0) - 2 * x.T @ (importance * y * short))
        w, v = new, new + k / (k + 3) * (new - w)
    return w


def _fit_sigmoid(margin, y, importance, steps=100):
    """Slope and offset that turn margins into probabilities (Newton steps)."""
    x, w = np.stack([margin, np.ones_like(margin)], 1), np.array([1.0, 0.0])
    target = np.where(y > 0, 0.98, 0.02)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = x.T @ (x * (importance * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        w = w - np.clip(np.linalg.solve(h, x.T @ (importance * (p - target)) + 1e-3 * w), -2, 2)
    return w


def train(docs: DataFrame, labels: DataFrame, max_samples: int = 8000) -> dict:
    """Fit on documents that ``labels`` (doc_id, toxic 0 or 1) covers.

    About ``max_samples`` of them are used, half of them toxic if there are so
    many, whole texts each; weights restore the real shares.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    totals = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for toxic, n in totals.items():
        share = F.when(F.col("toxic") == toxic, max_samples / 2 / n).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))
    # At most about max_samples ids, so the texts stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    landmarks = choose_landmarks(sample)
    profile = _profile(landmarks)
    shared = docs.sparkSession.sparkContext.broadcast(profile)

    def describe(batches):
        for rows, data, offsets in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), rows.column("toxic"), pa.array(
                closeness(data, offsets, shared.value).tolist(), pa.list_(pa.float32()))], ["doc_id", "toxic", "x"])

    rows = sample.mapInArrow(describe, "doc_id bigint, toxic int, x array<float>").toPandas().sort_values("doc_id")
    values, vectors = np.linalg.eigh(profile @ profile.T) if landmarks else (np.ones(0), np.zeros((0, 0)))
    spread = vectors / np.sqrt(np.maximum(values, 0.05))
    y = np.where(rows.toxic.to_numpy(int) == 1, 1.0, -1.0)
    if len(set(y)) < 2 or not landmarks:
        rate = totals.get(1, 0) / max(1, sum(totals.values()))
        return {"profile": profile, "weights": np.zeros(len(landmarks)), "offset": float(np.log((rate + 1e-6) / (1 - rate + 1e-6)))}
    x = np.stack(rows.x.to_numpy()).astype(float) @ spread
    importance = np.where(y > 0, totals[1] / (y > 0).sum(), totals[0] / (y < 0).sum())
    w = _fit_machine(x, y, importance)
    slope, offset = _fit_sigmoid(x @ w[:-1] + w[-1], y, importance)
    return {"profile": profile, "weights": spread @ w[:-1] * slope, "offset": float(w[-1] * slope + offset)}


def rate_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Per document: doc_id and ``score``, the probability that it is toxic.

    A null or blank text gets the score of a text unlike every landmark.  Rows are
    scored one by one, also those that repeat a doc_id.
    """
    # At most 96 landmarks of 128 KB each.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        m = shared.value
        for rows, data, offsets in text_slices(batches):
            margin = closeness(data, offsets, m["profile"]) @ m["weights"] + m["offset"]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(
                1 / (1 + np.exp(-np.clip(margin, -30, 30))), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
