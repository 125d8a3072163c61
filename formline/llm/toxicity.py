"""Toxicity by a string-kernel support vector machine with Nyström landmarks.

The kernel compares words by the subsequences of three letters that they share,
gaps allowed at a price, so an insult is recognised with characters inserted,
left out or replaced by look-alikes. Landmark words span the space in which the
machine is trained. Its training sentences carry only the label of their text: in
a toxic text the word that scores highest stands for it, in a clean text no word
may score high, and both are settled in a few rounds.

The trained function is linear in the subsequences, so it is kept as one table
of their weights, and a word is scored without comparing it to any landmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Letters of a subsequence, the widest stretch they may lie in, and the price of a gap.
LETTERS, STRETCH, GAP = 3, 6, 0.6
#: Longer words are compared in windows.
LONGEST = 40
#: Widths and steps of the windows: wide ones for insults with gaps, narrow ones in which a plain insult stands out.
WINDOWS = ((LONGEST, LONGEST // 2), (10, 2))
#: Landmark words.
LANDMARKS = 600
#: Labelled texts of each label that are learned from, and the longest such text.
SAMPLE, SAMPLE_CHARS = 2000, 20_000
#: Rounds in which the words that stand for toxic texts are settled.
ROUNDS = 4
#: Words with scores that a worker keeps before it starts afresh.
KNOWN_WORDS = 1 << 18

SYMBOLS = 64
_SPELLED_OUT = re.compile(r"(?<!\S)\w(?:[ .*_-]\w){2,}(?!\S)")
_JOINT = re.compile(r"[\W_]+")
_LOOK_ALIKE = str.maketrans("013457@$", "oieastas")


def words_of(text: str) -> list[str]:
    """Lower-case words; one spelled letter by letter counts as one, and a long one as its parts and windows."""
    words = []
    for word in _SPELLED_OUT.sub(lambda m: m[0][::2], text).lower().split():
        if len(word) <= LONGEST:
            words.append(word)
        else:
            words += [part for part in _JOINT.split(word) if 0 < len(part) <= LONGEST]
            words += [word[i : i + width] for width, step in WINDOWS for i in range(0, len(word) - width + step, step)]
    return words


def _symbols(words: Sequence[str]) -> np.ndarray:
    """Words of one length as numbers below SYMBOLS, with a mark at both ends."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(words), -1)
    letters = np.where((codes >= 97) & (codes < 123), codes - 95, 28 + codes % 36)
    return np.pad(letters, ((0, 0), (1, 1)), constant_values=1).astype(np.int32)


def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all subsequences in a word of this length, and their weights with norm 1."""
    inner = [(0, *rest) for rest in combinations(range(1, STRETCH), LETTERS - 1)]
    places = np.array([[start + i for i in step] for start in range(length) for step in inner if start + step[-1] < length])
    weights = GAP ** (places[:, -1] - places[:, 0] - LETTERS + 1.0)
    return places, weights / np.linalg.norm(weights)


def subsequences(words: Sequence[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """For the words of each length: which they are, their subsequences as numbers, and the weights."""
    trimmed = [_trim(w) for w in words]
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(trimmed):
        by_length.setdefault(len(word), []).append(i)
    for length, some in by_length.items():
        places, weights = _places(length + 2)
        for start in range(0, len(some), 1024):
            part = some[start : start + 1024]
            symbols = _symbols([trimmed[i] for i in part])
            keys = np.zeros((len(part), len(places)), dtype=np.int32)
            for letter in range(LETTERS):
                keys = keys * SYMBOLS + symbols[:, places[:, letter]]
            yield part, keys, weights


def _trim(word: str) -> str:
    return word.strip(".,;:!?\"'()[]|").translate(_LOOK_ALIKE) or "."


@dataclass
class ToxicityModel:
    """Weights of subsequences, and how a text's word scores become its probability."""

    table: np.ndarray
    bias: float
    scale: np.ndarray

    def __post_init__(self):
        self._known: dict[str, float] = {}

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """Margin of each word: above 0 it counts as an insult."""
        out = np.zeros(len(words))
        for part, keys, weights in subsequences(words):
            out[part] = self.table[keys] @ weights
        return out + self.bias

    def evidence(self, texts: Sequence[str]) -> np.ndarray:
        """Per text: 1, its highest word score, and its next highest different words' score."""
        words = [list(dict.fromkeys(words_of(t))) for t in texts]
        known = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = [w for w in dict.fromkeys(w for text in words for w in text) if w not in known]
        known.update(zip(new, self.word_scores(new).tolist(), strict=True))
        return _top_scores(np.fromiter(map(known.__getitem__, text), dtype=float, count=len(text)) for text in words)

    def probability(self, texts: Sequence[str]) -> np.ndarray:
        """Probability of each text to be toxic."""
        return 1 / (1 + np.exp(-self.evidence(texts) @ self.scale))


def _top_scores(texts: Iterable[np.ndarray]) -> np.ndarray:
    rows = []
    for scores in texts:
        top = np.sort(scores)[-2:][::-1]
        rows.append([1.0, *np.clip(top, -2, 2), *[-2.0] * (2 - len(top))])
    return np.array(rows).reshape(-1, 3)


def _machine(features: np.ndarray, labels: np.ndarray, costs: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps over parts of the rows."""
    weights = np.zeros(features.shape[1])
    for _ in range(12):
        inside = np.flatnonzero(labels * (features @ weights) < 1)
        square, pull = ridge * np.eye(len(weights)), np.zeros(len(weights))
        for start in range(0, len(inside), 2048):
            some = inside[start : start + 2048]
            rows = features[some].astype(np.float64)
            square += (rows.T * costs[some]) @ rows
            pull += rows.T @ (labels[some] * costs[some])
        settled = np.linalg.solve(square, pull)
        if np.allclose(settled, weights, atol=1e-6):
            break
        weights = settled
    return weights


def _landmark_vectors(words: Sequence[str], column: np.ndarray, size: int) -> np.ndarray:
    """Subsequence vectors of words, over the subsequences that have a column."""
    out = np.zeros((len(words), size + 1), dtype=np.float32)
    for part, keys, weights in subsequences(words):
        np.add.at(out, (np.array(part)[:, None], column[keys]), weights.astype(np.float32))
    return out[:, :size]


def _features(words: Sequence[str], column: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Nyström features of words, and a last one that is always 1."""
    out = np.ones((len(words), onto.shape[1] + 1), dtype=np.float32)
    for i in range(0, len(words), 256):
        out[i : i + 256, :-1] = _landmark_vectors(words[i : i + 256], column, len(onto)) @ onto
    return out


def trained(texts: Iterable[str], toxic: Sequence[int]) -> ToxicityModel:
    """Learn from texts with labels 0 and 1. With one label only, every text gets that one."""
    labels = np.asarray(toxic, dtype=bool)
    if not labels.any() or labels.all():
        return ToxicityModel(np.zeros(SYMBOLS**LETTERS), -1.0, np.array([8.0 if labels.any() else -8.0, 0.0, 0.0]))
    numbers: dict[str, int] = {}
    spoken = [np.array([numbers.setdefault(w, len(numbers)) for w in dict.fromkeys(words_of(t))], dtype=np.int32) for t in texts]
    vocabulary = list(numbers)
    del numbers
    seen = [np.bincount(np.concatenate([w for w, y in zip(spoken, labels, strict=True) if y == side]), minlength=len(vocabulary)) for side in (0, 1)]
    lean = np.log((seen[1] + 0.1) / (seen[0] * labels.mean() / (1 - labels.mean()) + 0.5))

    clean = np.random.default_rng(2).permutation(np.flatnonzero(seen[0]))[:20_000]
    suspects = np.argsort(-lean, kind="stable")[: LANDMARKS // 2]
    landmarks = [vocabulary[i] for i in (*suspects, *clean[: LANDMARKS // 2])]
    used = np.unique(np.concatenate([k.ravel() for _, k, _ in subsequences(landmarks)]))
    column = np.full(SYMBOLS**LETTERS, len(used), dtype=np.int32)
    column[used] = np.arange(len(used))
    spanned = _landmark_vectors(landmarks, column, len(used))
    values, vectors = np.linalg.eigh((spanned @ spanned.T).astype(np.float64))
    kept = values > 1e-3
    onto = spanned.T @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)  # from subsequences to Nyström features

    score, hard = lean, clean
    for _ in range(ROUNDS):
        witnesses = [w[score[w].argmax()] for w, y in zip(spoken, labels, strict=True) if y and len(w)]
        standing, times = np.unique(witnesses, return_counts=True)
        features = _features([vocabulary[i] for i in (*standing, *hard)], column, onto)
        sides = np.concatenate((np.ones(len(standing)), -np.ones(len(hard))))
        weights = _machine(features, sides, np.sqrt(np.concatenate((times, seen[0][hard]))))
        table = np.zeros(SYMBOLS**LETTERS)
        table[used] = onto @ weights[:-1]
        model = ToxicityModel(table, float(weights[-1]), np.zeros(3))
        margins = model.word_scores(vocabulary)
        # Words seen mostly in toxic texts are preferred among those that score alike.
        score = margins + 0.05 * lean
        worst = np.argsort(-margins, kind="stable")
        hard = np.unique(np.concatenate((clean, worst[seen[0][worst] > 0][:5000])))

    evidence = _top_scores(margins[w] for w in spoken)
    for _ in range(30):  # logistic regression by Newton steps
        p = 1 / (1 + np.exp(-evidence @ model.scale))
        curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3)
        model.scale = model.scale + np.linalg.solve(curve, evidence.T @ (labels - p) - 0.1 * model.scale)
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> DataFrame:
    """Up to ``limit`` texts of each label, chosen by a hash of their ids; overlong texts are left out."""
    order = F.xxhash64("id")
    sides = [labels.where(F.col("toxic") == side).select("id", "toxic").distinct().orderBy(order, "id").limit(limit) for side in (0, 1)]
    chosen = documents.where(F.char_length("text") <= SAMPLE_CHARS).join(F.broadcast(sides[0].unionByName(sides[1])), "id")
    return chosen.select("id", "text", "toxic")


def trained_on(sample: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample in one task; the driver only receives the model."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = pd.concat([pd.DataFrame({"id": [], "text": [], "toxic": []}), *batches]).sort_values(["id", "text"], kind="stable")
        model = trained(texts["text"], texts["toxic"].astype(int))
        yield pd.DataFrame({"table": [model.table.tobytes()], "bias": [model.bias], "scale": [model.scale.tolist()]})

    row = sample.repartition(1).mapInPandas(learn, "table binary, bias double, scale array<double>").first()
    return ToxicityModel(np.frombuffer(row["table"]), row["bias"], np.array(row["scale"]))


def with_toxicity(texts: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, 0 to 1, to every row; null texts count as empty, which are hardly toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = (batch.iloc[i : i + 256].fillna("") for i in range(0, len(batch), 256))
            yield pd.Series(np.concatenate([model.probability(part) for part in parts]) if len(batch) else [], dtype="float64")

    return texts.withColumn("toxicity", score(F.col(text)))


def held_out(key: str) -> Column:
    """Whether a row is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from the labelled documents that are not held out."""
    named = labels.select(F.col("doc_id").alias("id"), "toxic").where(~held_out("id"))
    return trained_on(labelled_sample(documents.select(F.col("doc_id").alias("id"), "text"), named))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from its labelled part."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = document_model(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
