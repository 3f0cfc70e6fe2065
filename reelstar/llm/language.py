"""Language identification that also labels mixed-language text.

Each word gets a score in every language from its character trigrams; the
script it is written in narrows the languages first. A Viterbi pass then finds
the most likely sequence of languages where every switch costs a penalty, so a
quoted passage gets its own span and a single odd word does not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.text import slices, with_columns

UNKNOWN = "und"
#: First code points of ranges, in order, with the script that starts there.
SCRIPTS = [
    (0x0, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"), (0x600, "Arabic"),
    (0x900, "Devanagari"), (0x980, "Bengali"), (0xA00, "other Indic"), (0xE00, "Thai"), (0xE80, "other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x2C60, "Latin"), (0x2C80, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB10, "other"), (0x20000, "Han"),
]
_FIRST = [first for first, _ in SCRIPTS]
WORD = re.compile(r"[^\W\d_]+")


def script(character: str) -> str:
    return SCRIPTS[int(np.searchsorted(_FIRST, ord(character), "right")) - 1][1]


def trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + 3] for i in range(len(word))]


@dataclass
class Model:
    languages: list[str]
    grams: dict[str, int]  # trigram -> row of ``scores``; the last row is for all others
    scores: np.ndarray  # log-likelihood of each trigram in each language
    scripts: dict[str, np.ndarray]  # script -> whether each language uses it


def train(labelled: DataFrame, per_language: int = 4_000, seed: int = 7) -> Model:
    """Learn from ``text`` and non-null ``lang``.

    The classifier is fitted on a sample of about ``per_language`` documents of
    each language (all of them where there are fewer), drawn evenly; their
    whole texts count, and all their trigrams. Without labelled text the model
    knows no language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", {lang: min(1.0, per_language / n) for lang, n in sizes.items()}, seed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
        for lang, found in words.items():
            grams: Counter = Counter()
            for word, n in found.items():
                for gram in trigrams(word):
                    grams[gram] += n
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": list(grams), "n": list(grams.values())})

    counted = sample.mapInArrow(count, "lang string, gram string, n long").groupBy("gram").agg(
        F.collect_list(F.struct("lang", "n")).alias("by_lang")
    )
    rows = counted.orderBy("gram").collect()  # those of the sample, which is bounded
    languages = sorted(sizes)
    at = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((len(rows) + 1, len(languages)))
    for i, row in enumerate(rows):
        for lang, n in row["by_lang"]:
            counts[i, at[lang]] += n
    used: dict[str, np.ndarray] = {}
    for i, row in enumerate(rows):
        letter = row["gram"][1]
        used[script(letter)] = used.get(script(letter), 0) + counts[i]
    total = np.maximum(counts.sum(0), 1)
    scores = np.log((counts + 0.5) / (total + 0.5 * len(counts))).astype(np.float32)
    return Model(languages, {r["gram"]: i for i, r in enumerate(rows)}, scores, {s: n >= 0.01 * total for s, n in used.items()})


class WordScores(dict):
    """Word -> row of ``table``: its score in each language, then its letters.
    Starts afresh after ``limit`` words, so that memory stays bounded."""

    def __init__(self, model: Model, limit: int = 400_000):
        super().__init__()
        self.model, self.limit = model, limit
        self.table = np.empty((0, len(model.languages) + 1), np.float32)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def rows(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def score_new(self) -> np.ndarray:
        """Score the words met since the last call; the table of all words."""
        if self.new:
            model, other = self.model, len(self.model.grams)
            grams = np.fromiter((model.grams.get(g, other) for w in self.new for g in trigrams(w)), np.int32)
            starts = np.cumsum([0, *map(len, self.new[:-1])])
            scores = np.add.reduceat(model.scores[grams], starts)
            letters = np.zeros((len(self.new), 1), np.float32)
            for i, word in enumerate(self.new):
                letters[i] = len(word) if word.isalpha() else sum(map(str.isalpha, word))
                fits = model.scripts.get("Latin" if word.isascii() else script(word[0]))
                if fits is not None and fits.any() and not fits.all():
                    scores[i, ~fits] -= 1e4
            self.table = np.vstack([self.table, np.hstack([scores, letters])])
            self.new = []
        return self.table

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
            self.table = self.table[:0]


def viterbi(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word. Texts lie one after another in ``scores``;
    each step advances all texts that are long enough by one word."""
    n, states = scores.shape
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts longer than each step
    best = np.zeros((len(lengths), states), np.float32)
    came = np.empty((n, states), np.int16)
    own = np.arange(states, dtype=np.int16)
    for step in range(longest):
        a = active[step]
        now, at = best[:a], starts[:a] + step
        switch = now.max(1, keepdims=True) - penalty
        came[at] = np.where(now >= switch, own, now.argmax(1)[:, None])
        best[:a] = scores[at] + np.maximum(now, switch)
    labels, state = np.empty(n, np.int16), best.argmax(1).astype(np.int16) if states else np.empty(0, np.int16)
    for step in range(longest - 1, -1, -1):
        a = active[step]
        at = starts[:a] + step
        labels[at] = state[:a]
        state[:a] = came[at, state[:a]]
    return labels


def identify(documents: DataFrame, model: Model, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """``documents`` without the text, with

    - ``lang_pred``: the language with the most letters, of equals the first by
      name; ``und`` if the text is null or has no letter, or the model knows no
      language;
    - ``score``: that language's share of the letters, 0 for ``und``;
    - ``spans``: runs of words in one language (language, first word from 0,
      number of words).

    Rows are kept one for one; input columns named like an added one are replaced.
    """
    added = {"lang_pred": "string", "score": "double", "spans": "array<struct<lang:string,first_word:int,words:int>>"}
    names = [c for c in documents.columns if c not in (text, *added)]
    kept = documents.select(*names, F.col(text).alias("_text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted on

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known, languages = WordScores(model), pa.array([*model.languages, UNKNOWN], pa.string())
        count = len(model.languages)
        for batch in batches:
            for part in slices(batch, "_text", 16_000_000):
                found = [known.rows(WORD.findall(t.lower())) if t and count else np.empty(0, np.int32) for t in part.column("_text").to_pylist()]
                table = known.score_new()
                lengths = np.fromiter(map(len, found), np.int64, len(found))
                starts = np.cumsum(lengths) - lengths
                rows = np.concatenate(found)
                labels = viterbi(table[rows, :-1], starts, lengths, penalty)
                text_of = np.repeat(np.arange(len(found)), lengths)
                letters = np.bincount(text_of * count + labels, table[rows, -1], len(found) * count).reshape(len(found), count)
                total = letters.sum(1)
                best = np.where(total > 0, letters.argmax(1), count) if count else np.zeros(len(found), np.int64)
                share = letters.max(1, initial=0) / np.maximum(total, 1)
                edge = np.ones(len(rows), bool)
                edge[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
                first = np.flatnonzero(edge)
                runs = pa.StructArray.from_arrays(
                    [
                        languages.take(pa.array(labels[first])), pa.array((first - starts[text_of[first]]).astype(np.int32)),
                        pa.array(np.diff([*first, len(rows)]).astype(np.int32)),
                    ],
                    ["lang", "first_word", "words"],
                )
                offsets = np.searchsorted(first, [*starts, len(rows)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.select(names).columns, languages.take(pa.array(best)), pa.array(share, pa.float64()), pa.ListArray.from_arrays(pa.array(offsets), runs)],
                    names=[*names, *added],
                )
                known.trim()

    return kept.mapInArrow(run, with_columns(kept.drop("_text").schema, added))
