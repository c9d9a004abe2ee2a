"""Language of code-switched text by a linear-chain conditional random field.

Every word gets a language. Its evidence comes from its byte trigrams, its first
and last three bytes, and a lexicon of words seen in training; learned
transitions say how readily a text changes language between words. Training
sequences are spliced from texts of different languages, so that switches are
learned although only whole texts are labelled. Forward-backward gives each
word's probabilities, and a text's language is the one with the largest mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.frames import add_columns, table
from kirana.llm.words import LETTERS_AND_DIGITS, Words, word_blocks

#: Labelled texts of each language that training reads, sampled by hash, and
#: the longest text among them.
TEXTS_PER_LANGUAGE = 400
LONGEST_TRAINING_TEXT = 40_000
TRIGRAMS, AFFIXES, LEXICON = 1 << 16, 1 << 15, 1 << 18
BLOCK_BYTES = 6 << 20
UNKNOWN = "und"


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word number, feature) pairs: trigrams, then prefixes, then suffixes."""
    count = np.maximum(words.end - words.start - 2, 0)
    word = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(word)) + np.repeat(words.start - np.cumsum(count) + count, count)
    data = words.data.astype(np.uint32)
    trigram = (data[at] << 16 | data[at + 1] << 8 | data[at + 2]) * np.uint32(2654435761) >> np.uint32(16)
    prefix = words.spans(words.start, np.minimum(words.start + 3, words.end)) % np.uint64(AFFIXES)
    suffix = words.spans(np.maximum(words.start, words.end - 3), words.end) % np.uint64(AFFIXES)
    all_words = np.arange(len(count))
    return (np.concatenate([word, all_words, all_words]),
            np.concatenate([trigram.astype(np.int64), prefix.astype(np.int64) + TRIGRAMS, suffix.astype(np.int64) + TRIGRAMS + AFFIXES]))


@dataclass
class Field:
    """The learned model; arrays have one column per language."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray  # log odds of known words, 0 for others
    trust: float  # weight of the lexicon
    transitions: np.ndarray  # log scores, from row to column

    def evidence(self, words: Words) -> np.ndarray:
        word, feature = word_features(words)
        n = len(words.start)
        own = np.stack([np.bincount(word, self.weights[feature, i], n) for i in range(len(self.languages))], axis=1)
        return own + self.trust * self.lexicon[(words.hash % np.uint64(LEXICON)).astype(np.int64)]

    def languages_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Best language and its mean probability for each row of a block."""
        chance = forward_backward(self.evidence(words), self.transitions, words.first)[0]
        sums = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)])
        mean = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(words.counts, 1)[:, None]
        return mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)


def forward_backward(evidence: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected transitions in all.

    All sequences advance together, longest first, so that those still running
    are always the leading ones.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, running = first[:-1][order], np.searchsorted(np.sort(-length), -np.arange(length.max(initial=0)), side="left")
    move = np.exp(transitions)
    local = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    ahead, behind = np.empty_like(local), np.ones_like(local)
    expected = np.zeros_like(move)
    for step, n in enumerate(running):
        at = begin[:n] + step
        value = local[at] if step == 0 else (ahead[at - 1] @ move) * local[at]
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    for step in range(len(running) - 2, -1, -1):
        at = begin[:running[step + 1]] + step
        after = local[at + 1] * behind[at + 1]
        value = after @ move.T
        scale = value.sum(axis=1, keepdims=True)
        behind[at] = value / scale
        joint = (ahead[at] * value).sum(axis=1, keepdims=True)
        expected += move * ((ahead[at] / joint).T @ after)
    chance = ahead * behind
    return chance / chance.sum(axis=1, keepdims=True), expected


def build_lexicon(words: Words, label: np.ndarray, languages: int) -> np.ndarray:
    """Log odds of each language for words seen at least three times."""
    place = (words.hash % np.uint64(LEXICON)).astype(np.int64)
    counts = np.stack([np.bincount(place[label == i], minlength=LEXICON) for i in range(languages)], axis=1)
    odds = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * LEXICON))
    odds -= odds.mean(axis=1, keepdims=True)
    odds[counts.sum(axis=1) < 3] = 0
    return odds


def splice(draw, first: np.ndarray, of_language: list[np.ndarray], sequences: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of training sequences made of spans from random texts, and
    the sequences' edges. Languages are drawn evenly."""
    parts, edges = [], [0]
    for _ in range(sequences):
        total = 0
        for _ in range(draw.integers(1, 4)):
            row = draw.choice(of_language[draw.integers(len(of_language))])
            size = min(int(draw.integers(4, 60)), first[row + 1] - first[row])
            start = draw.integers(first[row], first[row + 1] - size + 1)
            parts.append(np.arange(start, start + size))
            total += size
        edges.append(edges[-1] + total)
    return np.concatenate(parts), np.array(edges)


def fit(texts: list[str], labels: list[str], steps: int = 250, sequences: int = 48, rate: float = 0.03) -> Field | None:
    """Maximise the label likelihood of spliced sequences by Adam."""
    languages = sorted(set(labels))
    if not languages:
        return None
    blocks = list(word_blocks(pa.array(texts), LETTERS_AND_DIGITS, lower=True, limit=1 << 40))
    words = blocks[0][2]
    label = np.repeat([languages.index(x) for x in labels], words.counts)
    row_language = np.array([languages.index(x) for x in labels])
    usable = words.counts > 0
    of_language = [rows for i in range(len(languages)) if len(rows := np.flatnonzero(usable & (row_language == i)))]
    size = len(languages)
    field = Field(languages, np.zeros((TRIGRAMS + 2 * AFFIXES, size)), build_lexicon(words, label, size), 0.3, np.eye(size) * 2)
    if not of_language:
        return field
    word, feature = word_features(words)
    order = np.argsort(word, kind="stable")
    feature, edges = feature[order], np.searchsorted(word[order], np.arange(len(words.start) + 1))
    lexicon = field.lexicon[(words.hash % np.uint64(LEXICON)).astype(np.int64)]
    draw = np.random.default_rng(3)
    moments = [np.zeros_like(field.weights), np.zeros_like(field.weights)]
    for step in range(1, steps + 1):
        chosen, first = splice(draw, words.first, of_language, sequences)
        n = edges[chosen + 1] - edges[chosen]
        row = np.repeat(np.arange(len(chosen)), n)
        used = feature[np.arange(len(row)) + np.repeat(edges[chosen] - np.cumsum(n) + n, n)]
        evidence = np.stack([np.bincount(row, field.weights[used, i], len(chosen)) for i in range(size)], axis=1)
        chance, expected = forward_backward(evidence + field.trust * lexicon[chosen], field.transitions, first)
        truth = label[chosen]
        slope = chance.copy()
        slope[np.arange(len(chosen)), truth] -= 1
        gradient = np.stack([np.bincount(used, slope[row, i], len(field.weights)) for i in range(size)], axis=1) / sequences
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient ** 2 - moments[1])
        field.weights -= rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-6)
        inner = np.setdiff1d(np.arange(1, len(chosen)), first)
        observed = np.bincount(truth[inner - 1] * size + truth[inner], minlength=size * size).reshape(size, size)
        field.transitions += 0.5 * (observed - expected) / len(chosen)
        field.trust = max(0.0, field.trust - 0.1 * (slope * lexicon[chosen]).sum() / len(chosen))
    return field


def train(labelled: DataFrame) -> Field | None:
    """Fit the field on a bounded sample of ``labelled`` (text, lang); rows with a
    null in either are skipped. Further columns, such as an id, tell copies of a
    text apart, so that they are drawn one by one. None if nothing is left."""
    draw = F.pmod(F.xxhash64(*labelled.columns, F.lit(5)), F.lit(1 << 30)).alias("draw")
    usable = labelled.select(F.col("text").cast("string"), "lang", draw).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.octet_length("text") <= LONGEST_TRAINING_TEXT))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, TEXTS_PER_LANGUAGE / n))])
    rows = usable.where(F.col("draw") < share[F.col("lang")] * (1 << 30)).collect()
    rows.sort(key=lambda r: (r["lang"], r["text"]))  # the same model for any partitioning
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_language(docs: DataFrame, field: Field | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole ``text`` alone.

    Null text, text without a letter, and any text where there is no model is
    ``und`` with score 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def compute(batch: pa.RecordBatch) -> list:
        text = batch.column(batch.schema.get_field_index("text")).cast(pa.string())
        best, score = np.zeros(len(text), np.int64), np.zeros(len(text))
        lettered = pa.compute.match_substring_regex(text, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        if shared.value is None:
            return [pa.array([UNKNOWN] * len(text)), pa.array(score)]
        for low, high, words in word_blocks(text, LETTERS_AND_DIGITS, lower=True, limit=BLOCK_BYTES):
            if len(words.start):
                best[low:high], score[low:high] = shared.value.languages_of(words)
        names = np.array([*shared.value.languages, UNKNOWN], object)
        return [pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()), pa.array(np.where(lettered, score, 0.0))]

    return add_columns(docs, "lang_pred string, score double", compute)


def held_out() -> F.Column:
    """One document in five, by id, is never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one in five is held out of training."""
    docs = table(spark, folder, "documents")
    field = train(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return predict_language(docs.select("doc_id", "text", held_out().alias("held_out")), field).select("doc_id", "held_out", "lang_pred", "score")
