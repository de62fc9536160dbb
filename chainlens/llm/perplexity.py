"""Quality rules: counting rules, then language-specific perplexity bands.

Every language has a modified Kneser-Ney model of its own, over sequences of
ORDER bytes of the texts as they are: no characters are folded together, so
all alphabets count.  Spark counts the sequences over every document; the
smoothed log-probabilities are kept in arrays sorted by the sequences' hashes
and looked up by binary search.  A text must not vouch for itself, so each
sequence counts less by what one of its texts adds to it, and one that a single
text has counts as unseen.

A document fails the counting rules when it has fewer than 50 words or when
over half its words lie in three-word windows that recur in it.  Of the rest,
those stay whose perplexity per word lies inside their language's band: the
median of its logarithm plus or minus a multiple of the median deviation, over
all texts of the language.  Copies of a text count once there, so a much
repeated text does not narrow the band.

A missing text counts as empty and fails; a missing language counts as an
empty one, which has a model and a band like any other.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import load_table
from .corpus import add_text_columns, encoded, written

ALPHABET = 257  # the bytes, and 0 for the place before a text
ORDER = 5
TEXTS_AT_ONCE = 1 << 10  # whose sequences are counted together, unless they are long
BYTES_AT_ONCE = 1 << 21
HELD = 1 << 21  # different sequences that a task holds before it passes their counts on
LEAST_WORDS = 50
SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
BAND = 6.0  # median deviations on either side of the median
LEAST_BAND = 0.12  # in natural logarithms of the perplexity
PARTS = 64  # groups that the documents of one language are split into

RULE_FIELDS = tuple(
    T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
)


def repeated_words(words: list) -> int:
    """Words that lie in three-word windows found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = set(windows)
    if len(counts) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    text, data = text or "", encoded(text)
    words = data.split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(text.count(s) for s in SPACES),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def sequence_parts(text: str | None) -> Iterator[np.ndarray]:
    """The number of the sequence of ORDER bytes that ends at each byte, for so many bytes at once."""
    data = encoded(text)
    padded = np.zeros(len(data) + ORDER - 1, np.int16)
    padded[ORDER - 1 :] = np.frombuffer(data, np.uint8)
    padded[ORDER - 1 :] += 1
    for start in range(0, len(data), BYTES_AT_ONCE):
        part = padded[start : start + BYTES_AT_ONCE + ORDER - 1].astype(np.int64)
        size = len(part) - ORDER + 1
        number = part[:size]
        for k in range(1, ORDER):
            number = number * ALPHABET + part[k : k + size]
        yield number


def sequences(text: str | None) -> np.ndarray:
    """The numbers of a whole text's sequences."""
    return np.concatenate([np.zeros(0, np.int64), *sequence_parts(text)])


def hashed(numbers: np.ndarray) -> np.ndarray:
    """Hashes of sequence numbers; different numbers have different hashes."""
    value = numbers.astype(np.uint64)
    with np.errstate(over="ignore"):
        value *= np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
    return value


def count_sequences(texts: list[np.ndarray]) -> np.ndarray:
    """Rows of sequence, times it occurs, and texts that have it; takes up to TEXTS_AT_ONCE texts."""
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    pairs, times = np.unique(np.concatenate(texts) * TEXTS_AT_ONCE + owner, return_counts=True)
    return added(np.stack([pairs // TEXTS_AT_ONCE, times, np.ones_like(times)]))


def added(counts: np.ndarray) -> np.ndarray:
    """One column for each sequence, given columns in order of their sequence."""
    first = np.flatnonzero(np.diff(counts[0], prepend=-1))
    return np.vstack([counts[0][first], np.add.reduceat(counts[1:], first, axis=1)])


def merged(parts: list[np.ndarray]) -> np.ndarray:
    """Counts of the same sequences added up."""
    counts = np.concatenate(parts, axis=1)
    return added(counts[:, np.argsort(counts[0], kind="stable")])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of sequences by language, added up within the task as far as they can be held."""
    waiting: dict[str, list[np.ndarray]] = {}  # sequences of texts by language
    held: dict[str, np.ndarray] = {}  # counts by language

    def hold(language: str, counts: np.ndarray) -> None:
        held[language] = merged([held[language], counts]) if language in held else counts

    def count_waiting() -> None:
        for language, texts in waiting.items():
            hold(language, count_sequences(texts))
        waiting.clear()

    def pass_on() -> Iterator[pa.RecordBatch]:
        for language, counts in held.items():
            columns = [pa.repeat(pa.scalar(language, pa.string()), counts.shape[1]), *map(pa.array, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["language", "sequence", "n", "texts"])
        held.clear()

    size = 0
    for batch in batches:
        for language, text in zip(*((x.as_py() for x in c) for c in batch.columns)):
            parts = sequence_parts(text)
            first = next(parts, None)
            if first is None:
                continue
            if len(first) < BYTES_AT_ONCE:
                waiting.setdefault(language, []).append(first)
                size += len(first)
            else:
                whole = count_sequences([first])
                for part in parts:
                    whole = merged([whole, count_sequences([part])])
                whole[2] = 1  # all parts are one text
                hold(language, whole)
            if size >= BYTES_AT_ONCE or len(waiting.get(language, ())) == TEXTS_AT_ONCE:
                count_waiting()
                size = 0
            if sum(c.shape[1] for c in held.values()) > HELD:
                yield from pass_on()
    count_waiting()
    yield from pass_on()


class SequenceModel:
    """Interpolated modified Kneser-Ney probabilities in arrays sorted by the hashes of the sequences."""

    def __init__(self, numbers: np.ndarray, counts: np.ndarray) -> None:
        levels = [(numbers.astype(np.int64), counts.astype(np.int64))]
        for n in range(ORDER - 1, 0, -1):  # a shorter sequence counts the symbols seen before it
            levels.append(np.unique(levels[-1][0] % ALPHABET**n, return_counts=True))
        self.levels: list[tuple[np.ndarray, ...]] = []
        shorter, probability = np.zeros(1, np.int64), np.array([1 / ALPHABET])
        for n, (keys, c) in enumerate(reversed(levels), 1):
            context, place = np.unique(keys // ALPHABET, return_inverse=True)
            of = [max(1, int((c == k).sum())) for k in (1, 2, 3, 4)]
            y = of[0] / (of[0] + 2 * of[1])
            off = np.array([0.0, *(min(max(k - (k + 1) * y * of[k] / of[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))])
            taken = off[np.minimum(c, 3)]
            sums = np.bincount(place, c, len(context))
            rest = np.bincount(place, taken, len(context)) / np.maximum(sums, 1)
            lower = probability[np.searchsorted(shorter, keys % ALPHABET ** (n - 1))]
            probability, shorter = (c - taken) / sums[place] + rest[place] * lower, keys
            level: list[np.ndarray] = []
            for numbers, values in ((keys, probability), (context, rest)):
                hashes = hashed(numbers)
                order = np.argsort(hashes)
                level += hashes[order], np.log(values[order]).astype(np.float32)
            self.levels.insert(0, tuple(level))

    @classmethod
    def of(cls, levels: list[tuple[np.ndarray, ...]]) -> SequenceModel:
        """The model with these arrays; without any, all bytes are equally likely."""
        model = cls.__new__(cls)
        model.levels = levels
        return model

    def log_probabilities(self, numbers: np.ndarray) -> np.ndarray:
        """Of each sequence's last symbol after the others; unseen ones back off to shorter contexts."""
        result = np.zeros(len(numbers), np.float32)
        left = np.arange(len(numbers))
        for n, (keys, logs, context, rest) in zip(range(ORDER, 0, -1), self.levels):
            if n < ORDER:
                numbers = numbers % ALPHABET**n
            wanted = hashed(numbers)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[at] == wanted
            result[left[hit]] += logs[at[hit]]
            left, numbers = left[~hit], numbers[~hit]
            if not len(left):
                return result
            wanted = hashed(numbers // ALPHABET)
            at = np.minimum(np.searchsorted(context, wanted), len(context) - 1)
            result[left] += np.where(context[at] == wanted, rest[at], 0)
        result[left] -= math.log(ALPHABET)
        return result

    def surprise(self, text: str | None) -> float:
        """Minus the natural logarithm of a whole text's probability."""
        return -sum(float(self.log_probabilities(numbers).sum(dtype=float)) for numbers in sequence_parts(text))


def language_column() -> Column:
    return F.coalesce("lang", F.lit("")).alias("language")


def fit(documents: DataFrame) -> dict[str, SequenceModel]:
    """A model for each language, from the sequences of every document.

    The driver holds the different sequences of ORDER bytes that texts share, not the texts' own.
    """
    counts = (
        documents.select(language_column(), "text")
        .mapInArrow(_count, "language string, sequence long, n long, texts long")
        .groupBy("language", "sequence")
        .agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    )
    # Less what one of its texts adds on average: the count that a text having the sequence finds in the others.
    others = (F.col("n") - F.ceil(F.col("n") / F.col("texts"))).alias("n")
    table = counts.select("language", "sequence", others).filter("n > 0").toArrow()
    languages = table["language"].combine_chunks().dictionary_encode()
    of, numbers, n = languages.indices.to_numpy(), table["sequence"].to_numpy(), table["n"].to_numpy()
    models = {}
    for i, language in enumerate(languages.dictionary.to_pylist()):
        rows = np.flatnonzero(of == i)
        rows = rows[np.argsort(numbers[rows])]
        models[language] = SequenceModel(numbers[rows], n[rows])
    return models


def join_language(rows: DataFrame, facts: DataFrame, part: Column) -> DataFrame:
    """Join rows with the one row of `facts` for their `language`, if any.

    `part` numbers the rows; each language is split by it into PARTS groups,
    with a copy of the language's facts for each, as one language may hold most rows.
    """
    copies = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("_part", F.pmod(part, F.lit(PARTS)).cast("int")).join(copies, ["language", "_part"], "left").drop("_part")


def judge(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the rule counts, `perplexity`, `base_failed` and `kept` to each document."""
    shared = documents.sparkSession.sparkContext.broadcast({k: m.levels for k, m in fit(documents).items()})

    def prepare():
        models = {language: SequenceModel.of(levels) for language, levels in shared.value.items()}
        unknown = SequenceModel.of([])

        def compute(texts, languages):
            counts = [rule_counts(t) for t in texts]
            levels = [models.get(x or "", unknown).surprise(t) / max(c[0], 1) for t, x, c in zip(texts, languages, counts)]
            return [*zip(*counts), levels]

        return compute

    fields = [*RULE_FIELDS, T.StructField("perplexity", T.DoubleType())]  # its logarithm up to the result, as it can be very large
    new = {*(f.name for f in fields), "base_failed", "kept"}
    columns = [c for c in (documents.columns if keep is None else keep) if c not in new]
    scored = add_text_columns(documents, fields, prepare, keep=list(dict.fromkeys([*columns, "lang"])), beside=["lang"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = written(scored.withColumn("base_failed", failed), "perplexity")
    # Few rows: a language's distinct levels come down to its median and the median deviation.
    texts = scored.filter(~F.col("base_failed")).select(language_column(), F.col("perplexity").alias("level")).distinct()
    middle = texts.groupBy("language").agg(F.percentile_approx("level", 0.5, 10_000).alias("middle"))
    away = F.percentile_approx(F.abs(F.col("level") - F.col("middle")), 0.5, 10_000)
    bands = join_language(texts, middle, F.xxhash64("level")).groupBy("language", "middle").agg(F.greatest(BAND * away, F.lit(LEAST_BAND)).alias("width"))
    row = F.struct(*scored.columns).alias("row")
    judged = join_language(scored.select(row, language_column()), bands, F.monotonically_increasing_id())
    inside = F.abs(F.col("row.perplexity") - F.col("middle")) <= F.col("width")
    kept = ~F.col("row.base_failed") & F.coalesce(inside, F.lit(True))
    found = (F.col("row")[c].alias(c) for c in [*columns, *(f.name for f in RULE_FIELDS)])
    return judged.select(*found, F.exp("row.perplexity").alias("perplexity"), F.col("row.base_failed").alias("base_failed"), kept.alias("kept"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, perplexity and verdict of every document."""
    return judge(load_table(spark, tables_dir, "documents"), keep=["doc_id"])
