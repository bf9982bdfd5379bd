"""Quality filtering by weak supervision.

Rules look at simple measures of a text and vote that it is good (1) or bad
(-1), or abstain (0).  Nobody labels anything: expectation-maximisation over
the counts of vote patterns estimates how often each rule gives each vote on
good and on bad texts, and every text gets the posterior probability that it
is good.  A rule that cries wolf thus loses weight, and one reliable vote can
outweigh several weak ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.llm.words import Slice, find_words, span_codes, text_slices, window_codes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_letters",
    "n_shouts",
    "n_marks",
    "n_symbol_words",
]


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[np.frombuffer(characters, np.uint8)] = True
    return out


_IS_SYMBOL = _table(SYMBOLS)
_IS_UPPER = _table(bytes(range(65, 91)))
_IS_LETTER = _table(bytes([*range(65, 91), *range(97, 123)]))
_IS_SHOUT = _table(b"!?")
_IS_MARK = _table(bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
_BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _per_row(flag: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each span between neighbouring bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flag), bounds))


def _repeated(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of entries whose (row, code) occurs again, and of those that have an earlier equal."""
    order = np.lexsort((code, row))
    same = (row[order][1:] == row[order][:-1]) & (code[order][1:] == code[order][:-1])
    any_, later = np.zeros(len(row), dtype=bool), np.zeros(len(row), dtype=bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def measure(part: Slice) -> dict[str, np.ndarray]:
    """The measures of each text of a slice."""
    raw, bounds = part.raw, part.bounds
    words = find_words(part)
    lengths = _BEGINS_CHARACTER[raw]
    in_words = np.zeros(len(raw) + 1, dtype=np.int8)
    in_words[words.start] += 1
    np.subtract.at(in_words, words.end, 1)
    inside = np.cumsum(in_words[:-1], dtype=np.int8).astype(bool)

    first, code = window_codes(words, 3)
    again, _ = _repeated(words.row[first], code)
    covered = np.zeros(len(words.row), dtype=bool)
    for i in range(3):
        covered[first[again] + i] = True

    breaks = np.union1d(np.flatnonzero(raw == 10) + 1, bounds)
    word_at = np.searchsorted(words.start, breaks)
    line = np.flatnonzero(np.diff(word_at))
    start, end = breaks[line], breaks[line + 1]
    end = end - (raw[end - 1] == 10)
    row = words.row[word_at[line]]
    _, later = _repeated(row, span_codes(raw, start, end))

    symbols = np.flatnonzero(_IS_SYMBOL[raw])
    marked = np.searchsorted(symbols, words.end) > np.searchsorted(symbols, words.start)

    rows = np.arange(part.rows + 1)
    return {
        "n_words": np.diff(words.at),
        "word_chars": _per_row(lengths & inside, bounds),
        "n_symbols": _per_row(_IS_SYMBOL[raw], bounds),
        "n_dup_lines": np.diff(np.searchsorted(row[later], rows)),
        "n_repeat_words": np.diff(np.searchsorted(words.row[covered], rows)),
        "n_lines": np.diff(np.searchsorted(row, rows)),
        "n_upper": _per_row(_IS_UPPER[raw], bounds),
        "n_letters": _per_row(_IS_LETTER[raw], bounds),
        "n_shouts": _per_row(_IS_SHOUT[raw], bounds),
        "n_marks": _per_row(_IS_MARK[raw], bounds),
        "n_symbol_words": np.diff(np.searchsorted(words.row[marked], rows)),
    }


def measures(text: str | Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in MEASURES) + ">")
    def run(texts: pa.Array) -> pa.Array:
        parts = [measure(part) for part in text_slices(texts)]
        columns = [np.concatenate([p[name] for p in parts]).astype(np.int64) if parts else [] for name in MEASURES]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)

    return run(text)


def _vote(value: Column, good_to: float, bad_from: float) -> Column:
    return F.when(value >= bad_from, -1).when(value <= good_to, 1).otherwise(0)


def votes(m: str) -> dict[str, Column]:
    """The rules: each looks at one share or mean of the measures in column ``m``.

    Agreement is what shows a rule to be reliable, so every kind of defect
    has at least two rules that look at it from different sides.
    """
    words, letters = F.greatest(f"{m}.n_words", F.lit(1)), F.greatest(f"{m}.n_letters", F.lit(1))
    length = F.col(f"{m}.word_chars") / words
    return {
        "symbols": _vote(F.col(f"{m}.n_symbols") / words, 0.02, 0.1),
        "symbol_words": _vote(F.col(f"{m}.n_symbol_words") / words, 0.05, 0.2),
        "marks": _vote(F.col(f"{m}.n_marks") / F.greatest(f"{m}.word_chars", F.lit(1)), 0.06, 0.12),
        "repeats": _vote(F.col(f"{m}.n_repeat_words") / words, 0.1, 0.3),
        "lines": _vote(F.col(f"{m}.n_dup_lines") / F.greatest(f"{m}.n_lines", F.lit(1)), 0.2, 0.5),
        "capitals": _vote(F.col(f"{m}.n_upper") / letters, 0.15, 0.4),
        "shouting": _vote(F.col(f"{m}.n_shouts") / words, 0.05, 0.2),
        "word_length": F.when((length < 2) | (length > 15), -1).when(length.between(3, 10), 1).otherwise(0),
    }


@dataclass
class VoteModel:
    """Share of good texts, and by class, rule and vote (-1, 0, 1) the vote's probability."""

    good: float
    table: np.ndarray

    def posterior(self, rules: list[Column]) -> Column:
        """Probability that a text with these votes is good."""
        odds = F.lit(float(np.log(self.good / (1 - self.good))))
        for rule, column in enumerate(rules):
            step = np.log(self.table[1, rule] / self.table[0, rule])
            odds = odds + F.when(column == -1, float(step[0])).when(column == 0, float(step[1])).otherwise(float(step[2]))
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> VoteModel:
    """Estimate a two-class vote model from vote patterns (rows of -1, 0, 1) and how many texts show each.

    A text begins as bad if any rule objects.  A weak prior, one hundredth of
    the texts, says that rules are more often right than wrong; it keeps the
    classes from trading places and every probability above zero.
    """
    n_rules = patterns.shape[1]
    total = max(float(counts.sum()), 1.0)
    prior = np.array([[0.5, 0.3, 0.2], [0.1, 0.3, 0.6]]) * total * 0.01
    chance = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    seen = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good, table = 0.5, np.full((2, n_rules, 3), 1 / 3)
    for _ in range(rounds):
        weight = np.stack([(1 - chance) * counts, chance * counts])
        table = np.einsum("cp,prv->crv", weight, seen) + prior[:, None, :]
        table /= table.sum(axis=2, keepdims=True)
        good = (weight[1].sum() + 0.01 * total) / (total * 1.02)
        odds = np.log(good / (1 - good)) + np.einsum("prv,rv->p", seen, np.log(table[1] / table[0]))
        chance = 1 / (1 + np.exp(-odds))
    return VoteModel(float(good), table)


def with_quality(docs: DataFrame, text_column: str = "text", column: str = "quality", least: float = 0.5) -> DataFrame:
    """Add a struct ``column``: the measures, the votes, ``probability``, ``base_failed`` and ``kept``.

    A text fails outright with fewer than 50 words, or if more than half of
    its words stand in three-word runs that it repeats; otherwise it is kept
    if its probability of being good reaches ``least``.  Null and empty texts
    have zero in every measure and fail.  An input column of the same name is
    replaced; all others, and repeated rows, pass unchanged.
    """
    measured = docs.withColumn(column, measures(text_column))
    rules = votes(column)
    # At most 3 ** rules patterns reach the driver, whatever the number of texts.
    found = measured.select(*[c.alias(name) for name, c in rules.items()]).groupBy(*rules).count().toPandas()
    found = found.sort_values(list(rules))
    model = fit_votes(found[list(rules)].to_numpy().reshape(-1, len(rules)), found["count"].to_numpy())
    m = {name: F.col(f"{column}.{name}") for name in MEASURES}
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    probability = model.posterior(list(rules.values()))
    return measured.withColumn(
        column,
        F.struct(
            *[c.alias(name) for name, c in m.items()],
            F.struct(*[c.alias(name) for name, c in rules.items()]).alias("votes"),
            probability.alias("probability"),
            failed.alias("base_failed"),
            (~failed & (probability >= least)).alias("kept"),
        ),
    )


def good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows whose text is kept, with their own columns."""
    scored = with_quality(docs, text_column, "_quality")
    return scored.where("_quality.kept").select(*[f"`{c}`" for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, posterior quality and verdict for each row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_quality(docs).select("doc_id", *[f"quality.{c}" for c in MEASURES[:5]], "quality.probability",
                                     "quality.votes", "quality.base_failed", "quality.kept")
