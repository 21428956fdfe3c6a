"""Quality rules on the shape of a text: lengths, symbols, stop words, repeated lines and words.

All measures and the verdict are built-in column expressions of one projection; nothing is
shuffled and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Threshold(NamedTuple):
    """A text passes if `low` <= `measure` <= `high`; the measure is a SQL expression over `measures`."""

    name: str
    measure: str
    low: float
    high: float


#: Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the and of to in is that it for with as was on be by at are this from or an "
    "le la les de des du et en un une que qui pour dans par sur est au pas "
    "el los las del y una se por con para su al lo como no "
    "der die das und den von zu mit sich dem nicht ein eine auf für ist im auch"
).split()

#: What a text must meet, besides having 50 words and at most half of them in repeated passages.
THRESHOLDS = (
    Threshold("characters per word", "word_chars / n_words", 2.0, 15.0),
    Threshold("symbols per word", "n_symbols / n_words", 0.0, 0.3),
    Threshold("exclamation marks per word", "n_exclamations / n_words", 0.0, 0.3),
    Threshold("stop words per word", "n_stop_words / n_words", 0.03, 1.0),
    Threshold("repeated lines", "n_dup_lines / n_lines", 0.0, 0.5),
)

_WHITE = " \\t\\n\\x0B\\f\\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, hashes: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice.

    Window hashes are sorted with their positions, so equal windows are neighbours; the positions
    of the repeated ones, sorted again, cover up to three words each.
    """
    n = F.size(words)
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    def repeated(ordered: Column) -> Column:
        return F.array_sort(
            F.filter(
                F.transform(
                    ordered,
                    lambda x, i: F.when(
                        (x["w"] == F.get(ordered, i + 1)["w"]) | (x["w"] == F.get(ordered, i - 1)["w"]), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            )
        )

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
            F.lit(0),
            lambda total, x: total + x,
        )

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _let(ordered, lambda o: _let(repeated(o), covered))
        )

    return F.coalesce(_let(windows, count), F.lit(0))


def measures(text: Column) -> Column:
    """The measures of a text as one struct of longs; null counts as empty.

    Words are runs of anything but ASCII white space. n_dup_lines counts lines that hold a word
    and equal an earlier line, n_lines all lines that hold a word.
    """
    text = F.coalesce(text, F.lit(""))

    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE}]"))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
            "n_exclamations": F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit(""))),
            "n_stop_words": F.size(F.filter(words, lambda word: F.lower(word).isin(*STOP_WORDS))),
            "n_repeat_words": _repeated_words(words, words),
        }
        both = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
        return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()], both.alias("lines"))

    return _let(F.filter(F.split(text, f"[{_WHITE}]+"), lambda word: word != ""), of)


def judge_quality(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """`docs` with the measures of their text, `base_failed`, and `kept`, which is false if any rule fails.

    The base rule fails a text of fewer than 50 words, or with more than half of its words in
    repeated 3-word windows. A null or empty text has no words and is not kept. Rows stay as they
    are; of input columns, only those named like a result are replaced.
    """
    measured = docs.withColumn("_m", measures(F.col("text")))
    names = ["n_words", "word_chars", "n_symbols", "n_repeat_words", "n_exclamations", "n_stop_words"]
    columns = {name: F.col(f"_m.{name}") for name in names}
    columns |= {name: F.col(f"_m.lines.{name}") for name in ("n_lines", "n_dup_lines")}
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    passes = F.expr(" and ".join(f"{t.measure} between {t.low} and {t.high}" for t in thresholds) or "true")
    return (
        measured.withColumns(columns)
        .drop("_m")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes))
    )
