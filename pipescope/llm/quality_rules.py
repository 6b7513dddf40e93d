"""Quality rules: a table of thresholds compiled into one projection.

``measure`` adds what the rules look at: words, their characters, symbols, lines
that repeat, words in repeated three-word windows, and stop words. ``judge``
compiles a table of rules, each a ratio of two measures and the range it must
lie in, into one boolean column. All of it is Spark's own functions over one row,
so there is no shuffle and no Python.

Null texts have no words and fail; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipescope.llm.expressions import let

BLANKS = " \\x09-\\x0D"
NOT_SYMBOLS = "[^#*$%&|<>]+"

# Frequent words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in that is for it with was on as be by this are from at or an "
    "de la le les des et en un une que qui est dans pour sur par "
    "der die das und den von zu mit ist im auf ein eine nicht "
    "el los las y del se por con no su para lo"
).split()


class Rule(NamedTuple):
    """``part / whole`` must lie within ``least`` and ``most``."""

    part: str
    whole: str
    least: float = 0
    most: float = float("inf")


RULES = (
    Rule("word_chars", "n_words", 2, 12),
    Rule("n_symbols", "n_words", most=0.25),
    Rule("n_dup_lines", "n_lines", most=0.3),
    Rule("n_stop_words", "n_words", least=0.01),
)


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""

    def covered(windows: Column) -> Column:
        # Sorted by content, windows that repeat stand side by side.
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(o: Column) -> Column:
            twice = lambda w, k: (w["h"] == F.get(o, k - 1)["h"]) | (w["h"] == F.get(o, k + 1)["h"])
            return F.array_sort(F.transform(F.filter(o, lambda w, k: F.coalesce(twice(w, k), F.lit(False))), lambda w: w["i"]))

        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"))
        return F.aggregate(let(ordered, places), start, step, lambda a: a["n"])

    def count(w: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), window)
        some = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
        return F.when(F.size(w) >= 3, let(windows, some)).otherwise(0)

    return let(words, count)


def measure(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with the measures of its texts in a struct column ``measures``."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def measures(w: Column, t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
        all_of_it = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": F.length(F.regexp_replace(t, NOT_SYMBOLS, "")),
            "n_repeat_words": repeated_words(w),
            "n_stop_words": F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))),
        }
        of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
        return let(of_lines, lambda x: F.struct(*[v.cast("long").alias(k) for k, v in (all_of_it | {"n_lines": x["n"], "n_dup_lines": x["again"]}).items()]))

    words = F.array_remove(F.split(text, f"[{BLANKS}]+"), "")
    return df.withColumn("measures", let(words, lambda w: measures(w, text)))


def judge(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True where every rule holds."""

    def holds(rule: Rule) -> Column:
        part, whole = measures[rule.part], measures[rule.whole]
        above = part >= F.lit(rule.least) * whole
        return above if rule.most == float("inf") else above & (part <= F.lit(rule.most) * whole)

    return reduce(lambda a, b: a & b, map(holds, rules), F.lit(True))
