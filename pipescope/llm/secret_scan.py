"""Secrets in texts: fixed forms, and strings that look random.

Three patterns find secrets of a known form: assignments to a telling name,
access keys, long hexadecimal numbers. Two character Markov models find the
others: one of random strings, one of ordinary identifiers. A long token of
letters and digits is a secret if the first explains its characters much better
than the second. Tokens of letters only are held against ordinary words in capitals
as well, which else look random as they are rare.

The models are counts of neighbouring characters in labelled samples. Counting,
scoring and masking are Spark's own functions, so texts never leave the JVM.

Null texts are empty and hold no secrets; repeated rows are scanned alike.
Positions are code points, ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipescope.llm.expressions import let, matches
from pipescope.llm.samples import sample_texts

KINDS = ("assign", "access", "hex", "random")

NAMED = "(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]"
ASSIGNMENT = NAMED + " *[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_NUMBER = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_=-]{16,}"

# Characters that the models tell apart; all others count as one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
SYMBOLS = len(ALPHABET) + 1

SAMPLE_DOCUMENTS = 5000
# Mean log-likelihood ratio of a character, above which a token counts as random.
THRESHOLD = 1.0
# The same for tokens without digits, and how often ordinary words count as capitals there.
LETTERS_THRESHOLD, CAPITALS = 0.0, 1 / 32


def symbol(character: Column) -> Column:
    return F.instr(F.lit(ALPHABET), character)


def pairs_of(token: Column) -> Column:
    """A number for each two neighbouring characters."""
    at = F.sequence(F.lit(1), F.length(token) - 1)
    return F.transform(at, lambda i: symbol(F.substring(token, i, F.lit(1))) * SYMBOLS + symbol(F.substring(token, i + 1, F.lit(1))))


def labelled_tokens(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples for ``fit`` from at most ``documents`` texts that hold a secret of a
    known form: the secret values are random, the words around them ordinary."""
    telling = df.select(id_col, text_col).where(F.col(text_col).rlike(f"{ASSIGNMENT}|{ACCESS_KEY}|{HEX_NUMBER}"))
    text = F.col(text_col)
    secret = F.concat(
        F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(1)),
        F.regexp_extract_all(text, F.lit(f"({ACCESS_KEY}|{HEX_NUMBER})"), F.lit(1)),
    )
    words = F.regexp_extract_all(F.regexp_replace(text, f"{ASSIGNMENT}|{ACCESS_KEY}|{HEX_NUMBER}", " "), F.lit("([A-Za-z_]{4,})"), F.lit(1))
    both = F.concat(
        F.transform(F.filter(secret, lambda t: F.length(t) >= 12), lambda t: F.struct(t.alias("token"), F.lit(True).alias("random"))),
        F.transform(words, lambda t: F.struct(t.alias("token"), F.lit(False).alias("random"))),
    )
    return sample_texts(telling, id_col, documents).select(F.inline(both))


def with_capitals(counts: list[int]) -> list[float]:
    """Counts of pairs, with a share of them added once more in capitals."""
    out = [float(n) for n in counts]
    upper = lambda c: c + 26 if 1 <= c <= 26 else c
    for pair, n in enumerate(counts):
        out[upper(pair // SYMBOLS) * SYMBOLS + upper(pair % SYMBOLS)] += n * CAPITALS
    return out


def fit(labelled: DataFrame) -> tuple[list[float], list[float]] | None:
    """Log-likelihood ratio of every pair of characters, for tokens with digits and for
    those without, from labelled tokens (columns token and random); None unless both kinds occur. At most two counts for each pair
    of characters come back, however many tokens there are."""
    pairs = labelled.where(F.length("token") >= 2).select("random", F.explode(pairs_of(F.col("token"))).alias("pair"))
    counts: dict[bool, list[int]] = {True: [0] * SYMBOLS**2, False: [0] * SYMBOLS**2}
    for random, pair, n in pairs.groupBy("random", "pair").count().collect():
        counts[random][pair] = n
    if not all(map(any, counts.values())):
        return None

    def log_chances(of: list[int] | list[float]) -> list[float]:
        """Of each character after each other; where a pair is rare, how common the
        second one is by itself decides."""
        after = [sum(of[c : c + SYMBOLS]) for c in range(0, SYMBOLS**2, SYMBOLS)]
        alone = [(sum(of[c::SYMBOLS]) + 0.5) / (sum(of) + 0.5 * SYMBOLS) for c in range(SYMBOLS)]
        return [math.log((of[p] + 2 * alone[p % SYMBOLS]) / (after[p // SYMBOLS] + 2)) for p in range(SYMBOLS**2)]

    random = log_chances(counts[True])
    ratios = lambda ordinary: [a - b for a, b in zip(random, log_chances(ordinary), strict=True)]
    return ratios(counts[False]), ratios(with_capitals(counts[False]))


def randomness(token: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio of the characters of a token."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    total = F.aggregate(pairs_of(token), F.lit(0.0), lambda a, p: a + F.get(table, p))
    return total / (F.length(token) - 1)


def find_secrets(df: DataFrame, model: tuple[list[float], list[float]] | None, text_col: str = "text") -> DataFrame:
    """``df`` with ``secrets``: kind, start and end of each, by start, then kind. A
    random token counts where it touches no secret of a known form."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def of_kind(k: int, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(k).alias("order"), m["end"].alias("end")))

    assigned = F.filter(matches(text, ASSIGNMENT, text.rlike(NAMED), groups=1), lambda m: F.length(m["last"]) >= 6)
    keys = matches(text, ACCESS_KEY, text.contains("AKIA"))
    numbers = matches(text, HEX_NUMBER, text.rlike(HEX_NUMBER))
    known = F.concat(of_kind(0, assigned), of_kind(1, keys), of_kind(2, numbers))

    def with_random(k: Column) -> Column:
        if model is None:
            return k
        free = lambda m: ~F.exists(k, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
        tokens = matches(text, TOKEN, text.rlike(TOKEN))
        mixed, letters = model
        random = lambda t: F.when(t.rlike("[0-9]"), randomness(t, mixed) > THRESHOLD).otherwise(randomness(t, letters) > LETTERS_THRESHOLD)
        return F.concat(k, of_kind(3, F.filter(tokens, lambda m: m["text"].rlike("[A-Za-z]") & free(m) & random(m["text"]))))

    names = F.array(*map(F.lit, KINDS))
    named = lambda s: F.struct(F.get(names, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return df.withColumn("secrets", F.transform(F.array_sort(let(known, with_random)), named))


def mask(text: Column, secrets: Column, by: str = "[secret]") -> Column:
    """``text`` with each stretch that secrets cover replaced by one mark."""

    def add(a: Column, s: Column) -> Column:
        apart = s["start"] >= a["upto"]
        more = F.concat(a["text"], F.substring(text, a["upto"] + 1, s["start"] - a["upto"]), F.lit(by))
        return F.struct(F.when(apart, more).otherwise(a["text"]).alias("text"), F.greatest(a["upto"], s["end"]).alias("upto"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))
    rest = lambda a: F.concat(a["text"], F.substring(text, a["upto"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, add, rest)).otherwise(text)
