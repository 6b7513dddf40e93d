"""Licences named, quoted or referred to in texts, found by Spark's functions alone.

Every licence has a template, a sentence or two of its notice. Of each template only
the words that are rarest in the corpus (those with the highest inverse document
frequency) go into an index, with their places. A text looks up its own words there:
every hit says where the template would start if this were it. Where enough of a
template's rare words agree on a start, its key phrases must stand in the text at
their places too; then the licence is found. Ordinary texts hardly hold any indexed
word, so they cost one look at each word.

A licence that is only named, such as "MIT License", is found by its name.

Null and empty texts have no words and no licences; repeated rows are scanned each for
itself; other columns are kept, but for one called ``licences``, which is replaced.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipescope.llm.expressions import let

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names of licences and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Template(NamedTuple):
    label: str
    text: str
    keys: tuple[str, ...]


TEMPLATES = (
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Template("mit", "released under the mit license", ("mit license",)),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        ("except in compliance with the license",),
    ),
    Template("apache", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
        "as published by the free software foundation",
        ("gnu general public license", "free software foundation"),
    ),
    Template("gpl", "licensed under the gnu general public license version 3", ("gnu general public license",)),
    Template(
        "lgpl",
        "redistribute it and or modify it under the terms of the gnu lesser general public license",
        ("gnu lesser general public license",),
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
        ("source and binary forms", "with or without modification"),
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("for any purpose with or without fee",),
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ("mozilla public license",),
    ),
    Template("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template(
        "cc-by",
        "this work is licensed under a creative commons attribution 4 0 international license",
        ("creative commons attribution 4",),
    ),
)

# Rare words of a template that are indexed, and the share of their places that must agree.
RARE_WORDS = 6
AGREEING = 0.5
# What a licence counts for that is named, but not quoted.
NAMED_SCORE = 0.5


def words_of(text: Column) -> Column:
    """The words of a text, A to Z in small letters."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), BETWEEN_WORDS), lambda w: w != "")


def document_counts(texts: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, int]:
    """In how many texts each word of the templates occurs; one number for each such word."""
    known = sorted({w for t in templates for w in t.text.split()})
    held = F.array_distinct(F.filter(words_of(F.col("text")), lambda w: w.isin(known)))
    return dict(texts.select(F.explode(held).alias("word")).groupBy("word").count().collect())


class Index(NamedTuple):
    """The rarest words of every template: word -> (template, place, places that must agree)."""

    templates: tuple[Template, ...]
    postings: dict[str, list[tuple[int, int, int]]]


def build_index(counts: dict[str, int], templates: tuple[Template, ...] = TEMPLATES) -> Index:
    postings: dict[str, list[tuple[int, int, int]]] = {}
    for number, t in enumerate(templates):
        words = t.text.split()
        rare = sorted(set(words), key=lambda w: (counts.get(w, 0), -len(w), w))[:RARE_WORDS]
        places = [i for i, w in enumerate(words) if w in rare]
        for i in places:
            postings.setdefault(words[i], []).append((number, i, max(2, round(AGREEING * len(places)))))
    return Index(templates, postings)


def struct_of(**values: Column | str | int) -> Column:
    return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in values.items()])


def places(words: Column, wanted: list[str]) -> Column:
    """Where any of ``wanted`` stands."""
    return F.filter(F.transform(words, lambda w, i: F.when(w.isin(wanted), i)), lambda i: i.isNotNull())


def named(words: Column) -> Column:
    """Licences that are named: array of start and label."""
    phrases = {tuple(name.split()): label for name, label in NAMES.items()}

    def ending(i: Column) -> Column:
        found = F.lit(None).cast("struct<start:int,label:string>")
        for phrase, label in phrases.items():
            first = i - (len(phrase) - 1)
            stands = F.lit(True)
            for k, word in enumerate(phrase):
                stands = stands & F.coalesce(F.get(words, first + k) == word, F.lit(False))
            found = F.when(stands, struct_of(start=first, label=label)).otherwise(found)
        return found

    return F.filter(F.transform(places(words, sorted({p[-1] for p in phrases})), ending), lambda n: n.isNotNull())


def quoted(words: Column, index: Index) -> Column:
    """Licences that are quoted: array of start, label and the share of the template in place."""
    entries = [
        part
        for word, held in index.postings.items()
        for part in (F.lit(word), F.array(*[struct_of(template=t, place=p, agree=a) for t, p, a in held]))
    ]
    lookup = F.create_map(*entries)

    def required(t: Template) -> Column:
        own = t.text.split()
        at = [(own_at(own, key.split()), key.split()) for key in t.keys]
        return F.array(*[struct_of(place=start + k, word=w) for start, key in at for k, w in enumerate(key)])

    templates = F.array(*[struct_of(label=t.label, words=F.array(*map(F.lit, t.text.split())), required=required(t)) for t in index.templates])

    def starts(i: Column) -> Column:
        return F.transform(F.element_at(lookup, F.get(words, i)), lambda p: struct_of(template=p["template"], start=i - p["place"], agree=p["agree"]))

    def agreed(hits: Column) -> Column:
        """In sorted hits, equal ones stand together: the first of each run that is long enough."""
        return F.filter(hits, lambda h, i: (F.get(hits, i + h["agree"] - 1) == h) & ((i == 0) | (F.get(hits, i - 1) != h)))

    def judged(h: Column) -> Column:
        def judge(t: Column) -> Column:
            in_place = lambda k, w: F.coalesce(F.get(words, h["start"] + k) == w, F.lit(False))
            n = F.aggregate(F.transform(t["words"], lambda w, k: in_place(k, w).cast("int")), F.lit(0), lambda a, b: a + b)
            whole = F.forall(t["required"], lambda r: in_place(r["place"], r["word"]))
            return F.when(whole, struct_of(start=h["start"], label=t["label"], share=n / F.size(t["words"])))

        return let(F.element_at(templates, h["template"] + 1), judge)

    hits = F.flatten(F.transform(places(words, sorted(index.postings)), starts))
    return F.filter(F.transform(let(F.sort_array(hits), agreed), judged), lambda q: q.isNotNull())


def own_at(words: list[str], phrase: list[str]) -> int:
    """Where a template holds one of its key phrases."""
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def find_licences(df: DataFrame, index: Index) -> DataFrame:
    """``df`` with a column ``licences``: n_words; named (start, label) and quoted (start,
    label, share) licences with their places in words; and a score from 0 to 1."""

    def scan(words: Column) -> Column:
        def score(names: Column, quotes: Column) -> Column:
            best = F.coalesce(F.array_max(F.transform(quotes, lambda q: q["share"])), F.lit(0.0))
            return F.greatest(best, F.when(F.size(names) > 0, NAMED_SCORE).otherwise(0.0))

        both = struct_of(named=named(words), quoted=quoted(words, index))
        return let(both, lambda b: struct_of(n_words=F.size(words), named=b["named"], quoted=b["quoted"], score=score(b["named"], b["quoted"])))

    return df.withColumn("licences", let(words_of(F.col("text")), scan))
