"""Licence notices and licence tags in texts.

One Aho-Corasick automaton finds every notice phrase, and the words of an identifier tag, in a text's
normalised words. The expression behind a tag (``MIT OR Apache-2.0``, ``GPL-2.0-only WITH ...``) is read by
a shunting-yard parser and evaluated to the licences it names and whether permissive terms satisfy it.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import texts

#: Notice phrases, as lower-case words, and the label each one gives.
STATED = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notice phrases.
NOTICES = STATED | {
    "permission is hereby granted free of charge": "mit",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "reserved",
}
#: The words of the identifier tag, its pattern, and licences whose terms are permissive.
TAG_WORDS = "spdx license identifier"
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n\r]*)", re.IGNORECASE)
PERMISSIVE = {"mit", "mit-0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "zlib", "unlicense", "cc0-1.0", "cc-by-4.0", "0bsd"}

_WORD_BYTES = bytes(
    i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256)
)
_BINDING = {"or": 1, "and": 2, "with": 3}


def parse_expression(text: str) -> tuple[list[str], bool] | None:
    """The licences an expression names, sorted, and whether permissive terms alone satisfy it; None if malformed.

    WITH binds tightest, then AND, then OR. Text after a complete expression, such as a closing comment
    mark, is ignored.
    """
    values: list[tuple[frozenset[str], bool]] = []
    waiting: list[str] = []

    def reduce() -> None:
        (names, free), (more, also) = (values.pop() for _ in range(2))
        name = waiting.pop()
        if name == "with":
            values.append((frozenset(f"{a} with {b}" for a in more for b in names), also))
        else:
            values.append((names | more, free and also if name == "and" else free or also))

    operand = True  # an operand or an opening bracket must come next
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+|\S", text):
        low = token.lower()
        if operand:
            if token == "(":
                waiting.append("(")
            elif re.fullmatch(r"[a-z0-9][a-z0-9.+:-]*", low) and low not in _BINDING:
                values.append((frozenset([low]), low.rstrip("+") in PERMISSIVE))
                operand = False
            else:
                return None
        elif low in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[low]:
                reduce()
            waiting.append(low)
            operand = True
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                reduce()
            waiting.pop()
        else:
            break
    if operand or "(" in waiting:
        return None
    while waiting:
        reduce()
    names, free = values.pop()
    return sorted(names), free


def _automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*phrases, TAG_WORDS]:
        found.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def find_licences(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] | None = None) -> DataFrame:
    """Every licence notice and tag of every text.

    Returns ``id``, ``n_words``, ``notices`` (phrase, label and first word of each place, in text order),
    ``expressions`` (the well-formed tag expressions), ``tagged`` (the licences they name) and ``permissive``
    (whether permissive terms satisfy all of them; null without a tag). A null or empty text has no words and
    no notices; repeated rows each give a row; other input columns are not carried.
    """
    chosen = phrases or NOTICES

    def work(batch: pa.RecordBatch) -> dict:
        automaton = _automaton(chosen)
        out: dict = {k: [] for k in ("n_words", "notices", "expressions", "tagged", "permissive")}
        for text in batch.column("text").to_pylist():
            words = (text or "").encode().translate(_WORD_BYTES).split()
            line = f" {b' '.join(words).decode('latin-1')} "
            places, tags, read, before = [], False, 0, 0
            for end, (phrase, n) in automaton.iter(line):
                before += line.count(" ", read, end)  # blanks before the phrase's closing blank: words up to its last
                read = end
                if phrase == TAG_WORDS:
                    tags = True
                else:
                    places.append({"phrase": phrase, "label": chosen[phrase], "word": before - n})
            parsed = [(m.strip(), p) for m in TAG.findall(text) if (p := parse_expression(m))] if tags else []
            out["n_words"].append(len(words))
            out["notices"].append(places)
            out["expressions"].append([m for m, _ in parsed])
            out["tagged"].append(sorted({x for _, (names, _) in parsed for x in names}))
            out["permissive"].append(all(free for _, (_, free) in parsed) if parsed else None)
        return {"id": batch.column("id"), **out}

    schema = "id long, n_words long, notices array<struct<phrase: string, label: string, word: long>>, expressions array<string>, tagged array<string>, permissive boolean"
    return texts.per_slice(texts.documents(frame, id_col, text_col), work, schema)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its licence notices, the labels they give and how sure they are.

    The score is 1 with a well-formed licence tag, else it nears 1 with the number of notices.
    """
    found = find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("notices", lambda x: x.phrase.isin(*STATED))
    starts = F.transform(base, lambda x: x.word)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.transform(base, lambda x: x.label)).alias("base_labels"),
        joined(F.concat(F.transform("notices", lambda x: x.label), "tagged")).alias("labels"),
        F.when(F.size("tagged") > 0, 1.0).otherwise(1 - F.pow(F.lit(0.5), F.size("notices"))).alias("score"),
        "permissive",
    )
