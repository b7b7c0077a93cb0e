"""Recognising licences in texts from the order of their known sentences."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from txnguard.llm.license_texts import EXAMPLES, RULES, SENTENCES

# Texts without any of these hold no known sentence, and are not searched; a given sentence without them adds a word.
_HINTS = ["licence", "license", "permission", "redistribut", "copyright", "unencumbered", "disclaimed", "contribut", "advertising",
          "attach", "released"]

# Capitals mark ends in lower-cased text: S closes a sentence, L is an end that a sentence may run across.
_STEPS = [
    (r"(?m)^[ \t]*(?:dnl|rem)\b", ""),  # comment marks made of letters; others go with the punctuation
    (r"[:;](?=\s)", "L"),
    (r"\.(?=\s|$)", "S"),
    (r"\r\n?|\n", "N"),
    (r"N[^\p{L}\p{N}]*N", "S"),  # lines that are blank but for comment marks
    ("N", "L"),
    ("[^a-z0-9SL]+", " "),
    ("[ L]*S[ LS]*", "S"),
    (" ?L[ L]*", "L"),
]


def _marked(text: Column) -> Column:
    """Words with one space between them, or ``S`` at full stops and blank lines, or ``L`` at other line ends, colons and semicolons."""
    text = F.lower(text)
    for pattern, mark in _STEPS:
        text = F.regexp_replace(text, pattern, mark)
    return F.trim(text)


def _pattern(sentence: str) -> str:
    """Finds a known sentence in marked text, however its lines are wrapped; ``...`` stands for up to 20 words."""
    found = ""
    for gap, stop, word in re.findall(r"(\.\.\.)|(\.\s)|([a-z0-9]+)", sentence.lower()):
        found += "(?:[a-z0-9]+[ L]){1,20}?" if gap else "S" if stop else f"{word}[ L]"
    if sentence.endswith("..."):
        found = found.removesuffix("[ L]){1,20}?") + "[ L]){0,19}?[a-z0-9]+"
    return found.removesuffix("[ L]").replace("[ L]S", "S")


def _hints(sentences: Iterable[str]) -> str:
    """Finds texts that may hold one of the sentences."""
    words = [re.findall("[a-z0-9]+", sentence.lower()) for sentence in sentences]
    more = {max(of, key=len) for of in words if not any(hint in word for hint in _HINTS for word in of)}
    return f"(?i){'|'.join([*_HINTS, *sorted(more)])}"


def scan_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: dict[str, list[list[str]]] = RULES) -> DataFrame:
    """All columns of ``docs`` with ``license_sentences`` and ``licenses`` added.

    ``license_sentences`` are the identifiers of the known sentences in ``text``, in order and as often as
    they occur; ``licenses`` are the sorted names whose rules occur in that sequence. A sentence may be
    wrapped over lines, also of a comment, and begins and ends at a line end, full stop, colon or
    semicolon; of several that begin at one place the longest counts. Case,
    punctuation and spacing don't matter. Texts without any, null ones included, get
    empty lists. Existing columns named like an added one are replaced.
    """
    patterns = {name: _pattern(text) for name, text in sorted(sentences.items(), key=lambda x: -len(x[1]))}
    known = F.create_map(*[F.lit(x) for name, of in patterns.items() if "{" not in of for x in (of.replace("[ L]", " "), name)])
    none = F.array().cast("array<string>")
    every = F.regexp_extract_all(_marked(F.col("text")), F.lit(f"(?<![^LS])(?:{'|'.join(patterns.values())})(?![^LS])"), F.lit(0))

    def name_of(found: Column) -> Column:
        gaps = [F.when(found.rlike(f"^{of}$"), F.lit(name)) for name, of in patterns.items() if "{" in of]
        return F.coalesce(known[F.translate(found, "L", " ")], *gaps)

    rows = docs.select(*[x for x in docs.columns if x not in ("license_sentences", "licenses")], F.when(
        F.col("text").rlike(_hints(sentences.values())), F.transform(every, name_of)).otherwise(none).alias("license_sentences"))
    order = F.concat(F.lit("|"), F.array_join("license_sentences", "|"), F.lit("|"))
    order = F.regexp_replace(order, rf"\|(?:{'|'.join(EXAMPLES)})\|[^|]+(?=\|)", "")
    shown = [F.when(F.greatest(*[order.contains(f"|{'|'.join(rule)}|") for rule in of], F.lit(False)), F.lit(name))
             for name, of in sorted(rules.items())]
    return rows.withColumn("licenses", F.when(F.size("license_sentences") > 0, F.array_compact(F.array(*shown))).otherwise(none))
