"""Licence notices and identifier tags in whole texts.

An Aho-Corasick automaton finds all notice phrases, as whole consecutive words,
and all SPDX identifier tags in one pass each. The expression after a tag is
put in postfix order by the shunting-yard algorithm and evaluated: which
licences it names, and whether some choice among its ``OR`` branches is permissive.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.letters import with_results
from tillroll.sources.tables import table_path

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices and their labels.
MORE_PHRASES = {
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd",
    "isc license": "isc", "creative commons attribution": "cc-by", "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc0": "cc0", "unlicense": "unlicense",
}
PERMISSIVE = ("mit", "apache", "bsd", "isc", "cc0", "cc-by-4", "unlicense", "zlib")
TAG = "spdx-license-identifier:"
TOKEN = re.compile(r"\(|\)|[a-z0-9][a-z0-9.+-]*")
NEXT_TOKEN = re.compile(rf"[ \t]*({TOKEN.pattern})")
# How licence identifiers begin; an expression ends at any other word.
FAMILIES = ("0bsd", "afl-", "agpl-", "apache-", "apsl-", "artistic-", "blueoak-", "bsd-", "bsl-", "cc-by-", "cc0-", "cddl-",
            "cecill-", "cpl-", "ecl-", "epl-", "eupl-", "gfdl-", "gpl-", "isc", "lgpl-", "licenseref-", "mit", "mpl-",
            "mulanpsl-", "ncsa", "ofl-", "openssl", "osl-", "php-", "postgresql", "python-", "ruby", "unicode-", "unlicense",
            "upl-", "vim", "w3c", "wtfpl", "x11", "zlib", "zpl-")
ORDER = {"or": 1, "and": 2, "with": 3}
# Bytes that are no part of a word become spaces; A-Z become a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


@cache
def tags() -> ahocorasick.Automaton:
    """Finds identifier tags in lower-cased text."""
    found = ahocorasick.Automaton()
    found.add_word(TAG, TAG)
    found.make_automaton()
    return found


@cache
def automaton() -> ahocorasick.Automaton:
    """Finds notice phrases in words joined by single spaces."""
    found = ahocorasick.Automaton()
    for phrase, label in (PHRASES | MORE_PHRASES).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def postfix(tokens: list[str]) -> list[str]:
    """Tokens of a licence expression in postfix order; stray brackets are ignored."""
    output: list[str] = []
    waiting: list[str] = []
    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if waiting:
                waiting.pop()
        elif token in ORDER:
            while waiting and ORDER.get(waiting[-1], 0) >= ORDER[token]:
                output.append(waiting.pop())
            waiting.append(token)
        else:
            output.append(token)
    return output + [t for t in reversed(waiting) if t != "("]


def evaluate(expression: str) -> tuple[set[str], bool]:
    """The licences an expression names, and whether it can be met with permissive ones only.

    An exception after ``WITH`` belongs to its licence. Where operands are missing,
    what is there counts.
    """
    stack: list[tuple[set[str], bool]] = []
    for token in postfix(TOKEN.findall(expression.lower())):
        if token not in ORDER:
            stack.append(({token}, token.startswith(PERMISSIVE)))
        elif len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append(left)
            else:
                both = left[1] or right[1] if token == "or" else left[1] and right[1]
                stack.append((left[0] | right[0], both))
    names = set().union(*(s[0] for s in stack)) if stack else set()
    return names, bool(stack) and all(s[1] for s in stack)


def tagged_expressions(text: str) -> list[str]:
    """The licence expression behind each identifier tag, up to its line's end or first foreign word."""
    found = []
    lowered = text.lower()
    for end, _ in tags().iter(lowered):
        taken: list[str] = []
        after_operand = False
        while token := NEXT_TOKEN.match(lowered, end + 1):
            word = token[1]
            if word in ORDER or word == ")":
                after_operand = word == ")"
            elif after_operand or word != "(" and not (word.startswith(FAMILIES) or taken and taken[-1] == "with"):
                break
            else:
                after_operand = word != "("
            taken.append(word)
            end = token.end() - 1
        while taken and taken[-1] in ORDER:
            taken.pop()
        if taken:
            found.append(" ".join(taken))
    return found


def scan(text: str | None) -> dict:
    """All findings of one text; word positions count from 0."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
    n_base, first, last, base, labels = 0, None, None, set(), set()
    counted, position = 0, 0
    hits = sorted((end - len(phrase) - 1, phrase, label) for end, (phrase, label) in automaton().iter(joined))
    for start, phrase, label in hits:
        labels.add(label)
        if phrase in PHRASES:
            position += joined.count(" ", counted, start)
            counted = start
            first = position if first is None else first
            last = position
            n_base += 1
            base.add(label)
    expressions = [evaluate(e) for e in tagged_expressions(text)] if text and TAG[:5] in text.lower() else []
    for names, _ in expressions:
        labels |= names
    permissive = all(e[1] for e in expressions) if expressions else all(x.startswith(PERMISSIVE) for x in labels)
    return {"n_words": len(words), "n_base": n_base, "first_word": first, "last_word": last,
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
            "permissive": permissive if labels else None,
            "score": 1.0 if expressions else 1 - 0.5 ** len(hits)}


RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("permissive", T.BooleanType()), T.StructField("score", T.DoubleType())])
ARROW = {T.LongType(): pa.int64(), T.StringType(): pa.string(), T.BooleanType(): pa.bool_(), T.DoubleType(): pa.float64()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the findings in ``text``: word and phrase counts, positions and labels.

    ``score`` is the confidence that the text states a licence: 1 with an identifier
    tag, else growing with the number of notices. ``permissive`` is null without any
    licence. Null and empty texts have no words and score 0.
    """
    def compute(texts: list[str | None]) -> list[pa.Array]:
        found = [scan(t) for t in texts]
        return [pa.array([f[x.name] for f in found], ARROW[x.dataType]) for x in RESULT]
    return with_results(docs, {x.name: x.dataType for x in RESULT}, compute)


def document_licenses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Licence findings of every document."""
    return scan_licenses(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")).drop("text")
