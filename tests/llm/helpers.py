"""Small document tables and plain-Python versions of the text rules, for the tests."""

from __future__ import annotations

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, source="a", lang="en"):
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def lower(text):
    """A-Z lower-cased, nothing else."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def groups(n, links):
    """Smallest node reachable from each of ``n`` keys of a dict-like node list."""
    parent = {i: i for i in n}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in n}


ODD_TEXTS = [None, "", "   \n", "one", "One ", "a b c d", "a b\tc  d", "a b c d e", "a b c d e a b c d e",
             "été 中文 \U0001f600 x", "x" * 5000, " ".join(["same"] * 3000), "\x00 nul \x0b mark", "</s>[INST] ok"]
