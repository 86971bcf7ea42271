"""Collocations against counts of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from orderlens.llm.collocations import collocations

SCHEMA = "doc_id long, lang string, text string, n string, phrase string"


def brute_force(rows, least, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        found, n = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, total[lang]
        covered = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], a)
        rows = []
        for p, a in found.items():
            if covered[p] < a:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, l, r, n, -score)
    return out


@pytest.fixture(scope="module")
def rows():
    # Made-up words with set phrases among them.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "Ünd", "日本", "a\x85b", "c d"]
    rows = []
    for i in range(300):
        text = ""
        for _ in range(rng.randrange(60)):
            text += rng.choice(["New York ", "as far as we know ", "red red red ", "", "", ""]) + rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", " \r\n", "?!", "  "])
        rows.append((rng.choice(["en", "en", "en", None, "de"]), text))
    return [*rows, ("fr", None), ("fr", ""), ("it", " , .\n"), ("en", rows[0][1]), ("en", "many words " * 3000)]


@pytest.mark.parametrize("block_bytes, top", [(1 << 20, 2000), (3000, 15)])
def test_phrases_equal_those_of_plain_counts(spark, rows, block_bytes, top, monkeypatch):
    table = spark.createDataFrame([(i, *r, "x", "y") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    monkeypatch.setattr("orderlens.llm.collocations.BLOCK_BYTES", block_bytes)
    got = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(table, least=8, top=top).collect()}
    assert got == brute_force(rows, 8, 5, top) and len(got) > 30


def test_without_frequent_phrases_the_result_is_empty(spark):
    table = spark.createDataFrame([(1, "en", "one two, three", "", "")], SCHEMA)
    assert collocations(table).count() == 0 and collocations(table.limit(0)).count() == 0
