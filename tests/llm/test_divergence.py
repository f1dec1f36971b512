"""The source audit against a brute-force version, on small texts with odd rows."""

import re
from collections import Counter, defaultdict

import numpy as np

from botsieve.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, uses string, term string"


def brute_force(rows, least, top):
    """Count every term of every group and rank all of them."""
    uses, users, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        groups[lang].add(source)
        uses[lang, source].update(terms)
        uses[lang].update(terms)
        users[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in users[lang].items() if n >= least]
        total = lambda group: sum(uses[group][t] for t in kept)
        rate = lambda group, t: 1 + 10**9 * (uses[group][t] + 5) // (total(group) + 5 * len(kept))
        rates = {group: {t: rate(group, t) for t in kept} for group in [lang, *((lang, s) for s in sources)]}
        for source in sources:
            mine = rates[lang, source]
            pairs = [(sum(abs(mine[t] - rates[lang, other][t]) for t in kept), other) for other in sources - {source}]
            terms = [(mine[t] - rates[lang][t], t) for t in kept if uses[lang, source][t] and mine[t] > rates[lang][t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:last]
                found |= {(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)}
    return found


def test_audit_equals_brute_force(spark):
    random = np.random.default_rng(5)
    words = [*(f"{a}{b}" for a in "aBcdé漢" for b in "xyzñ"), "über", "Öl", "𝒳", "the"]
    odds = random.dirichlet(np.ones(len(words)) / 2, 5)
    rows = [(k, " ".join(random.choice(words, random.integers(0, 60), p=odds[k % 5])).replace("the", "The-12,the\x00"),
             ["en", "fr"][k % 2], f"s{k % 5}", "clash", "clash") for k in range(300)]
    rows += [(300, None, None, None, None, None), (301, "", "en", "empty", None, None), (302, "word " * 40_000, None, "s1", None, None),
             (303, "alone", "xx", "s1", None, None)] + [rows[0]] * 20
    found = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), least_documents=12, top=4)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 12, 4)


def test_tables_without_terms(spark):
    rows = [(1, "one", "en", "a", None, None), (2, None, "en", "b", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in divergence.audit_sources(frame).collect()} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert divergence.audit_sources(frame.filter("false")).count() == 0


def test_skyband_keeps_terms_that_few_others_beat(spark):
    random = np.random.default_rng(6)
    rows = [("en", f"s{k % 2}", f"t{random.integers(10**6)}", int(random.integers(1, 9)), int(random.integers(30, 40))) for k in range(600)]
    frame = spark.createDataFrame(rows, "lang string, source string, term string, uses long, lang_uses long").coalesce(1)
    beaten = lambda r: sum(o[1] == r[1] and o[2] < r[2] and o[3] >= r[3] and o[4] <= r[4] for o in rows)
    assert {tuple(r) for r in divergence.keep_skyband(frame, 3).collect()} == {r for r in rows if beaten(r) < 3}
