"""Source divergences against exact sums over all terms."""

import random
import re
from collections import Counter, defaultdict

from regflow.llm.source_audit import audit_sources

SCHEMA = "value long, lang string, source string, text string"


def audit_in_memory(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[A-Za-z\x80-\U0010ffff]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    off = lambda p, q: (p - q) ** 2 // q
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[u] for u in kept) + len(kept)) for t in kept}
        own = {s: share(c) for (l, s), c in counts.items() if l == lang}
        whole = share(sum((counts[lang, s] for s in own), Counter()))
        for s, p in own.items():
            pairs = [(-sum(off(p[t], q[t]) for t in kept), o.encode(), o) for o, q in own.items() if o != s]
            terms = [(-off(p[t], whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                found |= {(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(items)}
    return found


def test_equals_sums_over_all_terms(spark):
    # Made-up texts, some copied many times within and across sources.
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "abcdé日" for b in "xyzÀß"] + ["Ab1ab", "_"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(60))) for _ in range(60)]
    rows = [(0, draw.choice(["en", None]), f"s{draw.randrange(6)}", t) for t in texts]
    rows += [(0, "en", "s1", texts[0])] * 50 + [(0, "en", "s2", texts[0])] * 20
    rows += [(0, "fr", "s1", None), (0, "fr", None, "..."), (0, "de", "alone", "a b c")]
    got = audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == audit_in_memory(rows)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
