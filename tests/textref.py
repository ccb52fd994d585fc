"""Plain-Python statement of the text and naive Bayes rules, used as a
brute-force check of the Spark jobs."""

from __future__ import annotations

import math
from collections import Counter

PUNCT = set(chr(c) for c in list(range(0x21, 0x30)) + list(range(0x3A, 0x41))
            + list(range(0x5B, 0x61)) + list(range(0x7B, 0x7F)))
NEGATORS = set("never no nothing nowhere noone none not havent hasnt hadnt cant couldnt "
               "shouldnt wont wouldnt dont doesnt didnt isnt arent aint".split())


def strip(s):
    return s.strip()


def cleaned(s):
    return "".join(ch for ch in strip(s) if ch not in PUNCT)


def tokens(s):
    return [p.lower() for p in cleaned(s).split(" ")]


def mark(toks):
    for i, t in enumerate(toks):
        if "n't" in t or t in NEGATORS:
            return toks[: i + 1] + [x + "_NEG" for x in toks[i + 1:]]
    return list(toks)


def kept(toks, stops):
    drop = set(stops) | {s + "_NEG" for s in stops}
    return [t for t in mark(toks) if t not in drop]


def vocabulary(docs, stops, n=200):
    freq = Counter()
    for _, _, text in docs:
        freq.update(kept(tokens(text), stops))
    return sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:n]


def fit(docs, stops, n=200, negation=False):
    vocab = [t for t, _ in vocabulary(docs, stops, n)]
    feats = vocab if negation else [t for t in vocab if not t.endswith("_NEG")]
    n_c, n_cf = Counter(), Counter()
    for _, label, text in docs:
        toks = tokens(text)
        present = set(mark(toks) if negation else toks)
        n_c[label] += 1
        for f in feats:
            if f in present:
                n_cf[(label, f)] += 1
    total, k = sum(n_c.values()), len(n_c)
    prior = {c: (n_c[c] + 0.5) / (total + 0.5 * k) for c in n_c}
    p = {(c, f): (n_cf[(c, f)] + 0.5) / (n_c[c] + 1) for c in n_c for f in feats}
    return feats, prior, p


def classify(model, toks):
    feats, prior, p = model
    present = set(toks)
    scores = {}
    for c in prior:
        s = math.log(prior[c])
        for f in feats:
            s += math.log(p[(c, f)]) if f in present else math.log(1 - p[(c, f)])
        scores[c] = s
    if len(scores) == 1:
        only = next(iter(scores))
        return (1.0 if only == "1" else 0.0), only
    p_pos = 1.0 / (1.0 + math.exp(scores["0"] - scores["1"]))
    return p_pos, ("1" if scores["1"] >= scores["0"] else "0")
