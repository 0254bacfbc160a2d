"""Plain versions of corpus operators, for a few rows in memory."""

import math
import re
from collections import Counter, defaultdict

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def phrases(rows, top):
    """Rows (lang, rank, phrase, a, l, r, n, score) from (lang, text)."""
    runs = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                runs[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in runs.items():
        n = sum(c for x, c in f.items() if len(x) == 1)
        absorbed = {part for x, a in f.items() if len(x) == 3 and a >= 10
                    for part in (x[:2], x[1:]) if 100 * a >= 50 * f[part]}
        found = []
        for x, a in f.items():
            if len(x) > 1 and a >= 10 and x not in absorbed:
                score, _, left, right = min(
                    (10**6 * a * a // (f[x[:k]] * f[x[k:]]), k, f[x[:k]], f[x[k:]]) for k in range(1, len(x)))
                found.append((-score, -a, " ".join(x).encode(), left, right))
        out += [(lang, i + 1, x.decode(), -a, left, right, n, -score)
                for i, (score, a, x, left, right) in enumerate(sorted(found)[:top])]
    return out


def search(docs, items, top=10):
    """Rows (item_id, rank, doc_id, score) from (id, text) of both."""
    terms = [(i, TERM.findall(lower(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    held = Counter(w for _, t in terms for w in set(t))
    out = []
    for item, text in items:
        asked, found = Counter(TERM.findall(lower(text))), []
        for doc, own in terms:
            m = 25 + 75 * len(own) * n_docs // n_terms if n_terms else 0
            count = Counter(own)
            score = sum(
                k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                * (10**9 * count[w] // (1000 * count[w] + 8 * m)) for w, k in asked.items() if w in count)
            if score > 0:
                found.append((-score, doc is None, doc))
        out += [(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(found, key=lambda x: x[:2] + (x[2] or 0,))[:top])]
    return out
