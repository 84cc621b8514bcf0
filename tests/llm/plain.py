"""The operators' results stated plainly, for small tables: every pair and every window looked at."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def words(text):
    return (text or "").encode().split()


def phrases_removed(docs, width=13):
    first = {}
    for doc, text in docs:
        w = words(text)
        for i in range(len(w) - width + 1):
            key = tuple(w[i:i + width])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, text in docs:
        w = words(text)
        gone = set()
        for i in range(len(w) - width + 1):
            if first[tuple(w[i:i + width])] < doc:
                gone.update(range(i, i + width))
        out[doc] = (len(w), len(gone), sha(b" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def bytes_removed(docs, width=100):
    first = {}
    for doc, text in sorted(docs):
        t = (text or "").encode()
        for i in range(len(t) - width + 1):
            first.setdefault(t[i:i + width], (doc, i))
    out = {}
    for doc, text in docs:
        t = (text or "").encode()
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - width + 1):
            if first[t[i:i + width]] < (doc, i):
                gone[i:i + width] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[doc] = (len(t), int(gone.sum()), spans, sha(kept))
    return out


def grouped(ids, links):
    low = {i: i for i in ids}
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    for i in sorted(ids):
        if low[i] == i:
            stack = [i]
            while stack:
                x = stack.pop()
                for y in near[x]:
                    if low[y] > i:
                        low[y] = i
                        stack.append(y)
    return low, near


def near_duplicates(docs, percent, width=5):
    sets = {}
    for doc, text in docs:
        w = [x.lower() for x in words(text)]
        sets[doc] = {tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set()
    held = defaultdict(list)
    for doc, s in sets.items():
        for x in s:
            held[x].append(doc)
    shared = Counter()
    for ids in held.values():
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                shared[a, b] += 1
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    low, _ = grouped(sets, links)
    return {doc: (len(s), low[doc], low[doc] == doc) for doc, s in sets.items()}


def near_vectors(rows, least=0.93):
    rows = [(i, np.array(v, float), label) for i, v, label in rows]
    links = []
    for k, (a, x, p) in enumerate(rows):
        for b, y, q in rows[k + 1:]:
            if p == q and x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                links.append((a, b))
    low, near = grouped([r[0] for r in rows], links)
    return {i: (len(near[i]), low[i], low[i] == i) for i, _, _ in rows}


def statistics(text):
    w = [x.decode() for x in words(text)]
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if line.encode().split():
            dup += line in seen
            seen.add(line)
    windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    inside = {j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(inside),
            len(w) < 50 or 100 * len(inside) > 50 * len(w))


def base_licenses(text):
    w = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    hits = []
    for phrase, label in ((b"cc by", "cc-by"), (b"general public license", "gpl"), (b"all rights reserved", "reserved")):
        p = phrase.split()
        hits += [(i, label) for i in range(len(w)) if w[i:i + len(p)] == p]
    at = [i for i, _ in hits]
    return len(w), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


def unigram(docs, training):
    import math
    tokens = {doc: [x.lower() for x in words(text)] + [None] for doc, text in docs}
    counts = Counter(w for doc in tokens if training(doc) for w in tokens[doc])
    n, v = sum(counts.values()), len(counts)
    return {doc: (len(t), sum(counts[w] > 0 for w in t), n,
                  sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t)) for doc, t in tokens.items()}


def first_fit(lengths, capacity):
    """How many sequences first-fit decreasing needs."""
    free = []
    for n in sorted(lengths, reverse=True):
        k = next((k for k, f in enumerate(free) if f >= n), None)
        if k is None:
            free.append(capacity - n)
        else:
            free[k] -= n
    return len(free)
