"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def grams(words: list, size: int) -> list[tuple]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def covered(starts, size: int) -> set[int]:
    return {i + j for i in starts for j in range(size)}


def repeated_passages(docs: dict, size: int = 13) -> dict:
    """doc_id -> (words, removed words, digest of the kept ones)."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in docs.items()}
    first: dict = {}
    for d in sorted(words):
        for g in grams(words[d], size):
            first.setdefault(g, d)
    out = {}
    for d, w in words.items():
        gone = covered([i for i, g in enumerate(grams(w, size)) if first[g] < d], size)
        out[d] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def contamination(docs: dict, items: dict, size: int = 10) -> dict:
    """doc_id -> (words, hit words, items, digest of the item ids)."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items.items():
        w = word.findall((text or "").translate(LOWER))
        if w:
            for g in grams(w, min(size, len(w))):
                windows[g].add(item)
    lengths = {len(g) for g in windows}
    out = {}
    for d, text in docs.items():
        w = word.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in lengths:
            for i, g in enumerate(grams(w, n)):
                if g in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[g]
        out[d] = (len(w), len(hit), len(found), sha(",".join(sorted(map(str, found)))))
    return out


def near_duplicates(docs: dict, size: int = 3, percent: int = 85) -> dict:
    """doc_id -> (shingles, smallest id reachable through links)."""
    sets = {}
    for d, text in docs.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[d] = set(grams(w, size)) if len(w) >= size else {tuple(w)} if w else set()
    root = {d: d for d in docs}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(docs)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (small + large - both):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {d: (len(sets[d]), find(d)) for d in docs}


def repeated_lines(docs: dict, chars: int = 20, documents: int = 3) -> dict:
    """doc_id -> (lines, dropped lines, digest of the kept text)."""
    lines = {d: (t or "").split("\n") for d, t in docs.items()}
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACES).translate(LOWER)
    for d, own in lines.items():
        for line in own:
            if len(key(line)) >= chars:
                holders[key(line)].add(d)
    out = {}
    for d, own in lines.items():
        kept = [x for x in own if len(h := holders.get(key(x), ())) < documents or d == max(h)]
        out[d] = (len(own), len(own) - len(kept), sha("\n".join(kept)))
    return out


def secrets(text: str | None) -> list[tuple]:
    """``(start, order of the kind, end)`` of the base rules' matches."""
    text, out = text or "", []
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (pattern, group, least) in enumerate(
        [(assign, 2, 12), (r"AKIA[A-Z0-9]+", 0, 18), (r"[0-9a-f]+", 0, 16)]
    ):
        out += [(m.start(), order, m.end()) for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return sorted(out)


def best_matches(vectors: dict, every: int = 50, k: int = 5) -> set[tuple]:
    """(query, rank, vector, score) by comparing all pairs."""
    out = set()
    for q in vectors:
        if q % every == 0:
            scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
            out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


def judged(url: str | None) -> tuple:
    """(host, path, deciding site rule)."""
    rules = ["com/", "example.com/en/", "www.example.com/en/", "net/es/", "net/fr/"]
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
    fits = []
    for rule in rules:
        site, slash, rest = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + rest):
            fits.append((len(rule), rule))
    return host, path, max(fits)[1] if fits else None
