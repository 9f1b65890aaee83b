"""Plain statements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import xxhash

WHITE = " \t\n\x0b\x0c\r"


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def repeated_lines(docs: list[tuple], min_docs: int, keep_first: bool = False) -> dict:
    """id -> (text, n_lines, n_dropped)."""
    key = lambda line: ascii_lower(line.strip(WHITE))
    holders = defaultdict(list)
    for i, text in docs:
        for k in {key(x) for x in (text or "").split("\n")} - {""}:
            holders[k].append(i)
    out = {}
    for i, text in docs:
        lines, kept, seen = (text or "").split("\n"), [], set()
        for line in lines:
            k = key(line)
            if k and len(holders[k]) >= min_docs and not (keep_first and min(holders[k]) == i and k not in seen):
                continue
            seen.add(k)
            kept.append(line)
        out[i] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return out


SECRETS = {
    "assign": (re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def secrets(text: str | None) -> list[str]:
    found = [
        (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
        for rank, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
        for m in pattern.finditer(text or "") if len(m[group]) >= least
    ]
    return [x[2] for x in sorted(found)]


def simhash(text: str | None, size: int) -> int:
    words = [w for w in re.split(f"[{WHITE}]+", ascii_lower(text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints: dict, max_bits: int) -> dict:
    """id -> smallest id reachable over fingerprints at most so many bits apart."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def leaks(docs: list[tuple], items: list[tuple], window: int) -> dict:
    """id -> (n_words, n_hit, items)."""
    words = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[at : at + window])].add(item)
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(w[at : at + size])]
        out[i] = len(w), len(hit), sorted(str(x) for x in found if x is not None)
    return out


def weighted_jaccard(a: str, b: str) -> float:
    x, y = (Counter(re.findall(r"[^\W_]+", t.lower())) for t in (a, b))
    return sum((x & y).values()) / max(1, sum((x | y).values()))
