"""Plain, slow versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

BLANK = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BENCH_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def exact_groups(docs):
    """doc_id -> (keep_id, group_size, kept, sha256)."""
    groups = defaultdict(list)
    for i, t in docs:
        groups[BLANK.sub("", t or "")].append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, sha(t)) for t, g in groups.items() for _, i in g}


def contamination(docs, items, window=10):
    """doc_id -> (n_words, n_hit, n_items, items, contaminated)."""
    grams = defaultdict(set)
    for i, t in items:
        words = BENCH_WORD.findall((t or "").translate(LOWER))
        n = min(window, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            grams[tuple(words[k:k + n])].add(str(i))
    out = {}
    for i, t in docs:
        words, hit, found = BENCH_WORD.findall((t or "").translate(LOWER)), set(), set()
        for n in {len(g) for g in grams}:
            for k in range(len(words) - n + 1):
                if ids := grams.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= ids
        out[i] = (len(words), len(hit), len(found), ",".join(sorted(found)), bool(hit))
    return out


def luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


BASE_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
}


def personal_data(text):
    """(n_email, n_ip, n_card, n_phone, spans of these kinds)."""
    spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, fits)) in enumerate(BASE_KINDS.items())
             for m in re.finditer(pattern, text or "") if fits(m[0])]
    counts = Counter(s[2] for s in spans)
    return (*[counts[k] for k in BASE_KINDS], ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)))


def repeated_windows(docs, units, width):
    """doc_id -> list of booleans: the unit lies in a window that also starts earlier."""
    seen, out = set(), {}
    for i, t in sorted(docs):
        parts = units(t)
        gone = [False] * len(parts)
        for k in range(len(parts) - width + 1):
            window = parts[k:k + width] if isinstance(parts, bytes) else tuple(parts[k:k + width])
            if window in seen:
                gone[k:k + width] = [True] * width
            seen.add(window)
        out[i] = gone
    return out


def shingles(text, width=5):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def near_components(docs):
    """doc_id -> (n_shingles, component_id), all pairs compared through shared shingles."""
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    where, shared = defaultdict(list), Counter()
    for i, s in sorted(sets.items()):
        for x in s:
            shared.update((j, i) for j in where[x])
            where[x].append(i)
    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def simhash(text):
    words = WORD.findall((text or "").translate(LOWER))
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + width]).encode(), 42) for k in range(len(words) - width + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def fingerprint_components(docs, radius=4):
    """doc_id -> (fingerprint, component_id), all pairs compared."""
    prints = {i: simhash(t) for i, t in docs}
    component = {i: i for i in prints}
    for i in sorted(prints):
        for j in sorted(prints):
            if j < i and component[i] != component[j] and (prints[i] ^ prints[j]).bit_count() <= radius:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (f"{prints[i]:016x}", component[i]) for i in prints}


def ranking(docs, items, k=10):
    """Rows (item_id, rank, doc_id, score)."""
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, total, df = len(held), sum(c.total() for _, c in held), Counter(w for _, c in held for w in c)
    rows = []
    for item, text in items:
        query, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for i, c in held:
            length = 100 - 75 + 75 * c.total() * n // total
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * length))
                        for w, q in query.items() if w in c)
            scores += [(-score, i)] if score else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def prefix_nodes(convs):
    """One tuple per prefix of ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved, rows = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1]) if p else 0)
        ends = sorted(c for c in members[p] if len(convs[c]) == len(p))
        rows.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]),
                     leaves[p], saved[p], sha(",".join(map(str, ends)))))
    return rows
