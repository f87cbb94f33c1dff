"""Plain Python versions of corpus operators, for small tables."""

import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def groups(rows, percent=75):
    """(doc_id, shingles, smallest linked doc_id, kept) for each (doc_id, text)."""
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for i, shingles in enumerate(sets):
        for j, n in Counter(j for s in shingles for j in holders[s]).items():
            if 100 * n >= percent * (len(shingles) + len(sets[j]) - n):
                root[max(find(i), find(j))] = min(find(i), find(j))
        for s in shingles:
            holders[s].append(i)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), lowest[find(i)], doc_id == lowest[find(i)]) for i, (doc_id, _) in enumerate(rows))


def statistics(text):
    """Words, their characters, symbols, repeated lines, and words in repeated five-word windows."""
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
    times = Counter(windows)
    covered = {k + i for k, window in enumerate(windows) if times[window] > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def base_scores(texts, held_out):
    """(tokens, known tokens, log10 probability by single counts) of each text."""
    tokens = [[*words(t), " "] for t in texts]
    counts = Counter(w for t, out in zip(tokens, held_out, strict=True) if not out for w in t)
    total = sum(counts.values()) + len(counts) + 1
    return [(len(t), sum(counts[w] > 0 for w in t), sum(math.log10((counts[w] + 1) / total) for w in t)) for t in tokens]


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def personal_data(text):
    """(start, end, kind) of e-mail addresses, network addresses, card and phone numbers."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and _luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((m.start(), m.end(), kind))
    return found
