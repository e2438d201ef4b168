"""Find near copies of short passages inside long texts, by edit distance over words.

The CGK random walk (Chakraborty, Goldenberg and Koucky, 2016) reads a
sequence of words and at each step writes the current word and moves on by one
or not, as random bits of the word decide.  Walks over two sequences with few
edits soon fall into step again, so edit distance becomes Hamming distance of
what they write.  Some steps of a walk, picked at random, are a key; near
copies share one of several keys with high probability.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from keyflow.llm.texts import LOWER, TERM_BYTES, mix, portions, span_hashes, text_bytes, window_hashes, word_spans

#: Steps in a key, keys in a walk, and walks.  Measured recall over 0.97 where a fifth of the words are edited.
SAMPLED, KEYS, WALKS = 4, 9, 4
_FILLER = np.uint64(0x5851F42D4C957F2D)


def term_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column (lower-cased letters and digits), and where each text begins among them."""
    data, offsets = text_bytes(texts)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in portions(offsets):
        at, part = offsets[first : last + 1] - offsets[first], LOWER[data[offsets[first] : offsets[last]]]
        starts, ends = word_spans(part, at, TERM_BYTES)
        hashes.append(span_hashes(part, starts, ends))
        counts.append(np.diff(np.searchsorted(starts, at)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def walk_keys(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The keys of the windows of ``width`` words that begin at ``starts``: one row a window."""
    padded = np.concatenate([words, np.full(width, _FILLER)])
    windows = padded[starts[:, None] + np.arange(width + 1)] if len(starts) else np.zeros((0, width + 1), np.uint64)
    windows[:, width] = _FILLER  # where a walk stays once it has read all
    rng, out = np.random.default_rng(width), []
    begin = np.arange(len(starts)) * (width + 1)
    end = begin + width
    for walk in range(WALKS):
        picked = rng.integers(0, max(1, 2 * width - 2), (KEYS, SAMPLED))  # a walk of twice as many steps has read about all words
        at, keys = begin, np.zeros((KEYS, len(starts)), np.uint64)
        for step in range(int(picked.max()) + 1):
            if step % 64 == 0:
                moves = mix(windows, 1000 * (walk + 1) + step).view(np.int64)
            for key, sample in zip(*np.nonzero(picked == step)):
                keys[key] += mix(windows.take(at), int(sample))
            at = np.minimum(at + (moves.take(at) >> step % 64 & 1), end)
        out.append(mix(keys, walk))
    return np.concatenate(out).T


def fewest_edits(item: list[int], text: list[int]) -> int:
    """Edit distance from the item to the closest stretch of the text, with one bit a word of the item (Myers, 1999)."""
    n, places = len(item), defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, last = (1 << n) - 1, 1 << n - 1
    up, down, edits = full, 0, n
    best = n
    for word in text:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & full, up & across
        # "more" and "less": where the distance grows or falls from the last word of the text to this one.
        edits += bool(more & last) - bool(less & last)
        best = min(best, edits)
        more, less = more << 1, less << 1
        up, down = (less | ~((same | down) | more)) & full, more & (same | down) & full
    return best


def infix_distance(item: list[int], text: list[int]) -> tuple[int, int, int]:
    """Fewest edits that turn the item into some stretch of the text, and where that stretch starts and ends."""
    row = [(0, j) for j in range(len(text) + 1)]
    for i, word in enumerate(item, 1):
        now = [(i, 0)]
        for j, other in enumerate(text):
            cost, start = row[j]
            best = (cost + (word != other), start)
            if row[j + 1][0] + 1 < best[0]:
                best = (row[j + 1][0] + 1, row[j + 1][1])
            if now[j][0] + 1 < best[0]:
                best = (now[j][0] + 1, now[j][1])
            now.append(best)
        row = now
    end = min(range(len(row)), key=lambda j: (row[j][0], j))
    return row[end][0], row[end][1], end


class PassageIndex:
    """Items to look for, with their keys by size of window."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, similarity: float):
        self.items = [words[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        self.most_edits = [int((1 - similarity) * len(x) + 1e-9) for x in self.items]
        item_of = np.repeat(np.arange(len(self.items)), np.diff(bounds))
        #: Words, and pairs of neighbouring words, that items hold.
        self.known = [np.unique(words), np.unique(window_hashes(words, 2)[item_of[1:] == item_of[:-1]])]
        self.sizes = []
        by_size = defaultdict(list)
        for i, item in enumerate(self.items):
            if item:  # windows grow in steps of a fifth, so that a window holds most of its items' words
                by_size[len(item) if len(item) < 6 else int(1.2 ** int(np.log(len(item)) / np.log(1.2) + 1e-9))].append(i)
        for width, members in sorted(by_size.items()):
            keys = np.vstack([walk_keys(words[bounds[i] : bounds[i + 1]], np.zeros(1, np.int64), width) for i in members])
            tables = []
            for column in keys.T:
                order = np.argsort(column, kind="stable")
                tables.append((column[order], np.array(members)[order]))
            self.sizes.append((width, max(self.most_edits[i] for i in members), tables))

    def candidates(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a word position and an item whose window there shares a key."""
        counts = []
        for known, found in zip(self.known, (words, window_hashes(words, 2))):
            hit = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found if len(known) else np.zeros(len(found), bool)
            counts.append(np.concatenate([[0], np.cumsum(hit)]))
        found = set()
        for width, edits, tables in self.sizes:
            starts = np.arange(len(words))
            # An edit changes one word and two pairs: a window with fewer words or pairs of the items is no near copy.
            for size, known in enumerate(counts, 1):
                ends = np.minimum(starts + width - size + 1, len(known) - 1)
                starts = starts[known[np.maximum(ends, starts)] - known[starts] >= width - size + 1 - size * edits]
            keys = walk_keys(words, starts, width)
            for column, (sorted_keys, members) in zip(keys.T, tables):
                low, high = np.searchsorted(sorted_keys, column), np.searchsorted(sorted_keys, column, "right")
                for k in np.flatnonzero(high > low):
                    found.update((int(starts[k]), int(i)) for i in members[low[k] : high[k]])
        return found

    def search(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, edits, first word, end) of the best place of each item found in each text."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        done: dict[tuple[int, int], int] = {}
        for start, item in sorted(self.candidates(words), key=lambda c: (c[1], c[0])):
            text, most = int(text_of[start]), self.most_edits[item]
            if start < done.get((text, item), 0):
                continue
            first, last = max(int(bounds[text]), start - 2 * most - 1), min(int(bounds[text + 1]), start + len(self.items[item]) + 2 * most + 2)
            stretch = words[first:last].tolist()
            done[text, item] = start + most + 1  # what begins before that was in this stretch
            if fewest_edits(self.items[item], stretch) <= most:
                edits, a, b = infix_distance(self.items[item], stretch)
                here = edits, first + a - int(bounds[text]), first + b - int(bounds[text])
                best[text, item] = min(best.get((text, item), here), here)
        return [(text, item, *place) for (text, item), place in sorted(best.items())]
