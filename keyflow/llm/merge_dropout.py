"""Byte-pair encoding in the manner of SentencePiece, with keyed merge-dropout.

An encoder starts from characters and merges the neighbours whose merged piece
ranks best, leftmost first, until no pair makes a piece.  With dropout, a
candidate merge is skipped if a keyed hash of its place in the text and of the
merged piece falls below the rate.  The same key gives the same pieces again;
another key gives another segmentation of the same text.

Texts without long unbroken runs are encoded many words at a time, one merge a
word and turn.  Long runs go through an agenda (a heap of candidate merges).
"""

from __future__ import annotations

import heapq

import numpy as np
import sentencepiece

from keyflow.llm.texts import mix, mix_one

SPACE = "▁"
NONE = np.iinfo(np.int64).max
LONG_RUN = 64
FREE = -2
_CODES = 0x110000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A merge vocabulary as arrays, read from a SentencePiece model with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(len(model))]
        plain = {name: i for i, name in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.size = len(names)
        self.char = np.full(_CODES, -1, np.int32)
        pairs = {}
        if any(SPACE in name.lstrip(SPACE) for name in plain):
            raise ValueError("pieces that hold a space after other characters are not supported")
        order = sorted(plain, key=lambda name: (-model.get_score(plain[name]), plain[name]))
        for rank, name in enumerate(order):
            if len(name) == 1:
                self.char[ord(name)] = plain[name]
            for cut in range(1, len(name)):
                if name[:cut] in plain and name[cut:] in plain:
                    pairs[plain[name[:cut]] * self.size + plain[name[cut:]]] = rank
        self.by_rank = np.array([plain[name] for name in order], np.int32)
        self.pairs = pairs
        self.levels = _table(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64))
        text = [bytes([self.byte.tolist().index(i)]) if model.is_byte(i) else name.replace(SPACE, " ").encode() if name in plain and plain[name] == i else b"" for i, name in enumerate(names)]
        self.lengths = np.array([len(t) for t in text], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(text), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair merges into, or NONE.  Symbols below 0 merge with nothing."""
        pair = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.size + right, -1)
        found, rest = np.full(len(pair), NONE), np.arange(len(pair))
        for level, (keys, ranks) in enumerate(self.levels):
            at = _slot(pair, len(keys), level)
            held = keys[at]
            hit = held == pair
            found[rest[hit]] = ranks[at[hit]]
            other = ~hit & (held != FREE)  # only what found its slot taken is in a later table
            pair, rest = pair[other], rest[other]
        return found

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the pieces, one after the other."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[ids] - ends + lengths, lengths)]


def _slot(keys: np.ndarray, slots: int, level: int) -> np.ndarray:
    x = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    return (x >> np.uint64(65 - slots.bit_length())).view(np.int64)


def _table(keys: np.ndarray, values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash tables without chains: what finds its slot taken goes to the next table."""
    levels = []
    while len(keys) or not levels:
        slots = max(16, 1 << (8 * len(keys)).bit_length())
        at = _slot(keys, slots, len(levels))
        held, kept = np.full(slots, FREE), np.zeros(slots, np.int64)
        held[at], kept[at] = keys, values
        levels.append((held, kept))
        rest = held[at] != keys
        keys, values = keys[rest], values[rest]
    return levels


class Encoder:
    """Encodes texts with one vocabulary, dropout rate and seed."""

    def __init__(self, pieces: Pieces, dropout: float, seed: int):
        self.pieces, self.seed = pieces, seed
        self.below = np.uint64(min(int(dropout * 2**64), 2**64 - 1))

    def _candidates(self, left, right, keys) -> np.ndarray:
        rank = self.pieces.rank(left, right)
        if self.below:
            made = np.flatnonzero(rank != NONE)
            rank[made[mix(keys[made] ^ rank[made].view(np.uint64) * _SPREAD, self.seed) < self.below]] = NONE
        return rank

    def _candidate(self, left: int, right: int, key: int) -> int:
        """``_candidates`` for a single pair."""
        rank = self.pieces.pairs.get(left * self.pieces.size + right, NONE) if left >= 0 and right >= 0 else NONE
        if rank != NONE and self.below and mix_one(key ^ rank * int(_SPREAD) & (1 << 64) - 1, self.seed) < self.below:
            return NONE
        return rank

    def _long_run(self, run: np.ndarray, run_keys: np.ndarray) -> None:
        """Merge one run in place by an agenda; a symbol that is merged away becomes -2."""
        after = list(range(1, len(run) + 1))
        before = list(range(-1, len(run) - 1))
        rank = self._candidates(run[:-1], run[1:], run_keys[:-1])
        symbols, keys, by_rank = run.tolist(), run_keys.tolist(), self.pieces.by_rank
        agenda = [(r, i, symbols[i], symbols[i + 1]) for i, r in enumerate(rank.tolist()) if r != NONE]
        heapq.heapify(agenda)
        while agenda:
            best, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if j >= len(symbols) or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = int(by_rank[best]), -2, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(symbols):
                    b = after[a]
                    r = self._candidate(symbols[a], symbols[b], keys[a])
                    if r != NONE:
                        heapq.heappush(agenda, (r, a, symbols[a], symbols[b]))
        run[:] = symbols

    def encode(self, texts: list[str], text_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text begins among them (and the end)."""
        p = self.pieces
        marked = [" " + t if t else "" for t in texts]
        codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.int64)
        bounds = np.cumsum([0, *map(len, marked)])
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        own_space = codes == ord(SPACE)  # written as bytes, or it would come back as a space
        codes[codes == 32] = ord(SPACE)
        symbols = p.char[codes]
        symbols[own_space] = -1
        place = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
        keys = mix(np.repeat(text_keys, np.diff(bounds)) + place.astype(np.uint64))
        unknown, space = symbols < 0, codes == ord(SPACE)
        cut = np.ones(len(codes) + 1, bool)  # no piece reaches from another character into a space, or over unknown ones
        cut[1:-1] = space[1:] & ~space[:-1] | unknown[1:] | unknown[:-1]
        cut[bounds] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts)
        for i in np.flatnonzero(lengths > LONG_RUN):
            self._long_run(symbols[starts[i] : starts[i + 1]], keys[starts[i] : starts[i + 1]])
        short = (lengths > 1) & (lengths <= LONG_RUN)
        self._short_runs(symbols, keys, starts[:-1][short], lengths[short])
        return self._ids(symbols, codes, own_space, bounds)

    def _short_runs(self, symbols: np.ndarray, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Merge many runs in place, each by its best candidate in every turn."""
        size = len(symbols)
        inside = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        last = np.zeros(size, bool)
        last[starts + lengths - 1] = True
        pairs = inside[~last[inside]]
        best = np.full(size, NONE)  # rank and place of the candidate that begins at each symbol
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        first = np.zeros(size + 1, bool)
        first[starts] = True

        def propose(a: np.ndarray, b: np.ndarray) -> None:
            rank = self._candidates(symbols[a], symbols[b], keys[a])
            best[a] = np.where(rank == NONE, NONE, (rank << 32) + a)

        propose(pairs, pairs + 1)
        while len(starts):
            top = np.minimum.reduceat(best, starts)
            going = top != NONE
            starts, top = starts[going], top[going]
            i = top & 0xFFFFFFFF
            j = after[i]
            symbols[i] = self.pieces.by_rank[top >> 32]
            symbols[j] = -2
            best[j] = NONE
            ended = last[j]
            last[i] |= ended
            after[i] = after[j]
            on = ~ended
            before[after[i[on]]] = i[on]
            best[i[ended]] = NONE
            propose(i[on], after[i[on]])
            back = i[~first[i]]
            propose(before[back], back)

    def _ids(self, symbols: np.ndarray, codes: np.ndarray, own_space: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drop the symbols merged away and spell unknown characters as bytes."""
        width = np.where(symbols == -2, 0, 1)
        unknown = np.flatnonzero(symbols == -1)
        spelled = [chr(c).encode() for c in codes[unknown].tolist()]
        width[unknown] = [len(s) for s in spelled]
        ends = np.cumsum(width)
        out = np.empty(ends[-1], np.int32)
        kept = symbols >= 0
        out[ends[kept] - 1] = symbols[kept]
        if len(unknown):
            widths = width[unknown]
            at = np.repeat(ends[unknown] - np.cumsum(widths), widths) + np.arange(widths.sum())
            out[at] = self.pieces.byte[np.frombuffer(b"".join(spelled), np.uint8)]
        return out, np.concatenate([[0], ends])[bounds]
