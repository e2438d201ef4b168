"""What the quality classifier looks at: two separate views of a document.

Each view is a list of codes, one a feature; a code names the feature and the
range that its value falls into.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

RANGES = 16
_SETS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n", b".,;:'\"-()", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
#: One column for each set of bytes.
_MEMBERS = np.array([[b in s for s in _SETS] for b in range(256)], np.float64)
TEXT_FEATURES = len(_SETS) + 6
TEXT_CODES = TEXT_FEATURES * RANGES
SOURCES, LANGUAGES = 1024, 64
META_CODES = SOURCES + LANGUAGES + 4 * RANGES


def text_codes(data: bytes, counts: Counter[bytes]) -> list[int]:
    """Shares of kinds of characters, lengths of words and sentences, and how much repeats.

    ``counts`` holds how often each word of the text occurs.
    """
    size = max(1, len(data))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _MEMBERS / size
    lines = data.split(b"\n")
    n = max(1, counts.total())
    values = [*shares, min(1.0, len(data) / n / 32), len(counts) / n, max(counts.values(), default=0) / n,
              len(set(lines)) / len(lines), min(1.0, n / len(lines) / 256), min(1.0, (data.count(b".") + data.count(b"!") + data.count(b"?")) * 8 / n)]
    return [i * RANGES + min(RANGES - 1, int(RANGES * v**0.5)) for i, v in enumerate(values)]
