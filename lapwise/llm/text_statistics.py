"""Document-level features for text quality classification: length, character distribution and repetition."""

import string
from collections import Counter
from collections.abc import Sequence
from operator import eq

import numpy as np

from lapwise.llm.quality import STOP_WORDS

_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')

# Each class is measured as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~=+_",
    "separators": b"|/\\",
    "brackets": b"()[]{}<>",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MASK = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.int64,
)

_WORD_STATISTICS = (
    "words",
    "mean_word_length",
    "longest_word",
    "distinct_word_share",
    "commonest_word_share",
    "stop_word_share",
    "doubled_word_share",
    "repeated_triple_share",
    "lines",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)
STATISTICS = (
    *_WORD_STATISTICS,
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "byte_entropy",
)


def _compute_word_statistics(text: bytes) -> tuple[float, ...]:
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    if not words:
        return (0.0,) * len(_WORD_STATISTICS)
    counts = Counter(words)
    trigrams = list(zip(words, words[1:], words[2:]))
    return (
        len(words),
        sum(map(len, words)) / len(words),
        max(map(len, counts)),
        len(counts) / len(words),
        (max(counts.values()) - 1) / len(words),
        sum(counts[word] for word in _STOP_WORDS & counts.keys()) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        (len(trigrams) - len(set(trigrams))) / len(words),
        len(lines),
        len(words) / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    )


def statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per UTF-8 text. Values are always finite, and all zero for an empty text."""
    features = np.zeros((len(texts), len(STATISTICS)), np.float32)
    for row, text in zip(features, texts):
        if text:
            counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            probs = counts[counts > 0] / len(text)
            row[:] = (
                *_compute_word_statistics(text),
                *(counts @ _BYTE_CLASS_MASK / len(text)),
                -(probs * np.log2(probs)).sum(),
            )
    return features
