"""Tokenizer file helpers and cached encoding, so each distinct word is encoded once instead of at every occurrence."""

import os
import re
import struct
from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lapwise.llm.tasks import MemoCache

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

Encoder = Callable[[str], list[int]]
BatchEncoder = Callable[[list[str]], list[bytes]]

_CACHE_MAX_SEGMENTS = 1 << 19
_CACHE_MAX_BYTES = 1 << 25

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))

# Split patterns of public tokenizers that never produce a token crossing a segment boundary.
_WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)


def make_word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes and pre-tokenizes a text into the words that the tokenizer's model encodes."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to bytes."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _between(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >= low) & (values <= high)


def _find_segment_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the segment start offsets in concatenated UTF-8 texts. The last of ``text_starts`` is the end offset.

    A segment starts at a space or newline that follows a character known not to be whitespace, and at a period or
    comma that follows a character known to be a letter.
    """
    candidates = np.flatnonzero(data <= ord("."))
    current, prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in range(4)
    )
    case_folded = prev1 | 0x20
    # Characters with lead byte 0xC3 are letters, except for the multiplication and division signs.
    after_letter = _between(case_folded, ord("a"), ord("z")) | (
        (prev2 == 0xC3) & (case_folded != 0xB7)
    )
    # Non-ASCII whitespace has lead byte 0xC2 or 0xE1 to 0xE3.
    after_non_space = _between(prev1, 0x21, 0x7E) | _between(prev2, 0xC3, 0xDF)
    after_non_space |= (prev3 == 0xE0) | _between(prev3, 0xE4, 0xEF)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[candidates] = (np.isin(current, list(b" \n")) & after_non_space) | (
        np.isin(current, list(b".,")) & after_letter
    )
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def make_whole_text_encoder(encode_text: Encoder) -> BatchEncoder:
    """Return a batch encoder that encodes each text in a single call and serializes its ids with ``pack_ids``."""
    return lambda texts: [pack_ids(encode_text(text)) for text in texts]


def make_cached_segment_encoder(
    tokenizer: Tokenizer, encode_text: Encoder, encode_word: Encoder
) -> BatchEncoder:
    """Return a batch encoder that splits texts into word-sized segments and caches each segment's packed ids.

    The result is exact for tokenizers that satisfy ``cuts_at_words``. These map Latin letters independently, so a plain
    word is translated with a lookup table and passed to ``encode_word``, and only other segments need the full
    ``encode_text`` pipeline. The cache is bounded by both entry count and bytes of source text.
    """
    split_words = make_word_splitter(tokenizer)
    letters = "".join(
        letter for letter in _LATIN_LETTERS if len(split_words(f"a{letter}a")) == 1
    )
    space_prefix = split_words(" a")[0].removesuffix("a")
    translation_table = str.maketrans(
        {" ": space_prefix, **{letter: split_words(letter)[0] for letter in letters}}
    )
    is_plain_word = re.compile(f" ?[{letters}]+").fullmatch

    def encode_segment(segment: str) -> bytes:
        return pack_ids(
            encode_word(segment.translate(translation_table))
            if is_plain_word(segment)
            else encode_text(segment)
        )

    cache, lookup_bytes = MemoCache(encode_segment, _CACHE_MAX_SEGMENTS), 0

    def encode(texts: list[str]) -> list[bytes]:
        nonlocal lookup_bytes
        if lookup_bytes > _CACHE_MAX_BYTES:
            cache.clear()
            lookup_bytes = 0
        utf8_texts = [text.encode() for text in texts]
        data, text_starts = b"".join(utf8_texts), np.cumsum([0, *map(len, utf8_texts)])
        starts = _find_segment_starts(np.frombuffer(data, np.uint8), text_starts)
        segments = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        lookup_bytes += segments.dictionary.nbytes
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            list(map(cache.__getitem__, distinct_segments)), pa.large_binary()
        ).take(segments.indices)
        _, offsets, id_buffer = ids.buffers()
        text_boundaries = np.frombuffer(offsets, np.int64)[
            starts.searchsorted(text_starts)
        ]
        return [
            id_buffer[start:end].to_pybytes()
            for start, end in pairwise(text_boundaries)
        ]

    return encode


def _flatten_steps(stage: dict | None) -> list[dict]:
    """Return the steps of a tokenizer file's normalizer or pre-tokenizer, flattening nested sequences."""
    if stage is None:
        return []
    nested = stage.get("normalizers", stage.get("pretokenizers"))
    return (
        [stage]
        if nested is None
        else [step for part in nested for step in _flatten_steps(part)]
    )


def _is_local(step: dict) -> bool:
    return (
        step["type"] in ("NFC", "NFD", "Lowercase")
        or step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        or (step["type"] == "ByteLevel" and not step.get("add_prefix_space", True))
    )


def _splits_words(step: dict) -> bool:
    if step["type"] == "Split":
        return (
            step["pattern"].get("Regex") in _WORD_PATTERNS
            and step["invert"]
            and step["behavior"] == "Removed"
        )
    return _is_local(step) and step.get("use_regex", False)


def cuts_at_words(definition: dict) -> bool:
    """Return whether a tokenizer file uses only steps for which ``make_cached_segment_encoder`` is known to be exact."""
    first_step, *other_steps = _flatten_steps(definition["pre_tokenizer"]) or [
        {"type": None}
    ]
    return (
        _splits_words(first_step)
        and all(map(_is_local, _flatten_steps(definition["normalizer"]) + other_steps))
        and all(
            re.fullmatch(r"<[^\s.,]+>", token["content"])
            for token in definition["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in definition["added_tokens"]
        )
    )
