"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Dropping the last token from the encoding of a word's prefix gives the encoding of a shorter prefix (Berglund and
van der Merwe, 2023), so it is enough to track the last token of every prefix. An Aho-Corasick automaton lists the
tokens that end at each position. Exactly one is compatible with the last token of the preceding prefix, meaning no
merge would cross their boundary. Backtracking from the end then yields the ids, in time linear in the word length.

Tokenizers are loaded from the JSON files of the ``tokenizers`` library, whose normalizers and pre-tokenizers split
the text into words. The job is a single pass over the documents, with no shuffle.
"""

import json
import re
from collections.abc import Callable
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapwise.llm.segments import (
    ID_TYPE,
    make_cached_segment_encoder,
    cuts_at_words,
    make_whole_text_encoder,
    make_word_splitter,
)
from lapwise.llm.tasks import MemoCache, to_valid_utf8, flat_map

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")
_PAIR_CACHE_SIZE = 1 << 18
# In vocabularies with an end-of-word suffix, the last character of a word is a distinct symbol. It is
# represented by shifting its code point by this offset, into a private-use plane.
_WORD_END_SHIFT = 0xF0000


class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer with an optional end-of-word suffix. Size is linear in the file."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            flag
            for token in config["added_tokens"]
            for flag in _UNSUPPORTED_FLAGS
            if token[flag]
        ]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or unsupported
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer {unsupported or ''}"
            )

        self.word_end = model.get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.spellings = {
            token: token_str
            for token_str, token in (model["vocab"] | self.added).items()
        }
        self.cuts_at_words = cuts_at_words(config)
        self.text_steps = json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        self.ranks: dict[tuple[int, int], int] = {}
        self.origins: dict[int, tuple[int, int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for token, symbols in self._replay(model["vocab"], model["merges"]).items():
            self.automaton.add_word(symbols, (token, len(symbols)))
        self.automaton.make_automaton()

    def _replay(self, vocab: dict[str, int], merges: list) -> dict[int, str]:
        """Replay the merges to record ranks and origins, and return the symbols of the tokens encoding can produce."""
        symbols = {
            token: token_str
            for token_str, token in vocab.items()
            if len(token_str) == 1
        }
        symbols |= {
            vocab[char + self.word_end]: self.symbols(char)
            for char in list(symbols.values())
        }
        seen_tokens = set(symbols)
        for rank, merge in enumerate(merges):
            left_str, right_str = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                vocab[left_str],
                vocab[right_str],
                vocab[left_str + right_str],
            )
            if (
                left not in seen_tokens
                or right not in seen_tokens
                or token in seen_tokens
            ):
                raise ValueError(
                    f"Merge {rank} does not make a new token of two earlier ones"
                )
            seen_tokens.add(token)
            if left in symbols and right in symbols and self.compatible((left, right)):
                symbols[token] = symbols[left] + symbols[right]
                self.origins[token] = rank, left, right
            self.ranks[left, right] = rank
        return symbols

    def symbols(self, word: str) -> str:
        """Convert a word to the automaton's input symbols."""
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT) if self.word_end else word
        )

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Return whether the concatenated symbols of two tokens encode back to the same two tokens.

        Merges at the boundary are undone in reverse rank order. The pair is incompatible if the two tokens
        that become adjacent could have merged before the merge that was undone.
        """
        left, right = pair
        rank_limit = float("inf")
        while self.ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self.origins.get(left, (-1, left, left))
            right_rank, right_head, _ = self.origins.get(right, (-1, right, right))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which is the one across the boundary.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


class Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        pipeline = Tokenizer.from_str(vocabulary.text_steps)
        self.split = make_word_splitter(pipeline)
        self.join = pipeline.decoder.decode if pipeline.decoder else " ".join
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self.added = re.compile(
            "({})".format("|".join(map(re.escape, longest_first)) or "(?!)")
        )
        self.compatible = MemoCache(vocabulary.compatible, _PAIR_CACHE_SIZE)
        if vocabulary.cuts_at_words:
            self.packed_ids = make_cached_segment_encoder(
                pipeline, self._encode_text, self._encode_word
            )
        else:
            self.packed_ids = make_whole_text_encoder(self._encode_text)

    def _encode_word(self, word: str) -> list[int]:
        last_tokens, compatible = [], self.compatible
        for end, match in self.vocabulary.automaton.iter(self.vocabulary.symbols(word)):
            if end == len(last_tokens):
                token, length = match
                if length > end or compatible[last_tokens[end - length][0], token]:
                    last_tokens.append(match)
        ids, end = [], len(word)
        while end:
            token, length = last_tokens[end - 1]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for i, part in enumerate(self.added.split(text)):
            if i % 2:
                ids.append(self.vocabulary.added[part])
            else:
                for word in self.split(part):
                    ids += self._encode_word(word)
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Encode each text to token ids, without adding special tokens, truncating or padding."""
        return [
            np.frombuffer(ids, ID_TYPE).astype(np.int32)
            for ids in self.packed_ids(texts)
        ]

    def decode(self, ids: list[int | None]) -> str:
        """Decode token ids to text, including special tokens. Unknown and null ids are skipped."""
        return self.join(list(filter(None, map(self.vocabulary.spellings.get, ids))))


_IDS_FIELD = pa.field("ids", pa.list_(pa.int32()))
_DECODED_FIELD = pa.field("decoded", pa.string())


def _apply_codec(
    df: DataFrame,
    id_column: str,
    source: Column,
    tokenizer: str | Path,
    convert: Callable,
    fields: list[pa.Field],
) -> DataFrame:
    vocabulary = Vocabulary(tokenizer)

    def init_task() -> Callable:
        codec = Codec(vocabulary)
        return lambda values: ([row] for row in convert(codec, values))

    return flat_map(
        df.select(id_column, source.alias("source")), init_task, pa.schema(fields)
    )


def encode(
    docs: DataFrame,
    tokenizer: str | Path,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its full text, matching the ``tokenizers`` library.

    Null or empty text produces no ids. A special token's string in the text is encoded as that token. Each input row
    produces one output row, including duplicates and null ids. Other columns are ignored. Empty input returns no rows.
    """
    texts = to_valid_utf8(text_column)
    return _apply_codec(
        docs,
        id_column,
        texts,
        tokenizer,
        lambda codec, batch: zip(codec.encode(batch)),
        [_IDS_FIELD],
    )


def decode(
    df: DataFrame,
    tokenizer: str | Path,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's id and ``decoded`` text. Null or empty id lists decode to ""; otherwise see ``encode``."""
    ids = F.coalesce(ids_column, F.array())
    return _apply_codec(
        df,
        id_column,
        ids,
        tokenizer,
        lambda codec, batch: zip(map(codec.decode, batch)),
        [_DECODED_FIELD],
    )


def round_trip(
    docs: DataFrame,
    tokenizer: str | Path,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode in one pass, returning the token ``ids`` and the ``decoded`` text as a model would see it."""

    def encode_and_decode(codec: Codec, texts: list[str]) -> list[tuple]:
        return [(ids, codec.decode(ids.tolist())) for ids in codec.encode(texts)]

    return _apply_codec(
        docs,
        id_column,
        to_valid_utf8(text_column),
        tokenizer,
        encode_and_decode,
        [_IDS_FIELD, _DECODED_FIELD],
    )
