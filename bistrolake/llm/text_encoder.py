"""Encode text as token ids using a Hugging Face `tokenizers` file."""

import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from bistrolake.llm.batches import WordTokenCache, Words, as_list, split_bytes

_PROBE_TEXT = " One\ttwo,\n3\v'd\fé.\r.  ́Σ "
_TEXT_BATCH_SIZE = 256
_ID_LIST_TYPE = pa.list_(pa.int32())

# Byte-level vocabularies map these bytes to code points from U+0100 up, and the rest to Latin-1.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
# Matches anything except visible Latin characters, which all regex engines classify the same way.
_NON_LATIN = "[^!-~¡-ɏ]"


class TextEncoder:
    """A tokenizer for Spark tasks. Broadcast it so that each worker reuses it across tasks.

    If the tokenizer discards whitespace between words, each distinct word is encoded only once,
    which yields the same ids several times faster. Otherwise whole texts are encoded. With
    `literal_specials`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_file: str, literal_specials: bool = False) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._literal_specials = literal_specials
        self._words = WordTokenCache()
        self._pre_tokens = WordTokenCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without truncating or adding special tokens. Null text yields no ids."""
        if not self._ignores_spacing:
            return pa.array(self._ids(as_list(texts.fill_null(""))), _ID_LIST_TYPE)
        encode_words = self._pack_in_bulk if self._splitter else self._pack
        return self._words.ids(Words.between_spaces(texts), encode_words)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encode_batch = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        return [
            encoding.ids
            for batch in _batch_texts(texts)
            for encoding in encode_batch(batch)
        ]

    def _pack(self, words: pa.Array) -> pa.Array:
        return _as_binaries(pa.array(self._ids(as_list(words)), _ID_LIST_TYPE))

    def _pack_in_bulk(self, words: pa.Array) -> pa.Array:
        """Encode words like `_pack`, but call the tokenizer's normalizer and model directly.

        This skips offset tracking, which dominates the library's runtime and is not needed here.
        Words containing an added token or a `_NON_LATIN` character fall back to `_pack`.
        """
        needs_fallback = pc.match_substring_regex(words, _NON_LATIN)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            contains_token = pc.match_substring(
                words, token.content, ignore_case=token.normalized
            )
            needs_fallback = pc.or_(needs_fallback, contains_token)
        fast_path_words = as_list(pc.if_else(needs_fallback, "a", words))
        lines = (" ".join(batch) + " " for batch in _batch_texts(fast_path_words))
        normalized = "".join(map(self._tokenizer.normalizer.normalize_str, lines))
        pre_tokens = pa.array(self._splitter.findall(normalized), pa.large_string())
        word_offsets = np.concatenate(
            [[0], np.flatnonzero(pc.equal(pre_tokens, " ")) + 1]
        )

        ids = self._pre_tokens.ids(
            Words.of(pre_tokens, word_offsets), self._pack_pre_tokens
        )
        fallback_ids = self._pack(words.filter(needs_fallback))
        return pc.replace_with_mask(_as_binaries(ids), needs_fallback, fallback_ids)

    def _pack_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        byte_level_texts = (
            (
                text.strip()
                if text.isascii()
                else text.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            for text in as_list(pre_tokens)
        )
        tokenized = map(self._tokenizer.model.tokenize, byte_level_texts)
        ids = [
            array("i", [token.id for token in tokens]).tobytes() for tokens in tokenized
        ]
        return pa.array(ids, pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._literal_specials
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        space_ids, text_ids, *word_ids = self._ids(
            [" \t\n\v\f\r", _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        return not space_ids and text_ids == [
            token_id for ids in word_ids for token_id in ids
        ]

    @cached_property
    def _splitter(self) -> "regex.Pattern | None":
        """A regex matching pre-tokens and spaces, or None if the tokenizer is not compatible.

        Requires a pre-tokenizer that extracts regex matches and then applies byte-level encoding.
        """
        normalizer = self._tokenizer.normalizer
        if not normalizer or normalizer.normalize_str("a b ") != "a b ":
            return None
        match (json.loads(self._definition)["pre_tokenizer"] or {}).get(
            "pretokenizers"
        ):
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (
                "(" not in pattern
            ):
                return regex.compile(f" |{pattern}")
        return None


def _as_binaries(ids: pa.ListArray) -> pa.Array:
    return split_bytes(ids.values.to_numpy().view("u1"), 4 * ids.offsets.to_numpy())


def _batch_texts(texts: list[str]) -> Iterator[list[str]]:
    return (
        texts[i : i + _TEXT_BATCH_SIZE] for i in range(0, len(texts), _TEXT_BATCH_SIZE)
    )
