"""A byte-level BPE tokenizer, vectorized over Arrow columns."""

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from shoptrail.llm.tasks import flatten_bytes, sizes_to_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# All regex engines split "plain" words identically: those up to this size, in the scripts from Latin to Cyrillic.
PLAIN_WORD_BYTES = 64
LAST_PLAIN_BYTE = 0xD3

# The pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPACE_BYTE = 0x20
# UTF-8 lead bytes of the non-ASCII Unicode whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """A tokenizer that matches the tokenizers library exactly, but encodes each distinct word in a column only once.

    The byte-level split pattern always starts a new pre-token at a space followed by a visible character, so the
    words between such spaces can be encoded independently. Plain words are encoded with tiktoken, which applies
    the same merges several times faster. Truncation and padding are never applied.
    """

    def __init__(self, definition: str, match_special_tokens: bool = True) -> None:
        """``definition`` is the tokenizer JSON. Without ``match_special_tokens``, special tokens are encoded as text."""
        self.definition = definition
        self.match_special_tokens = match_special_tokens

    @classmethod
    def load(
        cls, path: str | None = None, match_special_tokens: bool = True
    ) -> "Vocabulary":
        """Load a tokenizer file, by default `DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``. Only the driver needs it."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text("utf-8")
        if not _is_plain_byte_level(json.loads(definition)):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalizer and prefix space"
            )
        return cls(definition, match_special_tokens)

    def __reduce__(self):
        return Vocabulary, (self.definition, self.match_special_tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in a column to token ids. The column must have no nulls."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == SPACE_BYTE)
        is_boundary[space_positions] = self._opens_word[data[space_positions + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        packed_ids, packed_offsets = flatten_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        id_offsets = packed_offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(id_offsets, pa.int32()), packed_ids.view(np.int32)
        )

    def encode_one(self, text: str) -> np.ndarray:
        """Encode a single text to token ids."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list to text, keeping special tokens. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        data, token_offsets = flatten_bytes(
            self._spelling_column.take(pc.if_else(is_known, flat_ids, None)).fill_null(
                b""
            )
        )
        text_offsets = token_offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            str(data[start:end].data, "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def spellings(self) -> list[bytes]:
        """The raw bytes of each token, indexed by token id."""
        unprintable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        codepoint_to_byte = {256 + i: byte for i, byte in enumerate(unprintable_bytes)}
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        id_to_bytes = {
            token_id: token.translate(codepoint_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= self._added_tokens
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    @cached_property
    def longest_added_token(self) -> int:
        """The length of the longest added token, in bytes."""
        return max(map(len, self._added_tokens.values()), default=0)

    @cached_property
    def _spelling_column(self) -> pa.Array:
        return pa.array(self.spellings, pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self.match_special_tokens
        return tokenizer

    @cached_property
    def _merger(self) -> Encoding:
        ranks = {
            token: token_id
            for token_id, token in enumerate(self.spellings)
            if token_id not in self._added_tokens
        }
        return Encoding(
            "plain words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _added_tokens(self) -> dict[int, bytes]:
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        return {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }

    @cached_property
    def _opens_word(self) -> np.ndarray:
        """A lookup table by byte value: true if the byte cannot start whitespace or an added token."""
        is_word_start = np.arange(256) > SPACE_BYTE
        is_word_start[
            [
                *UNICODE_SPACE_LEAD_BYTES,
                *(token[0] for token in self._added_tokens.values()),
            ]
        ] = False
        return is_word_start

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Encode each word and pack its 32-bit token ids into one binary value."""
        data, offsets = flatten_bytes(words)
        is_plain_byte = (self._opens_word[data] & (data <= LAST_PLAIN_BYTE)) | (
            data == ord("\n")
        )
        sizes = np.diff(offsets)
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        is_plain = (
            (data[offsets[:-1]] == SPACE_BYTE)
            & (sizes > 1)
            & self._opens_word[second_bytes]
        )
        is_plain &= (sizes <= PLAIN_WORD_BYTES) & (
            np.diff(sizes_to_offsets(is_plain_byte)[offsets]) == sizes - 1
        )

        # Encode all plain words as one string, then recover the word boundaries from the tokens' byte lengths.
        ids = self._merger.encode_to_numpy(
            data[np.repeat(is_plain, sizes)].tobytes().decode()
        )
        token_offsets = sizes_to_offsets(
            pc.binary_length(self._spelling_column).to_numpy()[ids]
        )
        packed_offsets = (
            np.searchsorted(token_offsets, sizes_to_offsets(sizes[is_plain])) * 4
        )
        buffers = [None, pa.py_buffer(packed_offsets), pa.py_buffer(ids)]
        plain_ids = pa.Array.from_buffers(
            pa.large_binary(), len(packed_offsets) - 1, buffers
        )
        fallback_ids = [
            self.encode_one(word).tobytes()
            for word in words.filter(~is_plain).to_pylist()
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_ids, pa.array(fallback_ids, pa.large_binary())]
        ).take(indices)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
        and _has_ids_in_merge_order(config["model"])
    )


def _has_ids_in_merge_order(model: dict) -> bool:
    merged_ids = (
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    )
    return all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
