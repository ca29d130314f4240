"""Encode texts as token ids using a pretrained byte-level BPE vocabulary.

The vocabulary can be a ``tokenizers`` ``.json`` file or a ``.tiktoken`` ranks file. Both are encoded with
``tiktoken``, which produces the same ids as ``tokenizers`` in a tenth of the time.
"""

import base64
import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken

from tillhouse.llm.arrays import sizes_to_bounds

# The byte-level BPE pre-tokenization pattern, without the rule that attaches the last character of a whitespace run
# to the next token. That rule needs a lookahead, which triples the cost, so texts are pre-split at those positions.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# Characters with the Unicode White_Space property.
_WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# Bytes that map to themselves in a JSON vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: regular token ids, which double as merge ranks, and special token ids."""

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a local file; executors receive a copy. Unsupported tokenizer types are rejected."""
        with open(path, "rb") as file:
            if path.endswith(".tiktoken"):
                return cls(
                    {
                        base64.b64decode(token): int(rank)
                        for token, rank in map(bytes.split, file)
                    },
                    {},
                )
            return cls._from_description(json.load(file))

    def encode(
        self, texts: pa.Array, suffix_ids: tuple[int, ...] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, appending ``suffix_ids`` to each text.

        Special tokens are not added automatically, but any that appear literally in a text are encoded as their ids.
        """
        suffix = np.array(suffix_ids, np.uint32)
        encoded = [
            np.concatenate([*self._pieces(text), suffix])
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return np.concatenate(encoded, dtype="<u4"), sizes_to_bounds(
            [len(ids) for ids in encoded]
        )

    def _pieces(self, text: str) -> list[np.ndarray]:
        offsets = [
            0,
            *(match.end() for match in self._before_last_space.finditer(text)),
            len(text),
        ]
        return [
            self._encoding.encode_to_numpy(text[start:end], allowed_special="all")
            for start, end in pairwise(offsets)
        ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _before_last_space(self) -> re.Pattern:
        non_word_pattern = "|".join(
            [_WHITE_SPACE, r"\Z", *map(re.escape, self.special)]
        )
        return re.compile(f"{_WHITE_SPACE}(?={_WHITE_SPACE}(?!{non_word_pattern}))")

    @classmethod
    def _from_description(cls, config: dict) -> "Vocabulary":
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or "merges" not in model
        ):
            raise ValueError(
                "Only byte-level BPE without a normalizer or a prefix space is supported."
            )
        merged_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(
                "The vocabulary's ids do not follow the order of its merges."
            )

        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        to_latin1 = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        regular = {
            token: rank
            for token, rank in model["vocab"].items()
            if token not in special
        }
        return cls(
            {
                token.translate(to_latin1).encode("latin-1"): rank
                for token, rank in regular.items()
            },
            special,
        )
