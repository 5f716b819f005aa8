"""A serializable wrapper around a byte-level BPE tokenizer from the ``tokenizers`` library, for use in Spark tasks."""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from txnrisk.llm.texts import build_byte_mask, encode_by_units

# Possible final bytes of a UTF-8 encoded non-ASCII whitespace character.
_UNICODE_SPACE_LAST_BYTES = bytes(range(0x80, 0x8F)) + b"\x9f\xa0\xa8\xa9\xaf"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file on the submitting machine. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class ByteBpe:
    """The JSON definition of a lossless tokenizer, whose tokens concatenate to the exact input bytes."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a ``tokenizer.json``, rejecting tokenizers that modify the text or use a different pre-tokenizer."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        modifies_text = any(
            config[step] for step in ("normalizer", "truncation", "padding")
        )
        has_boundary_rules = any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        if (
            modifies_text
            or has_boundary_rules
            or pre_tokenizer.get("add_prefix_space")
            or not is_byte_level
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer.")
        return cls(definition)

    def open(self) -> "Encoder":
        """Build the tokenizer. Call once per task.

        The thread pool and word cache are disabled because both would outlive the tokenizer in a reused worker.
        Spark already runs one task per core, and the encoder deduplicates words before tokenizing them.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        if isinstance(tokenizer.model, BPE):
            tokenizer.model._resize_cache(0)
        return Encoder(tokenizer)


class Encoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, encoding repeated words only once."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._separable = _build_word_boundary_table()
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            content_bytes = list(added_token.content.encode())
            self.token_bytes[token_id] = len(content_bytes)
            self._separable[content_bytes[:-1], content_bytes[1:]] = False

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode chunks of complete texts, yielding each chunk's slice of the batch and its token IDs."""
        return encode_by_units(texts, self._separable, self._encode_units)

    def _encode_units(self, units: pa.Array) -> pa.ListArray:
        words = [units.to_numpy(False).tolist()]
        (encoding,) = self._tokenizer.encode_batch_fast(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, np.int32)
        unit_ends = np.cumsum(pc.binary_length(units).to_numpy())
        offsets = np.searchsorted(
            np.cumsum(self.token_bytes[token_ids]), np.insert(unit_ends, 0, 0), "right"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)


def _build_word_boundary_table() -> np.ndarray:
    """Build a boolean lookup table of the byte pairs that the byte-level pre-tokenizer regex always splits."""
    ends_word = (np.arange(256) > ord(" ")) & ~build_byte_mask(
        _UNICODE_SPACE_LAST_BYTES
    )
    before_space = np.outer(ends_word, build_byte_mask(b" \n"))
    before_punctuation = np.outer(
        build_byte_mask(string.ascii_letters.encode()), build_byte_mask(b".,;:!?")
    )
    return before_space | before_punctuation
