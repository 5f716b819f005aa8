"""SentencePiece text normalisation: rewrite rules and whitespace handling."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.texts import start_offsets
from txnrisk.llm.transducer import Lexicon, to_code_points

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Normaliser:
    """A functional transducer: each input has exactly one output, so composition reduces to applying it.

    The ``protected`` strings are never rewritten, even by a longer rule that begins with one of them.
    """

    def __init__(
        self,
        character_map: bytes,
        protected: Iterable[str],
        trim_spaces: bool,
        add_prefix: bool,
        escape_spaces: bool,
    ) -> None:
        protected_strings = tuple(protected)
        rules = {
            source: target
            for source, target in _iter_normalisation_rules(character_map)
            if not source.startswith(protected_strings)
        }
        rules |= {source: source for source in protected_strings}
        self._rules = Lexicon({source: rule_id for rule_id, source in enumerate(rules)})
        self._replacements = list(rules.values())
        self.trims = trim_spaces
        self.adds_prefix = add_prefix
        self._space = SPACE_MARK if escape_spaces else " "

    def apply(self, texts: pa.Array) -> pa.Array:
        """Apply the rules using leftmost-longest matching, then collapse, trim and escape spaces as configured."""
        is_non_empty = pc.not_equal(texts, "")
        if self._replacements:
            texts = self._rewritten(texts)
        if self.trims:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self.adds_prefix:
            texts = pc.if_else(
                is_non_empty, pc.utf8_replace_slice(texts, 0, 0, " "), ""
            )
        escaped = pc.replace_substring(texts, " ", self._space)
        return pc.utf8_rtrim(escaped, self._space) if self.trims else escaped

    def _rewritten(self, texts: pa.Array) -> pa.Array:
        code_points, lengths = to_code_points(texts)
        starts, ends, rule_ids = self._rules.longest_matches(code_points, lengths)
        offsets, results = start_offsets(lengths), []
        first_matches, stop_matches = np.searchsorted(
            starts, [offsets, offsets + lengths]
        )
        for text, offset, first_match, stop_match in zip(
            texts.to_pylist(), offsets, first_matches, stop_matches, strict=True
        ):
            parts, cursor = [], 0
            for match in range(first_match, stop_match):
                parts += [
                    text[cursor : starts[match] - offset],
                    self._replacements[rule_ids[match]],
                ]
                cursor = ends[match] - offset
            results.append("".join(parts) + text[cursor:])
        return pa.array(results, pa.string())


def _iter_normalisation_rules(character_map: bytes) -> Iterator[tuple[str, str]]:
    """Traverse the serialised double-array trie breadth-first. Its values point to null-terminated replacements."""
    if not character_map:
        return
    trie_size = int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map, "<u4", trie_size // 4, 4).astype(np.int64)
    replacements = character_map[4 + trie_size :]
    # Each unit packs its byte label, an end-of-key flag and the offset of its children; leaves have the top bit set.
    labels = units & 0x800000FF
    is_terminal = units >> 8 & 1
    offsets = units >> 10 << ((units & 0x200) >> 6)
    nodes, keys = np.zeros(1, np.int64), [b""]
    while len(nodes):
        bases = nodes ^ offsets[nodes]
        for index in np.flatnonzero(is_terminal[nodes]):
            start = units[bases[index]] & 0x7FFFFFFF
            yield keys[index].decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        edges = [
            (parent, byte)
            for byte in range(1, 256)
            for parent in np.flatnonzero(labels[bases ^ byte] == byte)
        ]
        nodes = np.array([bases[parent] ^ byte for parent, byte in edges], np.int64)
        keys = [keys[parent] + bytes([byte]) for parent, byte in edges]
