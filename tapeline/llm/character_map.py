"""Apply SentencePiece character normalization rules, such as NFKC or case folding.

The model file stores them as a deterministic transducer: a double-array trie over UTF-8 bytes,
whose final states point into a list of NUL-terminated replacement strings.
"""

import re

import numpy as np

# Bitmasks for the fields of a 32-bit double-array unit.
_LABEL = 0x800000FF
_IS_FINAL = 0x100
_VALUE = 0x7FFFFFFF


class CharacterMap:
    """Applies normalization rules from left to right using longest-prefix matching."""

    def __init__(self, charsmap: bytes) -> None:
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # A state's transition for a byte is at base XOR byte, if that unit's label matches.
        bases = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._units = units.tolist()
        self._bases = bases.tolist()
        self._replacements = charsmap[4 + trie_bytes :]

        candidate_bytes = set(range(0x80, 0x100))
        states, is_root = np.zeros(1, np.int64), True
        while len(states):
            transitions = bases[states, None] ^ np.arange(1, 256)
            states = np.unique(
                transitions[units[transitions] & _LABEL == np.arange(1, 256)]
            )
            candidate_units = (
                units[states][units[states] & _IS_FINAL > 0]
                if is_root
                else units[states]
            )
            candidate_bytes.update((candidate_units & _LABEL).tolist())
            is_root = False
        # Other bytes can at most start a rule, so text without candidate bytes is skipped quickly.
        self._suspects = re.compile(
            b".?[%s]+" % re.escape(bytes(sorted(candidate_bytes))), re.DOTALL
        )

    def rewrite(self, text: str) -> str:
        """Return the text with all normalization rules applied."""
        return self._suspects.sub(
            lambda match: self._transduce(match[0]), text.encode()
        ).decode()

    def _transduce(self, segment: bytes) -> bytes:
        parts, start = [], 0
        while start < len(segment):
            state = 0
            end = start + 1
            output = segment[start : start + 1]
            for position in range(start, len(segment)):
                state = self._bases[state] ^ segment[position]
                if (
                    not segment[position]
                    or self._units[state] & _LABEL != segment[position]
                ):
                    break
                if self._units[state] & _IS_FINAL:
                    offset = self._units[self._bases[state]] & _VALUE
                    output = self._replacements[
                        offset : self._replacements.index(0, offset)
                    ]
                    end = position + 1
            parts.append(output)
            start = end
        return b"".join(parts)
