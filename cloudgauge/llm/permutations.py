"""Keyed permutations of short strings that keep their format."""

from __future__ import annotations

import hashlib
import string

VOWELS = "aeiouy"
CONSONANTS = "".join(c for c in string.ascii_lowercase if c not in VOWELS)

# Characters are exchanged within these classes only; all others stay in place.
LETTERS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
SYLLABLES = (string.digits, VOWELS, CONSONANTS, VOWELS.upper(), CONSONANTS.upper(),
             "àáâäãèéêëìíîïòóôöõùúûü", "çñß", "ÀÁÂÄÃÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜ", "ÇÑ",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
             "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")

_ROUNDS = 6


class Permutation:
    """Permutations of ``range(size)`` under a secret key, without fixed points.

    A balanced Feistel network over the next even number of bits is walked until it lands
    inside the range. Moving every value one step along that hidden order gives a
    permutation in which, from size 2 on, no value stays where it was.
    """

    def __init__(self, key: bytes):
        self.key = hashlib.sha256(key).digest()

    def _half(self, value: int, turn: int, bits: int, tweak: bytes) -> int:
        told = self.key + bytes([turn]) + value.to_bytes(bits // 8 + 1, "big") + tweak
        return int.from_bytes(hashlib.shake_256(told).digest(bits // 8 + 1), "big") & ((1 << bits) - 1)

    def _mix(self, value: int, size: int, tweak: bytes, forward: bool) -> int:
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        turns = range(_ROUNDS) if forward else range(_ROUNDS - 1, -1, -1)
        while True:
            left, right = value >> bits, value & ((1 << bits) - 1)
            for turn in turns:
                if forward:
                    left, right = right, left ^ self._half(right, turn, bits, tweak)
                else:
                    left, right = right ^ self._half(left, turn, bits, tweak), left
            value = left << bits | right
            if value < size:
                return value

    def move(self, value: int, size: int, tweak: bytes = b"") -> int:
        """The value that takes the place of ``value`` among ``range(size)``."""
        if size < 2:
            return value
        return self._mix((self._mix(value, size, tweak, True) + 1) % size, size, tweak, False)

    def text(self, value: str, classes: tuple[str, ...], tweak: str = "") -> str:
        """Another string of the same shape: each character keeps its class of ``classes``."""
        kinds = [next((c for c in classes if ch in c), "") for ch in value]
        number, size = 0, 1
        for ch, kind in zip(value, kinds):
            if kind:
                number, size = number * len(kind) + kind.index(ch), size * len(kind)
        shape = "\0".join([tweak, *(kind[0] if kind else f"={ch}" for ch, kind in zip(value, kinds))])
        number = self.move(number, size, shape.encode())
        out = []
        for ch, kind in zip(reversed(value), reversed(kinds)):
            if kind:
                number, digit = divmod(number, len(kind))
                ch = kind[digit]
            out.append(ch)
        return "".join(reversed(out))
