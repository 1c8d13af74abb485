"""Byte-pair encoding of single words as a deterministic transducer, compiled as texts need it.

Of every prefix of a word only the last token matters for what follows: a token may
follow another exactly if encoding both together gives the same two tokens. A state
therefore holds the end of the word that could still grow into a longer token, with
the last token and the number of tokens at each place in it. A transition reads one
character and is annotated with the change in the number of tokens.
"""

from __future__ import annotations

import json

#: States kept before the transducer is compiled anew; this bounds its memory.
MAX_STATES = 120_000
#: Stands for the mark that ends a word in vocabularies that have one.
WORD_END = "\U000f0000"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


class BpeTransducer:
    """Number of tokens of a word under the merges of a tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix = model["end_of_word_suffix"] or ""

        def plain(token: str) -> str:
            return token.removesuffix(suffix) + WORD_END if suffix and token.endswith(suffix) else token

        self.word_end = WORD_END if suffix else ""
        self.characters = byte_characters()
        self.vocabulary = {plain(token): number for token, number in model["vocab"].items()}
        self.growing = {token[:end] for token in self.vocabulary for end in range(1, len(token))}
        #: When a pair of tokens merges, and which merge made a token first.
        self.merges: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for order, merge in enumerate(model["merges"]):
            left, right = (plain(part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.vocabulary[left], self.vocabulary[right]
            self.merges.setdefault(pair, order)
            self.made.setdefault(self.vocabulary[left + right], (order, *pair))
        self._forget()

    def _forget(self) -> None:
        start = ("", (-1,), (0,))
        self.states = {start: 0}
        self.contents = [start]
        #: By state and symbol: next state and change in the number of tokens,
        #: packed in one number because there are hundreds of thousands.
        self.transitions: dict[int, int] = {}
        self.follows: dict[tuple[int, int], bool] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when they are encoded together.

        Undoes their merges from the latest on: a pair at the border that would have
        merged before the merge just undone shows that they don't.
        """
        known = self.follows.get((left, right))
        if known is not None:
            return known
        pair, latest, apart = (left, right), len(self.merges), True
        while True:
            order = self.merges.get((left, right))
            if order is not None and order < latest:
                apart = False
                break
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made is None and right_made is None:
                break
            if right_made is None or (left_made is not None and left_made[0] > right_made[0]):
                latest, left = left_made[0], left_made[2]
            else:
                # Of two equal merges the left one comes first, so a border pair may tie with the right one.
                latest, right = right_made[0] + 1, right_made[1]
        self.follows[pair] = apart
        return apart

    def _compile(self, key: int) -> int:
        """The transition for a state and a symbol, packed as ``_forget`` tells."""
        ending, last, counts = self.contents[key >> 9]
        symbol = key & 511
        character = self.characters[symbol & 255] + (self.word_end if symbol > 255 else "")
        grown = ending + character
        for place in range(len(ending) + 1):
            token = self.vocabulary.get(grown[place:])
            if token is not None and (last[place] < 0 or self.may_follow(last[place], token)):
                break
        else:
            raise ValueError(f"no token for {character!r}")
        change = counts[place] + 1
        last, counts = (*last, token), (*(count - change for count in counts), 0)
        keep = 0
        while keep < len(last) - 1 and grown[keep:] not in self.growing:
            keep += 1
        content = (grown[keep:] if keep < len(last) - 1 else "", last[keep:], counts[keep:])
        number = self.states.setdefault(content, len(self.contents))
        if number == len(self.contents):
            self.contents.append(content)
        result = self.transitions[key] = number << 9 | (change + 256)
        return result

    def count(self, word: str) -> int:
        """Number of tokens of a word that isn't empty."""
        if len(self.contents) > MAX_STATES:
            self._forget()
        symbols, known = list(word.encode("utf-8")), self.transitions.get
        symbols[-1] += 256  # the last byte is marked, for it may have tokens of its own
        state = total = 0
        for symbol in symbols:
            found = known(state << 9 | symbol) or self._compile(state << 9 | symbol)
            state = found >> 9
            total += (found & 511) - 256
        return total
