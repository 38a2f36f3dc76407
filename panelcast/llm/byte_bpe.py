"""Token ids of the tokenizers library for byte-level vocabularies, at the speed of a lookup.

Such a vocabulary splits a text before each single space between words, whatever stands
around it. So the library encodes each stretch between two such places once a worker, and
a text's ids are the joined ids of its stretches.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer

#: Bytes that an encoder's remembered stretches may take, and what each takes besides its text and ids.
#: When full, it starts anew.
KEPT_BYTES = 200 << 20
ENTRY_BYTES = 150
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SPACE_RUN = re.compile(r" (?<=\s )")
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: A stretch of only these letters is one piece to the vocabulary, whatever its split pattern's version.
LATIN = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+"
LATIN_WORD = re.compile(LATIN)
#: Two such words around a line's end. Vocabularies split at each change between letters and what this has between them.
LINE_END = re.compile(f"({LATIN})([{re.escape(PUNCTUATION)}]*\n)({LATIN})([{re.escape(PUNCTUATION)}]*)")
#: Byte-level vocabularies write a byte as its Latin-1 character if that is visible, and the others,
#: in order, as the characters from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
HIDDEN = dict(zip((b for b in range(256) if b not in VISIBLE), range(256, 512), strict=False))
BYTE_CHARACTERS = [chr(HIDDEN.get(b, b)) for b in range(256)]


@functools.lru_cache(maxsize=1)
def loaded(path: str) -> Tokenizer:
    """Kept from task to task, as Spark's Python workers are."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return Tokenizer.from_file(path)


class ByteEncoder(dict):
    """Maps what follows a space to its ids (with that space), as little-endian 32-bit integers.

    A task that makes its own gives the memory back before other work follows; see `kept_encoder`.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = loaded(path)
        self.special = any(t.special for t in self.tokenizer.get_added_tokens_decoder().values())
        self.model = self.tokenizer.model
        self.tails: dict[str, bytes] = {}
        self.held = 0

    def library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def one_word(self, word: str, before: str = BYTE_CHARACTERS[32]) -> bytes:
        """The same for a space and a word of `LATIN_WORD`, without the steps that cannot change it."""
        characters = word if word.isascii() else "".join(map(BYTE_CHARACTERS.__getitem__, word.encode()))
        return array("I", [token.id for token in self.model.tokenize(before + characters)]).tobytes()

    def tail(self, text: str) -> bytes:
        """The ids of what follows a word, remembered."""
        if text not in self.tails:
            self.tails[text] = self.library(text)
        return self.tails[text]

    def __missing__(self, stretch: str) -> bytes:
        if self.held > KEPT_BYTES:
            self.clear()
            self.tails.clear()
            self.held = 0
        word = stretch.rstrip(PUNCTUATION)
        plain = not (self.special and "|>" in stretch)
        if LATIN_WORD.fullmatch(stretch):
            found = self.one_word(stretch)
        elif plain and (parts := LINE_END.fullmatch(stretch)):
            first, line_end, second, tail = parts.groups()
            found = self[first] + self.tail(line_end) + self.one_word(second, "") + self.tail(tail)
        elif plain and word != stretch and word[-1:].isalnum():
            found = self[word] + self.tail(stretch[len(word) :])
        else:
            found = self.library(" " + stretch)
        self[stretch] = found
        self.held += len(stretch) + len(found) + ENTRY_BYTES
        return found

    def encode(self, text: str) -> bytes:
        if SPACE_RUN.search(text) or text[:1] == " ":
            first, *rest = BEFORE_SPACE.split(text)
            rest = [x[1:] for x in rest]
        else:
            first, *rest = text.split(" ")
        return self.library(first) + b"".join(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=1)
def kept_encoder(path: str) -> ByteEncoder:
    """An encoder that a worker keeps from task to task, for jobs that mostly encode."""
    return ByteEncoder(path)
