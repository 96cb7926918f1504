"""Token ids of whole texts with a public tokenizer file.

Sub-word tokenizers never merge across the cuts named below, so every distinct
stretch of text between two cuts is encoded once per worker and looked up
afterwards. The result equals encoding the whole text at once.

* ``words``: for tokenizers that drop white space; cut at ASCII white space.
* ``spaces``: for byte-level tokenizers that keep a leading space with its
  word; cut before a single space that stands between two visible characters,
  and around single line feeds where a text has no other white space.

Of a stretch that is one plain Latin word, perhaps with punctuation behind it,
the word goes straight to the tokenizer's merge model; normalising and splitting
it first would not change it and takes most of the time.

Ids travel as little-endian unsigned 32-bit integers in one ``bytes`` value.
A null text counts as empty and has no ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from operator import attrgetter
from string import punctuation
from struct import pack

GROUP_CHARS = 1 << 19
CACHED_STRETCHES = 300_000
LONGEST_CACHED = 200

_token_id = attrgetter("id")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= \S)")


def in_groups(texts: Iterable[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive texts, about ``chars`` characters at a time."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group


class _StretchIds(dict):
    """Ids by stretch, filled by ``encode`` as stretches are met.

    When it is full, its stretches become the older ones and those met again
    come back from there, so that rare stretches are forgotten.
    """

    def __init__(self, encode: Callable[[str | bytes], bytes]):
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, stretch: str | bytes) -> bytes:
        ids = self._older.get(stretch)
        if ids is None:
            ids = self._encode(stretch)
        if len(stretch) <= LONGEST_CACHED:
            if len(self) >= CACHED_STRETCHES:
                self._older = dict(self)
                self.clear()
            self[stretch] = ids
        return ids


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``, caching stretches."""

    def __init__(self, path: str, cut: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._packed = [pack("<I", i) for i in range(self._tokenizer.get_vocab_size() + 1)]
        letters = [chr(c) for c in range(256) if chr(c).isalpha()] + [" "]
        read = {"words": str.lower, "spaces": str}[cut]
        self._as_bytes = {ord(c): self._tokenizer.pre_tokenizer.pre_tokenize_str(read(c))[0][0]
                          for c in letters if c != " " or cut == "spaces"}
        self._space = self._as_bytes.get(32, "")
        self._merged = self._tokenizer.model.tokenize
        self._text_ids = {"words": self._by_words, "spaces": self._by_spaces}[cut]
        self._key = {"words": str.encode, "spaces": str}[cut]
        self._ids = _StretchIds({"words": self._word_ids, "spaces": self._stretch_ids}[cut])
        self._after_space = _StretchIds(lambda word: self._stretch_ids(word, " "))
        self._tails = _StretchIds(self._whole_ids)

    def _whole_ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack("<%dI" % len(ids), *ids)

    def _stretch_ids(self, text: str, before: str = "") -> bytes:
        """Ids of ``text``, which may have one space before it."""
        word = text.rstrip(punctuation)
        if not word.isalpha() or len(text) > LONGEST_CACHED:
            return self._whole_ids(before + text)
        if len(word) < len(text):
            # Tokenizers split punctuation from the word before it.
            known = self._after_space[word] if before else self._ids[self._key(word)]
            return known + self._tails[text[len(word):]]
        if not word.isascii():
            if max(word) > "\xff":
                return self._whole_ids(before + text)
            word = word.translate(self._as_bytes)
        read = self._space + word if before else word
        return b"".join(map(self._packed.__getitem__, map(_token_id, self._merged(read))))

    def _word_ids(self, word: bytes) -> bytes:
        return self._stretch_ids(word.decode("utf-8"))

    def _by_words(self, text: str) -> bytes:
        # Tokenizers join letters and accents before they lower them, and there are
        # joined letters without a capital; 0xCC begins the accents of A-Z.
        read = text.encode("utf-8")
        words = ([w if b"\xcc" in w else w.lower() for w in read.split()] if b"\xcc" in read
                 else read.lower().split())
        return b"".join(map(self._ids.__getitem__, words))

    def _by_spaces(self, text: str) -> bytes:
        if text.replace("\n", " ").split(" ") != text.split():
            return b"".join(map(self._ids.__getitem__, _BEFORE_SPACE.split(text)))
        found = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            found += [self._ids[first], *map(self._after_space.__getitem__, rest), self._ids["\n"]]
        return b"".join(found[:-1])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        return (self._text_ids(text or "") for text in texts)


_ENCODERS: dict[tuple[str, str], TextEncoder] = {}


def text_encoder(path: str, cut: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file, loaded once."""
    if (path, cut) not in _ENCODERS:
        _ENCODERS[path, cut] = TextEncoder(path, cut)
    return _ENCODERS[path, cut]
