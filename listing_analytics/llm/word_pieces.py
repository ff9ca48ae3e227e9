"""Splitting of texts into the words a tokenizer merges, and ids cached by word.

A byte-pair tokenizer cuts a text into words first and never merges across
them, so the ids of a text are those of its words one after another.  Words
repeat far more often than texts: each Python worker asks the tokenizers
library for a word's ids once and keeps them.

The library's own cutting is slow, so texts of plain characters (ASCII, Latin-1
and Latin Extended-A, common punctuation) are cut here by an equal pattern; any
other text goes to the library whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import SparkSession

from listing_analytics.llm.corpus import in_groups

LETTER = "A-Za-zªµºÀ-ÖØ-öø-ſ"
NUMBER = "0-9²³¹¼-¾"
SPACE = "\t\n\r "
ODD = re.compile("[^\t\n\r -~¡-įı-ſ‐-‧€]|<\\|")
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"

#: Words keep the space before them.
SPACED_WORDS = re.compile(
    f"{ENDINGS}| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: White space is dropped and digits stand alone.
BARE_WORDS = re.compile(f"{ENDINGS}|[{LETTER}]+|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+")

#: Words that each Python worker keeps, about; a bound on its memory.
CACHED_WORDS = 400_000

_LOADED: dict[tuple[str, int], object] = {}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """The content of a vocabulary file (a few MB), sent to every executor once."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def loaded(kind: Callable, content: bytes):
    """``kind(content)``, made once in each Python worker."""
    key = (kind.__name__, hash(content))
    if key not in _LOADED:
        _LOADED[key] = kind(content)
    return _LOADED[key]


class ByWord:
    """A result for each text, put together from cached results of its words.

    Subclasses say how words are cut, looked up and joined, and how to treat a
    whole text of unusual characters.
    """

    cached_words = CACHED_WORDS

    def __init__(self, words: re.Pattern, lower: bool):
        self.words = words
        self.lower = lower
        self.known: dict = {}

    def look_up(self, words: list[str]) -> list:
        raise NotImplementedError

    def join(self, results):
        raise NotImplementedError

    def whole(self, text: str):
        raise NotImplementedError

    def results(self, texts: list[str]) -> list:
        out: list = []
        known = self.known
        for group in in_groups(texts):
            cut = [None if ODD.search(t) else self.words.findall(t.lower() if self.lower else t) for t in group]
            new = list(set().union(*filter(None, cut)).difference(known))
            known.update(zip(new, self.look_up(new)))
            for text, words in zip(group, cut):
                out.append(self.whole(text) if words is None else self.join(map(known.__getitem__, words)))
            if len(known) > self.cached_words:  # common words came early; the rarer ones last for this group
                for word in new:
                    del known[word]
        return out


class WordIds(ByWord):
    """Ids of texts, as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    Each result holds little-endian unsigned integers of ``width`` bytes.
    """

    width = 4

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        spec = json.loads(content)
        lower = bool(spec["normalizer"])
        super().__init__(BARE_WORDS if lower else SPACED_WORDS, lower)
        # Words come lowered and cut, so this copy only merges.
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.merger = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": byte_level}))

    def look_up(self, words: list[str]) -> list[bytes]:
        return self.ids_of(self.merger, words)

    def ids_of(self, tokenizer, texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        code = "I" if self.width == 4 else "H"
        return [struct.pack(f"<{len(e)}{code}", *e.ids) for e in found]

    def join(self, results) -> bytes:
        return b"".join(results)

    def whole(self, text: str) -> bytes:
        return self.ids_of(self.tokenizer, [text])[0]


class ShortWordIds(WordIds):
    """Ids in 16 bits, for vocabularies of up to 65,536 entries."""

    width = 2
