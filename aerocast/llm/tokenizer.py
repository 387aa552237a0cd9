"""Token ids of whole texts from a tokenizer file, remembering what each word became.

The files used here split text at white space before anything else, so a word's ids do not depend on its
neighbours. Where white space is single, a text is cut at its spaces and line ends, and only words not met before
go to the tokenizers library; other texts go through it whole. The ids are the library's in either case.
"""

from __future__ import annotations

import json
import os
import sys
import types
from array import array

REMEMBERED_WORDS = 700_000   # per Python worker
_RUNS = ("  ", "\n\n", " \n", "\n ")   # within these, the library decides what belongs together
_MARKS = ".,!?;:*$%&#|()-"
#: Byte-level vocabularies write printable Latin-1 characters as themselves, the other bytes as those from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
_VISIBLE = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _packed(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class _RunOfSpace(Exception):
    """A text has a run of unusual white space, so its words can't be told apart here."""


class WordTokenizer(dict):
    """Encodes texts as bytes: their ids as little-endian unsigned 32-bit integers. As a dict, it holds each word's."""

    def __init__(self, content: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # text that looks like a special token is text
        self.model = self.tokenizer.model
        self.folds = "Lowercase" in json.dumps(json.loads(content).get("normalizer"))
        tried = [" Word", " other", " \u00dcber"]
        self.direct = [self._word(w) for w in tried] == self._library(tried)

    @classmethod
    def of_worker(cls, content: str) -> "WordTokenizer":
        """One for all tasks of this Python worker. Task functions bring their own copy of this module, so it is
        kept with the interpreter's modules."""
        kept = sys.modules.setdefault("_word_tokenizers", types.ModuleType("_word_tokenizers")).__dict__
        if content not in kept:
            kept[content] = cls(content)
        return kept[content]

    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_packed(e.ids) for e in found]

    def _word(self, word: str) -> bytes:
        """The ids of letters behind at most one space, which the library would leave in one piece: its model alone
        splits them, at a quarter of the cost."""
        if self.folds:
            word = word.lower().lstrip(" ")
        shown = word.encode().decode("latin-1").translate(_VISIBLE)
        return _packed([t.id for t in self.model.tokenize(shown)])

    def __missing__(self, word: str) -> bytes:
        head = word.rstrip(_MARKS)
        bare = head[1:] if head[:1] == " " else head
        if self.direct and bare.isalpha() and max(bare) < "\u0130":
            ids = self._word(head) if head == word else self[head] + self[word[len(head):]]
        elif len(word) > 1 and (word[-1].isspace() or word[1].isspace()):
            raise _RunOfSpace
        else:
            ids = self._library([word])[0]
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not any(run in text for run in _RUNS) and "\0" not in text:
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            try:
                return b"".join(map(self.__getitem__, text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")))
            except _RunOfSpace:
                pass
        return self._library([text])[0]
