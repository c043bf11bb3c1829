"""Token ids of texts, looked up word by word.

The vocabularies read here drop white space and never join tokens across it,
so a text's ids are those of its words in order. Words are tokenized when they
are first met and looked up afterwards, several times faster than tokenizing
whole texts."""

from __future__ import annotations

import json
import os
import string
import unicodedata
from collections.abc import Iterable
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from .common import remembered

#: Words remembered by one Python worker (about 400 bytes each, with what it takes to find them).
REMEMBERED = 300_000

#: What marks the last token of a run of letters in the vocabulary.
WORD_END = "</w>"

#: Words tokenized as one text.
TOGETHER = 500

#: Texts whose words are looked up together.
TEXTS = 2_000


class WordIds(dict):
    """Maps a word (UTF-8 bytes without ASCII white space) to its token ids as
    little-endian unsigned 32-bit integers. When full, it keeps only words that came
    up again since it was last full: most words of large corpora occur once."""

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.remembered = Tokenizer.from_file(vocabulary), remembered
        self.again: set[bytes] = set()
        # The same vocabulary for lower-case letters and single spaces, which need no further preparation.
        plain = json.loads(Path(vocabulary).read_text(encoding="utf-8")) | {"normalizer": None, "added_tokens": []}
        space = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        as_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
        self.plain = Tokenizer.from_str(json.dumps(plain | {"pre_tokenizer": {"type": "Sequence", "pretokenizers": [space, as_bytes]}}))
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def letters(self, runs: list[str]) -> Iterable[tuple[str, bytes]]:
        """The ids of runs of lower-case letters, many at a time."""
        for i in range(0, len(runs), TOGETHER):
            some = runs[i : i + TOGETHER]
            text = unicodedata.normalize("NFC", " ".join(some))
            ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            at, raw = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()], ids.tobytes()
            yield from zip(some, (raw[a:b] for a, b in zip(at, at[1:])), strict=True)

    def learn(self, words: list[bytes]) -> None:
        """Add words not yet held. Punctuation after letters has tokens of its own."""
        texts = b" ".join(words).decode("utf-8", "replace").replace("Σ", "σ").lower().split(" ")
        stems, runs, others = [], {}, []
        for word, text in zip(words, texts):
            stem = text.rstrip(string.punctuation)
            if not stem.isalpha():
                others.append(word)
                continue
            stems.append((word, stem, text[len(stem) :]))
            runs[stem] = self.get(stem.encode())
        runs.update(self.letters([stem for stem, ids in runs.items() if ids is None]))
        marks = list({mark for *_, mark in stems})
        marked = dict(zip(marks, self.encoded(marks)))
        self.update((word, runs[stem] + marked[mark]) for word, stem, mark in stems)
        self.update(zip(others, self.encoded([w.decode("utf-8", "replace") for w in others])))

    def of(self, texts: pa.Array | list[bytes | None]) -> list[bytes]:
        """The ids of whole texts; none for NULL. A word that occurs often in some texts is looked up once for them."""
        column = pa.array(texts, pa.binary())
        return [ids for i in range(0, len(column), TEXTS) for ids in self._of_some(column.slice(i, TEXTS))]

    def _of_some(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(texts.view(pa.string()))
        used = split.flatten().dictionary_encode()
        words = used.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.get, words))
        new = [w for w, ids in zip(words, found) if ids is None]
        self.again.update(compress(words, found))
        if len(self) + len(new) > self.remembered:
            # With too many of these to leave room for others, it starts anew.
            kept = {w: self[w] for w in self.again} if len(self.again) + len(new) <= self.remembered * 3 // 4 else {}
            self.again.clear()
            self.clear()
            self.update(kept)
        if new:
            self.learn(new)
            found = [self[w] if ids is None else ids for w, ids in zip(words, found)]
        ids = pa.array(found, pa.large_binary()).take(used.indices)
        # Where each word's ids begin, then where each text's do.
        at = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)
        ends = at[np.cumsum(pc.fill_null(pc.list_value_length(split), 0))].tolist()
        raw = ids.buffers()[2].to_pybytes() if len(ids) else b""
        return [raw[a:b] for a, b in zip([0, *ends], ends)]


def word_ids(vocabulary: str) -> WordIds:
    """The table of a vocabulary, kept by the Python worker until another operator needs the memory."""
    return remembered(f"ids of {vocabulary}", lambda: WordIds(vocabulary))
