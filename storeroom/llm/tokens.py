"""Token ids of many texts at once, with a public tokenizer file whose words end at white space."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Latin letters, single digits and runs of ASCII signs are split the same way
# by the tokenizer itself; these parts of plain words can go straight to its model.
_PLAIN_PART = r"([a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+)"
_PLAIN_WORD = r"^[!-&(-~À-ÖØ-öø-ÿ]+$"
KNOWN_PARTS = 200_000  # parts remembered between batches, to save time only


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _joined(lists: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Lists stored end to end, of the given lengths, put together again in the order of ``codes``."""
    starts = np.cumsum(lengths) - lengths
    sizes = lengths[codes]
    ends = np.cumsum(sizes)
    return lists[np.arange(int(sizes.sum())) + np.repeat(starts[codes] - (ends - sizes), sizes)]


class WordTokenizer:
    """Encodes texts word by word, each distinct part of a word once per batch.

    Gives the ids that the tokenizer file gives for the whole text, as its
    words never reach across white space.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.known: dict[str, list[int]] = {"": []}

    def _part(self, part: str, plain: bool) -> list[int]:
        if not plain:
            return self.tokenizer.encode(part, add_special_tokens=False).ids
        if not part.isascii():
            part = "".join(map(self.letters.__getitem__, part.encode()))
        return [t.id for t in self.model.tokenize(part)]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has; words that are not plain are one part."""
        plain = pc.and_not(pc.match_substring_regex(words, _PLAIN_WORD), pc.match_substring(words, "<|"))
        apart = pc.replace_substring_regex(pc.utf8_lower(words), _PLAIN_PART, r"\1 ")
        parts = pc.split_pattern(pc.if_else(plain, apart, words), " ")
        coded = parts.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        # No part of a plain word looks like a word that is not plain, so parts can be told apart again.
        plain = pc.and_not(pc.match_substring_regex(coded.dictionary, _PLAIN_WORD), pc.match_substring(coded.dictionary, "<|"))
        counts = np.bincount(codes, minlength=len(coded.dictionary))
        ids_of = []
        for part, is_plain, count in zip(coded.dictionary.to_pylist(), plain.to_pylist(), counts.tolist()):
            ids = self.known.get(part)
            if ids is None:
                ids = self._part(part, is_plain)
                if count > 1 and len(self.known) < KNOWN_PARTS:
                    self.known[part] = ids
            ids_of.append(ids)
        lengths = np.fromiter(map(len, ids_of), dtype=np.int64, count=len(ids_of))
        vocabulary = np.fromiter(chain.from_iterable(ids_of), dtype=np.uint32, count=int(lengths.sum()))
        ends = np.r_[0, np.cumsum(lengths[codes])][parts.offsets.to_numpy()]
        return _joined(vocabulary, lengths, codes), np.diff(ends)

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start (with the end as last entry)."""
        texts = ["" if t is None else t for t in texts]
        # A special token may be written across words or inside one: leave such texts to the tokenizer.
        whole = {i: self.tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts) if any(s in t for s in self.special)}
        array = pa.array(["" if i in whole else t for i, t in enumerate(texts)], pa.large_string())
        words = pc.split_pattern(pc.replace_substring(array, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        distinct, lengths = self._words(coded.dictionary)
        flat = _joined(distinct, lengths, codes)
        edges = np.r_[0, np.cumsum(lengths[codes])][words.offsets.to_numpy()]
        if not whole:
            return flat, edges
        rows = [np.array(whole[i], dtype=np.uint32) if i in whole else flat[edges[i] : edges[i + 1]] for i in range(len(texts))]
        return np.concatenate(rows), np.r_[0, np.cumsum([len(r) for r in rows])]
