"""Byte-level BPE encoding and decoding with a public tokenizer file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

#: Unicode white space, as the tokenizer's split pattern has it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or a run of white space less the last space: pieces never cross these.
CHUNKS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
LETTERS = re.compile(" ?[A-Za-z]+")
KNOWN_CHUNKS = 600_000  # encodings a task remembers before it starts afresh


class Codec:
    """Encodes and decodes like the ``tokenizers`` library does with the same file."""

    def __init__(self, file: str):
        spec = json.loads(file)
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE without a normalizer is supported")
        if any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens with matching options are not supported")
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=spec["pre_tokenizer"]["add_prefix_space"]).pre_tokenize_str
        self.ids: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in added}
        self.text = {i: t for t, i in self.ids.items()}
        self.lengths = {i: len(t) for t, i in self.ids.items()}
        #: merge rank by pair of ids, and for each merged id its rank and parts
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = self.ids[left], self.ids[right]
            self.ranks[a, b] = rank
            self.made.setdefault(self.ids[left + right], (rank, a, b))
        #: every start of a token: what a path's end can still grow from
        self.starts = {token[:n] for token in self.ids for n in range(len(token) + 1)}
        self.states: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self.whole: dict[int, bool] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        # byte-level files write printable bytes as themselves and the others as characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
        self.bytes = [b""] * (1 + max([*self.text, *self.added.values()]))
        for token, i in self.ids.items():
            self.bytes[i] = bytes(byte[c] for c in token)
        for token, i in self.added.items():
            self.bytes[i] = token.encode()

    def _apart(self, a: int, b: int) -> bool:
        """Whether token ``a`` followed by token ``b`` stays as it is.

        Takes the two tokens' merges back, latest first, and looks for a merge across the
        border that would have come before the one taken back. Of equal merges the left one comes first.
        """
        left, right, joined_left, joined_right = a, b, len(self.ranks), len(self.ranks)
        apart = True
        while True:
            across = self.ranks.get((left, right))
            if across is not None and across < joined_left and across <= joined_right:
                apart = False
                break
            of_left, of_right = self.made.get(left), self.made.get(right)
            if of_left and (not of_right or of_left[0] > of_right[0]):
                joined_left, left = of_left[0], of_left[2]
            elif of_right:
                joined_right, right = of_right[0], of_right[1]
            else:
                break
        self.pairs[a, b] = apart
        return apart

    def _state(self, end: str) -> tuple[str, list[tuple[int, int]]]:
        """The longest part of a path's ``end`` that starts a token, and the tokens (with lengths) the path ends in, longest first."""
        state = end
        while state not in self.starts:
            state = state[1:]
        self.states[end] = state, [(self.ids[state[i:]], len(state) - i) for i in range(len(state)) if state[i:] in self.ids]
        return self.states[end]

    def _whole(self, token: int) -> bool:
        """Whether a token's own characters merge into it."""
        parts = [self.ids[c] for c in self.text[token]]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [self.ids[self.text[parts[at]] + self.text[parts[at + 1]]]]
        self.whole[token] = parts == [token]
        return self.whole[token]

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Encode distinct words (in the file's byte alphabet) through a trie of them.

        A prefix's encoding is that of a shorter prefix plus one last token, which is the one
        that stays apart from the token before it. So each trie node needs only its last token, found once for all
        words that share the prefix; a word's tokens are read back from its last node.

        The trie is held as its words in order: each one leaves the path of the word before it where their common prefix ends,
        which walks the trie depth first with no more than one path in memory.
        """
        last, path = [-1], [""]  # the last token of each prefix on the path, and what its end can still grow from
        states, pairs, whole, lengths = self.states, self.pairs, self.whole, self.lengths
        before = ""
        for word in sorted(words):
            depth = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                depth += 1
            del last[depth + 1 :], path[depth + 1 :]
            state, before = path[depth], word
            for c in word[depth:]:
                depth += 1
                state, ends = states.get(state + c) or self._state(state + c)
                for token, n in ends:
                    if n < depth:
                        fits = pairs.get((last[depth - n], token))
                        if fits is None:
                            fits = self._apart(last[depth - n], token)
                    else:
                        fits = whole.get(token)
                        if fits is None:
                            fits = self._whole(token)
                    if fits:
                        last.append(token)
                        break
                path.append(state)
            tokens = []
            while depth:
                token = last[depth]
                tokens.append(token)
                depth -= lengths[token]
            tokens.reverse()
            yield word, tokens

    def _pieces(self, chunk: str) -> list[str]:
        """A chunk's pieces in the byte alphabet. Plain letters, with or without a space before them, are one piece."""
        if LETTERS.fullmatch(chunk):
            return ["\u0120" + chunk[1:] if chunk[0] == " " else chunk]
        return [p for p, _ in self.split(chunk)]

    def encode(self, texts: Sequence[str], specials: bool) -> Iterator[list[int]]:
        """Token ids of each text; ``specials``: added tokens' strings in a text become those tokens.

        All texts are cut into chunks first; chunks not met before are encoded in one go, and then all are looked up.
        """
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
            self.pairs.clear()
            self.states.clear()
        border = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if specials and self.added else None
        cut = [[CHUNKS.findall(part) if k % 2 == 0 else part for k, part in enumerate(border.split(text) if border else [text])] for text in texts]
        new: set[str] = set()
        for parts in cut:
            for chunks in parts[::2]:
                new.update(chunks)
        pieces = {c: self._pieces(c) for c in new.difference(self.known)}
        words = list({p for found in pieces.values() for p in found})
        of_word = dict(self.encode_words(words))
        for chunk, found in pieces.items():
            self.known[chunk] = tuple(chain.from_iterable(map(of_word.__getitem__, found)))
        del new, pieces, words, of_word
        for parts in cut:
            ids: list[int] = []
            for k, part in enumerate(parts):
                if k % 2:
                    ids.append(self.added[part])
                else:
                    ids.extend(chain.from_iterable(map(self.known.__getitem__, part)))
            yield ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(file: str) -> Codec:
    """A Python worker reads the tokenizer file once, not once for each task."""
    return Codec(file)


def slices(column: pa.Array, most: int = 4 << 20) -> Iterator[pa.Array]:
    """Runs of rows of about ``most`` bytes, so that memory follows neither row counts nor text lengths."""
    sizes = np.cumsum(np.fromiter((len(x.as_buffer() or b"") if x.is_valid else 0 for x in column), np.int64, len(column)))
    cuts = [0, *(np.flatnonzero(np.diff(sizes // most)) + 1), len(column)] if len(column) else [0]
    for a, b in zip(cuts, cuts[1:]):
        yield column.slice(a, b - a)


def encode(docs: DataFrame, key: str, text: str, tokenizer: str, specials: bool = True, decoded: bool = False) -> DataFrame:
    """``key`` and ``ids`` (token ids) of every row of ``docs``; with ``decoded``, also the text that the ids give back.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that the session's own process can
    read; tasks get its content (a megabyte or two). A null text counts as empty and has no
    tokens; repeated rows and null keys are encoded like others; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            at = 0
            for part in slices(batch.column(1)):
                tool = codec(file.value)
                lists, texts = [], []
                for ids in tool.encode([t or "" for t in part.to_pylist()], specials):
                    lists.append(np.array(ids, np.int32))
                    if decoded:
                        texts.append(tool.decode(ids))
                ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
                columns = [batch.column(0).slice(at, len(part)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists)))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())] if decoded else columns, ["key", "ids", "text"][: 2 + decoded])
                at += len(part)

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(batches, f"key {rows.schema[0].dataType.simpleString()}, ids array<int>" + ", text string" * decoded).withColumnRenamed("key", key)


def decode(encoded: DataFrame, key: str, ids: str, tokenizer: str) -> DataFrame:
    """``key`` and ``text`` of every row; null ids give an empty text.

    Bytes that are not UTF-8, as when a character's tokens were cut, become U+FFFD.
    """
    with open(tokenizer, encoding="utf-8") as f:
        file = encoded.sparkSession.sparkContext.broadcast(f.read())

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            texts = [codec(file.value).decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    rows = encoded.select(encoded[key].alias("key"), encoded[ids].alias("ids"))
    return rows.mapInArrow(batches, f"key {rows.schema[0].dataType.simpleString()}, text string").withColumnRenamed("key", key)
