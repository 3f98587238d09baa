"""Byte-pair encoding by speculation: propose tokens greedily, check all adjacent pairs, merge only failures.

Byte-pair encoding has one answer for a word: the sequence in which no merge across a border between two
neighbouring tokens would have come before the merges that formed them. So a greedy longest match is right
if every pair of neighbours passes that test. Words with a failing pair are merged step by step. Numpy takes each
of these steps for all new words together, so that no word costs a Python loop of its own.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rivulet.llm.bytewords import text_slices
from rivulet.llm.encoding import REMEMBERED, read_tokenizer

#: Texts of other characters are normalised and cut by the tokenizer file's own rules instead of Python's.
_UNUSUAL = re.compile("[^\t-\r -~ -ɏ‐-―‘-‟•…€]")
#: The letters and numbers among the usual characters, as parts of a character class.
_USUAL_CLASSES = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ɏ", r"\p{N}": "0-9²³¹¼-¾"}
_NEVER = np.int64(1) << 40
#: Stands behind every word, whose own bytes never hold white space.
_END = 32
#: Longer words are merged one by one, as merging many together costs the square of their length.
_LONG = 256
#: Chunks of text to encode together, which bounds the memory this takes.
_TOGETHER = 1 << 16


def _shown_bytes() -> dict[int, int]:
    """The byte for which each character stands in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: b for b in plain} | {256 + i: b for i, b in enumerate(sorted(set(range(256)).difference(plain)))}


class Merges:
    """The vocabulary and merge list of a BPE model, as arrays for encoding many words at once."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.tokens = [""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = token
        self._count = count = len(self.tokens)
        self.rank = np.full(count, -1, np.int64)
        self.left = np.arange(count)
        self.right = np.arange(count)
        self.ranks: dict[tuple[int, int], int] = {}
        #: The token that the merge of each rank makes.
        self.merged: list[int] = []
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            pair, whole = (vocabulary[a], vocabulary[b]), vocabulary[a + b]
            self.ranks[pair] = rank
            self.merged.append(whole)
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = rank, *pair
        self._merged = np.array(self.merged, np.int64)
        keys = np.array([a * count + b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], _NEVER)
        self._key_ranks = np.append(np.array(list(self.ranks.values()), np.int64)[order], _NEVER)
        formed = np.flatnonzero(self.rank >= 0)
        sound = np.ones(count, bool)
        sound[formed] = self.compatible(self.left[formed], self.right[formed], self.rank[formed])
        shown = _shown_bytes()
        self._inner = np.array([vocabulary[chr(c)] for c in sorted(shown, key=shown.get)])
        self._last = np.array([vocabulary[chr(c) + self.end] for c in sorted(shown, key=shown.get)])
        self._grow_tree({t: n for t, n in vocabulary.items() if sound[n]}, shown)

    def _grow_tree(self, proposed: dict[str, int], shown: dict[int, int]) -> None:
        """Arrange the tokens by their bytes, so that many words can look for their longest match together."""
        nodes, steps, tokens = {b"": 0}, [], {}
        for token, number in proposed.items():
            ends = bool(self.end) and token.endswith(self.end)
            spelled = (token.removesuffix(self.end) if ends else token).translate(shown).encode("latin-1")
            if _END in spelled:
                continue
            spelled += bytes([_END]) * ends
            for size in range(1, len(spelled) + 1):
                if spelled[:size] not in nodes:
                    nodes[spelled[:size]] = len(nodes)
                    steps.append(nodes[spelled[: size - 1]] * 256 + spelled[size - 1])
            tokens[nodes[spelled]] = number
        order = np.argsort(steps)
        self._steps = np.append(np.array(steps, np.int64)[order], _NEVER)
        self._reached = np.append(order + 1, 0)
        self._held = np.full(len(nodes), -1)
        self._held[list(tokens)] = list(tokens.values())

    def _pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self._count + b
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._key_ranks[at], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` may stand side by side: no merge across their border comes first.

        Walks back through the merges that formed both tokens, latest first. While a left and a right part
        touch, their own merge must not precede the merge undone last; ``before`` starts that limit.
        """
        a, b = a.copy(), b.copy()
        limit = np.broadcast_to(np.int64(before), a.shape).copy()
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            clash = self._pair_ranks(x, y) < limit[open_]
            good[open_[clash]] = False
            rx, ry = self.rank[x], self.rank[y]
            undo_right = ry >= rx
            # Of two equal merges the left one is done first, so a tie on the right side counts as later.
            limit[open_] = np.where(undo_right, ry + 1, rx)
            a[open_] = np.where(undo_right, x, self.right[x])
            b[open_] = np.where(undo_right, self.left[y], y)
            open_ = open_[~clash & (np.maximum(rx, ry) >= 0)]
        return good

    def _propose(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Greedy longest match of all words together; returns the words for which it found no way through.

        ``out`` gets each token at the place of its first byte. A word's last token carries the end-of-word mark.
        """
        word, begin, at, stop = np.arange(len(starts)), starts.copy(), starts.copy(), starts.copy()
        node, token = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
        lost = []
        while len(word):
            keys = node * 256 + data[at]
            step = np.searchsorted(self._steps, keys)
            hit = self._steps[step] == keys
            node = np.where(hit, self._reached[step], 0)
            at += hit
            found = self._held[node]
            longer = found >= 0
            if self.end:
                longer &= at != ends[word]
            np.copyto(token, found, where=longer)
            np.copyto(stop, at, where=longer)
            over = np.flatnonzero(~hit)
            if len(over):
                out[begin[over]] = token[over]
                lost.append(word[over[token[over] < 0]])
                left = hit
                left[over] = (token[over] >= 0) & (stop[over] < ends[word[over]])
                begin[over] = at[over] = stop[over]
                token[over] = -1
                word, begin, at, stop, node, token = (x[left] for x in (word, begin, at, stop, node, token))
        return np.concatenate(lost) if lost else word

    def _merge_one(self, parts: list[int]) -> list[int]:
        """Merge step by step: the earliest merge first, the leftmost of equals.

        Parts are linked to their neighbours and possible merges wait in a heap, so that a word's cost grows
        hardly faster than its length.
        """
        size = len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        rank_of = self.ranks.get
        waiting = [(rank, at) for at, pair in enumerate(zip(parts, parts[1:])) if (rank := rank_of(pair)) is not None]
        heapify(waiting)
        while waiting:
            rank, at = heappop(waiting)
            other = after[at]
            # A part that went into its left neighbour is -1; a changed pair has another rank.
            if other >= size or rank_of((parts[at], parts[other])) != rank:
                continue
            parts[at], parts[other] = self.merged[rank], -1
            after[at] = following = after[other]
            if following < size:
                before[following] = at
            for left, right in ((before[at], at), (at, following)):
                if left >= 0 and right < size and (new := rank_of((parts[left], parts[right]))) is not None:
                    heappush(waiting, (new, left))
        return [p for p in parts if p >= 0]

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, out: np.ndarray) -> None:
        """Merge words step by step, as ``_merge_one`` does, all words of equally many parts together."""
        sizes = ends - starts
        for begin, end in zip(starts[sizes > _LONG].tolist(), ends[sizes > _LONG].tolist()):
            parts = self._merge_one([*self._inner[data[begin : end - 1]].tolist(), int(self._last[data[end - 1]])])
            out[begin : begin + len(parts)] = parts
        longest = int(sizes[sizes <= _LONG].max(initial=0))
        begins, parts, ranks = np.zeros(0, np.int64), np.zeros((0, longest), np.int64), np.zeros((0, max(0, longest - 1)), np.int64)
        for size in range(longest, 0, -1):
            new = starts[sizes == size]
            if len(new):
                spelled = data[new[:, None] + np.arange(size)]
                fresh = self._inner[spelled]
                fresh[:, -1] = self._last[spelled[:, -1]]
                begins, parts = np.concatenate([begins, new]), np.concatenate([parts, fresh])
                ranks = np.concatenate([ranks, self._pair_ranks(fresh[:, :-1], fresh[:, 1:])])
            first = ranks.argmin(1) if size > 1 else np.zeros(len(parts), np.int64)
            rank = ranks[np.arange(len(parts)), first] if size > 1 else np.full(len(parts), _NEVER)
            done = rank == _NEVER
            out[begins[done][:, None] + np.arange(size)] = parts[done]
            if size == 1:
                break
            begins, parts, ranks, first, rank = (x[~done] for x in (begins, parts, ranks, first, rank))
            row = np.arange(len(parts))
            parts[row, first] = self._merged[rank]
            kept = np.ones(parts.shape, bool)
            kept[row, first + 1] = False
            parts = parts[kept].reshape(len(row), size - 1)
            ranks = ranks[kept[:, 1:]].reshape(len(row), size - 2)
            for left in (first - 1, first):
                inside = np.flatnonzero((left >= 0) & (left < size - 2))
                at = left[inside]
                ranks[inside, at] = self._pair_ranks(parts[inside, at], parts[inside, at + 1])

    def encode(self, data: np.ndarray) -> np.ndarray:
        """Encode the words in ``data``, UTF-8 bytes with one space behind each word.

        Returns an array as long as ``data`` with the tokens of each word in order, at places within the word, and
        -1 at all others.
        """
        ends = np.flatnonzero(data == _END)
        starts = np.append(0, ends[:-1] + 1)[: len(ends)]
        out = np.full(len(data), -1)
        wrong = np.zeros(len(ends), bool)
        wrong[ends - starts > _LONG] = True
        short = np.flatnonzero(~wrong)
        wrong[short[self._propose(np.append(data, _END), starts[short], ends[short], out)]] = True
        places = np.flatnonzero(out >= 0)
        owner = np.repeat(np.arange(len(ends)), ends + 1 - starts)
        inside = np.flatnonzero(owner[places[1:]] == owner[places[:-1]])
        apart = ~self.compatible(out[places[inside]], out[places[inside + 1]])
        wrong[owner[places[inside[apart]]]] = True
        out[wrong[owner]] = -1
        self._merge(data, starts[wrong], ends[wrong], out)
        return out


def _usual_words(pre_tokenizer: dict) -> re.Pattern | None:
    """The file's own pattern of a word for ``re``, right for usual characters, or a line feed; None if it has no such."""
    first, *others = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    rule = first.get("pattern", {}).get("Regex", "")
    for name, letters in _USUAL_CLASSES.items():
        rule = rule.replace(name, letters)
    finds_words = first.get("behavior") == "Removed" and first.get("invert") and "\\p" not in rule and "(" not in rule
    plain = all(o["type"] == "ByteLevel" and not o["use_regex"] and not o["add_prefix_space"] for o in others)
    return re.compile(rule + "|\n") if finds_words and plain else None


class WordEncoder:
    """Encodes and decodes texts with a tokenizer file whose tokens never hold white space."""

    def __init__(self, tokenizer_json: str):
        self._rules = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)
        self._merges = Merges(model["model"])
        self._special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._borders = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self.tokens = self._merges.tokens
        for content, number in self._special.items():
            self.tokens.extend([""] * (number + 1 - len(self.tokens)))
            self.tokens[number] = content
        self._pattern = _usual_words(model["pre_tokenizer"])
        self._ids: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[str]:
        if not _UNUSUAL.search(text):
            return text.lower().split()
        return [c for c in self._rules.normalizer.normalize_str(text).split(" ") if c]

    def _words(self, chunks: list[str]) -> list[str]:
        """The words of all chunks, with a line feed after those of each chunk."""
        words, usual = [], []
        for chunk in chunks:
            if self._pattern and not _UNUSUAL.search(chunk):
                usual.append(chunk)
                continue
            if usual:
                words += self._pattern.findall("\n".join(usual) + "\n")
                usual = []
            words += [chunk[a:b] for _, (a, b) in self._rules.pre_tokenizer.pre_tokenize_str(chunk)]
            words.append("\n")
        return words + self._pattern.findall("\n".join(usual) + "\n") if usual else words

    def _learn(self, chunks: set[str]) -> None:
        new = list(chunks.difference(self._ids))
        if len(self._ids) + len(new) > REMEMBERED:
            self._ids = {c: self._ids[c] for c in chunks.intersection(self._ids)}
        for first in range(0, len(new), _TOGETHER):
            part = new[first : first + _TOGETHER]
            data = np.frombuffer(" ".join([*self._words(part), ""]).encode(), np.uint8)
            feeds = np.flatnonzero(data == 10)
            own = np.ones(len(data), bool)
            own[feeds] = own[feeds + 1] = False
            tokens = self._merges.encode(data[own])
            found = np.append(0, np.cumsum(tokens >= 0))
            cuts = (4 * found[feeds - 2 * np.arange(len(feeds))]).tolist()
            ids = tokens[tokens >= 0].astype("<u4").tobytes()
            self._ids.update(zip(part, (ids[a:b] for a, b in zip([0, *cuts], cuts))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = []
        for text in texts:
            if self._borders and "<|" in text:
                split = self._borders.split(text)
                parts.append([self._chunks(p) if i % 2 == 0 else self._special[p] for i, p in enumerate(split)])
            else:
                parts.append([self._chunks(text)])
        self._learn({c for own in parts for p in own if not isinstance(p, int) for c in p})
        known = self._ids.__getitem__
        return [
            b"".join(array("I", [p]).tobytes() if isinstance(p, int) else b"".join(map(known, p)) for p in own)
            for own in parts
        ]

    def decode(self, ids: bytes) -> str:
        """The tokens' own strings, special ones too, joined by spaces, as a file without a decoder asks."""
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder, with its memory, for each tokenizer in a Python worker."""
    return WordEncoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: ``(key, n_tokens, ids, decoded)``, one row for each row of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit integers and ``decoded`` the text they stand for. Null and
    empty texts have no ids and decode to the empty text; null or repeated keys are kept as they are.
    """
    content = read_tokenizer(tokenizer)
    rows = docs.select(key, text)
    key_type = rows.schema[0].dataType.simpleString()

    def encode(batches):
        encoder = word_encoder(content)
        for batch in batches:
            for first, _, offsets in text_slices(batch.column(1)):
                count = len(offsets) - 1
                ids = encoder.encode([t or "" for t in batch.column(1).slice(first, count).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, count),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([encoder.decode(i) for i in ids], pa.string()),
                    ],
                    names=[key, "n_tokens", "ids", "decoded"],
                )

    return rows.mapInArrow(encode, f"`{key}` {key_type}, n_tokens long, ids binary, decoded string")
