"""SentencePiece encoding, decoding and token counts by dynamic programming.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character. Dynamic programming keeps one best segmentation per end position:

* for a **unigram** model, the one with the highest total score; of equal ones
  the one whose last piece is longest, as the tokenizer breaks ties;
* for a **BPE** model, the one that merging would give. A segmentation is what
  merging gives if each neighbouring pair of pieces, taken alone, stays that
  pair, so the rule needs only the last piece and the new one. The tokenizer
  itself answers for each pair once.

Long texts are encoded as a stream: ids are given out as soon as the
backpointers of all end positions a later piece could start from meet in one
boundary, and everything before that boundary is dropped. Where no BPE piece spans
the start of a word, words are independent, and frequent ones are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import sentencepiece

SPACE = "▁"
#: Words after which a worker process forgets those it has not met since the last time. It holds twice as many at most.
REMEMBERED = 150_000
#: Pairs whose answer is remembered by one worker process.
PAIRS_REMEMBERED = 250_000
#: Appended to a model file, sets add_dummy_prefix (field 3 of the normalizer's settings, field 3) to false.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_NOTHING = -1  # stands before the first piece, and for characters outside the vocabulary


class PieceModel:
    """A SentencePiece model given by the bytes of its file."""

    def __init__(self, model: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + NO_DUMMY_PREFIX)
        size = self.tokenizer.get_piece_size()
        self.texts = [self.tokenizer.id_to_piece(i) for i in range(size)]
        self.bytes = {i: int(self.texts[i][3:-1], 16) for i in range(size) if self.tokenizer.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.special = {i for i in range(size) if self.tokenizer.is_control(i) or self.tokenizer.is_unknown(i) or self.tokenizer.is_unused(i)}
        # What an id always decodes to; None for a byte that may be part of a character.
        self.plain_texts = [
            "" if i in self.special else text if i not in self.bytes else chr(self.bytes[i]) if self.bytes[i] < 128 else None
            for i, text in enumerate(self.texts)
        ]
        usable = [i for i in range(size) if i not in self.special and i not in self.bytes]
        self.scores = [np.float32(self.tokenizer.get_score(i)) for i in range(size)]
        self.unknown_score = min(self.scores[i] for i in usable) - np.float32(10)
        self.longest = max(len(self.texts[i]) for i in usable)
        self.automaton = ahocorasick.Automaton()
        for i in usable:
            self.automaton.add_word(self.texts[i], (i, len(self.texts[i])))
        self.automaton.make_automaton()
        self.unigram = _is_unigram(model)
        # A unigram total is rounded along the whole text, so its ties depend on what came before.
        self.words_apart = not self.unigram and not any(re.search(f"[^{SPACE}]{SPACE}", self.texts[i]) for i in usable)
        self.words: dict[str, tuple[int, ...]] = {}
        self.older_words: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[int, bool] = {}

    def encode(self, text: str) -> list[int]:
        """The piece ids of a text, as the tokenizer gives them."""
        out: list[int] = []
        for ids in self._parts(text):
            out += ids
        return out

    def count(self, text: str) -> int:
        """The number of ids ``encode`` gives, without keeping them."""
        return sum(map(len, self._parts(text)))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids. Bytes that aren't UTF-8 become U+FFFD."""
        try:
            return "".join(map(self.plain_texts.__getitem__, ids)).removeprefix(SPACE).replace(SPACE, " ")
        except TypeError:  # some bytes belong together
            pass
        out, raw = [], bytearray()
        for i in ids:
            if i in self.bytes:
                raw.append(self.bytes[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw = bytearray()
            if i not in self.special:
                out.append(self.texts[i])
        text = "".join(out) + raw.decode("utf-8", "replace")
        return text.removeprefix(SPACE).replace(SPACE, " ")

    def _parts(self, text: str) -> Iterator[tuple[int, ...]]:
        normal = self.tokenizer.normalize(text)
        if not self.words_apart:
            yield from self._stream(normal)
            return
        words = self.words
        for word in re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", normal):
            ids = words.get(word)
            if ids is not None:
                yield ids
            elif len(word) > 4 * self.longest:
                yield from self._stream(word)
            else:
                if len(words) >= REMEMBERED:
                    self.older_words, self.words = words, {}
                    words = self.words
                words[word] = ids = self.older_words.get(word) or self._word(word)
                yield ids

    def _stays(self, last: int, new: int) -> bool:
        """Whether merging leaves these two neighbours as they are."""
        key = last << 32 | new
        answer = self.pairs.get(key)
        if answer is None:
            if len(self.pairs) >= PAIRS_REMEMBERED:
                self.pairs.clear()
            both = [new] if last == _NOTHING else [last, new]
            answer = self.pairs[key] = self.plain.encode("".join(self.texts[i] for i in both)) == both
        return answer

    def _word(self, word: str) -> tuple[int, ...]:
        """``_stream`` for one short word and a BPE model, whose segmentations need no totals."""
        piece, start, done = [_NOTHING] * (len(word) + 1), list(range(-1, len(word))), 0
        known, stays = self.pairs.get, self._stays
        for last, (new, size) in self.automaton.iter(word):
            end = last + 1
            if end != done:
                before = piece[end - size]
                answer = known(before << 32 | new)
                if answer or answer is None and stays(before, new):
                    piece[end], start[end], done = new, end - size, end
        return self._ids(word, 0, start, piece, len(word))

    def _stream(self, text: str) -> Iterator[tuple[int, ...]]:
        """Ids of a normalized text, in the order and as soon as they are certain."""
        base = 0  # all that lies before it is given out
        start, piece, total = [0], [_NOTHING], [np.float32(0)]
        matches = self.automaton.iter(text)
        match = next(matches, None)
        unigram, stays, scores = self.unigram, self._stays, self.scores
        for end in range(1, len(text) + 1):
            best, best_start, best_total, single = None, 0, total[0], False
            while match is not None and match[0] == end - 1:
                new, size = match[1]
                at = end - size - base
                single |= size == 1
                if at < 0:
                    pass
                elif unigram:
                    score = total[at] + scores[new]
                    if best is None or (score, best_start) > (best_total, at):
                        best, best_start, best_total = new, at, score
                elif best is None and stays(piece[at], new):
                    best, best_start = new, at
                match = next(matches, None)
            if best is None or unigram and not single and total[-1] + self.unknown_score > best_total:
                best, best_start, best_total = _NOTHING, end - 1 - base, total[-1] + self.unknown_score
            start.append(best_start)
            piece.append(best)
            total.append(best_total)
            if len(start) >= 8 * self.longest and end < len(text):
                live = set(range(len(start) - self.longest, len(start)))
                while len(live) > 1:
                    latest = max(live)
                    live.remove(latest)
                    live.add(start[latest])
                if (met := live.pop()) > 0:
                    yield self._ids(text, base, start, piece, met)
                    start = [max(0, s - met) for s in start[met:]]
                    piece, total, base = piece[met:], total[met:], base + met
        yield self._ids(text, base, start, piece, len(start) - 1)

    def _ids(self, text: str, base: int, start: list[int], piece: list[int], end: int) -> tuple[int, ...]:
        """The ids between two boundaries, read back from the later one."""
        out: list[int] = []
        while end > 0:
            if piece[end] != _NOTHING:
                out.append(piece[end])
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in reversed(text[base + end - 1].encode())]
            else:
                out.append(self.tokenizer.unk_id())
            end = start[end]
        return tuple(reversed(out))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = number() if kind == 2 else 4 if kind == 5 else 8
            yield tag >> 3, message[at : at + size]
            at += size


def _is_unigram(model: bytes) -> bool:
    """Reads model_type (field 3, 1 = unigram, the default) of the trainer's settings (field 2)."""
    kinds = [value for field, settings in _fields(model) if field == 2 for part, value in _fields(settings) if part == 3]
    return not kinds or kinds[-1] == 1


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """One model per worker process, shared by the tasks it runs."""
    return PieceModel(model)
