"""Pack tokenized documents into training sequences of bounded length.

Every document ends with a separator token. Only documents longer than a sequence are cut.
Each task packs its own documents with bounded-space best fit: a fixed number of sequences is
open at a time, kept in a bitset by free space. A piece goes where it leaves least room; when
too many sequences are open, the fullest closes first. Longer pieces of a batch go first, which
leaves the short ones to fill the gaps.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.storage import freeing

_LETTERS, _DIGITS = "a-zA-ZªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾"
#: How the tokenizer cuts lower-cased Latin-1 text before it looks for subwords; line breaks
#: are kept as well, to tell words apart.
_PIECES = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^\s{_LETTERS}{_DIGITS}]+|\n"
)
#: Where Arrow and the tokenizer disagree on what white space is, or special tokens may stand.
_WHOLE = r"[\x1c-\x1f]|<\|"
_WIDE = r"[^\x00-\xff]"
_CLOSING = rf"([{_LETTERS}{_DIGITS}])([.,;:!?]+)(\s|$)"
_KNOWN_PIECES = 300_000
_SLICE_BYTES = 4_000_000


class WordEncoder:
    """Token ids of whole texts, for tokenizers that drop white space and ignore letter case.

    Such a tokenizer treats every word alone. A batch of texts is therefore split into words,
    each distinct word is looked up once, and its ids are copied to wherever it stands. The
    subwords of pieces seen before are remembered. The result equals the tokenizer's own.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {"\n": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of pieces that the tokenizer does not cut before it looks them up."""
        found = self._tokenizer.encode(" ".join(pieces), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(found.word_ids, minlength=len(pieces)))
        spans = zip(pieces, [0, *ends[:-1].tolist()], ends.tolist(), strict=True)
        self._known.update((piece, ids[a:b]) for piece, a, b in spans)

    def _latin_words(self, words: pa.Array) -> tuple[np.ndarray, bytes]:
        """How many ids each word has, and the ids of all words one after another."""
        if not len(words):
            return np.zeros(0, np.int64), b""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py()
        pieces = _PIECES.findall(lines.lower() + "\n")
        if len(self._known) > _KNOWN_PIECES:
            self._known = {"\n": b""}
        new = set(pieces).difference(self._known)
        if new:
            self._learn(list(new))
        known = self._known
        parts = [known[piece] for piece in pieces]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        ends = np.flatnonzero(lengths == 0)  # only a line break has no ids
        upto = np.concatenate(([0], np.cumsum(lengths)[ends]))
        return np.diff(upto), b"".join(parts)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        whole = pc.match_substring_regex(texts, _WHOLE)
        plain = pc.if_else(whole, "", texts)
        if not pc.any(pc.match_substring_regex(plain, _WIDE)).as_py():
            # Fewer distinct words: ignore case, and set closing punctuation apart.
            plain = pc.replace_substring_regex(pc.utf8_lower(plain), _CLOSING, r"\1 \2\3")
        split = pc.utf8_split_whitespace(plain)
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
        wide = pc.match_substring_regex(words, _WIDE)
        lengths, ids = self._latin_words(words.filter(pc.invert(wide)))
        others = [self._ids(w) for w in words.filter(wide).to_pylist()]
        lengths = np.concatenate((lengths, np.fromiter(map(len, others), np.int64, len(others))))
        ids = np.concatenate((np.frombuffer(ids, "<u4"), *others))
        # The other words now stand behind the Latin ones; point their codes there.
        order = np.argsort(wide.to_numpy(zero_copy_only=False), kind="stable")
        moved = np.empty_like(order)
        moved[order] = np.arange(len(order))
        codes = moved[codes]
        starts = np.cumsum(lengths) - lengths
        upto = np.concatenate(([0], np.cumsum(lengths[codes])))
        # Each token's place in ``ids``: its word's start there, and its place in the word.
        place = np.repeat(starts[codes] - upto[:-1], lengths[codes])
        place += np.arange(len(place))
        tokens = ids[place]
        ends = upto[split.offsets.to_numpy() - split.offsets[0].as_py()]
        found = [tokens[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            found[i] = self._ids(texts[i].as_py())
        return found


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no slice has much more text than ``_SLICE_BYTES`` or one document."""
    upto = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    if len(upto):
        cuts = np.flatnonzero(np.diff(upto // _SLICE_BYTES)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(upto)]):
            yield batch.slice(a, b - a)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class OpenSequences:
    """Best fit over at most ``most`` open sequences of ``size`` tokens."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self._by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self._rooms = 0  # bit r is set if a sequence with r free tokens is open
        self._open = 0

    def _take(self, room: int, avoid: Collection[int] = ()) -> int | None:
        """The latest sequence with so much room, if there is one that is not to be avoided."""
        stack = self._by_room[room]
        at = next((i for i in reversed(range(len(stack))) if stack[i] not in avoid), None)
        if at is None:
            return None
        sequence = stack.pop(at)
        self._open -= 1
        if not stack:
            self._rooms &= ~(1 << room)
        return sequence

    def place(self, length: int, avoid: Collection[int] = ()) -> tuple[int, int]:
        """Put a piece into any sequence but those to avoid; return it and the offset there."""
        fitting, sequence = self._rooms >> length, None
        while fitting and sequence is None:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room, avoid)
            fitting &= fitting - 1
        if sequence is None:
            room, sequence = self.size, self.next_id
            self.next_id += 1
        left = room - length
        if left:
            self._by_room[left].append(sequence)
            self._rooms |= 1 << left
            self._open += 1
            if self._open > self.most:
                self._take((self._rooms & -self._rooms).bit_length() - 1)
        return sequence, self.size - room


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = 2048,
    separator: int = 0,
    open_sequences: int = 1024,
    copies_apart: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Returns ``id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``,
    ``tokens`` (little-endian unsigned 32-bit ids), ``sequence_id``, ``offset`` and ``copy``, a
    number that the pieces of one row share and no other row has. Pieces fill each sequence from 0
    without gaps. With ``copies_apart``, no sequence holds a piece twice where a document repeats in
    successive rows.

    ``tokenizer_file`` is a tokenizer that drops white space and ignores letter case. NULL and
    empty texts are the separator alone. Repeated rows are packed as often as they occur. An
    empty table gives an empty result; other columns play no part.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([separator], "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        # Ids of a task's sequences start where no other task's can be.
        first = TaskContext.get().partitionId() << 33
        bins = OpenSequences(size, open_sequences, first)
        held: dict[tuple, set[int]] = {}
        for part in chain.from_iterable(map(_slices, freeing(batches))):
            pieces = []
            for row, words in enumerate(encoder.encode(part["text"])):
                ids = np.concatenate((words, end))
                for piece, at in enumerate(range(0, len(ids), size)):
                    tokens = ids[at : at + size]
                    pieces.append((row, piece, at, len(tokens), tokens.tobytes()))
            pieces.sort(key=lambda p: -p[3])
            if copies_apart:
                ids_here = part["id"].to_pylist()
                # Copies of a document follow each other, perhaps into the next slice.
                held = defaultdict(set, {k: v for k, v in held.items() if k[0] == ids_here[0]})
                places = []
                for row, piece, _, length, _ in pieces:
                    taken = held[ids_here[row], piece]
                    places.append(bins.place(length, taken))
                    taken.add(places[-1][0])
            else:
                places = [bins.place(p[3]) for p in pieces]
            rows, *columns = zip(*pieces, strict=True)
            copies = first + np.array(rows)
            first += len(part)
            columns = [part["id"].take(pa.array(rows)), *columns, *zip(*places, strict=True), copies]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, [part["id"].type, *kinds], strict=True)],
                names=names,
            )

    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", "piece", "start", "length", "tokens", "sequence_id", "offset", "copy"]
    types = ["int", "long", "long", "binary", "long", "long", "long"]
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        pack, ", ".join(f"{n} {t}" for n, t in zip(names, [kind, *types], strict=True))
    )
