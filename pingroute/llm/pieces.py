"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

A model is compiled once into arcs: the normaliser writes spaces as a mark and
puts one in front, every piece is an arc that reads its characters and writes its
id, and characters of no piece write their bytes. Composing the arcs with a text
gives a lattice, and the cheapest path through it is the encoding, with costs
added along a path and the least taken where paths meet.

For a merge-based (BPE) model costs alone don't give the merges' result. There a
state also remembers the last piece, and an arc may follow only if merging both
pieces' characters gives these two pieces again. Exactly one path satisfies that,
the merges' own result, so it is the cheapest whatever the costs, and a search in
depth that never enters a state twice finds it without visiting all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingroute.llm.token_files import text_slices

MARK = "▁"
#: Different words whose encoding a worker remembers; most memory of a worker goes here.
REMEMBERED = 300_000
#: Text encoded at once; the arrays that lead to its pieces take some twenty times as much.
_TEXT_BYTES = 1 << 20
#: Cost of a character that no piece covers.
_UNKNOWN = 1e6


class _Fits(dict):
    """Whether a piece may follow another, judged when first asked; the key is ``first id * pieces + second id``."""

    def __init__(self, names: list[str], merged: Callable[[str], list[str]]):
        super().__init__()
        self.names, self.merged = names, merged

    def __missing__(self, pair: int) -> bool:
        if len(self) > REMEMBERED:
            self.clear()
        first, second = (self.names[i] for i in divmod(pair, len(self.names)))
        fits = self[pair] = self.merged(first + second) == [first, second]
        return fits


class Transducer(dict):
    """Maps a stretch of marked text to its piece ids; stretches are encoded when first asked for."""

    def __init__(self, model_file: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        kinds = range(model.vocab_size())
        self.names = [model.id_to_piece(i) for i in kinds]
        self.bytes = {int(self.names[i][3:5], 16): i for i in kinds if model.is_byte(i)}
        plain = [i for i in kinds if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {self.names[i]: i for i in plain}
        self.cost = {self.names[i]: -model.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        written = [b""] * len(kinds)
        for i in plain:
            written[i] = self.names[i].replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            written[i] = bytes([value])
        self.written = pa.array(written, pa.large_binary())
        # The lengths of the pieces with the same first three characters, longest first; each ends with 2 and 1.
        lengths: dict[str, set[int]] = {}
        for name in self.ids:
            lengths.setdefault(name[:3], {1, 2}).add(len(name))
        self.lengths = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}
        # Scores of merge-based models are ranks, those of the other kind log-probabilities.
        self.merges = all(float(c).is_integer() for c in self.cost.values())
        # No piece holds a mark after another character, so a text may be cut before its marks.
        inner = any(MARK in name.lstrip(MARK) for name in self.ids)
        self._cut = not inner
        self._fits = _Fits(self.names, self._merged)

    def _merged(self, text: str) -> list[str]:
        """The pieces that repeated merging of the cheapest neighbours leaves, the first of equals first."""
        parts, cost, never = list(text), self.cost.get, float("inf")
        costs = [cost(a + b, never) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < never:
            at = costs.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del costs[at]
            if at:
                costs[at - 1] = cost(parts[at - 1] + parts[at], never)
            if at < len(costs):
                costs[at] = cost(parts[at] + parts[at + 1], never)
        return parts

    def _only_path(self, text: str) -> list[int]:
        """The ids of the one path whose neighbours all fit, for merge-based models; -1 for a character of no piece.

        Long pieces are tried first, and dead ends are never entered again.
        """
        ids, fits, lengths, size, kinds = self.ids, self._fits, self.lengths, len(text), len(self.names)
        found: list[int] = []
        closed: set[int] = set()
        at, last, most = 0, -1, size
        while at < size:
            for length in lengths.get(text[at:at + 3], (2, 1)):
                end = at + length
                if end <= most:
                    piece = ids.get(text[at:end], -1)
                    if (piece >= 0 or length == 1) and end not in closed and (
                            last < 0 or piece < 0 or fits[last * kinds + piece]):
                        found.append(piece)
                        at, last, most = end, piece, size
                        break
            else:
                closed.add(at)
                most, gone = at - 1, found.pop()
                at -= len(self.names[gone]) if gone >= 0 else 1
                last = found[-1] if found else -1
        return found

    def _named(self, text: str, ids: list[int]) -> list[str]:
        ends = list(accumulate(len(self.names[i]) if i >= 0 else 1 for i in ids))
        return [text[a:b] for a, b in zip([0, *ends], ends)]

    def path(self, text: str) -> list[str]:
        """The cheapest path's pieces; characters that no piece covers stand alone."""
        if self.merges:
            return self._named(text, self._only_path(text))
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            best.append(min((best[start][0] + self.cost.get(text[start:end], _UNKNOWN), start)
                            for start in range(max(0, end - self.longest), end)
                            if start == end - 1 or text[start:end] in self.cost))
        pieces, at = [], len(text)
        while at:
            pieces.append(text[best[at][1]:at])
            at = best[at][1]
        return pieces[::-1]

    def _numbered(self, names: list[str]) -> list[int]:
        """The ids of the pieces; a character of no piece has those of its bytes."""
        return list(chain.from_iterable([self.ids[name]] if name in self.ids else [
            self.bytes[b] for b in name.encode("utf-8", "replace")] for name in names))

    def __missing__(self, stretch: str) -> Sequence[int]:
        if self.merges and not stretch.startswith(MARK * 3):
            found = self._only_path(stretch)
            if -1 in found:
                found = self._numbered(self._named(stretch, found))
        elif self.merges:
            # Pieces of marks only all cost the same, so their order decides; long runs repeat the longest of them.
            marks = len(stretch) - len(stretch.lstrip(MARK))
            run = max((n for n in range(1, self.longest + 1) if MARK * n in self.ids), default=1)
            skipped = max(0, marks // run - 4)
            word = self.path(MARK + stretch[marks:]) if marks < len(stretch) else [MARK]
            apart = self._merged(MARK * (marks - skipped * run - (word[0] != MARK)))
            found = self._numbered([MARK * run] * skipped + apart + (word if word[0] != MARK else word[1:]))
        else:
            found = self._numbered(self.path(stretch))
        if len(self) < REMEMBERED and len(stretch) < 100:
            self[stretch] = tuple(found)  # of less weight to the garbage collector than a list
        return found

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Piece ids of all texts, and the texts that they decode to; none and an empty text for null and empty ones.

        Each different stretch is encoded once, and its ids are copied to all its places.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        marked, none = pc.replace_substring(texts, " ", MARK), pa.scalar("", pa.large_string())
        marked = pc.if_else(pc.equal(texts, ""), none, pc.binary_join_element_wise(
            pa.scalar(MARK, pa.large_string()), marked, none))
        if self._cut:
            # A character that none of the texts holds is put in front of every run of marks.
            border = next(chr(c) for c in range(1, 0x110000) if not pc.any(pc.match_substring(texts, chr(c))).as_py())
            marked = pc.replace_substring(marked, MARK, border + MARK)
            for _ in range(2):  # neighbouring matches overlap, so every other one is left for the second time
                marked = pc.replace_substring(marked, MARK + border + MARK, MARK * 2)
            marked = pc.if_else(pc.starts_with(marked, border), pc.utf8_slice_codeunits(marked, 1), marked)
            split = pc.split_pattern(marked, border)
        else:
            split = pa.LargeListArray.from_arrays(np.arange(len(marked) + 1), marked)
        coded = split.flatten().dictionary_encode()
        ids = [self[stretch] if stretch else () for stretch in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        stretch = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[stretch])])
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[stretch] - ends[:-1], sizes[stretch])
        bounds = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))])
        pieces = pa.array(flat[places])
        joined = self.written.take(pieces)  # its bytes lie end to end, so texts are stretches of them
        _, offsets, data = joined.buffers()
        begins = np.frombuffer(offsets, np.int64, len(joined) + 1)[ends[bounds]].tolist()
        data = memoryview(data or b"")
        decoded = pa.array([bytes(data[a + 1:b]).decode("utf-8", "replace") for a, b in zip(begins, begins[1:])], pa.string())
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pieces), decoded


_compiled: dict[str, Transducer] = {}


def transducer(model_file: str) -> Transducer:
    """The compiled model; a Python worker compiles each file once."""
    if model_file not in _compiled:
        _compiled[model_file] = Transducer(model_file)
    return _compiled[model_file]


def encode(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``pieces`` and ``decoded``, the text that the pieces give back.

    Null and empty texts have no pieces and decode to an empty text. A mark
    character in a text reads as a space, so it is decoded as one.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = transducer(model_file)
        for batch in text_slices(batches, "text", _TEXT_BYTES):
            found, decoded = model.encode(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "pieces": found, "decoded": decoded})

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(rows, f"doc_id {kind}, pieces array<int>, decoded string")
