"""Token ids for Arrow columns of text, with a tokenizer file of the ``tokenizers`` library.

Pre-tokenisation never joins characters across the end of a word and the space after it, so a
text may be cut before each such space and its segments encoded on their own. Nor does it join a
letter and the punctuation or line break after it, so a word costs the same work with and without
a comma behind it. Each task encodes every distinct piece once and puts the ids together by lookup.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Larger slices of text hold fewer distinct pieces for their size, but take more memory.
TEXT_BYTES = 4 << 20
#: So many encoded pieces are remembered; then the half used least is forgotten.
REMEMBERED = 400_000
#: So many are encoded in one call: until its ids are taken, each result holds about a kilobyte.
ENCODED_AT_ONCE = 5_000
#: Put where a segment is cut further.
MARK = "\x00"
#: A space between white space, or after white space at the end, or the mark: texts that have one are encoded whole.
UNCUTTABLE = r"\x00|[\x00-\x20\x7f-\x{a0}\pZ]\x20([\x00-\x20\x7f-\x{a0}\pZ]|$)"
#: Letters that no normal form or lower case turns into more than one character.
LETTER = r"A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{148}\x{14a}-\x{17e}"
#: Where a segment is cut: between a letter and what follows a word, and between a line break and the next word.
CUTS = (rf"([{LETTER}])([!-/:-@\[-`{{-~\n])", rf"([{MARK}!-~]\n)([{LETTER}])")


class SegmentEncoder:
    """Encodes batches of texts; the ids equal those of encoding each text as a whole.

    Where a document holds a tokenizer string such as an end-of-text mark, that gets its one id,
    as in the library's own encoding; no special tokens are added.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        self.tokenizer = Tokenizer.from_file(path)
        marks = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept_whole = "|".join(map(re.escape, [MARK, *marks]))
        # The ids of pieces[p] are ids[starts[p] : starts[p + 1]].
        self.pieces = pa.array([], pa.string())
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, each text closed by ``end_id``, and the number of ids of each text.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, UNCUTTABLE).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        parts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(parts)
        coded = lists.flatten().dictionary_encode()
        # Every segment but a text's first one begins with the space it was cut at.
        keys = coded.indices.to_numpy().astype(np.int64) * 2 + 1
        keys[ends - parts] -= 1
        place = np.full(2 * len(coded.dictionary), -1)
        place[keys] = 0
        distinct = np.flatnonzero(place == 0)
        space = pc.if_else(pa.array(distinct % 2 == 1), " ", "")
        segments = pc.binary_join_element_wise(space, coded.dictionary.take(pa.array(distinct // 2)), "")
        place[distinct] = np.arange(len(distinct))
        ids, lengths = self._encode_segments(segments)
        # Behind the segments come the end and the texts that were encoded whole.
        others = [[end_id], *(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids for i in np.flatnonzero(whole))]
        ids = np.concatenate([ids, *(np.array(x, np.uint32) for x in others)])
        starts = np.concatenate([[0], np.cumsum([*lengths, *map(len, others)])])
        order = place[keys]
        order[ends[whole] - 1] = len(distinct) + 1 + np.arange(whole.sum())
        order = np.insert(order, ends, len(distinct))
        taken, lengths = _runs(ids, starts, order)
        return taken, np.add.reduceat(lengths, ends - parts + np.arange(len(parts))) if len(parts) else parts

    def _encode_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the segments in order, and the number of ids of each."""
        cut = segments
        for place in CUTS:
            cut = pc.replace_substring_regex(cut, place, rf"\1{MARK}\2")
        lists = pc.split_pattern(pc.if_else(pc.match_substring_regex(segments, self.kept_whole), segments, cut), MARK)
        coded = lists.flatten().dictionary_encode()
        places = self._remember(coded.dictionary)
        ids, lengths = _runs(self.ids, self.starts, places[coded.indices.to_numpy()])
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])])

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """The place of each distinct piece, after encoding those that are new."""
        if len(self.pieces) > REMEMBERED:
            self._forget()
        places = pc.index_in(pieces, self.pieces).fill_null(-1).to_numpy().astype(np.int64)
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = pieces.take(pa.array(unknown))
            ids, lengths = [self.ids], []
            for i in range(0, len(new), ENCODED_AT_ONCE):
                found = [x.ids for x in self.tokenizer.encode_batch_fast(new[i : i + ENCODED_AT_ONCE].to_pylist(), add_special_tokens=False)]
                lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
                ids.append(np.fromiter(chain.from_iterable(found), np.uint32, lengths[-1].sum()))
            places[unknown] = len(self.pieces) + np.arange(len(new))
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.ids = np.concatenate(ids)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths))])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        self.uses[places] += 1
        return places

    def _forget(self) -> None:
        half = len(self.uses) // 2
        kept = np.sort(np.argpartition(self.uses, half)[half:])
        self.pieces = self.pieces.take(pa.array(kept))
        self.ids, lengths = _runs(self.ids, self.starts, kept)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.uses = self.uses[kept] // 2


def _runs(ids: np.ndarray, starts: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` at the places in ``order``, one after another, and their lengths."""
    lengths = starts[order + 1] - starts[order]
    at = np.repeat(starts[order] - (np.cumsum(lengths) - lengths), lengths)
    at += np.arange(len(at))
    return ids[at], lengths


@cache
def encoder(path: str) -> SegmentEncoder:
    """This process's encoder for a tokenizer file."""
    return SegmentEncoder(path)
