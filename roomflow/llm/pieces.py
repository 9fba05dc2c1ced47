"""Cuts texts into pieces that can be tokenised apart, and remembers their results."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import regex

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
pre_tokens = regex.compile(SPLIT_PATTERN).findall

#: Pieces that a worker remembers before it starts anew.
MOST_PIECES = 700_000

_space_in_run = re.compile(r"\s (?:\s|$)").search


def split_pieces(pieces: list[str]) -> tuple[list[str], np.ndarray]:
    """The pre-tokens of all pieces one after another, and where each piece begins.

    Pieces with one space, at their start, are split together as one text.
    """
    joined = [p.count(" ") == 1 and p[0] == " " and not p[-1].isspace() for p in pieces]
    tokens = pre_tokens("".join(compress(pieces, joined)))
    starts = [i for i, token in enumerate(tokens) if token[0] == " "]
    sizes = np.zeros(len(pieces), np.int64)
    sizes[np.array(joined, bool)] = np.diff(starts, append=len(tokens))
    ends, out, taken = np.cumsum(sizes), [], 0
    for i in np.flatnonzero(~np.array(joined, bool)).tolist():
        own = pre_tokens(pieces[i])
        out += tokens[taken : ends[i]] + own
        taken, sizes[i] = ends[i], len(own)
    return out + tokens[taken:], np.cumsum(sizes) - sizes


class PieceCache:
    """Results by piece of text; `work` gets new pieces, many at a time.

    A piece is what stands between two spaces, with the space before it. The
    first piece of a text has no space and is held apart as a tuple.
    """

    def __init__(self, work: Callable[[list[str]], Iterable]) -> None:
        self.work, self.known = work, {}

    def results(self, texts: list[str], exact_runs: bool = True) -> Iterator[list]:
        """For each text the results of its pieces, in order.

        With `exact_runs` a text with a space inside a run of white space, where
        a cut would change the run, is one piece.
        """

        def cut(text: str) -> list:
            first, *others = [text] if exact_runs and _space_in_run(text) else text.split(" ")
            return [(first,), *others]

        # Texts are cut twice, as holding all pieces meanwhile takes ten times the texts' own memory.
        firsts, new = set(), set()
        for text in texts:
            pieces = cut(text)
            firsts.add(pieces[0])
            new.update(pieces)
        if len(self.known) > MOST_PIECES:
            self.known.clear()
        new = list(new.difference(self.known))
        self.known.update(zip(new, self.work([p[0] if isinstance(p, tuple) else f" {p}" for p in new]), strict=True))
        for text in texts:
            yield list(map(self.known.__getitem__, cut(text)))
        for first in firsts:
            del self.known[first]
