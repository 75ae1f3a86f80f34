"""Segmentation lattices: graphs of all possible tokenizations of a text under a SentencePiece vocabulary."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from seedcast.errors import InputError
from seedcast.functions.arrow import get_byte_buffers, find_run_starts
from seedcast.llm.arrays import binary_array, ranges
from seedcast.llm.suffix_array import find_patterns

SPACE_MARK = "▁"
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF


def is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice whose nodes are byte offsets in the concatenated runs and whose edges are piece matches.

    Run i spans nodes `firsts[i]` to `lasts[i]`. Edges are sorted by start offset within their run, and `steps` holds
    one slice of edges per offset. The edges of a step have distinct end nodes, so each step can be relaxed for all
    runs in one vectorized operation.
    """

    n_nodes: int
    firsts: np.ndarray
    lasts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    steps: list[slice]


class Pieces:
    """A SentencePiece vocabulary with byte fallback, stored as UTF-8 with `SPACE_MARK` replaced by a plain space."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.get_piece_size()))
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise InputError("the SentencePiece model must have byte fallback")
        special_mask = np.any(
            [
                processor.is_byte(ids),
                processor.is_control(ids),
                processor.is_unknown(ids),
            ],
            axis=0,
        )
        self.texts = [
            "" if is_special else piece.replace(SPACE_MARK, " ")
            for piece, is_special in zip(processor.id_to_piece(ids), special_mask)
        ]
        self.scores = np.array(processor.get_score(ids))
        self._data, self._offsets = get_byte_buffers(pa.array(self.texts))
        self._is_character = np.array([len(text) == 1 for text in self.texts])
        self._lengths = np.maximum(np.diff(self._offsets), 1).astype(np.int32)

        is_interior = np.ones(len(self._data) + 1, bool)
        is_interior[self._offsets] = False
        interior_offsets = np.flatnonzero(is_interior)
        self._separable = np.tile(is_char_start(np.arange(256)), 256)
        self._separable[
            self._data[interior_offsets - 1].astype(np.uint16) << 8
            | self._data[interior_offsets]
        ] = False

    def __len__(self) -> int:
        return len(self.texts)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into runs, returning the flattened runs and the run count per text.

        Non-empty texts are prefixed with a space, then split between any two bytes that are never adjacent in a piece.
        Every segmentation has a boundary there, so the runs (mostly single words) can be segmented independently.
        """
        prefixed = pc.if_else(
            pc.equal(pc.binary_length(texts), 0),
            texts,
            pc.binary_replace_slice(texts, 0, 0, " "),
        )
        data, offsets = get_byte_buffers(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def lattice(self, runs: pa.Array) -> Lattice:
        """Build the lattice of all piece matches in `runs`. Out-of-vocabulary characters get one edge per byte."""
        data, offsets = get_byte_buffers(runs)
        text = np.insert(data, offsets[1:], _SEPARATOR)
        first_nodes = offsets[:-1] + np.arange(len(runs))
        last_nodes = offsets[1:] + np.arange(len(runs))
        is_lead_byte = is_char_start(text)
        is_text = text != _SEPARATOR
        starts, piece_ids = find_patterns(
            text, np.flatnonzero(is_lead_byte & is_text), self._data, self._offsets
        )

        in_vocabulary = np.zeros(len(text), bool)
        in_vocabulary[starts[self._is_character[piece_ids]]] = True
        fallback = np.flatnonzero(
            is_text & ~in_vocabulary[is_lead_byte][np.cumsum(is_lead_byte) - 1]
        )
        starts = np.append(starts, fallback)
        piece_ids = np.append(piece_ids, self.byte_ids[text[fallback]])

        depths = ranges(0, last_nodes + 1 - first_nodes)
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[starts]
        order = np.argsort(depths, kind="stable")
        starts = starts[order]
        piece_ids = piece_ids[order]
        steps = [
            slice(*bounds)
            for bounds in pairwise(
                [*find_run_starts(depths[order]).tolist(), len(order)]
            )
        ]
        return Lattice(
            len(text),
            first_nodes,
            last_nodes,
            starts,
            starts + self._lengths[piece_ids],
            piece_ids,
            steps,
        )
