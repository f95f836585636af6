"""Sample a segmentation of bytes into the pieces of a SentencePiece vocabulary.

A text's lattice has an edge for every piece that occurs in it, plus byte-fallback edges wherever no
single-character piece matches, so every path decodes to the exact text. Forward filtering sums the weights
of all paths up to each position. Backward sampling then draws edges from the end, each in proportion to the
weight of the paths through it (Kudo, "Subword Regularization", 2018). A path's probability is proportional
to the product of its pieces' weights.

No edge spans two bytes that are never adjacent in a piece. The lattice splits at these points into
independent chunks of about one word, so a batch runs the forward pass once per distinct chunk and
vectorizes sampling across all chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from pulselake.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    mix64,
    spread,
)

_SPACE_MARK = "▁"


class _Edges(NamedTuple):
    """Lattice edges grouped by end byte, longest first. Edges ending at byte ``i`` start at index ``first[i]``."""

    piece: np.ndarray
    length: np.ndarray
    chance: np.ndarray
    first: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log probability of every piece id, and a trie of the normal (non-special) pieces.

    Node 0 is the root. ``steps[i]`` is the transition into node ``i + 1``, encoded as ``256 * parent + byte``.
    """

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    steps: pd.Index
    piece_at_node: np.ndarray
    are_joined: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a model with byte fallback. Its normalisation is skipped because it is not reversible.

        A unigram model's scores are log probabilities. A BPE model only stores its merge order, so its
        probabilities are derived from those ranks using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = list(range(model.get_piece_size()))
        byte_pieces = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        if not all(model.is_byte(byte_pieces.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_piece_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_normal = ~np.any([check(ids) for check in special_piece_checks], axis=0)
        pieces = zip(model.id_to_piece(ids), is_normal)
        encoded_pieces = [
            piece.replace(_SPACE_MARK, " ").encode() if normal else b""
            for piece, normal in pieces
        ]
        trie = _build_trie(encoded_pieces)
        adjacency = _build_byte_adjacency(encoded_pieces)
        for byte, piece in enumerate(byte_pieces):
            encoded_pieces[piece] = bytes([byte])
        log_probabilities = _to_log_probabilities(
            np.array(model.get_score(ids)), is_normal
        )
        return cls(
            pa.array(encoded_pieces, pa.large_binary()),
            log_probabilities,
            byte_pieces,
            *trie,
            adjacency,
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample piece ids for each text, with probability proportional to ``P(path) ** alpha``.

        The random draw at a position depends only on the text's seed and that position, not on the rest of the batch.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.are_joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        distinct_data, distinct_offsets = flatten_bytes(chunks.dictionary)
        edges = self._filter_forward(distinct_data, distinct_offsets, alpha)

        piece_at = np.full(len(data), -1, np.int32)
        text_seeds = (
            seeds.view(np.uint64) - offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA
        )
        chunk_seeds = np.repeat(
            text_seeds, np.diff(np.searchsorted(chunk_offsets, offsets))
        )
        start, remaining, lattice_start = (
            chunk_offsets[:-1],
            np.diff(chunk_offsets),
            distinct_offsets[chunks.indices.to_numpy()],
        )
        while len(remaining):
            draws = (
                mix64(chunk_seeds + (start + remaining).view(np.uint64) * GOLDEN_GAMMA)
                >> np.uint64(11)
            ) * 2.0**-53
            edge = _sample_edges(
                edges, edges.first[lattice_start + remaining - 1], draws
            )
            remaining = remaining - edges.length[edge]
            piece_at[start + remaining] = edges.piece[edge]
            active = np.flatnonzero(remaining)
            start, remaining, lattice_start, chunk_seeds = (
                column[active]
                for column in (start, remaining, lattice_start, chunk_seeds)
            )
        piece_starts = np.flatnonzero(piece_at >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(piece_starts, offsets), piece_at[piece_starts]
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes. Control pieces decode to empty bytes."""
        data, offsets = flatten_bytes(self.spellings.take(ids.flatten()))
        return to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().to_numpy())]
        )

    def _filter_forward(
        self, data: np.ndarray, chunk_offsets: np.ndarray, alpha: float
    ) -> _Edges:
        """Build each chunk's lattice and compute every edge's probability conditional on its end position."""
        chunk, position = spread(np.diff(chunk_offsets))
        last_byte, length, piece = self._edges(
            data, np.diff(chunk_offsets)[chunk] - position
        )
        order = np.argsort(position[last_byte] * len(data) + last_byte, kind="stable")
        last_byte = last_byte[order]
        length = length[order]
        piece = piece[order]
        group_starts = np.flatnonzero(np.diff(last_byte, prepend=-1))
        group_offsets = np.append(group_starts, len(last_byte))

        # The log weight of all paths up to and including each byte. The extra entry is the empty path.
        forward = np.zeros(len(data) + 1)
        predecessor = np.where(
            length > position[last_byte], len(data), last_byte - length
        )
        log_weights = alpha * self.log_probabilities[piece]
        for low, high in pairwise(
            np.flatnonzero(
                np.diff(position[last_byte[group_starts]], prepend=-1, append=-1)
            ).tolist()
        ):
            level = slice(group_offsets[low], group_offsets[high])
            log_weights[level] += forward[predecessor[level]]
            forward[last_byte[group_starts[low:high]]] = np.logaddexp.reduceat(
                log_weights[level], group_starts[low:high] - level.start
            )

        probabilities = np.exp(log_weights - forward[last_byte])
        probabilities[group_offsets[1:] - 1] = np.inf
        first_edge = np.zeros(len(data), np.int64)
        first_edge[last_byte[group_starts]] = group_starts
        return _Edges(piece, length, probabilities, first_edge)

    def _edges(self, data: np.ndarray, remaining: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the last byte index, length and piece id of every edge, longest first.

        ``remaining`` holds the number of bytes from each position to the end of its chunk.
        """
        is_lead_byte = (data & 0xC0 != 0x80) | (np.roll(remaining, 1) == 1)
        char_index = np.cumsum(is_lead_byte) - 1
        is_boundary = np.append(is_lead_byte, True)
        has_piece = np.zeros(len(data), bool)
        edges_by_length, length = [], 0
        start = np.flatnonzero(is_lead_byte)
        node = np.zeros(len(start), np.int64)
        while len(start):
            node = self.steps.get_indexer(256 * node + data[start + length]) + 1
            length += 1
            start, node = start[node > 0], node[node > 0]
            piece = self.piece_at_node[node]
            is_edge = (piece >= 0) & is_boundary[start + length]
            first_char = char_index[start[is_edge]]
            last_byte = start[is_edge] + length - 1
            has_piece[first_char[first_char == char_index[last_byte]]] = True
            edges_by_length.append(
                (last_byte, np.full(len(last_byte), length), piece[is_edge])
            )
            start, node = (
                start[remaining[start] > length],
                node[remaining[start] > length],
            )
        fallback_positions = np.flatnonzero(~has_piece[char_index])
        fallback_edges = (
            fallback_positions,
            np.ones(len(fallback_positions), np.int64),
            self.byte_pieces[data[fallback_positions]],
        )
        return tuple(
            np.concatenate(column)
            for column in zip(*reversed(edges_by_length), fallback_edges)
        )


def _build_trie(encoded_pieces: list[bytes]) -> tuple[pd.Index, np.ndarray]:
    transitions: dict[int, int] = {}
    terminal_nodes = []
    for piece in encoded_pieces:
        node = 0
        for byte in piece:
            node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
        terminal_nodes.append(node)
    piece_at_node = np.full(len(transitions) + 1, -1, np.int32)
    piece_at_node[terminal_nodes] = range(len(encoded_pieces))
    return pd.Index(list(transitions)), piece_at_node


def _build_byte_adjacency(encoded_pieces: list[bytes]) -> np.ndarray:
    """Build a boolean matrix of whether one byte can follow another within a piece or a UTF-8 character."""
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, 0x80:0xC0] = True
    for pair in {pair for piece in encoded_pieces for pair in pairwise(piece)}:
        adjacency[pair] = True
    return adjacency


def _to_log_probabilities(scores: np.ndarray, is_normal: np.ndarray) -> np.ndarray:
    """Convert model scores to log probabilities, treating all-integer scores as BPE ranks."""
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.maximum(np.cumsum(is_normal), 1)
        scores = np.log(zipf_weights / zipf_weights[is_normal].sum())
    return np.where(is_normal, scores, scores[is_normal].min())


def _sample_edges(
    edges: _Edges, first_edge: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Pick one edge per draw by inverse CDF sampling, scanning from ``first_edge``.

    The last edge in each group absorbs any remaining probability mass.
    """
    edge = first_edge.copy()
    draws = draws - edges.chance[edge]
    pending = np.flatnonzero(draws >= 0)
    while len(pending):
        edge[pending] += 1
        draws[pending] -= edges.chance[edge[pending]]
        pending = pending[draws[pending] >= 0]
    return edge
