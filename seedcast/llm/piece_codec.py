"""SentencePiece encoding (via suffix-array matching) and decoding.

Each task concatenates the distinct runs in its texts, sorts their suffixes and finds each piece's occurrences by binary
search. The resulting edges are sorted by position and relaxed: an edge reaches its end node if the model allows its
piece to follow the one that reached its start node. Exactly one path remains, and it is the model's segmentation.

Token ids match the sentencepiece library, with one exception: the library treats U+2581 in the input as a space,
whereas this module uses byte fallback so that every text round-trips. No shuffle is required.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from seedcast.errors import InputError
from seedcast.functions.arrow import get_byte_buffers, to_list_array
from seedcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_list_groups,
    iter_bounded_slices,
)
from seedcast.llm.corpus import apply_text_udf, sanitize_text
from seedcast.llm.lattice import Lattice, Pieces
from seedcast.llm.merges import MergeRules, PairCache
from seedcast.llm.vocabularies import PIECE_MODEL, read_vocabulary
from seedcast.llm.words import WordCache

DECODE_BATCH_SIZE = 1 << 20
# Detects unsupported models: those that are not BPE, normalise text, collapse whitespace or add no leading space.
_PROBE_TEXT = (
    "Unbelievably  spaced ﬁeld\tnotes:\n 1234 Maiskörner 大豆 \U0001f331, thereabouts "
)


def _segment_runs(
    lattice: Lattice, pair_cache: PairCache, initial_piece: int
) -> pa.ListArray:
    """Return the piece ids of each run. `initial_piece` must be a piece that any other piece may follow."""
    incoming_piece = np.full(lattice.n_nodes, initial_piece, np.int32)
    prev_node = np.full(lattice.n_nodes, -1)
    for step in lattice.steps:
        starts = lattice.starts[step]
        pieces = lattice.pieces[step]
        allowed = np.flatnonzero(pair_cache.allowed(incoming_piece[starts], pieces))
        ends = lattice.ends[step][allowed]
        incoming_piece[ends], prev_node[ends] = pieces[allowed], starts[allowed]

    on_path = np.zeros(lattice.n_nodes, bool)
    nodes = lattice.lasts
    while len(nodes := nodes[prev_node[nodes] >= 0]):
        on_path[nodes] = True
        nodes = prev_node[nodes]
    path = np.flatnonzero(on_path)
    return to_list_array(
        incoming_piece[path],
        np.diff(np.searchsorted(path, lattice.lasts, "right"), prepend=0),
    )


class PieceCodec:
    """Codec for a SentencePiece BPE model with byte fallback and no normalisation, as used by language models."""

    def __init__(self, model: bytes):
        self._pieces = Pieces(model)
        self._rules = MergeRules(self._pieces)
        piece_bytes = [text.encode() for text in self._pieces.texts] + ["�".encode()]
        for byte, piece_id in enumerate(self._pieces.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        if self.encoder()(pa.array([_PROBE_TEXT]))[0].as_py() != SentencePieceProcessor(
            model_proto=model
        ).encode(_PROBE_TEXT):
            raise InputError(
                "the SentencePiece model must be BPE, add a leading space and normalise nothing"
            )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to token ids and caches the encoding of each run."""
        pair_cache = PairCache(self._rules)
        run_cache = WordCache(
            lambda runs: _segment_runs(
                self._pieces.lattice(runs), pair_cache, self._pieces.byte_ids[0]
            )
        )

        def encode_block(texts: pa.Array) -> pa.ListArray:
            runs, counts = self._pieces.cut(texts)
            encoded_runs, indices = run_cache.lookup(runs)
            return concat_list_groups(encoded_runs.take(indices), counts)

        return encode_block

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text and strip the leading space."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        oov_id = len(self._pieces)
        data, offsets = get_byte_buffers(
            self._spellings.take(np.where((ids < 0) | (ids > oov_id), oov_id, ids))
        )
        decoded = binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        decoded = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )
        try:
            return decoded.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in decoded.to_pylist()],
                pa.string(),
            )


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each document's full text and return `doc_id`, piece `ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if the ids decode back to the text. Null or empty text yields no tokens. Rows are encoded
    independently, so null and duplicate `doc_id` values pass through.
    """
    codec = _codec(read_vocabulary(model_path, PIECE_MODEL))

    def make_encode_fn() -> Callable[[pa.Array], pa.Array]:
        encode_block = codec.encoder()

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = encode_block(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(codec.decode(ids), texts)], ["ids", "round_trip"]
            )

        return encode_and_verify

    encoded_col = apply_text_udf(
        make_encode_fn, "ids array<int>, round_trip boolean", sanitize_text()
    ).alias("encoded")
    return docs.select("doc_id", encoded_col).selectExpr(
        "doc_id",
        "encoded.ids",
        "bigint(size(encoded.ids)) AS n_tokens",
        "encoded.round_trip",
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`.

    Null lists, empty lists and special pieces decode to the empty string. Null ids, out-of-vocabulary ids and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = _codec(read_vocabulary(model_path, PIECE_MODEL))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), DECODE_BATCH_SIZE
        )
        return pa.concat_arrays([codec.decode(id_lists[chunk]) for chunk in chunks])

    return encoded_df.select(
        "doc_id", F.arrow_udf(decode_batch, "string")("ids").alias("text")
    )
