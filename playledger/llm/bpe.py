"""Byte-pair encoding and decoding, with merges ordered by a segment tree.

Token ids match the ``tokenizers`` library, whose normaliser and pre-tokeniser split the text into
pieces. Merging a piece of n symbols takes O(n log n), so long runs without spaces remain efficient.
All operators are narrow transformations: they do not shuffle and broadcast only the vocabulary.
"""

import json
import re
from array import array
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from playledger.llm.ragged import RaggedArray
from playledger.llm.tasks import apply_text_kernel, share
from playledger.llm.tokenizer_files import LibraryEncoder

# Maps a pair of adjacent token ids to (merge rank, merged token id).
Merges = Mapping[tuple[int, int], tuple[int, int]]

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class RankSegmentTree:
    """A min segment tree over the merge ranks of adjacent pairs.

    Each leaf stores ``rank * size + position``, so the root is the leftmost lowest-ranked pair.
    """

    NO_MERGE = float("inf")

    def __init__(self, ranks: list[float]):
        size = self.size = len(ranks)
        nodes = self.nodes = [0] * size + [
            rank * size + i for i, rank in enumerate(ranks)
        ]
        for node in range(size - 1, 0, -1):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    def best(self) -> int | None:
        """Return the position of the next merge, or None if no pair can be merged."""
        root = self.nodes[1]
        return None if root == self.NO_MERGE else root % self.size

    def update(self, position: int, rank: float) -> None:
        """Set the rank at ``position`` and propagate the minimum up to the root."""
        nodes = self.nodes
        node = self.size + position
        min_value = rank * self.size + position
        while node and nodes[node] != min_value:
            nodes[node] = min_value
            min_value = min(min_value, nodes[node ^ 1])
            node >>= 1


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Repeatedly merge the leftmost lowest-ranked pair until no merge applies."""
    size = len(symbols)
    if size < 2:
        return symbols
    ids = [*symbols, None]
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    def get_rank(position: int) -> float:
        merge = merges.get((ids[position], ids[next_pos[position]]))
        return merge[0] if merge else RankSegmentTree.NO_MERGE

    tree = RankSegmentTree([get_rank(position) for position in range(size)])
    while (left := tree.best()) is not None:
        right = next_pos[left]
        ids[left], ids[right] = merges[ids[left], ids[right]][1], None
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        tree.update(right, RankSegmentTree.NO_MERGE)
        tree.update(left, get_rank(left))
        if left:
            tree.update(prev_pos[left], get_rank(prev_pos[left]))
    return [symbol for symbol in ids if symbol is not None]


class BytePairCodec(LibraryEncoder):
    """A BPE encoder and decoder built from a tokenizer definition's vocabulary and merges.

    Raises ``ValueError`` if the model is not plain BPE or its added tokens are not matched
    literally.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        non_literal_options = ("single_word", "lstrip", "rstrip")
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"only BPE without {', '.join(_UNSUPPORTED_OPTIONS)} is supported"
            )
        if any(
            token[option] for token in added_tokens for option in non_literal_options
        ) or (
            config["normalizer"] and any(token["normalized"] for token in added_tokens)
        ):
            raise ValueError("added tokens must be matched literally")
        super().__init__(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        ids = self.vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        self.word_end = model.get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _merged(self) -> Callable[[str], bytes]:
        """The merge function, which caches short pieces unless whole words are already cached."""
        if self.by_word:
            return self._merge_piece
        cached_merge = lru_cache(2**18)(self._merge_piece)
        return lambda piece: (
            cached_merge(piece) if len(piece) < 64 else self._merge_piece(piece)
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {
            token_id: token
            for token, token_id in (self.vocabulary | self.added).items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def _merge_piece(self, piece: str) -> bytes:
        chars = [*piece[:-1], piece[-1] + self.word_end]
        symbols = [self.vocabulary[char] for char in chars if char in self.vocabulary]
        return array("i", merge_symbols(symbols, self.merges)).tobytes()

    def _cut(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return [text] if text else []
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]

    def packed_ids(self, text: str) -> bytes:
        """Encode one text as token ids packed into 32-bit integers."""
        packed = []
        for part in filter(None, self.added_pattern.split(text)):
            if part in self.added:
                packed.append(array("i", [self.added[part]]).tobytes())
            else:
                packed.extend(map(self._merged, self._cut(part)))
        return b"".join(packed)

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as an Arrow list of token ids."""
        return self.encode(texts).to_arrow()

    def texts(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Without a decoder, tokens are joined with spaces."""
        ids = sequences.flatten().fill_null(-1)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        ragged_ids = RaggedArray.of_lengths(
            ids.to_numpy(), sequences.value_lengths().fill_null(0)
        )
        if tokens.null_count:
            ragged_ids = ragged_ids.where(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )
        token_lists = ragged_ids.with_values(tokens.drop_null()).to_arrow()
        decoder = self.tokenizer.decoder
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning both the token ids and the decoded text."""
        ids = self.ids(texts)
        return pa.StructArray.from_arrays([ids, self.texts(ids)], ["ids", "decoded"])


def encode(documents: DataFrame, definition: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, replacing any column of that name.

    Null or empty text produces an empty array. Special tokens in the text keep their ids, and none
    are added. Each row, including duplicates, is encoded independently and without truncation.
    Other columns pass through, and empty input produces empty output. When ranks tie, the leftmost
    pair merges first.
    """
    kernel = BytePairCodec(definition).ids
    return documents.withColumn(
        "ids", apply_text_kernel(documents.sparkSession, kernel, "array<int>")
    )


def decode(sequences: DataFrame, definition: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any column of that name.

    Special tokens are kept, null and unknown ids are skipped, and a null or empty list returns ''.
    """
    codec = share(sequences.sparkSession, BytePairCodec(definition))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.value.texts(ids)

    return sequences.withColumn("decoded", arrow_udf(decode_batch, "string")("ids"))


def round_trip(documents: DataFrame, definition: str) -> DataFrame:
    """Compute ``decode(encode(documents))`` in a single Python UDF pass."""
    kernel = BytePairCodec(definition).round_trip
    result = apply_text_kernel(
        documents.sparkSession, kernel, "ids array<int>, decoded string"
    )
    return documents.withColumn("ids", result).withColumns(
        {"decoded": col("ids.decoded"), "ids": col("ids.ids")}
    )
