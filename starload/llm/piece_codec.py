"""Encoding and decoding with a SentencePiece BPE vocabulary.

The last piece of a prefix's encoding is unique, and a piece can follow another
only if merging their joined text keeps the border between them.  So one pass
stores the last piece of each prefix: of the pieces that end there (found by an
automaton), the one that is compatible with the last piece of the prefix before
it.  Walking back from the end then recovers the whole encoding.  The result is
that of the merge procedure, without any merging.

Texts are cut into words wherever no piece could reach across, and each distinct
word is encoded once.  New words are taken in sorted order, so that each goes on
from the prefix that it shares with the one before.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starload.llm.text import Piece, pieces, table

SPACE = "▁"
"""Stands for a space in pieces."""

CACHED_WORDS = 100_000
BYTES_AT_ONCE = 2 << 20
ROWS_AT_ONCE = 1000


class Node:
    """Automaton state: the longest end of the text so far that begins some piece."""

    __slots__ = ("text", "ending", "following")

    def __init__(self, text: str, ending: tuple[tuple[int, int], ...]):
        self.text, self.ending = text, ending  # ending: id and length of all pieces that end here, longest first
        self.following: dict[str, Node] = {}


class Vocabulary:
    """Pieces of a model file: texts, merge ranks, byte pieces and the ids of the begin and end marks."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.highest = len(ids) - 1
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)]
        self.pieces = {i: model.id_to_piece(i) for i in ids if i not in set(special)}
        order = sorted(self.pieces, key=lambda i: (-model.get_score(i), i))
        self.rank = {i: r for r, i in enumerate(order)}
        # Whether two neighbouring bytes of a text can belong to one piece; characters stay whole.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in self.pieces.values():
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            self.joined[data[:-1], data[1:]] = True


class Codec:
    """Encoder and decoder of one task, with caches of bounded size."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.id_of = {p: i for i, p in vocabulary.pieces.items()}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(vocabulary.highest + 1)]
        shown = {i: p.replace(SPACE, " ").encode() for i, p in vocabulary.pieces.items()} | {vocabulary.unknown: " ⁇ ".encode()}
        shown |= {i: bytes([b]) for b, i in vocabulary.bytes.items()}
        self.shown = pa.array([shown.get(i, b"") for i in range(vocabulary.highest + 1)])
        for piece, i in self.id_of.items():
            # A piece that merging never yields is in no encoding.
            if len(piece) == 1 or (split := self._last_merge(piece)) is not None:
                self.halves[i] = None if len(piece) == 1 else split
        self.nodes: dict[str, Node | None] = {self.v.pieces[i][:n]: None for i in self.halves for n in range(len(self.v.pieces[i]) + 1)}
        self.root = self._node("")

    def _node(self, text: str) -> Node:
        while text not in self.nodes:
            text = text[1:]
        node = self.nodes[text]
        if node is None:
            ends = ((self.id_of.get(text[k:], -1), len(text) - k) for k in range(len(text)))
            node = self.nodes[text] = Node(text, tuple(e for e in ends if e[0] in self.halves))
        return node

    def _follow(self, node: Node, character: str) -> Node:
        after = self._node(node.text + character)
        if after is not self.root:  # the rest of Unicode is not stored
            node.following[character] = after
        return after

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two pieces that the merge procedure joins last to form ``piece``."""
        parts = [self.id_of.get(c, -1) for c in piece]
        while len(parts) > 2:
            merges = [(self.v.rank[m], k, m) for k in range(len(parts) - 1)
                      if (m := self.id_of.get(self.v.pieces.get(parts[k], "\0") + self.v.pieces.get(parts[k + 1], "\0"), -1)) >= 0]
            if not merges:
                return None
            _, k, merged = min(merges)
            parts[k : k + 2] = [merged]
        return (parts[0], parts[1]) if len(parts) == 2 and min(parts) >= 0 else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether the encoding of both pieces' joined text is ``left, right``.

        Undoes the merges of both sides, latest first.  At each stage the pieces that
        touch the border existed together; had they been mergeable before the merge
        undone last, the procedure would have merged them across the border.
        """
        key = left << 32 | right
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) > 2 * CACHED_WORDS:
                self.pairs.clear()
            known = self.pairs[key] = self._border_holds(left, right)
        return known

    def _border_holds(self, a: int, b: int) -> bool:
        rank, pieces, id_of = self.v.rank, self.v.pieces, self.id_of
        # Merges with these ranks consume a (from the left) and b (towards the right); infinity: none does.
        used_a = used_b = float("inf")
        while True:
            across = id_of.get(pieces[a] + pieces[b])
            # On a tie the leftmost merge comes first: that which consumes a, then that across, then that of b.
            if across is not None and rank[across] < used_a and rank[across] <= used_b:
                return False
            split_a, split_b = self.halves[a], self.halves[b]
            if split_a is None and split_b is None:
                return True
            if split_b is None or (split_a is not None and rank[a] > rank[b]):
                used_a, a = rank[a], split_a[1]
            else:
                used_b, b = rank[b], split_b[0]

    def learn(self, words: Iterable[str]) -> None:
        """Store the packed ids of new words."""
        pairs, packed = self.pairs, self.packed
        previous, nodes, last = "", [self.root], [None]
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1 :], last[shared + 1 :]
            node = nodes[shared]
            for end in range(shared, len(word)):
                character = word[end]
                node = node.following.get(character) or self._follow(node, character)
                nodes.append(node)
                for found in node.ending:
                    before = last[end + 1 - found[1]]
                    if before is None:  # the start of the word, or a character without a piece
                        break
                    fits = pairs.get(before[0] << 32 | found[0])
                    if fits or (fits is None and self.compatible(before[0], found[0])):
                        break
                else:
                    found = None
                last.append(found)
            previous, end, ids = word, len(word), []
            while end:
                if (found := last[end]) is None:
                    end -= 1
                    ids.extend([self.v.bytes[b] for b in reversed(word[end].encode())] if self.v.bytes else [self.v.unknown])
                else:
                    ids.append(found[0])
                    end -= found[1]
            ids.reverse()
            self.words[word] = b"".join([packed[i] for i in ids])

    def encode(self, piece: Piece) -> pa.Array:
        """Packed ids of each text of ``piece``."""
        begins = np.ones(len(piece.data) + 1, bool)
        begins[1:-1] = ~self.v.joined[piece.data[:-1], piece.data[1:]] if len(piece.data) else False
        begins[piece.offsets] = True
        edges = np.flatnonzero(begins).astype(np.int32)
        words = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(piece.data)).dictionary_encode()
        distinct = [w.replace(" ", SPACE) for w in words.dictionary.to_pylist()]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self.learn(set(distinct) - self.words.keys())
        known = pa.array([self.words[w] for w in distinct], pa.binary())
        return _joined(known.take(words.indices), np.searchsorted(edges, piece.offsets))

    def decode(self, packed: pa.Array) -> pa.Array:
        """The text of each row of packed ids; byte pieces must form whole characters."""
        _, offsets, data = packed.buffers()
        rows = np.frombuffer(offsets, np.int32) // 4
        ids = np.frombuffer(data, np.uint32, rows[-1]) if rows[-1] else np.zeros(0, np.uint32)
        return _joined(self.shown.take(pa.array(ids)), rows).cast(pa.string())


def _joined(values: pa.Array, rows: np.ndarray) -> pa.Array:
    """Text ``i`` as the values ``rows[i]:rows[i + 1]`` in a row; the values already lie side by side."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int32)[rows] if len(values) else np.zeros(len(rows), np.int32)
    return pa.Array.from_buffers(values.type, len(rows) - 1, [None, pa.py_buffer(ends), data])


@lru_cache(maxsize=1)
def _codec(vocabulary: Vocabulary) -> Codec:
    """One codec for all tasks that a worker process runs with the same vocabulary."""
    return Codec(vocabulary)


def encode_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every text; ``ids`` packs little-endian unsigned 32-bit integers.

    Null and empty texts have only the begin and end marks.  The vocabulary is read
    where this function runs, so executors need no copy of the file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        begin, end = codec.packed[codec.v.begin], codec.packed[codec.v.end]
        for batch in (whole.slice(i, ROWS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
            text = pc.replace_substring(pc.fill_null(batch.column("text"), ""), SPACE, " ")
            # A text that is not empty is encoded with a space before it, which decoding removes.
            text = pc.if_else(pc.equal(text, ""), text, pc.binary_join_element_wise(" ", text, ""))
            for piece in pieces(text, BYTES_AT_ONCE):
                ids = codec.encode(piece)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(piece.first, len(ids)),
                    "ids": pc.binary_join_element_wise(begin, ids, end, b""),
                    "decoded": pc.utf8_slice_codeunits(codec.decode(ids), 1)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def _model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _digests(encoded: DataFrame, *more: str) -> DataFrame:
    return encoded.select(
        "doc_id", *more, (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    return _digests(encode_decode(table(spark, folder, "documents"), _model_file()))


def token_counts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` in token form, ready for training: ``doc_id``, the ids, their count, and digests of ids and decoded text.

    ``ids`` packs little-endian unsigned 32-bit integers.  Null and empty texts have
    only the begin and end marks; rows that repeat an id or a text are encoded each.
    """
    return _digests(encode_decode(docs, _model_file()), "ids")
