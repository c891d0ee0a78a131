"""Byte-pair encoding and decoding of whole documents.

A byte-level tokenizer first splits a text into pieces (a word with its leading
space, a number, a run of marks or of white space) and encodes every piece on
its own. A task therefore splits its texts in bulk, has the ``tokenizers``
library encode each distinct piece once, and looks the rest up.

A piece without any split point can be as long as the text. Such a piece is
encoded as a tree: its halves are encoded side by side, and around each join a
growing window is encoded again until its first and last token agree with what
both sides already have. A sequence of byte-pair tokens is the encoding of its
text exactly if each pair of neighbours is, so agreement at both ends proves the
joined sequence right.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatwatch.llm.text_arrays import BYTE_CODES, RangeHashes, flat_ranges, slices, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
LONG_PIECE_CHARS = 2048
MAX_CACHED_PIECES = 1_000_000
PIECES_PER_CALL = 20_000
# Text that a task splits at once; the arrays for it take about 100 times as much memory.
ENCODE_BYTES = 1 << 20

_SPACE, _LETTER, _NUMBER, _OTHER, _UNSEEN = range(5)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte, mapped back to the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceCodec:
    """Encodes texts piece by piece and decodes ids, for one byte-level tokenizer file."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = {str(t).encode(): i for i, t in
                         ((i, t.content) for i, t in self._tokenizer.get_added_tokens_decoder().items())}
        letters = _byte_letters()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            raw = token.encode()
            self.token_bytes[number] = raw if raw in self._special else bytes(letters[c] for c in token)
        self._token_sizes = np.array([len(t) for t in self.token_bytes], np.int64)
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._at = np.zeros(0, np.int64)
        self._counts = np.zeros(0, np.int64)
        self._tokens = np.zeros(0, np.int32)

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        """Character classes of the split pattern, asked from the library once per character."""
        classes = self._classes[codes]
        if (classes == _UNSEEN).any():
            split = self._tokenizer.pre_tokenizer.pre_tokenize_str
            for code in np.unique(codes[classes == _UNSEEN]):
                c = chr(code)
                if len(split(f"a{c}a")) == 1:
                    kind = _LETTER
                elif len(split(f"1{c}1")) == 1:
                    kind = _NUMBER
                else:
                    kind = _OTHER if len(split(f"!{c}!")) == 1 else _SPACE
                self._classes[code] = kind
            classes = self._classes[codes]
        return classes

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        raw, spans = data.tobytes(), []
        for token in self._special:
            at = raw.find(token)
            while at >= 0:
                row_end = offsets[np.searchsorted(offsets, at, "right")]
                if at + len(token) <= row_end:
                    spans.append((at, at + len(token)))
                at = raw.find(token, at + len(token))
        return sorted(spans)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte offsets at which the tokenizer's pieces start."""
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        char_bytes = np.flatnonzero((data & 0xC0) != 0x80)
        special = self._special_spans(data, offsets)
        cuts = np.concatenate([offsets, np.array(special, np.int64).reshape(-1)])
        fixed = np.zeros(len(codes) + 1, bool)
        fixed[np.searchsorted(char_bytes, cuts)] = True
        kinds = self._classify(codes)
        starts = fixed[:-1].copy()
        starts[1:] |= kinds[1:] != kinds[:-1]
        # The last white space before a word starts a piece; a plain space takes the word along.
        after_space = np.flatnonzero(starts[1:] & ~fixed[1:-1] & (kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE)) + 1
        starts[after_space - 1] = True
        starts[after_space] = codes[after_space - 1] != ord(" ")
        self._contractions(codes, kinds, fixed, starts)
        for first, last in np.searchsorted(char_bytes, np.array(special, np.int64).reshape(-1, 2)):
            starts[first + 1:last] = False
        return char_bytes[starts]

    @staticmethod
    def _contractions(codes: np.ndarray, kinds: np.ndarray, fixed: np.ndarray, starts: np.ndarray) -> None:
        """'s 't 'm 'd and 're 've 'll are pieces where an apostrophe starts one."""
        marks = np.flatnonzero((codes[:-1] == ord("'")) & starts[:-1] & ~fixed[1:-1] & (kinds[1:] == _LETTER))
        for mark in marks:
            ending = "".join(map(chr, codes[mark + 1:mark + 3]))
            size = 1 if ending[0] in "stmd" else 2 if ending in ("re", "ve", "ll") and not fixed[mark + 2] else 0
            if size:
                starts[mark + 1] = False
                after = mark + 1 + size
                if after < len(codes):
                    starts[after] |= kinds[after] == _LETTER

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows' texts, and the offsets of each row's ids."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = self._pieces(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, first, inverse = np.unique(RangeHashes(BYTE_CODES[data]).of(starts, ends),
                                         return_index=True, return_inverse=True)
        found = self._look_up(keys, data, starts[first], ends[first])
        counts = self._counts[found][inverse]
        token_ends = np.cumsum(counts)
        steps = np.arange(token_ends[-1]) - np.repeat(token_ends - counts - self._at[found][inverse], counts)
        row_pieces = np.searchsorted(starts, offsets)
        return self._tokens[steps], np.concatenate([[0], token_ends])[row_pieces]

    def _look_up(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Positions of the pieces in the cache, after encoding those that it lacks."""
        if len(self._keys) > MAX_CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        if known.all():
            return at
        new = np.flatnonzero(~known)
        tokens, places, counts = self._encode_pieces(data, starts[new], ends[new])
        places += len(self._tokens)
        self._tokens = np.concatenate([self._tokens, tokens])
        self._at = np.insert(self._at, at[new], places)
        self._counts = np.insert(self._counts, at[new], counts)
        self._keys = np.insert(self._keys, at[new], keys[new])
        return np.searchsorted(self._keys, keys)

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of distinct pieces, and where each piece's ids start and how many they are.

        Pieces that begin with a space are encoded as one text, since such a space always starts a piece.
        """
        sizes = ends - starts
        second = data[np.minimum(starts + 1, len(data) - 1)]
        together = (sizes > 1) & (sizes <= LONG_PIECE_CHARS) & (data[starts] == 32) & (second > 32) & (second < 127)
        places, counts = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        tokens, held = [], 0
        spaced = np.flatnonzero(together)
        for first in range(0, len(spaced), PIECES_PER_CALL):
            part = spaced[first:first + PIECES_PER_CALL]
            _, at = flat_ranges(starts[part], sizes[part])
            ids = np.array(self._ids(data[at].tobytes().decode()), np.int32)
            stops = np.searchsorted(np.cumsum(self._token_sizes[ids]), np.cumsum(sizes[part])) + 1
            counts[part] = np.diff(stops, prepend=0)
            places[part] = held + stops - counts[part]
            tokens.append(ids)
            held += len(ids)
        alone = np.flatnonzero(~together)
        encoded = self._encode_alone([data[starts[i]:ends[i]].tobytes() for i in alone])
        counts[alone] = [len(ids) for ids in encoded]
        places[alone] = held + np.cumsum(counts[alone]) - counts[alone]
        return np.concatenate([*tokens, *encoded]).astype(np.int32), places, counts

    def _encode_alone(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece on its own: special tokens, long pieces and the short rest."""
        short = [p for p in pieces if p not in self._special and len(p) <= LONG_PIECE_CHARS]
        encoded = iter(self._tokenizer.encode_batch_fast([p.decode() for p in short], add_special_tokens=False))
        return [[self._special[p]] if p in self._special
                else self.encode_unsplit(p.decode()) if len(p) > LONG_PIECE_CHARS else next(encoded).ids for p in pieces]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_unsplit(self, piece: str, leaf_chars: int = LONG_PIECE_CHARS // 2) -> list[int]:
        """Ids of one long piece: leaves are encoded side by side, then joined pair by pair."""
        leaves = [piece[i:i + leaf_chars] for i in range(0, len(piece), leaf_chars)]
        parts = [e.ids for e in self._tokenizer.encode_batch_fast(leaves, add_special_tokens=False)]
        while len(parts) > 1:
            pairs = [self._join(a, b) for a, b in zip(parts[::2], parts[1::2], strict=False)]
            parts = pairs + parts[len(pairs) * 2:]
        return parts[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        size = 4
        while True:
            a, b = left[-size:], right[:size]
            whole_left, whole_right = len(a) == len(left), len(b) == len(right)
            try:
                window = self._ids(self.decode_bytes(a + b).decode())
            except UnicodeDecodeError:  # the window cuts a character in two
                size += 1
                continue
            if (whole_left or window[0] == a[0]) and (whole_right or window[-1] == b[-1]):
                return left[:len(left) - len(a)] + window + right[len(b):]
            size *= 2

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, special tokens included; bytes that are no text become U+FFFD."""
        return self.decode_bytes(ids).decode(errors="replace")


@functools.lru_cache(maxsize=2)
def codec(tokenizer_path: str) -> PieceCodec:
    """One codec, with its cache of pieces, for all tasks of a worker process."""
    return PieceCodec(tokenizer_path)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, token_ids) for every row of ``docs``, from its whole text.

    Ids equal those of the ``tokenizers`` library without added special tokens;
    a special token's own string in a text becomes that token, as there. A null
    or empty text has no ids. Repeated rows are encoded each on their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(tokenizer_path)
        for part in slices(batches, max_bytes=ENCODE_BYTES):
            ids, offsets = pieces.encode(*text_bytes(part.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, token_ids, text) from (doc_id, token_ids); null or no ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(tokenizer_path)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [pieces.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "token_ids", "text"])

    return (encoded.select("doc_id", "token_ids")
            .mapInArrow(run, "doc_id long, token_ids array<int>, text string"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document: token counts, and digests of the ids and of the decoded text."""
    path = tokenizer_path or default_tokenizer()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode(encode(docs, path), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
