"""SentencePiece encoding and decoding through the `tokenizers` library.

The model's protobuf is parsed and rebuilt: its normaliser, the marker for spaces, the
scores of its pieces (a unigram model, or the merge order of a BPE model) and its byte
fallback. Text is cut where no piece of the model can cross: before spaces, and around
letters if the pieces allow it. Each distinct part is encoded once per worker process, many at
a time on several threads. Every newly encoded part is compared with SentencePiece itself,
whose ids are taken if they differ.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARK = "▁"  # stands for a space within pieces
# A mark that stands in a text means a space to the model.
WORDS = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")
# Distinct words remembered by a worker process; longer words than this aren't kept.
REMEMBERED, LONGEST = 50_000, 40
# Characters looked at, and new words encoded, at a time; an encoder's answers are large.
TOGETHER, NEW_WORDS = 1_000_000, 10_000
# Piece types of the protobuf.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


class PieceModel:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes, threads: int = 1) -> None:
        self.model, self.threads = model, threads
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return shared_model, (self.model, self.threads)

    @cached_property
    def spec(self):
        from sentencepiece import sentencepiece_model_pb2
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(self.model)
        if spec.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models can be rebuilt")
        return spec

    @cached_property
    def reference(self):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def parts_reference(self):
        """SentencePiece for what `_encode_new` gets; it puts no space in front of parts of a text."""
        import sentencepiece
        spec = type(self.spec).FromString(self.model)
        spec.normalizer_spec.add_dummy_prefix &= not self.word_by_word
        return sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())

    @cached_property
    def word_by_word(self) -> bool:
        """Whether words can be encoded apart: no rewriting of the text, no piece across a space."""
        rules = self.spec.normalizer_spec
        return bool(rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
                    and not rules.precompiled_charsmap
                    and not any(MARK in p.piece.lstrip(MARK) for p in self.spec.pieces))

    @cached_property
    def parts(self) -> re.Pattern:
        """Cuts a text into the smallest parts that no piece joins; unknown letters may join without byte fallback."""
        pieces = [p.piece for p in self.spec.pieces if p.type in (NORMAL, USER_DEFINED)]
        # Signs such as ² count as word characters in a pattern, but aren't letters.
        signs = "".join(sorted(c for c in set("".join(pieces)) if c.isalnum() and not c.isalpha() and not c.isdecimal()))
        letter, other = rf"[^\W\d_{signs}]", rf"(?:[\d_{signs}]|[^\w {MARK}])"
        if not self.spec.trainer_spec.byte_fallback or re.search(f"{letter}{other}|{other}{letter}", " ".join(pieces)):
            return WORDS
        return re.compile(f"[ {MARK}]*(?:{letter}+|{other}+)|[ {MARK}]+")

    @cached_property
    def tokenizer(self):
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        from tokenizers import Regex, Tokenizer, models, normalizers

        spec, rules = self.spec, self.spec.normalizer_spec
        pieces = [(p.piece, p.score) for p in spec.pieces]
        if spec.trainer_spec.model_type == UNIGRAM:
            unknown = next(i for i, p in enumerate(spec.pieces) if p.type == UNKNOWN)
            model = models.Unigram(pieces, unk_id=unknown, byte_fallback=spec.trainer_spec.byte_fallback)
        else:
            ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (NORMAL, USER_DEFINED)}
            merges = sorted((-spec.pieces[i].score, ids[p[:k]], ids[p[k:]], p[:k], p[k:])
                            for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
            model = models.BPE(vocab={p: i for i, (p, _) in enumerate(pieces)}, merges=[m[3:] for m in merges],
                               unk_token=next(p.piece for p in spec.pieces if p.type == UNKNOWN), fuse_unk=True,
                               byte_fallback=spec.trainer_spec.byte_fallback)
        steps = []
        if rules.precompiled_charsmap:
            steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
        if rules.remove_extra_whitespaces:
            # Only spaces are extra; line breaks belong to the text.
            steps += [normalizers.Replace(Regex(r"\A +| +\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        if rules.add_dummy_prefix and not self.word_by_word:
            steps.append(normalizers.Prepend(" "))
        if rules.escape_whitespaces:
            steps.append(normalizers.Replace(" ", MARK))
        tokenizer = Tokenizer(model)
        tokenizer.normalizer = normalizers.Sequence(steps)
        return tokenizer

    def _encode_new(self, texts: list[str]) -> list[bytes]:
        """Ids of texts as 32-bit numbers, checked against SentencePiece."""
        ours = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        theirs = self.parts_reference.encode(texts, num_threads=self.threads)
        return [array("i", b if t and a != b else a).tobytes() for t, a, b in zip(texts, ours, theirs)]

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for null and empty texts."""
        texts = [t or "" for t in texts]
        if not self.word_by_word:
            return [np.frombuffer(b, dtype=np.int32) for b in self._encode_new(texts)]
        words = [self.parts.findall(" " + t) if t else [] for t in texts]
        new = list(set().union(*words).difference(self.known))
        room = REMEMBERED - len(self.known)
        for i in range(0, len(new), NEW_WORDS):
            self.known.update(zip(new[i:i + NEW_WORDS], self._encode_new(new[i:i + NEW_WORDS])))
        encoded = [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), dtype=np.int32) for ws in words]
        short = [w for w in new if len(w) <= LONGEST]
        for w in set(new).difference(short[:max(room, 0)]):
            del self.known[w]
        return encoded

    @cached_property
    def surfaces(self) -> list[bytes]:
        """What each id stands for in a text."""
        def surface(p) -> bytes:
            if p.type == BYTE:
                return bytes([int(p.piece[3:5], 16)])
            if p.type == CONTROL:
                return b""
            if p.type == UNKNOWN:
                return self.spec.trainer_spec.unk_surface.encode()
            return p.piece.replace(MARK, " ").encode()
        return [surface(p) for p in self.spec.pieces]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.spec.normalizer_spec.add_dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def shared_model(model: bytes, threads: int) -> PieceModel:
    """The model of a worker process, which its tasks use one after another."""
    return PieceModel(model, threads)


def load_model(path: str, threads: int = 1) -> PieceModel:
    with open(path, "rb") as file:
        return PieceModel(file.read(), threads)


def encode_texts(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_ids, ids, restored.

    `restored` tells whether decoding the ids gives the text back exactly; a model that
    rewrites text (or has no byte fallback) can't always do so. Null texts count as empty
    and give no ids. Repeated rows stay; other columns are not read.
    """
    def batches_of(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
        start, held, chars = 0, [], 0
        for text in column:
            held.append(text.as_py() or "")
            chars += len(held[-1])
            if chars >= TOGETHER:
                yield start, held
                start, held, chars = start + len(held), [], 0
        if held:
            yield start, held

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in batches_of(batch.column(1)):
                ids = model.encode(texts)
                restored = [model.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(restored)],
                    names=["doc_id", "n_ids", "ids", "restored"])
        # The worker process lives on; what this task used goes back to the system.
        pa.default_memory_pool().release_unused()

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"doc_id {kind}, n_ids int, ids array<int>, restored boolean")


def decode_ids(encoded: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """`encoded` with a column `text` of the decoded ids; null ids give a null text."""
    from pyspark.sql import functions as F

    @F.pandas_udf("string")
    def decode(column):
        return column.map(lambda ids: None if ids is None else model.decode(ids.tolist()))

    return encoded.withColumn("text", decode(F.col(ids_col)))
