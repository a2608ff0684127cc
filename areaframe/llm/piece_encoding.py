"""SentencePiece encoding and decoding of whole texts with a given BPE model.

The encoder finds the tokens that merging would leave without merging the text. A run of tokens
is what merging leaves exactly if each two neighbours are, so it takes the longest piece at every
position, which an Aho-Corasick automaton finds in one pass, and steps back to shorter ones where
neighbours do not fit. Whether two tokens fit is checked by merging their joint text again, and
remembered. A bitfield marks positions from which no fitting rest was found, so none is tried twice.

Texts fall into units that no piece of the model crosses, mostly words, and each worker remembers
the units it has met last, from one task to the next.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: From fine to coarse: what may hold all of a model's pieces without any crossing a border.
UNITS = (rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^\p{{L}}\p{{M}}{SPACE}]+|{SPACE}+", rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s:.+)")
#: Units, and pairs of tokens, that a worker remembers.
REMEMBERED = 300_000
#: Longer units are rare, and would fill the memory of a worker.
LONGEST_REMEMBERED = 40
#: Texts whose ids are handed on together; fewer than Spark sends at once, as ids take more room than texts.
AT_ONCE = 500


def forget_older_half(known: dict) -> None:
    """Drop the entries that were made first."""
    for key in list(islice(known, len(known) // 2)):
        del known[key]


class PieceEncoder(dict):
    """Token ids of the units of escaped text, computed when first asked for.

    ``model`` is the content of a SentencePiece BPE model file with byte fallback that leaves
    texts as they are but for marking spaces; other models are refused.
    """

    def __init__(self, model: bytes):
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds, rules = sentencepiece_model_pb2.ModelProto.SentencePiece, proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep texts as they are are supported")
        if any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with pieces defined by users are not supported")
        self.leading_space = rules.add_dummy_prefix
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.spelled = [
            bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL
            else " ⁇ ".encode() if p.type == kinds.UNKNOWN else b""
            for p in proto.pieces
        ]
        self.unit = next(u for u in map(regex.compile, UNITS) if all(u.fullmatch(p) for p in self.scores))
        self.fitting: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()

    def merged(self, text: str) -> list[str]:
        """What is left of a short text when its best-scored neighbours are merged as long as any make a piece."""
        parts, score, never = list(text), self.scores.get, float("-inf")
        joint = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while joint:
            best = max(joint)
            if best == never:
                break
            at = joint.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joint[at]
            if at:
                joint[at - 1] = score(parts[at - 1] + parts[at], never)
            if at < len(joint):
                joint[at] = score(parts[at] + parts[at + 1], never)
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two tokens gives these two again."""
        if len(self.fitting) >= REMEMBERED:
            forget_older_half(self.fitting)
        known = self.fitting[left, right] = self.merged(left + right) == [left, right]
        return known

    def tokens(self, text: str) -> list[str]:
        """The tokens of one unit; a character that is no piece is a token of its own."""
        ends = [[at + 1] for at in range(len(text))]  # of the pieces that start at each position, shortest first
        for end, size in self.automaton.iter(text):
            if size > 1:
                ends[end + 1 - size].append(end + 1)
        fitting, failed, at, taken, untried = self.fitting, 0, 0, [], [len(ends[0])]
        while at < len(text):
            if not untried[-1]:  # no rest fits from here
                failed |= 1 << at
                untried.pop()
                at -= len(taken.pop())
                continue
            untried[-1] -= 1
            end = ends[at][untried[-1]]
            if failed >> end & 1:
                continue
            piece = text[at:end]
            if taken:
                fits = fitting.get((taken[-1], piece))
                if not (self.fits(taken[-1], piece) if fits is None else fits):
                    continue
            taken.append(piece)
            at = end
            if at < len(text):
                untried.append(len(ends[at]))
        return taken

    def __missing__(self, unit: str) -> tuple[int, ...]:
        ids: list[int] = []
        for token in self.tokens(unit):
            known = self.ids.get(token)
            ids += [self.bytes[b] for b in token.encode("utf-8")] if known is None else [known]
        if len(unit) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                forget_older_half(self)
            self[unit] = tuple(ids)
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """All token ids of a text, without begin and end; none for null and empty texts."""
        if not text:
            return []
        escaped = (SPACE if self.leading_space else "") + text.replace(" ", SPACE)
        return [i for unit in map(self.__getitem__, self.unit.findall(escaped)) for i in unit]

    def decode(self, ids: list[int]) -> str:
        """The text that token ids spell; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.leading_space and text[:1] == " " else text


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of a model that a worker keeps from one task to the next."""
    return PieceEncoder(model)


def encode_texts(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``df`` with ids, the token ids of each whole text; a column of this name is replaced.

    ``model_file`` is read here and sent along, so executors need no copy. Null and empty texts
    have no ids.
    """
    model = _read(model_file)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(model)
        for texts in batches:
            for start in range(0, len(texts), AT_ONCE):
                yield pd.Series([np.array(encoder.encode(t), np.int32) for t in texts.iloc[start : start + AT_ONCE]], dtype=object)

    return df.withColumn("ids", ids(F.col(text)))


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def token_digests(df: DataFrame, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with n_tokens, and checksums of each text's ids and of what they decode to.

    Ids and texts are digested where they arise, so neither is sent on.
    """
    model = _read(model_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(model)
        names = [str(i) for i in range(len(encoder.spelled))]
        for texts in batches:
            rows = []
            for ids in map(encoder.encode, texts):
                listed = ",".join(map(names.__getitem__, ids)).encode()
                spelled = encoder.decode(ids).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(spelled).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select(*keep, digest(F.col(text)).alias("__digest")).select(*keep, "__digest.*")


def document_tokens(spark, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of every document, with checksums to compare tokenizer versions and round trips.

    The model defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_file, ["doc_id"])
