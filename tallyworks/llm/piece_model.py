"""Parse a SentencePiece model file and convert it for the tokenizers library."""

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Protobuf field numbers, one line per message: model, piece, trainer spec and normaliser spec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, message: bytes) -> "PieceModel":
        fields = _parse_proto_fields(message)
        trainer, normaliser = (
            _parse_singular_fields(b"".join(fields[spec]))
            for spec in (_TRAINER, _NORMALISER)
        )
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        if (
            algorithm not in (_UNIGRAM, _BPE)
            or trainer.get(_MARKER_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1)
        ):
            raise ValueError(
                "only unigram and BPE models that put the space marker before a word are supported"
            )
        return cls(
            pieces=[
                Piece(
                    piece[_TEXT].decode(),
                    _decode_float(piece.get(_SCORE, bytes(4))),
                    PieceType(piece.get(_KIND, PieceType.NORMAL)),
                )
                for piece in map(_parse_singular_fields, fields[_PIECES])
            ],
            is_unigram=algorithm == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, 1)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, 1)),
        )

    @property
    def encodes_words_apart(self) -> bool:
        """Whether words can be encoded independently and their ids concatenated, because no piece spans two words."""
        return self.dummy_prefix and not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer. Its decoder keeps the dummy prefix as a leading space."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = normalizers.Sequence(self._normalising_steps())
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(self._splitting_steps())
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(Regex(r"\A \d+\z"), ""),
                decoders.Replace(" ", self.unknown_surface),
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
            ]
        )
        return tokenizer

    def surfaces(self, tokenizer: Tokenizer) -> list[bytes]:
        """Decode each piece with the converted ``tokenizer``. Byte pieces map to raw bytes, which may be invalid UTF-8."""
        texts = (tokenizer.decode([piece_id]) for piece_id in range(len(self.pieces)))
        return [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.kind == PieceType.BYTE
                else text.encode()
            )
            for piece, text in zip(self.pieces, texts)
        ]

    def _names(self) -> list[str]:
        """Return the vocabulary tokens. Reserved pieces get a space in their name so normalised text never matches them."""
        reserved = {
            PieceType.UNKNOWN: " ",
            PieceType.CONTROL: " {}",
            PieceType.UNUSED: " {}",
        }
        return [
            (
                reserved[piece.kind].format(piece_id)
                if piece.kind in reserved
                else piece.text
            )
            for piece_id, piece in enumerate(self.pieces)
        ]

    def _user_defined(self) -> list[str]:
        return sorted(
            (
                piece.text
                for piece in self.pieces
                if piece.kind == PieceType.USER_DEFINED
            ),
            key=len,
            reverse=True,
        )

    def _unigram(self) -> models.Model:
        names = self._names()
        vocab = [(name, piece.score) for name, piece in zip(names, self.pieces)]
        return models.Unigram(vocab, names.index(" "), self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build a BPE model. The file stores no merges, so rank every pair that forms a piece by that piece's score.

        Ties go to the leftmost pair, which is the one with the longest left part.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {name: piece_id for piece_id, name in enumerate(self._names())},
            merges,
            unk_token=" ",
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self._user_defined()),
        )

    def _normalising_steps(self) -> list[normalizers.Normalizer]:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return [*steps, normalizers.Replace(" ", SPACE_MARKER)]

    def _splitting_steps(self) -> list[pre_tokenizers.PreTokenizer]:
        """Keep user-defined pieces intact and prevent a unigram model from matching a literal ``<0x41>`` as a byte piece."""
        steps = []
        if symbols := self._user_defined():
            steps.append(
                pre_tokenizers.Split(
                    Regex("|".join(map(re.escape, symbols))), "isolated"
                )
            )
        if self.is_unigram and self.byte_fallback:
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        return steps


def _parse_proto_fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into values by field number. Varints are decoded; other values stay as bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type in (1, 2, 5):
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        else:
            raise ValueError("not a SentencePiece model")
        fields[field_number].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(message).items()
    }


def _decode_float(value: bytes) -> float:
    return struct.unpack("<f", value)[0]


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
