"""A naive legal move generator, used as the reference implementation for the vectorised replay."""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass, field
from typing import NamedTuple

SQUARES = list(itertools.product(range(8), repeat=2))


class Move(NamedTuple):
    origin: tuple[int, int]
    target: tuple[int, int]
    promotion: str = ""


def _start() -> dict:
    ranks = {0: "RNBQKBNR", 1: "P" * 8, 6: "p" * 8, 7: "rnbqkbnr"}
    return {
        (file, rank): piece
        for rank, pieces in ranks.items()
        for file, piece in enumerate(pieces)
    }


def _square_name(square: tuple[int, int]) -> str:
    return "abcdefgh"[square[0]] + str(square[1] + 1)


@dataclass(frozen=True)
class Position:
    board: dict = field(default_factory=_start)
    white: bool = True
    moved: frozenset = frozenset()
    passed: tuple | None = None

    def attacks(self, origin, target) -> bool:
        piece = self.board[origin]
        dx = target[0] - origin[0]
        dy = target[1] - origin[1]
        distance = max(abs(dx), abs(dy))
        piece_type = piece.upper()
        if piece_type in "PNK":
            is_pawn_attack = abs(dx) == 1 and dy == (1 if piece == "P" else -1)
            return {"P": is_pawn_attack, "N": abs(dx * dy) == 2, "K": distance == 1}[
                piece_type
            ]
        if not distance or not (
            piece_type in "RQ"
            and not dx * dy
            or piece_type in "BQ"
            and abs(dx) == abs(dy)
        ):
            return False
        between = (
            (origin[0] + dx // distance * i, origin[1] + dy // distance * i)
            for i in range(1, distance)
        )
        return not any(square in self.board for square in between)

    def is_attacked(self, square, by_white: bool) -> bool:
        return any(
            piece.isupper() == by_white and self.attacks(origin, square)
            for origin, piece in self.board.items()
        )

    def castles(self, move: Move) -> bool:
        return (
            self.board[move.origin] in "Kk"
            and abs(move.target[0] - move.origin[0]) == 2
        )

    def can_go(self, origin, target) -> bool:
        (file, rank), forward = origin, 1 if self.white else -1
        if target in self.board and self.board[target].isupper() == self.white:
            return False
        if self.board[origin] in "Pp":
            if self.attacks(origin, target):
                return target in self.board or target == self.passed
            is_double_push = target == (file, rank + 2 * forward) and rank == (
                1 if self.white else 6
            )
            return (target == (file, rank + forward) or is_double_push) and not {
                target,
                (file, rank + forward),
            } & self.board.keys()
        if self.castles(Move(origin, target)) and target[1] == rank:
            rook_square = (7 if target[0] > file else 0, rank)
            transit_square = ((file + target[0]) // 2, rank)
            if {origin, rook_square} & self.moved or not self.attacks(
                rook_square, origin
            ):
                return False
            return not any(
                self.is_attacked(square, not self.white)
                for square in (origin, transit_square)
            )
        return self.attacks(origin, target)

    def after(self, move: Move) -> Position:
        (origin, target, promotion), board, en_passant_square = (
            move,
            dict(self.board),
            None,
        )
        piece = board.pop(origin)
        board[target] = (promotion if self.white else promotion.lower()) or piece
        midpoint = ((origin[0] + target[0]) // 2, (origin[1] + target[1]) // 2)
        if self.castles(move):
            board[midpoint] = board.pop((7 if target[0] > origin[0] else 0, origin[1]))
        if piece in "Pp" and target == self.passed:
            del board[target[0], origin[1]]
        if piece in "Pp" and abs(target[1] - origin[1]) == 2:
            en_passant_square = midpoint
        return Position(
            board, not self.white, self.moved | {origin, target}, en_passant_square
        )

    def moves(self, targets=SQUARES) -> list[Move]:
        """Return the pseudo-legal moves to any of ``targets``. These may leave the king in check."""
        origins = [
            square
            for square, piece in self.board.items()
            if piece.isupper() == self.white
        ]
        return [
            Move(origin, target, promotion)
            for origin, target in itertools.product(origins, targets)
            if self.can_go(origin, target)
            for promotion in (
                "QRBN" if self.board[origin] in "Pp" and target[1] in (0, 7) else [""]
            )
        ]

    def is_legal(self, move: Move) -> bool:
        next_position = self.after(move)
        king_square = next(
            square
            for square, piece in next_position.board.items()
            if piece == ("K" if self.white else "k")
        )
        return not next_position.is_attacked(king_square, not self.white)

    def spellings(self, move: Move) -> list[str]:
        """Return every algebraic notation for a move, shortest first, without capture or check markers."""
        if self.castles(move):
            return ["O-O" if move.target[0] == 6 else "O-O-O"]
        symbol, (file, rank) = self.board[move.origin].upper().replace(
            "P", ""
        ), _square_name(move.origin)
        origins = (
            ["", file, rank, file + rank]
            if symbol or move.origin[0] == move.target[0]
            else [file, file + rank]
        )
        return [
            symbol
            + origin
            + _square_name(move.target)
            + (move.promotion and "=" + move.promotion)
            for origin in origins
        ]

    def play(self, ply: str) -> Position | None:
        """Return the next position if the ply matches exactly one legal move, otherwise None."""
        text = re.sub("[x+#]", "", ply)
        targets = [
            square
            for square in SQUARES
            if _square_name(square) in (text if "O" not in text else "c1 g1 c8 g8")
        ]
        matches = [
            move
            for move in self.moves(targets)
            if text in self.spellings(move) and self.is_legal(move)
        ]
        return self.after(matches[0]) if len(matches) == 1 else None


def replay_plies(plies: list[str]) -> tuple:
    """Return whether all plies are legal and, if so, the final FEN piece placement and each side's material."""
    position = Position()
    for ply in plies:
        if (position := position.play(ply)) is None:
            return False, None, None, None
    ranks = "/".join(
        "".join(position.board.get((file, rank), " ") for file in range(8))
        for rank in range(7, -1, -1)
    )
    white_material, black_material = (
        sum(ranks.count(piece) * value for piece, value in zip(side, (1, 3, 3, 5, 9)))
        for side in ("PNBRQ", "pnbrq")
    )
    return (
        True,
        re.sub(" +", lambda match: str(len(match[0])), ranks),
        white_material,
        black_material,
    )
