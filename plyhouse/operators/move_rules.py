"""Vectorized replay of moves in standard algebraic notation (SAN).

A board is a row of 64 signed piece codes from a1 to h8, plus one sentinel square that represents
"off the board". Boards are flipped after each ply, so the side to move is always positive and moves up.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

PIECE_LETTERS = "PNBRQK"
PAWN, KNIGHT, BISHOP, ROOK, QUEEN, KING = range(1, 7)

_OFF = _ANY = -1
_KING_HOME, _ROOK_HOMES = 4, (0, 7)
_BACK_RANK = np.array([ROOK, KNIGHT, BISHOP, QUEEN, KING, BISHOP, KNIGHT, ROOK])
_START = np.concatenate(
    [_BACK_RANK, [PAWN] * 8, [0] * 32, [-PAWN] * 8, -_BACK_RANK, [0]]
).astype(np.int8)
_FLIP = np.append(np.arange(64) ^ 56, _OFF)

# Ray directions as (file, rank) offsets.
_STRAIGHT = [(0, -1), (0, 1), (-1, 0), (1, 0)]
_DIAGONAL = [(-1, -1), (1, -1), (-1, 1), (1, 1)]
_KNIGHT_OFFSETS = [
    (dx, dy) for dx in (-2, -1, 1, 2) for dy in (-2, -1, 1, 2) if abs(dx) != abs(dy)
]
_DIRECTIONS = _STRAIGHT + _DIAGONAL + _KNIGHT_OFFSETS


def _ray_bitboard(square: int, direction: tuple[int, int]) -> int:
    """Return the squares along a ray as a 64-bit bitboard."""
    steps = range(1, 2 if direction in _KNIGHT_OFFSETS else 8)
    coords = (
        (square % 8 + direction[0] * step, square // 8 + direction[1] * step)
        for step in steps
    )
    return sum(
        1 << (rank * 8 + file)
        for file, rank in coords
        if 0 <= file < 8 and 0 <= rank < 8
    )


def _lines(*directions: tuple[int, int]) -> np.ndarray:
    return np.array([direction in directions for direction in _DIRECTIONS])


_RAYS = np.array(
    [
        [_ray_bitboard(square, direction) for direction in _DIRECTIONS]
        for square in range(64)
    ],
    np.uint64,
)
_STRIDES = np.array([dy * 8 + dx for dx, dy in _DIRECTIONS], np.int8)
_BELOW = _lines((0, -1))
_BELOW_ASIDE = _lines((-1, -1), (1, -1))
_ABOVE_ASIDE = _lines((-1, 1), (1, 1))
_QUEEN_DIRECTIONS = _lines(*_STRAIGHT, *_DIAGONAL)
_PIECE_BY_DIRECTION = np.array(
    [ROOK] * len(_STRAIGHT)
    + [BISHOP] * len(_DIAGONAL)
    + [KNIGHT] * len(_KNIGHT_OFFSETS),
    np.int8,
)

_FILES, _RANKS = "abcdefgh", "12345678"
_CASTLING_TARGETS = {"O-O": 6, "O-O-O": 2}
_SAN_PATTERN = re.compile(r"([KQRBN]?)([a-h]?)([1-8]?)x?([a-h])([1-8])(?:=([QRBN]))?")


def _parse_san(san: str, ranks: str) -> tuple[int, ...]:
    """Parse a move into piece, origin file and rank (if given), target square, promotion (or 0) and castling flag.

    ``ranks`` lists the rank digits from the perspective of the side to move, starting at its back rank.
    """
    san = san.rstrip("+#")
    if san in _CASTLING_TARGETS:
        return KING, _ANY, _ANY, _CASTLING_TARGETS[san], 0, True
    letter, file, rank, to_file, to_rank, promotion_letter = _SAN_PATTERN.fullmatch(
        san
    ).groups()
    if not letter:
        letter, file = "P", file or to_file
    origin = (_FILES.index(file) if file else _ANY, ranks.index(rank) if rank else _ANY)
    piece, promotion = (
        PIECE_LETTERS.index(symbol) + 1 if symbol else 0
        for symbol in (letter, promotion_letter)
    )
    return (
        piece,
        *origin,
        ranks.index(to_rank) * 8 + _FILES.index(to_file),
        promotion,
        False,
    )


def _cast_rays(
    boards: np.ndarray, squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each ray from each board's square, return the nearest piece (or 0), its square and whether it is one step away."""
    occupied = np.packbits(boards[:, :64] != 0, bitorder="little").view("<u8")
    blockers = occupied[:, None] & _RAYS[squares]
    # The nearest blocker is the lowest set bit for a positive stride and the highest for a negative one.
    _, exponents = np.frexp(
        np.where(_STRIDES > 0, blockers & -blockers, blockers).astype(np.float32)
    )
    hit_squares = (exponents - 1).astype(np.int8)
    return (
        np.take_along_axis(boards, hit_squares, axis=1),
        hit_squares,
        hit_squares - squares[:, None] == _STRIDES,
    )


def _can_move_along_ray(pieces: np.ndarray, adjacent: np.ndarray) -> np.ndarray:
    """Return whether each positive non-pawn piece found by ``_cast_rays`` can move along its ray."""
    return (pieces == _PIECE_BY_DIRECTION) | _QUEEN_DIRECTIONS & (
        (pieces == QUEEN) | (pieces == KING) & adjacent
    )


def _is_attacked(boards: np.ndarray, squares: np.ndarray) -> np.ndarray:
    pieces, _, adjacent = _cast_rays(boards, squares)
    return (
        _can_move_along_ray(-pieces, adjacent)
        | (pieces == -PAWN) & adjacent & _ABOVE_ASIDE
    ).any(axis=1)


def _find_candidate_origins(
    boards: np.ndarray, en_passant_squares: np.ndarray, moves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return board indices and origin squares of the pieces matching each move, ignoring checks and excluding castling."""
    piece, file, rank, target, promotion, is_castling = moves.T[..., None]
    pieces, origins, adjacent = _cast_rays(boards, target[:, 0])
    target_piece = np.take_along_axis(boards, target, axis=1)
    pawn_pushes = (
        _BELOW
        & (target_piece == 0)
        & (adjacent | (origins // 8 == 1) & (target // 8 == 3))
    )
    pawn_captures = (
        _BELOW_ASIDE
        & adjacent
        & ((target_piece < 0) | (target == en_passant_squares[:, None]))
    )
    can_reach = np.where(
        piece == PAWN,
        pawn_pushes | pawn_captures,
        _can_move_along_ray(pieces, adjacent),
    )
    matches_san = (
        (pieces == piece)
        & ((file == _ANY) | (origins & 7 == file))
        & ((rank == _ANY) | (origins // 8 == rank))
    )
    valid_promotion = (promotion > 0) == ((piece == PAWN) & (target // 8 == 7))
    board_idx, ray_idx = np.nonzero(
        can_reach
        & matches_san
        & (valid_promotion & (target_piece <= 0) & (is_castling == 0))
    )
    return board_idx, origins[board_idx, ray_idx]


def _find_castling_boards(
    boards: np.ndarray, touched_squares: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Return indices of boards whose castling move meets the preconditions. The king's target is checked later."""
    eligible_idx = []
    for rook_square in _ROOK_HOMES:
        direction = np.sign(rook_square - _KING_HOME)
        is_castling = (moves[:, 5] == 1) & (moves[:, 3] == _KING_HOME + 2 * direction)
        path_clear = ~boards[
            :, range(_KING_HOME + direction, rook_square, direction)
        ].any(axis=1)
        board_idx = np.flatnonzero(
            is_castling
            & path_clear
            & ~touched_squares[:, _KING_HOME]
            & ~touched_squares[:, rook_square]
        )
        for square in (_KING_HOME, _KING_HOME + direction):
            board_idx = board_idx[
                ~_is_attacked(boards[board_idx], np.full(len(board_idx), square))
            ]
        eligible_idx.append(board_idx)
    return np.concatenate(eligible_idx)


def _apply_moves(
    boards: np.ndarray,
    origins: np.ndarray,
    en_passant_squares: np.ndarray,
    moves: np.ndarray,
) -> np.ndarray:
    piece, _, _, target, promotion, is_castling = moves.T
    board_idx = np.arange(len(boards))
    boards[board_idx, origins], boards[board_idx, target] = 0, np.where(
        promotion, promotion, piece
    )
    en_passant_idx = np.flatnonzero((piece == PAWN) & (target == en_passant_squares))
    boards[en_passant_idx, target[en_passant_idx] - 8] = 0
    castling_idx = np.flatnonzero(is_castling)
    boards[castling_idx, np.where(target[castling_idx] < _KING_HOME, *_ROOK_HOMES)] = 0
    boards[castling_idx, (target[castling_idx] + _KING_HOME) // 2] = ROOK
    return boards


def play(notations: Sequence[str], games: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replay games of equal length, given as rows of indices into ``notations``, from the starting position.

    Returns whether every ply of each game matched exactly one legal move, and the final boards with White positive.
    """
    move_tuples = [
        _parse_san(san, ranks) for ranks in (_RANKS, _RANKS[::-1]) for san in notations
    ]
    moves_by_side = np.array(move_tuples, np.int8).reshape(2, -1, 6)
    boards = np.tile(_START, (len(games), 1))
    touched_squares = np.zeros(boards.shape, bool)
    en_passant_squares = np.full(len(games), _OFF)
    is_legal = np.ones(len(games), bool)
    for ply_idx, plies in enumerate(games.T):
        moves = moves_by_side[ply_idx % 2, plies]
        candidate_idx, origins = _find_candidate_origins(
            boards, en_passant_squares, moves
        )
        castling_idx = _find_castling_boards(boards, touched_squares, moves)
        candidate_idx = np.append(candidate_idx, castling_idx)
        origins = np.append(origins, np.full(len(castling_idx), _KING_HOME))
        next_boards = _apply_moves(
            boards[candidate_idx],
            origins,
            en_passant_squares[candidate_idx],
            moves[candidate_idx],
        )
        king_safe = ~_is_attacked(next_boards, (next_boards == KING).argmax(axis=1))
        legal_idx = candidate_idx[king_safe]
        origins = origins[king_safe]
        is_legal &= np.bincount(legal_idx, minlength=len(games)) == 1

        piece = moves[legal_idx, 0]
        target = moves[legal_idx, 3]
        boards[legal_idx] = next_boards[king_safe]
        touched_squares[legal_idx, origins] = touched_squares[legal_idx, target] = True
        en_passant_squares[legal_idx] = np.where(
            (piece == PAWN) & (target - origins == 16), origins + 8, _OFF
        )
        boards = -boards[:, _FLIP]
        touched_squares = touched_squares[:, _FLIP]
        en_passant_squares = _FLIP[en_passant_squares]
    return is_legal, (-boards[:, _FLIP] if games.shape[1] % 2 else boards)[:, :64]
