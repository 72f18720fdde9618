"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import zstandard

from tests.support import read_table_rows

WHITESPACE = " \t\r\n"
RESULT_CODES = {"0-1": 0, "1/2-1/2": 1, "1-0": 2}
PLY_PATTERN = re.compile(r"(O-O|O-O-O|[KQRBN]?[a-h]?[1-8]?x?[a-h][1-8](=[QRBN])?)[+#]?")


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def read_landing_files(folder: str) -> dict[str, bytes]:
    blocks = sorted(
        read_table_rows(folder, "dump_blocks"), key=lambda block: block["block_no"]
    )
    return {
        name: b"".join(parts)
        for name, parts in group_by_key(
            (b["file_name"], b["payload"]) for b in blocks
        ).items()
    }


def decompress(data: bytes) -> bytes | None:
    decompressed = b""
    while data:
        decompressor = zstandard.ZstdDecompressor().decompressobj()
        try:
            decompressed += decompressor.decompress(data)
        except zstandard.ZstdError:
            return None
        if not decompressor.eof:
            return None
        data = decompressor.unused_data
    return decompressed


def records(data: bytes) -> list[str] | None:
    """Split a compressed dump into PGN records, or return None if decompression fails."""
    if (text := decompress(data)) is None:
        return None
    chunks = re.split(
        r"\n(?=\[Event )", text.decode(errors="replace").removeprefix("\ufeff")
    )
    return [chunk.strip(WHITESPACE) for chunk in chunks if chunk.strip(WHITESPACE)]


def dumps(folder: str) -> dict[str, list[str] | None]:
    return {
        name[:-8]: records(data)
        for name, data in read_landing_files(folder).items()
        if name.endswith(".pgn.zst")
    }


def split_game(text: str | None) -> tuple[dict[str, str], str]:
    """Split a PGN record into its tags and movetext."""
    text = (text or "").strip(WHITESPACE)
    lines, tags = text.split("\n"), {}
    while lines and lines[0].startswith("["):
        if match := re.fullmatch(r'\[(\w+)[ \t]+"(.*)"\][ \t\r]*', lines.pop(0)):
            tags[match[1]] = match[2]
    last_token = re.split(f"[{WHITESPACE}]", text)[-1]
    if tags.get("Result", "*") == "*" and last_token in RESULT_CODES:
        tags["Result"] = last_token
    return tags, "\n".join(lines)


def integer(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", (text or "").strip(WHITESPACE))
        else None
    )


def null_on_overflow(value: int | None, bits: int = 16) -> int | None:
    return (
        value
        if value is not None and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def parse_eco_code(text: str | None) -> int | None:
    is_code = re.fullmatch("[A-Ea-e][0-9]{2}", text or "")
    return "abcde".index(text[0].lower()) * 100 + int(text[1:]) if is_code else None


def parse_time_control(text: str | None) -> int | None:
    base, increment = map(integer, [*(text or "").split("+"), "0"][:2])
    return None if None in (base, increment) else base + 40 * increment


def classify_speed(time_control: int | None) -> str:
    names = ["UltraBullet", "Bullet", "Blitz", "Rapid", "Classical"]
    return (
        "Unknown"
        if time_control is None
        else names[sum(time_control >= limit for limit in (30, 180, 600, 1800))]
    )


def stored_values(text: str | None) -> tuple:
    """Parse the result, both ratings, ECO code, opening and time control from a PGN record."""
    get_tag = split_game(text)[0].get
    ratings = (
        null_on_overflow(integer(get_tag(name))) for name in ("WhiteElo", "BlackElo")
    )
    time_control = null_on_overflow(parse_time_control(get_tag("TimeControl")))
    return (
        RESULT_CODES.get(get_tag("Result")),
        *ratings,
        parse_eco_code(get_tag("ECO")),
        get_tag("Opening"),
        time_control,
    )


def parse_annotated_plies(text: str | None) -> list[tuple[str, str]]:
    """Scan the movetext character by character and return each mainline ply with its comment."""
    movetext, tokens, token, depth, pos = split_game(text)[1] + " ", [], "", 0, 0
    while pos < len(movetext):
        char, pos = movetext[pos], pos + 1
        if token and char in WHITESPACE + "{(":
            tokens.append(token)
            token = ""
        if char == "{":
            end = movetext.find("}", pos) + 1 or len(movetext)
            tokens += [] if depth else [movetext[pos - 1 : end]]
            pos = end
        elif char == "(":
            tokens.append("(")
            depth += 1
        elif depth:
            depth -= char == ")"
        elif char not in WHITESPACE:
            token += char
    stripped_tokens = [
        re.sub(r"^[0-9]+\.+", "", raw_token).rstrip("!?") for raw_token in tokens
    ]
    return [
        (ply, next_token if next_token.startswith("{") else "")
        for ply, next_token in zip(stripped_tokens, [*tokens[1:], ""])
        if PLY_PATTERN.fullmatch(ply)
    ]


def plies(text: str | None) -> list[str]:
    return [ply for ply, _ in parse_annotated_plies(text)]


def is_clean(game: dict) -> bool:
    is_complete = None not in (
        game["white_elo"],
        game["black_elo"],
        game["time_control"],
    )
    return (
        is_complete
        and game["result"] in (0, 1, 2)
        and game["eco"] in range(500)
        and game["time_control"] >= 0
    )


def read_clean_games(folder: str) -> list[dict]:
    return list(filter(is_clean, read_table_rows(folder, "games")))


def load_tensors(folder: str) -> dict[str, np.ndarray]:
    return {
        row["tensor"]: np.reshape(row["vals"], row["dims"])
        for row in read_table_rows(folder, "model_tensors")
    }


def build_numeric_features(games: list[dict]) -> np.ndarray:
    return np.reshape(
        [
            (g["white_elo"], g["black_elo"], np.log(1.0 + g["time_control"]))
            for g in games
        ],
        (-1, 3),
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(
        logits.astype(np.longdouble) - logits.max(axis=1, keepdims=True)
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_probabilities(
    tensors: dict[str, np.ndarray], games: list[dict], ablated_feature: str = "none"
) -> np.ndarray:
    """Return outcome probabilities from a layer-by-layer forward pass that follows the model definition."""
    scaled = (build_numeric_features(games) - tensors["scaler_mean"]) / tensors[
        "scaler_scale"
    ]
    scaled *= [
        name != ablated_feature for name in ("white_elo", "black_elo", "time_control")
    ]
    embeddings = tensors["embedding"][[game["eco"] for game in games]]
    if ablated_feature == "eco":
        embeddings[:] = tensors["embedding"].mean(axis=0)
    x = np.hstack([scaled, embeddings])
    for layer in ("h1", "h2", "h3"):
        z = x @ tensors[f"{layer}_weight"].T + tensors[f"{layer}_bias"]
        normalized = (z - tensors[f"{layer}_mean"]) / np.sqrt(
            tensors[f"{layer}_var"] + 0.00001
        )
        u = normalized * tensors[f"{layer}_gamma"] + tensors[f"{layer}_beta"]
        x = np.where(u > 0, u, 0.05 * u)
    return softmax(x @ tensors["out_weight"].T + tensors["out_bias"])
