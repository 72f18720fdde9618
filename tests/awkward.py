"""Edge-case test tables. All names, URLs and malformed texts are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tests.support import compress, make_pgn

# This timestamp falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 59, 999999)

OPENINGS = [
    None,
    "",
    "?",
    "Réti",
    "Re\u0301ti",
    "réti",
    " Réti : Wing",
    "Réti: Wing: Deep",
    ":",
    "\uff3a",
    "\U0001d400",
]
RATING_TAGS = [
    "1500",
    " 1512\t",
    "+1725",
    "-1",
    "01650",
    "32767",
    "32768",
    "-32768",
    "15.0",
    "1_000",
    "１５００",
    "1e3",
    "",
    "?",
]
CLOCK_TAGS = [
    "180+2",
    "300",
    "0+1",
    "600+5+3",
    "-5",
    "600+",
    "+5",
    "-",
    "40/9000",
    " 180 + 2",
    "40000+-200",
    "29",
    "9" * 25,
]
ECO_TAGS = [
    "A00",
    "b14",
    "E99",
    "F00",
    "A1",
    "A100",
    "A-1",
    "A+5",
    "С20",
    " C20",
    "C20\n",
    "?",
]
RESULT_TAGS = ["1-0", "0-1", "1/2-1/2", "1-0", "0-1", "*", "1-0 ", "½-½"]

QUIET_GAME = "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Bxc6 dxc6 5. O-O Bg4 6. h3 h5 7. d3 Qf6 8. Nbd2 O-O-O 9. Re1 Ne7 10. d4 Ng6"
MOVE_TEXTS = [
    "",
    QUIET_GAME + " 1-0",
    "1. Nf3 Nc6 2. e4 e5+ 0-1",
    QUIET_GAME.replace("Bb5", "Bb6") + " 0-1",
    QUIET_GAME.replace(". ", ".").replace(" ", "\r\n") + " 11. hxg4!! hxg4?! *",
    "1. e4 (1. d4 d5 (1... Nf6 {)} 2. c4) 2. c4) 1... e5 $1 2. Qh5{a (b}Nc6(2... g6)3. Bc4 Nf6 4. Qxf7# 1-0",
    "1. e4 e5) 2. Nf3 }Nc6 3. Bb5 (3. Bc4 Bc5 4. c3",
    "1. e4 { never closed 1... e5 2. Nf3 1-0",
    "1. e4 { [%eval 0.125] [%eval 9] } { [%eval 5] } 1... e5 {[%eval -0.125]} 2. Nf3 { none } { [%eval 1] } "
    "2... Nc6?? \n{ [%eval +3] } 3. Bb5 { [%eval -0.004] } ( 3. d4 { [%eval 7] } ) 3... a6 { [%eval  2] [%eval #-4] } "
    "4. Ba4 { [%eval #+2] } 4... Nf6 { [%eval 1.5] } 5. O-O { [%eval -1.5] } 1/2-1/2",
    "{ [%clk 9:00:00] } 1. d4 { [%clk 10:00:00] } d5 { [%clk 0:03:00] } 2. c4 { [%clk 0:02:50] [%clk 0:00:01] } "
    "e6 { [%clk 0:03:30] } 3. Nc3 { [%clk 0:00:09] } Nf6 4. Bg5 { [%clk 0:00:10] } Be7 { [%clk 0:02:00] } 0-1",
    '1. a4 b5 2. axb5 { x:\n[ECO "E11"]\n} a6 3. bxa6 Bb7 4. axb7 Nc6 5. bxa8=Q Qxa8+ e9 O-O-O-O Kx 11-0',
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "upload failed 1-0",
    '\n\t[Event "a"]\r\n[Result "*"]  \r\n[ECO\t"B01"]\r\n[ECO "C02"]\r\n[eco "D03"]\r\n'
    '[Opening "a "b" \\"c"]\r\n\r\n0-1\r\n',
    '[Event "a"]\n[EventDate "x"]\n[Result ""]\n[WhiteElo 1500]\n[BlackElo"1"]\n[Opening ""]\n'
    ' [ECO "A01"]\n\n1. e4 1-0',
    '[Event "a"]\n[WhiteElo "1400"] x\n[OpeningName "b"]\n[Opening "c\u2028d"]\n[TimeControl "60+',
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    choice = random.Random(5).choice
    texts = _make_pgn_texts(choice)
    return {
        "games": _games(choice),
        "datasets": _datasets(),
        "pgn_games": [
            dict(record_id=3 * i - 9, dataset=choice(["a", "b b"]), pgn=text)
            for i, text in enumerate(texts)
        ],
        "dump_blocks": _make_dump_blocks([text for text in texts if text]),
        "game_tags": _make_deliveries(choice),
        "predict_requests": _make_requests(choice),
        **_make_run_log(choice),
    }


def _games(choice) -> list[dict]:
    ratings = [
        None,
        -32768,
        -1,
        1299,
        1300,
        1450,
        1451,
        1500,
        1550,
        1551,
        1700,
        1701,
        1800,
        2000,
        32767,
    ]
    rows = [
        dict(
            id=7 * i - 100,
            dataset_id=choice([1, 1, 2, 3, 4, 5, 7, 40]),
            result=choice([0, 0, 1, 2, 2, 3, -1, None]),
            white_elo=choice(ratings),
            black_elo=choice(ratings),
            eco=choice([None, -1, 0, 5, 105, 499, 500]),
            opening=choice(OPENINGS),
            time_control=choice([None, -5, 0, 29, 30, 179, 180, 599, 600, 1799, 1800]),
        )
        for i in range(1150)
    ]
    opening_counts = [("Hundred", 100), ("Hundred and one", 101)]
    rows += [
        dict(id=10_000 * count + i, dataset_id=2, result=2, opening=name)
        for name, count in opening_counts
        for i in range(count)
    ]
    return [*rows, dict(id=-1000, dataset_id=3)]


def _datasets() -> list[dict]:
    rows = [
        (1, "standard_rated_2023-12", DST_GAP_TIMESTAMP, 1),
        (2, "standard_rated_2024-01", DST_GAP_TIMESTAMP, None),
        (3, "standard_rated_2024-03", None, 5),
        (4, "standard_rated_2023-13", DST_GAP_TIMESTAMP, 7),
        (5, "standard_rated_2024-11", DST_GAP_TIMESTAMP, 9),
        (6, "standard_rated_2024-02", DST_GAP_TIMESTAMP, 0),
        (7, "club's games", DST_GAP_TIMESTAMP, 3),
    ]
    return [dict(zip(["id", "name", "ingested_at", "game_count"], row)) for row in rows]


def _make_pgn_texts(choice) -> list[str | None]:
    def make_random_pgn(moves: str) -> str:
        return make_pgn(
            moves,
            Site=choice(
                ["?", "", *(f"https://games.example/{number}" for number in range(25))]
            ),
            Result=choice(RESULT_TAGS),
            WhiteElo=choice(RATING_TAGS[:9]),
            BlackElo=choice(RATING_TAGS[:9]),
            ECO=choice(ECO_TAGS[:5]),
            Opening=choice(OPENINGS[1:]),
            TimeControl=choice(CLOCK_TAGS[:7]),
            Termination=choice(
                ["Normal", "normal", "Time forfeit", "Abandoned", "Rules infraction"]
            ),
            WhiteRatingDiff=choice(RATING_TAGS),
        )

    texts = [make_random_pgn(moves) for moves in MOVE_TEXTS * 6]
    return EDGE_CASE_TEXTS + texts + texts[:12]


def _make_dump_blocks(texts: list[str]) -> list[dict]:
    dump_text = "\n\n".join(texts)
    files = {
        "example_games.pgn.zst": compress("\n".join(texts[20:30])),
        "standard_rated_2024-01.pgn.zst": compress(
            "\ufeff" + "\n\n".join(texts[10:40]), 2
        ),
        "standard_rated_2024-03.pgn.zst": compress(dump_text)[:-9],
        "standard_rated_2024-04 copy.pgn.zst": compress(
            dump_text.replace("\n", "\r\n"), 999
        ),
        "standard_rated_2024-05.pgn.zst": compress("\n"),
        "standard_rated_2024-06.pgn.zst": b"not compressed at all",
        "standard_rated_2024-07.pgn.zst": compress(dump_text, 500)[:-1],
        "standard_rated_2024-11.pgn.zst": compress(
            dump_text.encode().replace(b"Wing", b"W\xff\xe2\x82ng")
        ),
        "standard_rated_2024-12.pgn.zst": compress(dump_text, 333),
        "standard_rated_2024-13.pgn.zst": compress(texts[12]),
        "standard_rated_2025-02.pgn.zst": compress(texts[13]),
        "standard_rated_downloading_[1]%41.tmp.pgn.zst": compress(texts[14]),
        ".downloading_standard_rated_2025-01.pgn.zst.tmp": compress(dump_text)[:50],
        "standard_rated_2024-10.pgn": dump_text.encode(),
    }
    return [
        dict(
            file_name=name, block_no=offset - 2000, payload=data[offset : offset + 700]
        )
        for name, data in files.items()
        for offset in reversed(range(0, len(data), 700))
    ]


def _make_deliveries(choice) -> list[dict]:
    player_pools = [
        [
            "bot",
            "bot",
            "bot",
            "Bot",
            "ana",
            "émile",
            "\uff3a",
            "\U0001d400",
            "Anonymous",
            "?",
            "",
            None,
        ],
        ["x", "y"],
    ]
    dates = [
        "2026.03.08",
        "2026.03.07",
        "2026.03.07",
        "2024.02.29",
        "2026.02.29",
        "2026.3.1",
        "2026-03-01",
        "0000.01.01",
        None,
    ]
    times = [
        "02:30:59",
        "02:30:59",
        "00:00:00",
        "23:59:59",
        "23:59:60",
        "24:00:00",
        "9:05:00",
        None,
    ]
    rows = []
    for i in range(600):
        players = player_pools[i % 9 == 0]
        rows.append(
            dict(
                record_id=(i * 37) % 601,
                received_at=DST_GAP_TIMESTAMP
                + timedelta(seconds=choice([-1, 0, 0, 86400])),
                dataset=choice(["2026-01", "2026-02", "2026-10", "a/b=c"]),
                site_tag=choice(
                    [
                        None,
                        "",
                        "?",
                        "hot",
                        "hot",
                        *[f"https://games.example/{i // 2}"] * 12,
                    ]
                ),
                white_tag=choice(players),
                black_tag=choice(players),
                result_tag=choice([None, *RESULT_TAGS]),
                utc_date_tag=choice(dates),
                utc_time_tag=choice(times),
                white_elo_tag=choice([None, *RATING_TAGS]),
                black_elo_tag=choice([None, *RATING_TAGS]),
                eco_tag=choice([None, *ECO_TAGS]),
                opening_tag=choice(OPENINGS),
                time_control_tag=choice([None, *CLOCK_TAGS]),
            )
        )
    return rows


def _make_requests(choice) -> list[dict]:
    ratings = [None, 900, 1500, 1800, 2400, -(2**31), 2**31 - 1]
    rows = [
        dict(
            request_id=i * i - 50,
            requested_at=DST_GAP_TIMESTAMP - timedelta(days=choice([0, 400])),
            white_elo=choice(ratings),
            black_elo=choice(ratings),
            eco=choice([None, *ECO_TAGS[:6]]),
            time_control=choice(
                [None, "86400", "2147483647", "2147483647+1", *CLOCK_TAGS[:7]]
            ),
        )
        for i in range(150)
    ]
    return rows + rows[:40] + rows[:3] * 20


def _make_run_log(choice) -> dict[str, list[dict]]:
    summaries = [
        None,
        "",
        "junk; standard_rated_2023-12 (1 games, ingested 2026-03-08); standard_rated_2023-12 (1 games, ingested None)",
        "standard_rated_2024-01 (None games, ingested 2026-03-08); standard_rated_2024-03 (005 games, ingested None)",
        "gone (old) (3 games, ingested 2020-01-01); standard_rated_2024-02 (None games, ingested 2026-03-08)",
    ]
    statuses = ["FINISHED", "FINISHED", "FINISHED", "FAILED", "RUNNING"]
    runs = [
        dict(
            run_id=f"run{i}",
            started_at=DST_GAP_TIMESTAMP,
            run_status=choice(statuses),
            dataset_summary=choice(summaries),
        )
        for i in range(30)
    ]
    metrics = [
        dict(
            run_id=f"run{choice(range(3, 33))}",
            metric=choice(["val_acc", "val_acc", "val_loss"]),
            epoch_no=choice([1, 2, 3]),
            metric_value=choice(
                [math.nan, -0.5, 0.0, 0.5, 0.5, 0.50001, 0.7, 0.7, 1.0, 1.5]
            ),
            logged_at=DST_GAP_TIMESTAMP + timedelta(seconds=choice([0, 1])),
        )
        for _ in range(160)
    ]
    return {
        "train_runs": runs,
        "run_metrics": [
            *metrics,
            {**metrics[0], "metric": "val_acc", "metric_value": math.inf},
        ],
    }
