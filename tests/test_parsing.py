"""Tests for tag codecs, game parsing and user-defined features."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pandas_udf

from plyhouse.features import STANDARD_FEATURES, Feature
from plyhouse.functions import codecs, measures
from plyhouse.functions.headers import tag_column
from plyhouse.operators.parsing import decode_games, parse_games
from plyhouse.operators.quality import ValidatedLoad
from plyhouse.runtime import literal_table
from plyhouse.sources.archive import read_table
from tests import brute_force
from tests.support import assert_same_rows, make_pgn, get_physical_plan, read_table_rows


def apply(spark, function, values, dtype):
    return [
        row[0]
        for row in literal_table(spark, zip(values), f"value {dtype}")
        .select(function(col("value")))
        .collect()
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("function", "dtype", "known", "unknown"),
    [
        (
            codecs.RESULTS.encode,
            "string",
            {"0-1": 0, "1/2-1/2": 1, "1-0": 2},
            ["*", "-", "", None],
        ),
        (
            codecs.RESULTS.decode,
            "smallint",
            {0: "0-1", 1: "1/2-1/2", 2: "1-0", 7: "7", -1: "-1"},
            [None],
        ),
        (
            codecs.encode_eco,
            "string",
            {"A00": 0, "B14": 114, "b14": 114, "E99": 499},
            ["F00", "A1", "A100", "A+5", None],
        ),
        (
            codecs.decode_eco,
            "smallint",
            {0: "A00", 105: "B05", 499: "E99"},
            [-1, 500, None],
        ),
        (
            codecs.encode_time_control,
            "string",
            {"180+2": 260, "300": 300, "0+1": 40, "600+5+3": 800, "-5": -5},
            ["600+", "+5", "40/9000", "-", "", "1+" + "9" * 18, None],
        ),
        (
            codecs.encode_integer,
            "string",
            {"1500": 1500, "+25": 25, " 12\n": 12},
            ["?", "15.0", "1_000", "1\x0b", "", None],
        ),
        (
            codecs.encode_hour,
            "string",
            {"00:00:00": 0, "23:59:59": 23},
            ["24:00:00", "10:60:00", "9:05:00", None],
        ),
        (
            codecs.speed,
            "int",
            {
                29: "UltraBullet",
                30: "Bullet",
                180: "Blitz",
                600: "Rapid",
                1800: "Classical",
                None: "Unknown",
            },
            [],
        ),
        (
            measures.gap_bucket,
            "int",
            {
                -201: "< -200",
                -50: "-200 to -50",
                50: "-50 to 50",
                200: "50 to 200",
                None: "> 200",
            },
            [],
        ),
    ],
)
def test_scalar_functions(spark, ansi, function, dtype, known, unknown):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert apply(session, function, [*known, *unknown], dtype) == [
        *known.values(),
        *[None] * len(unknown),
    ]


def test_all_eco_codes_round_trip(spark):
    codes = list(range(500))
    assert (
        apply(
            spark,
            lambda code: codecs.encode_eco(codecs.decode_eco(code)),
            codes,
            "smallint",
        )
        == codes
    )


def test_exact_ratio_rounds_half_away_from_zero(spark):
    ratios = apply(
        spark,
        lambda value: measures.exact_ratio(value, lit(2000), 4, 3),
        [997, -997, 1001],
        "bigint",
    )
    assert list(map(str, ratios)) == ["0.499", "-0.499", "0.501"]


def test_tag_column_names_use_snake_case_with_suffix():
    columns = [tag_column(tag) for tag in ("ECO", "UTCTime", "WhiteRatingDiff")]
    assert columns == ["eco_tag", "utc_time_tag", "white_rating_diff_tag"]


def test_parse_games_extracts_standard_features(spark):
    # Synthetic records: an annotated game, a game between unrated players, and non-PGN text.
    texts = [
        make_pgn(
            "1. d4 { [%eval 0.2] } 0-1",
            Result="0-1",
            WhiteElo=1210,
            BlackElo=990,
            ECO="D85",
            Opening="Grünfeld",
            TimeControl="60+1",
        ),
        make_pgn("1/2-1/2", Result="1/2-1/2", ECO="A00", TimeControl="300+0"),
        "no tags here",
    ]
    parsed = parse_games(literal_table(spark, zip(texts), "pgn string")).collect()
    assert parsed == [
        (0, 1210, 990, 385, "Grünfeld", 100),
        (1, None, None, 0, None, 300),
        (None,) * 6,
    ]


def test_parsing_matches_reference_parser(spark, archive):
    expected = [
        (row["record_id"], *brute_force.stored_values(row["pgn"]))
        for row in read_table_rows(archive, "pgn_games")
    ]
    assert_same_rows(
        parse_games(read_table(spark, archive, "pgn_games"), keep=["record_id"]),
        expected,
    )


def test_parsing_avoids_shuffle_and_python_udfs_and_prunes_unused_tags(spark, small):
    plan = get_physical_plan(
        parse_games(read_table(spark, small, "pgn_games")).select("eco")
    )
    assert "ECO" in plan
    assert not any(word in plan for word in ("Exchange", "Python", "WhiteElo"))


def test_feature_supports_pandas_udf_encoder(spark):
    @pandas_udf("long")
    def word_count(texts: pd.Series) -> pd.Series:
        return texts.str.split().str.len()

    features = (
        *STANDARD_FEATURES,
        Feature("event_words", "Event", "smallint", word_count),
    )
    games_df = parse_games(
        literal_table(spark, [(make_pgn(),)], "pgn string"), features
    )
    assert games_df.dtypes[-1] == ("event_words", "smallint")
    assert decode_games(games_df, features).first().event_words == "2"


def test_repeated_load_accepts_or_quarantines_each_record_once(
    spark, awkward, tmp_path
):
    for _ in range(2):
        loader = ValidatedLoad(spark, tmp_path)
        loader.load(read_table(spark, awkward, "pgn_games"))
    rows = read_table_rows(awkward, "pgn_games")
    invalid = {
        row["record_id"]: row["pgn"]
        for row in rows
        if None in brute_force.stored_values(row["pgn"])
    }
    assert_same_rows(
        loader.quarantine.read().select("record_id", "pgn"), invalid.items()
    )
    assert loader.accepted.read().dropna().count() == len(rows) - len(invalid) > 0
    invalid_flags = brute_force.group_by_key(
        (row["dataset"], row["record_id"] in invalid) for row in rows
    )
    assert_same_rows(
        loader.counts.read(),
        [
            (name, flags.count(False), flags.count(True))
            for name, flags in invalid_flags.items()
        ],
    )
