"""DuckDB reference queries for ``plans.parsing``, and SQL fragments shared with the other reference modules."""


def _integer(expr: str) -> str:
    return rf"try_cast(nullif(regexp_extract({expr}, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1), '') AS HUGEINT)"


def _tag(name: str) -> str:
    pattern = rf"""'^\[{name}[ \t]+"(.*)"\][ \t\r]*$'"""
    return f"regexp_extract(list_last([line FOR line IN header IF regexp_matches(line, {pattern})]), {pattern}, 1)"


SPEED = """CASE WHEN time_control IS NULL THEN 'Unknown' WHEN time_control >= 1800 THEN 'Classical'
    WHEN time_control >= 600 THEN 'Rapid' WHEN time_control >= 180 THEN 'Blitz'
    WHEN time_control >= 30 THEN 'Bullet' ELSE 'UltraBullet' END"""

ENCODED_COLUMNS = f"""
    CASE result_tag WHEN '0-1' THEN 0 WHEN '1/2-1/2' THEN 1 WHEN '1-0' THEN 2 END::SMALLINT AS result,
    try_cast({_integer("white_elo_tag")} AS SMALLINT) AS white_elo,
    try_cast({_integer("black_elo_tag")} AS SMALLINT) AS black_elo,
    CASE WHEN regexp_full_match(eco_tag, '[A-Ea-e][0-9][0-9]')
        THEN (ascii(upper(eco_tag)) - 65) * 100 + try_cast(eco_tag[2:] AS INT) END::SMALLINT AS eco,
    opening_tag AS opening,
    try_cast({_integer("split(time_control_tag, '+')[1]")}
        + 40 * {_integer("coalesce(split(time_control_tag, '+')[2], '0')")} AS SMALLINT) AS time_control"""

_TAGS_OF_TEXTS = rf"""
SELECT record_id, dataset,
    CASE WHEN coalesce({_tag("Result")}, '*') = '*' AND last_word IN ('1-0', '0-1', '1/2-1/2') THEN last_word
        ELSE {_tag("Result")} END AS result_tag,
    {_tag("WhiteElo")} AS white_elo_tag, {_tag("BlackElo")} AS black_elo_tag, {_tag("ECO")} AS eco_tag,
    {_tag("Opening")} AS opening_tag, {_tag("TimeControl")} AS time_control_tag,
    {_tag("Termination")} AS termination_tag, {_tag("WhiteRatingDiff")} AS white_rating_diff_tag
FROM (
    SELECT *, trim(pgn, E' \t\r\n') AS text, split(regexp_extract(text, '^(\[.*\n?)*'), chr(10)) AS header,
        regexp_extract(text, '[^ \t\r\n]*$') AS last_word
    FROM pgn_games
)"""

HEADER_TAGS = f"SELECT * EXCLUDE (dataset, termination_tag, white_rating_diff_tag) FROM ({_TAGS_OF_TEXTS})"

ENCODED_GAMES = f"SELECT record_id, {ENCODED_COLUMNS} FROM game_tags"

DECODED_GAMES = f"""
SELECT id, CASE result WHEN 0 THEN '0-1' WHEN 1 THEN '1/2-1/2' WHEN 2 THEN '1-0' ELSE result::TEXT END AS result,
    white_elo::TEXT AS white_elo, black_elo::TEXT AS black_elo,
    CASE WHEN eco BETWEEN 0 AND 499 THEN printf('%s%02d', 'ABCDE'[eco // 100 + 1], eco % 100) END AS eco,
    opening, {SPEED} AS speed
FROM games"""

GAMES_WITH_TERMINATION = f"""
SELECT record_id, {ENCODED_COLUMNS},
    CASE termination_tag WHEN 'Normal' THEN 0 WHEN 'Time forfeit' THEN 1 WHEN 'Abandoned' THEN 2
        WHEN 'Rules infraction' THEN 3 END::SMALLINT AS termination,
    try_cast({_integer("white_rating_diff_tag")} AS SMALLINT) AS white_rating_diff,
    CASE WHEN termination IS NOT NULL THEN termination_tag END AS termination_text
FROM ({_TAGS_OF_TEXTS})"""

_STORED = ("result", "white_elo", "black_elo", "eco", "opening", "time_control")

VALIDATION_VERDICTS = f"""
SELECT record_id, dataset, faults = '' AS accepted, faults
FROM (
    SELECT *, concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in _STORED)}) AS faults
    FROM (SELECT record_id, dataset, {ENCODED_COLUMNS} FROM ({_TAGS_OF_TEXTS}))
)"""

_TAG_VALUES = " UNION ALL ".join(
    f"SELECT dataset, '{name}' AS feature, {name}_tag AS raw, {name} IS NOT NULL AS ok FROM encoded"
    for name in _STORED
)

TAG_PROFILE = f"""
WITH encoded AS (SELECT *, {ENCODED_COLUMNS} FROM game_tags),
counted AS (SELECT *, count(*) OVER (PARTITION BY dataset, feature, raw) AS copies FROM ({_TAG_VALUES}))
SELECT dataset, feature, count(*) - count(raw) AS absent, count(raw) FILTER (NOT ok) AS invalid,
    count(*) FILTER (ok) AS valid,
    first(raw ORDER BY copies DESC, raw) FILTER (raw IS NOT NULL AND NOT ok) AS top_invalid
FROM counted GROUP BY ALL"""
