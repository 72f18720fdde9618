"""Data quality checks on incoming data: invalid tag values, incomplete games and overlapping dumps."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, expr, inline, lit, struct, when

from plyhouse.features import STANDARD_FEATURES, Features, stored_columns
from plyhouse.functions.headers import is_known, tag_column
from plyhouse.functions.measures import most_frequent
from plyhouse.operators.parsing import encoded, extract_tags, parse_games
from plyhouse.runtime import literal_table, temporary_table
from plyhouse.sources.archive import SCHEMAS
from plyhouse.sources.tables import Database, DatasetTable


def profile_tags(tags: DataFrame, features: Features = STANDARD_FEATURES) -> DataFrame:
    """Count absent, invalid and valid tags per dataset and feature, and report the most frequent invalid value.

    Only invalid values are shuffled; valid ones are pre-aggregated into a single row.
    """
    checks = []
    for feature in features:
        raw = col(tag_column(feature.tag))
        invalid_value = when(encoded(feature).isNull(), raw).alias("bad")
        checks.append(
            struct(
                lit(feature.column).alias("feature"),
                raw.isNull().alias("gone"),
                invalid_value,
            )
        )
    counts_df = (
        tags.select("dataset", inline(array(*checks)))
        .groupBy("dataset", "feature", "gone", "bad")
        .count()
    )
    return counts_df.groupBy("dataset", "feature").agg(
        expr("sum(if(gone, count, 0)) AS absent"),
        expr("sum(if(bad IS NOT NULL, count, 0)) AS invalid"),
        expr("sum(if(bad IS NULL AND NOT gone, count, 0)) AS valid"),
        most_frequent(col("bad"), col("count")).alias("top_invalid"),
    )


class ValidatedLoad:
    """Loader for three catalog tables under ``root``: valid games, quarantined PGN with its errors, and row counts.

    A load processes only its own datasets. Their counts act as a commit marker, deleted first and written last: a
    dataset with counts is complete in both other tables, and an interrupted load or delete can be retried.
    """

    _COUNTS = "dataset string, accepted bigint, rejected bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        features: Features = STANDARD_FEATURES,
        database: str | None = None,
    ):
        self.features = tuple(features)
        db = Database(spark, root, database)
        columns = stored_columns(features)
        self.accepted = DatasetTable(
            db, "accepted", f"record_id bigint, dataset string, {columns}"
        )
        self.quarantine = DatasetTable(
            db, "quarantine", f"{SCHEMAS['pgn_games']}, faults string"
        )
        self.counts = DatasetTable(db, "counts", self._COUNTS)

    def load(self, pgn_df: DataFrame) -> None:
        """Parse the PGN once and accept or quarantine each record, overwriting existing rows of the same datasets."""
        parsed_df = parse_games(
            pgn_df, self.features, keep=["record_id", "dataset", "pgn"]
        )
        missing_features = (
            when(col(feature.column).isNull(), feature.column)
            for feature in self.features
        )
        validated_df = parsed_df.withColumn("faults", concat_ws(",", *missing_features))
        count_exprs = [expr("count_if(faults = '')"), expr("count_if(faults <> '')")]
        with temporary_table(
            validated_df.withColumn("pgn", expr("if(faults = '', NULL, pgn)"))
        ) as staged_df:
            # Safe to collect: one row per dump, regardless of its game count.
            counts = staged_df.groupBy("dataset").agg(*count_exprs).collect()
            datasets = [row.dataset for row in counts]
            self.counts.drop(datasets)
            self.accepted.replace(staged_df.filter("faults = ''"), datasets)
            self.quarantine.replace(staged_df.filter("faults <> ''"), datasets)
        self.counts.replace(literal_table(pgn_df.sparkSession, counts, self._COUNTS))

    def delete(self, datasets: Collection[str]) -> None:
        """Drop datasets from all three tables. Unknown names are ignored."""
        for table in (self.counts, self.accepted, self.quarantine):
            table.drop(datasets)

    def verdicts(self) -> DataFrame:
        """Return each loaded record's validation status and errors from the accepted and quarantine tables."""
        accepted_df = self.accepted.read().selectExpr(
            "record_id", "dataset", "true AS accepted", "'' AS faults"
        )
        return accepted_df.union(
            self.quarantine.read().selectExpr("record_id", "dataset", "false", "faults")
        )


def game_sites(pgn_df: DataFrame) -> DataFrame:
    """Extract ``dataset`` and the Site tag, which identifies a game, from each PGN record."""
    return extract_tags(pgn_df, ["Site"], keep=["dataset"])


def count_duplicate_games(sites: DataFrame) -> DataFrame:
    """Count the games from ``game_sites`` that are duplicated across two datasets or within one.

    Avoids a self-join: games are counted by the set of datasets that contain them, and
    only those few distinct sets are exploded into dataset pairs.
    """
    counts_df = (
        sites.filter(is_known(col("site_tag"))).groupBy("site_tag", "dataset").count()
    )
    datasets_per_game = counts_df.groupBy("site_tag").agg(
        expr(
            "sort_array(collect_list(struct(dataset, count > 1 AS repeated))) AS holders"
        )
    )
    overlap_counts = (
        datasets_per_game.filter("size(holders) > 1 OR holders[0].repeated")
        .groupBy("holders")
        .count()
    )
    return (
        overlap_counts.selectExpr(
            "count", "holders", "posexplode(holders) AS (position, a)"
        )
        .selectExpr(
            "count",
            "a",
            "explode(slice(holders, position + if(a.repeated, 1, 2), size(holders))) AS b",
        )
        .groupBy(expr("a.dataset AS dataset_a"), expr("b.dataset AS dataset_b"))
        .agg(F.sum("count").alias("shared_games"))
    )
