"""Score a stream of prediction requests, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plyhouse.ml.model import OutcomeModel
from plyhouse.ml.scoring import PROBABILITY_COLUMNS, score_requests
from plyhouse.runtime import temporary_table
from plyhouse.sources.parts import PartedTable
from plyhouse.streaming.job import StreamingJob

_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp_ntz"
_PROBABILITY_SCHEMA = "p_black double, p_draw double, p_white double"


class PredictionJob(StreamingJob):
    """Writes predictions to ``answers`` and invalid requests, with their error, to ``rejects``.

    Retries can arrive arbitrarily late, so requests are deduplicated against the two output tables rather
    than streaming state. This also makes micro-batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, model: OutcomeModel):
        super().__init__(spark, root)
        self.model = model
        self.answers = PartedTable(
            spark, f"{self.root}/answers", f"{_REQUEST_SCHEMA}, {_PROBABILITY_SCHEMA}"
        )
        self.rejects = PartedTable(
            spark, f"{self.root}/rejects", f"{_REQUEST_SCHEMA}, error string"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the requests that are not yet in either output table.

        Files outside the batch's request ID range are skipped. The rest are semi-joined with the batch first,
        so the history is scanned but not shuffled as long as the batch is small enough to broadcast.
        """
        min_id, max_id = batch_df.agg(F.min("request_id"), F.max("request_id")).first()
        requests_df = batch_df.distinct()
        history_df = self.report().filter(col("request_id").between(min_id, max_id))
        new_df = requests_df.join(
            history_df.join(requests_df, "request_id", "left_semi"),
            "request_id",
            "left_anti",
        )
        with temporary_table(
            score_requests(new_df, self.model, keep=["request_id", "requested_at"])
        ) as results_df:
            self.answers.write(batch_id, results_df.filter("error IS NULL"))
            self.rejects.write(batch_id, results_df.filter("error IS NOT NULL"))

    def report(self) -> DataFrame:
        """Return the union of predictions and rejected requests, one row per request."""
        results_df = self.answers.read().unionByName(
            self.rejects.read(), allowMissingColumns=True
        )
        return results_df.select(
            "request_id", "requested_at", "error", *PROBABILITY_COLUMNS
        )
