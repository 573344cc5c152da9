"""What became of documents that were sent to the sink, from the sink's recorded answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.operators.accounting import CLOSING_STATUSES

STORED = 204


def run_closings(answers: DataFrame) -> DataFrame:
    """When the sink closed each run: its first answer that says so (``harvest_key, closed_at``)."""
    return answers.where(F.col("status").isin(*CLOSING_STATUSES)).groupBy("harvest_key").agg(
        F.min("received_at").alias("closed_at"))


def settle_deliveries(documents: DataFrame, answers: DataFrame) -> DataFrame:
    """One outcome for each document (``sink_id, harvest_key``) that was to be sent.

    ``answers`` has ``harvest_key, sink_id, status, received_at``. A closing
    answer closes the run for all of its documents, whichever task sent them,
    so only answers received before the closing count, and the closing answers
    themselves:

    * ``succeeded``: an answer says that the document is stored; a failed resend takes nothing back;
    * ``skipped``: the run was closed before the document was stored or refused, so it must be sent in
      another run; answers after the closing are only counted as ``late``;
    * ``sink_error``: the sink refused it, or never answered although the run stayed open.

    ``http_status`` and ``answered_at`` are those of the deciding answer: the
    first that stored the document, else the last one that counts.
    """
    closings = run_closings(answers)
    timed = answers.join(closings, "harvest_key", "left")
    counts = F.col("closed_at").isNull() | (F.col("received_at") <= F.col("closed_at"))
    stored, closing = F.col("status") == STORED, F.col("status").isin(*CLOSING_STATUSES)
    answer = F.struct("received_at", "status")
    per_document = timed.groupBy("harvest_key", "sink_id").agg(
        F.min(F.when(counts & stored, answer)).alias("stored"),
        F.max(F.when(counts & ~stored, answer)).alias("refused"),
        F.bool_or(counts & ~stored & ~closing).alias("failed"),
        F.count_if(counts).alias("answers"), F.count_if(~counts).alias("late"))
    told = (documents.select("sink_id", "harvest_key").join(closings, "harvest_key", "left")
            .join(per_document, ["harvest_key", "sink_id"], "left"))
    outcome = (F.when(F.col("stored").isNotNull(), "succeeded").when(F.col("failed"), "sink_error")
               .when(F.col("closed_at").isNotNull(), "skipped").otherwise("sink_error"))
    decided = F.coalesce("stored", "refused")
    return told.select(
        "sink_id", "harvest_key", outcome.alias("outcome"), decided["status"].alias("http_status"),
        decided["received_at"].alias("answered_at"), F.coalesce("answers", F.lit(0)).cast("long").alias("answers"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"))


# DuckDB statement over the landed tables: the outcome of each catalogue document.
SETTLE_DELIVERIES_SQL = """
WITH c AS (SELECT harvest_key, min(received_at) AS closed_at FROM sink_responses
           WHERE status IN (480, 481) GROUP BY harvest_key),
a AS (SELECT r.*, closed_at IS NULL OR received_at <= closed_at AS counts
      FROM sink_responses r LEFT JOIN c USING (harvest_key)),
best AS (SELECT harvest_key, sink_id, status, received_at FROM a WHERE counts
         QUALIFY row_number() OVER (PARTITION BY harvest_key, sink_id ORDER BY status = 204 DESC,
             CASE WHEN status = 204 THEN epoch_us(received_at) ELSE -epoch_us(received_at) END, status DESC) = 1),
n AS (SELECT harvest_key, sink_id, count(*) FILTER (WHERE counts) AS answers, count(*) FILTER (WHERE NOT counts) AS late,
             bool_or(counts AND status NOT IN (204, 480, 481)) AS failed
      FROM a GROUP BY harvest_key, sink_id)
SELECT k.sink_id, k.harvest_key,
       CASE WHEN b.status = 204 THEN 'succeeded' WHEN n.failed THEN 'sink_error'
            WHEN c.closed_at IS NOT NULL THEN 'skipped' ELSE 'sink_error' END AS outcome,
       b.status AS http_status, b.received_at AS answered_at, coalesce(n.answers, 0) AS answers, coalesce(n.late, 0) AS late
FROM catalog k LEFT JOIN c USING (harvest_key) LEFT JOIN best b USING (harvest_key, sink_id) LEFT JOIN n USING (harvest_key, sink_id)"""
