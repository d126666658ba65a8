"""Jobs over the run history and the landing notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import batches as B
from cardwatch.operators import runs as RU
from cardwatch.plans import common as C
from cardwatch.sources import tables


def current_model_run(spark: SparkSession, root: str) -> DataFrame:
    """The run whose model the scoring service should load."""
    return RU.current_model_run(tables.model_runs(spark, root))


CURRENT_MODEL_RUN_SQL = """
SELECT DISTINCT run_id, batch_name, started_at, valid_areaUnderPR, model_uri FROM model_runs
WHERE model_uri IS NOT NULL ORDER BY started_at DESC, run_id DESC LIMIT 1
"""


def latest_run_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: runs, failed runs, and the latest run that saved a model with its validation PR area."""
    return RU.latest_run_per_batch(tables.model_runs(spark, root))


LATEST_RUN_PER_BATCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_runs),
best AS (SELECT batch_name, run_id, valid_areaUnderPR FROM (
           SELECT *, row_number() OVER (PARTITION BY batch_name ORDER BY started_at DESC, run_id DESC) AS rn
           FROM d WHERE model_uri IS NOT NULL) WHERE rn = 1),
agg AS (SELECT batch_name, count(DISTINCT run_id) AS n_runs,
               count(DISTINCT run_id) FILTER (WHERE model_uri IS NULL) AS n_failed FROM d GROUP BY 1)
SELECT agg.batch_name, n_runs, n_failed, best.run_id AS latest_run_id,
       best.valid_areaUnderPR AS latest_valid_areaUnderPR
FROM agg LEFT JOIN best ON agg.batch_name = best.batch_name
"""


def complete_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose three files have all landed, with when they became complete."""
    return B.complete_batches(tables.batch_landings(spark, root))


_COMPLETE_SQL = """
pf AS (SELECT batch_name, file_name, min(landed_at) AS first_at, count(*) AS n FROM batch_landings
       WHERE file_name IN ('transactions.csv', 'customers.csv', 'terminals.csv') GROUP BY 1, 2),
pb AS (SELECT batch_name, max(first_at) AS completed_at, max(n) > 1 AS relanded FROM pf
       GROUP BY 1 HAVING count(*) = 3),
nb AS (SELECT batch_name, count(*) AS n_notices FROM batch_landings GROUP BY 1),
done AS (SELECT pb.batch_name, completed_at, n_notices, relanded FROM pb JOIN nb ON pb.batch_name = nb.batch_name)"""

COMPLETE_BATCHES_SQL = f"WITH {_COMPLETE_SQL}\nSELECT * FROM done"


def next_batch_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Where the weekly schedule resumes: the latest complete batch and the next start date."""
    return B.next_batch_cursor(tables.batch_landings(spark, root))


NEXT_BATCH_CURSOR_SQL = f"""
WITH {_COMPLETE_SQL},
b AS (SELECT DISTINCT batch_name, {C.batch_start_sql("batch_name")} AS start FROM batch_landings),
last AS (SELECT arg_max(batch_name, start) AS last_complete_batch, max(start) AS last_start
         FROM b WHERE batch_name IN (SELECT batch_name FROM done)),
cur AS (SELECT last_complete_batch, coalesce(last_start + 7, DATE '2018-06-17') AS next_start FROM last)
SELECT last_complete_batch, next_start,
       (SELECT count(*) FROM b WHERE batch_name NOT IN (SELECT batch_name FROM done) AND start >= next_start)
       AS pending_batches
FROM cur
"""
