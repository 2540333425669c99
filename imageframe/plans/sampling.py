"""Sampling jobs over the clean manifest: bootstrap batches, epoch permutations, eval batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators import sampling as S
from imageframe.plans.ingest import HELD_OUT, MANIFEST_PARSE_CTE, load_clean_manifest

SEED = 42
BATCH_SIZE = 32
#: Steps of a wide-network training run (one bootstrap batch per step).
WIDE_STEPS = 24_625
EVAL_BATCH = 8

BOOTSTRAP_BATCHES_SQL = f"""WITH {MANIFEST_PARSE_CTE},
pop AS (
  SELECT line_id, path, label,
         row_number() OVER (ORDER BY ('0x' || substr(md5('42:row:' || line_id), 1, 15))::BIGINT,
                            line_id) - 1 AS rank
  FROM clean WHERE split = 'train'
), draws AS (
  SELECT d AS draw, d // 32 AS batch_id,
         ('0x' || substr(md5('42:draw:' || d), 1, 15))::BIGINT % (SELECT count(*) FROM pop) AS rank
  FROM range(788000) t(d)
)
SELECT draw, batch_id, line_id, path, label FROM draws JOIN pop USING (rank)"""

EPOCH_SHUFFLE_BATCHES_SQL = f"""WITH {MANIFEST_PARSE_CTE},
pop AS (SELECT line_id FROM clean WHERE split = 'train'),
ranked AS (
  SELECT e.epoch, line_id,
         row_number() OVER (PARTITION BY e.epoch ORDER BY
           ('0x' || substr(md5('42:epoch:' || e.epoch || ':' || line_id), 1, 15))::BIGINT, line_id) - 1 AS rank
  FROM pop, range(5) e(epoch)
)
SELECT epoch::INTEGER AS epoch, line_id, rank // 32 AS batch_id, (rank % 32)::INTEGER AS position
FROM ranked WHERE rank < 32 * ((SELECT count(*) FROM pop) // 32)"""

SEQUENTIAL_EVAL_BATCHES_SQL = f"""WITH {MANIFEST_PARSE_CTE},
ordered AS (
  SELECT line_id, split, row_number() OVER (PARTITION BY split ORDER BY source, line_no) - 1 AS i
  FROM clean WHERE split IN ('val', 'test')
)
SELECT line_id, split, i // 8 AS batch_id, (i % 8)::INTEGER AS position FROM ordered"""



def bootstrap_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """24,625 batches of 32 draws with replacement from the clean train manifest."""
    train = load_clean_manifest(spark, data_dir).filter(F.col("split") == "train")
    drawn = S.bootstrap_draws(
        spark, train.select("line_id", "path", "label"), "line_id", WIDE_STEPS * BATCH_SIZE, SEED, BATCH_SIZE
    )
    return drawn.select("draw", "batch_id", "line_id", "path", "label")


def epoch_shuffle_batches(spark: SparkSession, data_dir: str, epochs: int = 5) -> DataFrame:
    """A fresh permutation of the train rows per epoch, cut into full batches of 32."""
    train = load_clean_manifest(spark, data_dir).filter(F.col("split") == "train").select("line_id")
    n = train.count()
    perm = S.epoch_permutations(train, "line_id", range(epochs), SEED, BATCH_SIZE, n)
    return perm.select(F.col("epoch").cast("int"), "line_id", "batch_id", "position")


def sequential_eval_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out split in consecutive batches of 8 in file order, the last batch kept short."""
    held = load_clean_manifest(spark, data_dir).filter(F.col("split").isin(*HELD_OUT))
    batched = S.sequential_batches(held, ["split"], ["source", "line_no"], EVAL_BATCH, "line_no")
    return batched.select("line_id", "split", "batch_id", "position")
