"""Propensity matching as Spark jobs.

Greedy matching without replacement is one sequential pass per block: a
segment (stratified matching), a country (exclusive matching), the whole table,
or a hash shard of user ids inside a segment (sharded matching). The passes
run over slabs of the score axis (`incrementum.operators.slab_match`), which
give the same pairs while no task ever holds a whole large block.

Only ids and scores cross into Python. Pairs are materialised once (a reliable
checkpoint) so that every later step reads them instead of re-running the
matcher.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incrementum.config import DEFAULT, SEGMENT, Study
from incrementum.functions import ratio
from incrementum.operators.greedy_match import window_greedy
from incrementum.operators.joins import bounded_broadcast
from incrementum.operators.slab_match import match_in_slabs
from incrementum.plans.cohorts import PSM_DATASET_CTE
from incrementum.session import ensure_checkpoint_dir

SEG = list(SEGMENT)
ROW_KEY = ["user_id", *SEG]
SLAB_ROWS = 500_000

PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("treated_user_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("audience_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("control_user_id", T.LongType()),
        T.StructField("treated_ps", T.DoubleType()),
        T.StructField("control_ps", T.DoubleType()),
        T.StructField("ps_distance", T.DoubleType()),
    ]
)
PAIR_COLUMNS = [f.name for f in PAIRS_SCHEMA.fields]


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and continue from the stored rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fixed_score(prior: str | Column = "n_prior_purchases", days: str | Column = "days_since_last_visit") -> Column:
    """A deterministic stand-in score on the logit scale: (prior * 64 + days) / 256, NULLs as 0.

    Exact in floating point and full of ties, it lets matching be checked
    without solver noise.
    """
    p = F.col(prior) if isinstance(prior, str) else prior
    d = F.col(days) if isinstance(days, str) else days
    return (F.coalesce(p, F.lit(0)) * F.lit(64) + F.coalesce(d, F.lit(0))).cast("double") / F.lit(256.0)


def scored_rows(psm: DataFrame, score: Column | None = None) -> DataFrame:
    """Key, arm and score of each modelling row; only these columns go on to matching."""
    s = fixed_score() if score is None else score
    return psm.select(*ROW_KEY, F.col("treatment").cast("int").alias("treatment"), s.alias("score"))


# Blocking -------------------------------------------------------------------------


def _match_blocks(treated: DataFrame, controls: DataFrame, blocks: Sequence[str], caliper: float, slab_rows: int) -> DataFrame:
    """Greedy pairs inside every block, in tasks that hold about `slab_rows` rows each.

    `treated` has `user_id`, the segment columns, `score` and the block columns; `controls` has `control_user_id`,
    `score` and the block columns. Treated rows are taken in ascending (user_id, channel, audience_type, country)
    order, NULLs first.
    """
    found = match_in_slabs(treated, controls, blocks, ROW_KEY, caliper, slab_rows, materialize)
    return found.select(
        F.col("user_id").alias("treated_user_id"),
        *SEG,
        "control_user_id",
        F.col("score").alias("treated_ps"),
        F.col("control_score").alias("control_ps"),
        F.abs(F.col("score") - F.col("control_score")).alias("ps_distance"),
    )


def _arms(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    treated = scored.where(F.col("treatment") == 1).select(*ROW_KEY, "score")
    controls = scored.where(F.col("treatment") == 0).select(
        F.col("user_id").alias("control_user_id"), F.col("country").alias("control_country"), "score"
    )
    return treated, controls


def eligible_segments(scored: DataFrame, study: Study = DEFAULT, min_per_arm: int | None = None) -> DataFrame:
    """Per segment with treated rows: treated count, control candidates in its country, and eligibility."""
    k = study.min_per_arm if min_per_arm is None else min_per_arm
    treated, controls = _arms(scored)
    n_t = treated.groupBy(*SEG).agg(F.count("*").alias("n_treated"))
    n_c = controls.groupBy(F.col("control_country").alias("country")).agg(F.count("*").alias("n_controls"))
    seg = n_t.join(n_c, "country", "left").withColumn("n_controls", F.coalesce("n_controls", F.lit(0)))
    return seg.withColumn("eligible", (F.col("n_treated") >= k) & (F.col("n_controls") >= k))


def stratified_match(
    scored: DataFrame,
    study: Study = DEFAULT,
    min_per_arm: int | None = None,
    shards: int | None = None,
    slab_rows: int = SLAB_ROWS,
) -> DataFrame:
    """Greedy caliper matching inside each segment.

    A segment's candidates are the controls of its country (NULL matches
    nothing); a control is used at most once per segment but may pair in
    other segments. Segments with fewer than `min_per_arm` rows in either arm
    are skipped. With `shards=k` each segment is further split by
    pmod(user_id, k) on both sides (eligibility is still judged on the whole
    segment), so pairs stay within a shard; the result then carries a `shard`
    column.
    """
    treated, controls = _arms(scored)
    seg = eligible_segments(scored, study, min_per_arm).where("eligible").select(*SEG)
    # One row per eligible segment: bounded by channels x audiences x markets, and checked.
    seg = bounded_broadcast(seg)
    t = treated.join(seg, SEG, "left_semi")
    seg_by_country = seg.select(*[F.col(x).alias(f"_seg_{x}") for x in SEG])
    c = controls.join(seg_by_country, F.col("control_country") == F.col("_seg_country"), "inner").select(
        *[F.col(f"_seg_{x}").alias(x) for x in SEG], "control_user_id", "score"
    )
    blocks = [f"_blk_{x}" for x in SEG]
    t = t.select("*", *[F.col(x).alias(bx) for x, bx in zip(SEG, blocks)])
    c = c.select("control_user_id", "score", *[F.col(x).alias(bx) for x, bx in zip(SEG, blocks)])
    if shards:
        t = t.withColumn("_shard", F.pmod(F.col("user_id"), F.lit(shards)).cast("int"))
        c = c.withColumn("_shard", F.pmod(F.col("control_user_id"), F.lit(shards)).cast("int"))
        blocks = [*blocks, "_shard"]
    pairs = _match_blocks(t, c, blocks, study.caliper, slab_rows)
    if shards:
        pairs = pairs.withColumn("shard", F.pmod(F.col("treated_user_id"), F.lit(shards)).cast("int"))
    return pairs


def exclusive_match(scored: DataFrame, study: Study = DEFAULT, min_per_arm: int | None = None, slab_rows: int = SLAB_ROWS) -> DataFrame:
    """Greedy caliper matching per country; every control is used at most once overall.

    All treated rows of a country, whatever their segment, compete for that
    country's controls. Countries with fewer than `min_per_arm` rows in either
    arm are skipped. Pairs carry the treated row's segment.
    """
    k = study.min_per_arm if min_per_arm is None else min_per_arm
    treated, controls = _arms(scored)
    n_t = treated.groupBy("country").agg(F.count("*").alias("n_t"))
    n_c = controls.groupBy(F.col("control_country").alias("country")).agg(F.count("*").alias("n_c"))
    ok = bounded_broadcast(n_t.join(n_c, "country").where((F.col("n_t") >= k) & (F.col("n_c") >= k)).select("country"))
    t = treated.join(ok, "country", "left_semi").withColumn("_blk_country", F.col("country"))
    ok_country = ok.select(F.col("country").alias("_ok_country"))
    c = controls.join(ok_country, F.col("control_country") == F.col("_ok_country"), "left_semi").select(
        "control_user_id", "score", F.col("control_country").alias("_blk_country")
    )
    return _match_blocks(t, c, ["_blk_country"], study.caliper, slab_rows)


def caliper_match(scored: DataFrame, study: Study = DEFAULT, slab_rows: int = SLAB_ROWS) -> DataFrame:
    """Greedy caliper matching of all treated rows against all controls as one block."""
    treated, controls = _arms(scored)
    t = treated.withColumn("_blk", F.lit(0))
    c = controls.select("control_user_id", "score").withColumn("_blk", F.lit(0))
    return _match_blocks(t, c, ["_blk"], study.caliper, slab_rows)


# Sampling and the demo matcher ---------------------------------------------------------


def seeded_sample(
    psm: DataFrame, study: Study = DEFAULT, n: int | None = None, seed: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Exactly min(n, rows) treated rows, chosen repeatably by seed.

    Each row's digest is the hex MD5 of user_id|channel|audience_type|country|seed
    (NULLs as empty text); the rows with the smallest digests are taken and
    numbered 1..n in digest order. The top-n is a bounded per-partition
    selection followed by one merge of at most n rows per partition.
    """
    n = study.sample_n if n is None else n
    seed = study.sample_seed if seed is None else seed
    text = F.concat_ws(
        "|",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ROW_KEY],
        F.lit(str(seed)),
    )
    digest = psm.where(F.col("treatment") == 1).select(*ROW_KEY, F.md5(text).alias("digest"), *keep)
    top = digest.orderBy("digest", *ROW_KEY).limit(n)
    # At most n rows remain, so numbering them in one window is bounded.
    ranked = top.withColumn("sample_rank", F.row_number().over(Window.orderBy("digest", *ROW_KEY)).cast("long"))
    return ranked.select(*ROW_KEY, "digest", "sample_rank", *keep)


def _rank_positions(sample: DataFrame, controls: DataFrame, partitions: int) -> tuple[DataFrame, DataFrame, int]:
    """Global sorted positions of controls and, for sampled rows, j = controls with a lower score.

    Both arms are range-partitioned on (score, arm, id) and sorted; one pass
    per partition counts controls, and per-partition totals (one row per
    partition) turn local counts into global positions.
    """
    u = sample.select(
        F.lit(0).alias("_kind"), "score", "user_id", *SEG, "sample_rank"
    ).unionByName(
        controls.select(
            F.lit(1).alias("_kind"),
            "score",
            F.col("control_user_id").alias("user_id"),
            *[F.lit(None).cast("string").alias(x) for x in SEG],
            F.lit(None).cast("long").alias("sample_rank"),
        )
    )
    ordered = u.repartitionByRange(partitions, "score", "_kind", "user_id").sortWithinPartitions("score", "_kind", "user_id")
    out_schema = T.StructType(
        [*ordered.schema.fields, T.StructField("_pid", T.IntegerType()), T.StructField("_before", T.LongType())]
    )

    def local_counts(batches):
        pid = TaskContext.get().partitionId()
        seen = 0
        for pdf in batches:
            is_c = (pdf["_kind"] == 1).to_numpy()
            before = seen + np.cumsum(is_c) - is_c
            seen += int(is_c.sum())
            yield pdf.assign(_pid=pid, _before=before.astype("int64"))

    local = materialize(ordered.mapInPandas(local_counts, out_schema))
    per_part = local.groupBy("_pid").agg(F.count_if(F.col("_kind") == 1).alias("_n")).collect()
    offsets, run = [], 0
    for r in sorted(per_part, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], run))
        run += r["_n"]
    spark = sample.sparkSession
    off = F.broadcast(spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long"))
    placed = local.join(off, "_pid").withColumn("_pos", F.col("_offset") + F.col("_before"))
    return placed, off, run


def windowed_match(scored: DataFrame, study: Study = DEFAULT, partitions: int | None = None) -> DataFrame:
    """The demo matcher: sampled treated rows pick among seven neighbours in sorted score order.

    Controls are numbered 0..C-1 by (score, user_id). A sampled row with j
    controls strictly below its score sees positions j-r .. j+r; in sample
    order it takes the unused one with the smallest gap (ties to the lowest
    position) within the caliper. Only the sampled rows and at most 2r+1
    candidates each reach the single sequential task, so its size is bounded
    by the sample, whatever the number of controls.
    """
    r = study.windowed_radius
    _, controls = _arms(scored)
    s = seeded_sample(scored, study, keep=("score",))
    parts = partitions or max(1, scored.sparkSession.sparkContext.defaultParallelism)
    placed, _, n_controls = _rank_positions(s, controls, parts)
    ctrl = placed.where(F.col("_kind") == 1).select(
        F.col("_pos").alias("cand_pos"), F.col("user_id").alias("control_user_id"), F.col("score").alias("control_score")
    )
    rows = placed.where(F.col("_kind") == 0).select(*ROW_KEY, "score", "sample_rank", F.col("_pos").alias("j"))
    cands = (
        rows.withColumn("cand_pos", F.explode(F.sequence(F.col("j") - F.lit(r), F.col("j") + F.lit(r))))
        .where((F.col("cand_pos") >= 0) & (F.col("cand_pos") < F.lit(n_controls)))
        .join(ctrl, "cand_pos", "inner")
    )
    schema = T.StructType([*PAIRS_SCHEMA.fields, T.StructField("sample_rank", T.LongType())])
    caliper = study.windowed_caliper

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["sample_rank", "cand_pos"]).reset_index(drop=True)
        groups = list(pdf.groupby("sample_rank", sort=True))
        firsts = [g.iloc[0] for _, g in groups]
        pairs = window_greedy(
            np.array([f["j"] for f in firsts]),
            np.array([f["score"] for f in firsts], dtype=np.float64),
            [g["cand_pos"].to_numpy() for _, g in groups],
            [g["control_score"].to_numpy(dtype=np.float64) for _, g in groups],
            caliper,
        )
        out = []
        for i, pos in pairs:
            g = groups[i][1]
            c = g[g["cand_pos"] == pos].iloc[0]
            t = firsts[i]
            out.append(
                (
                    int(t["user_id"]),
                    t["channel"],
                    t["audience_type"],
                    t["country"],
                    int(c["control_user_id"]),
                    float(t["score"]),
                    float(c["control_score"]),
                    abs(float(t["score"]) - float(c["control_score"])),
                    int(t["sample_rank"]),
                )
            )
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    # One group: its size is bounded by the sample (at most 2r + 1 candidates per row).
    return cands.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(run, schema)


# Match summaries and the pair table -------------------------------------------------


def match_rates(scored: DataFrame, pairs: DataFrame, study: Study = DEFAULT, min_per_arm: int | None = None) -> DataFrame:
    """Treated rows, pairs and matched share per segment, plus an overall row with NULL segment."""
    seg = eligible_segments(scored, study, min_per_arm)
    n_pairs = pairs.groupBy(*SEG).agg(F.count("*").alias("matched_pairs"))
    per_seg = seg.join(n_pairs, SEG, "left").select(
        F.lit("segment").alias("scope"),
        *SEG,
        F.col("n_treated").cast("long"),
        F.coalesce(F.col("matched_pairs"), F.lit(0)).cast("long").alias("matched_pairs"),
        (~F.col("eligible")).alias("skipped"),
    )
    overall = per_seg.agg(
        F.sum("n_treated").cast("long").alias("n_treated"), F.sum("matched_pairs").cast("long").alias("matched_pairs")
    ).select(
        F.lit("overall").alias("scope"),
        *[F.lit(None).cast("string").alias(x) for x in SEG],
        "n_treated",
        "matched_pairs",
        F.lit(False).alias("skipped"),
    )
    both = per_seg.unionByName(overall)
    return both.select(
        "scope", *SEG, "n_treated", "matched_pairs", ratio("matched_pairs", "n_treated").alias("match_rate"), "skipped"
    )


def matched_pairs(pairs: DataFrame, psm: DataFrame) -> DataFrame:
    """The pair table with both outcomes and their difference (-1, 0 or 1)."""
    t_out = psm.where(F.col("treatment") == 1).select(
        F.col("user_id").alias("treated_user_id"), *SEG, F.col("converted").alias("treated_converted")
    )
    c_out = psm.where(F.col("treatment") == 0).select(
        F.col("user_id").alias("control_user_id"), F.col("converted").alias("control_converted")
    )
    joined = pairs.join(t_out, ["treated_user_id", *SEG], "inner").join(c_out, "control_user_id", "inner")
    return joined.select(
        "treated_user_id",
        "control_user_id",
        *SEG,
        F.col("treated_converted").cast("int"),
        F.col("control_converted").cast("int"),
        (F.col("treated_converted") - F.col("control_converted")).cast("int").alias("incremental"),
    )


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs, default parameters; the tests
# run it on DuckDB and compare rows with the jobs above.

SEEDED_SAMPLE_SQL = f"""WITH {PSM_DATASET_CTE.strip()}, d AS (
    SELECT user_id, channel, audience_type, country,
           md5(COALESCE(CAST(user_id AS VARCHAR), '') || '|' || COALESCE(channel, '') || '|' ||
               COALESCE(audience_type, '') || '|' || COALESCE(country, '') || '|42') AS digest
    FROM psm WHERE treatment = 1
)
SELECT user_id, channel, audience_type, country, digest,
       ROW_NUMBER() OVER (ORDER BY digest, user_id, channel, audience_type, country) AS sample_rank
FROM d QUALIFY sample_rank <= 2500"""
