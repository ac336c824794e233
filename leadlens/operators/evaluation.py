"""Evaluation of scores against outcomes: counts, metrics, ROC and AUC.

Every operator takes a table of ``label`` (0/1), ``score`` and ``predicted``
pairs, so the same code grades stored scores, holdout predictions and
candidate models.  ROC and exact AUC work on the table of distinct scores
with bucketed running totals; no step orders all rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.features import present
from leadlens.functions.ordered import BUCKET, exact_quantiles, in_ranges, running_totals
from leadlens.functions.rules import predicted_class
from leadlens.operators.runs import candidate_rank
from leadlens.schema import TIERS


def _counts(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    y, p = F.col("label"), F.col("predicted")
    aggs = [
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    ]
    return pairs.groupBy(*group_cols).agg(*aggs) if group_cols else pairs.agg(*aggs)


def _ratio(num, den):
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def _metric_columns(prefix: str = "") -> dict:
    tp, fp, tn, fn = (F.col(prefix + c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return {
        "n": (tp + fp + tn + fn).cast("bigint"),
        "accuracy": _ratio(tp + tn, n),
        "precision": precision,
        "recall": recall,
        "f1": _ratio(2 * precision * recall, precision + recall),
    }


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Four rows (actual, predicted, n); absent cells count 0."""
    c = _counts(pairs)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return c.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(k).alias("n"))
                    for a, p, k in cells
                ]
            )
        )
    )


def binary_metrics(pairs: DataFrame) -> DataFrame:
    """n, accuracy, and precision, recall, F1 of class 1 (0 on zero denominators)."""
    m = _metric_columns()
    return _counts(pairs).select(*[v.alias(k) for k, v in m.items()])


def classification_report(pairs: DataFrame, places: int = 4) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted rows."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = _ratio(2 * p0 * r0, p0 + r0), _ratio(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, tp + fn
    acc = _ratio(tp + tn, n)

    def w(a, b):
        return _ratio(a * s0 + b * s1, n)

    def row(label, p, r, f, s):
        rnd = lambda c: F.round(c, places) if c is not None else F.lit(None).cast("double")
        return F.struct(
            F.lit(label).alias("label"),
            rnd(p).alias("precision"),
            rnd(r).alias("recall"),
            rnd(f).alias("f1"),
            s.cast("bigint").alias("support"),
        )

    rows = [
        row("Not Converted", p0, r0, f0, s0),
        row("Converted", p1, r1, f1, s1),
        row("accuracy", None, None, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), n),
    ]
    return _counts(pairs).select(F.inline(F.array(*rows)))


def score_groups(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct scores with positive/negative counts and ascending running totals.

    Adds ``pos, neg, cum_pos, cum_neg`` (inclusive, ascending by score).
    """
    g = pairs.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    return running_totals(in_ranges(g, "score", group_cols), ["score"], ["pos", "neg"], group_cols)


def roc_auc(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact AUC: positive above negative counts 1, ties 1/2; null with one class."""
    g = score_groups(pairs, group_cols)
    below = (F.col("cum_neg") - F.col("neg")).cast("double")
    credit = F.col("pos").cast("double") * (below + 0.5 * F.col("neg").cast("double"))
    aggs = [
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(credit).alias("__credit"),
    ]
    agg = g.groupBy(*group_cols).agg(*aggs) if group_cols else g.agg(*aggs)
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    auc = F.when(both, F.col("__credit") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    out = agg.select(*group_cols, F.coalesce("n_pos", F.lit(0).cast("bigint")).alias("n_pos"),
                     F.coalesce("n_neg", F.lit(0).cast("bigint")).alias("n_neg"), auc.alias("auc"))
    return out


def approx_roc_auc(pairs: DataFrame, n_bins: int = 2000, accuracy: int = 10000) -> DataFrame:
    """AUC from a histogram of scores cut at approximate quantiles.

    Only pairs that share a bin and differ in score are mis-credited (as
    ties), so the error is at most half the largest bin's share of one
    class, which is at most (1/n_bins + 1/accuracy) * (P + N) / max(P, N)
    <= 2 * 6e-4.  Half of that, 6e-4, is inside the 0.002 budget for any
    class balance.  The work is one sketch pass and one aggregation to
    ``n_bins`` rows; no sort of the rows.
    """
    probs = [i / n_bins for i in range(1, n_bins)]
    row = pairs.agg(F.percentile_approx("score", probs, accuracy).alias("b")).first()
    # Each edge value gets a bin of its own, [v, next double), so a value
    # repeated across many quantiles forms exact ties only.
    cuts = set(row["b"] or [])
    edges = sorted(cuts | {math.nextafter(v, math.inf) for v in cuts})
    splits = [float("-inf")] + edges + [float("inf")]
    binned = Bucketizer(splits=splits, inputCol="score", outputCol="__bin", handleInvalid="keep").transform(pairs)
    hist = binned.groupBy("__bin").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    # The histogram has at most n_bins rows, so one ordered window is bounded.
    w = Window.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0)).cast("double")
    credit = F.col("pos").cast("double") * (below + 0.5 * F.col("neg").cast("double"))
    agg = hist.select("pos", "neg", credit.alias("c")).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum("c").alias("__c"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        "n_pos", "n_neg", F.when(both, F.col("__c") / (F.col("n_pos") * F.col("n_neg")).cast("double")).alias("auc")
    )


def _previous_in_order(g: DataFrame, group_cols: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` at the next lower score, bucket-aware."""
    group_cols = list(group_cols)
    inside = Window.partitionBy(*group_cols, BUCKET).orderBy("score")
    lagged = g.withColumns({f"prev_{c}": F.lag(c).over(inside) for c in cols})
    last = g.groupBy(*group_cols, BUCKET).agg(F.max_by(F.struct(*cols), F.col("score")).alias("__last"))
    # One row per (group, bucket): a bounded table, ordered per group.
    prior = Window.partitionBy(*group_cols).orderBy(BUCKET)
    carry = last.select(*group_cols, BUCKET, F.lag("__last").over(prior).alias("__carry"))
    joined = lagged.join(F.broadcast(carry), [*group_cols, BUCKET])
    first = F.row_number().over(inside) == 1
    return joined.withColumns(
        {f"prev_{c}": F.when(first, F.col(f"__carry.{c}")).otherwise(F.col(f"prev_{c}")) for c in cols}
    ).drop("__carry")


def roc_curve(pairs: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """ROC points from (0, 0) through every distinct score, descending.

    An interior point is kept only where the curve bends: the second
    difference of the cumulative FP or TP count is non-zero, i.e. its
    score's (pos, neg) counts differ from those of the next lower score.
    """
    g = pairs.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    g = _previous_in_order(in_ranges(g, "score"), [], ["pos", "neg"])
    lowest = F.col("prev_pos").isNull()
    bend = (F.col("prev_pos") != F.col("pos")) | (F.col("prev_neg") != F.col("neg"))
    keep = (lowest | bend) if drop_intermediate else F.lit(True)
    g = g.withColumn("kept", F.when(keep, 1).otherwise(0))
    r = running_totals(g, ["score"], ["pos", "neg", "kept"])
    totals = g.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("kept").alias("K")).first()
    P, N, K = totals["P"] or 0, totals["N"] or 0, totals["K"] or 0
    spark = pairs.sparkSession
    schema = "point int, threshold double, fpr double, tpr double"
    if P == 0 or N == 0:
        return spark.createDataFrame([], schema)
    fp_ge = F.lit(N) - (F.col("cum_neg") - F.col("neg"))
    tp_ge = F.lit(P) - (F.col("cum_pos") - F.col("pos"))
    points = r.where(F.col("kept") == 1).select(
        (F.lit(K) - F.col("cum_kept") + 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (fp_ge / F.lit(float(N))).alias("fpr"),
        (tp_ge / F.lit(float(P))).alias("tpr"),
    )
    start = spark.range(1).select(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return start.unionByName(points)


def score_calibration(pairs: DataFrame, bands: int = 10) -> DataFrame:
    """Pairs per score band b/10 <= s < (b+1)/10 (1.0 in the top band), empty bands kept."""
    s = F.col("score")
    inside = pairs.where((s >= 0) & (s <= 1))
    band = F.least(F.floor(s * bands), F.lit(bands - 1)).cast("int")
    per = inside.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("conversion_rate")
    )
    all_bands = pairs.sparkSession.range(bands).select(F.col("id").cast("int").alias("band"))
    return all_bands.join(F.broadcast(per), "band", "left").select(
        "band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_score", "conversion_rate"
    )


def score_stats(scored_rows: DataFrame) -> DataFrame:
    """n, mean, exact median, min and max of ``lead_score``; n = 0 and nulls if empty."""
    long = scored_rows.select(F.lit("lead_score").alias("column_name"), F.col("lead_score").alias("value"))
    med = exact_quantiles(long, [0.5]).first()  # one row: a scalar for the projection
    median = F.lit(None if med is None else med["q0"]).cast("double")
    return scored_rows.agg(
        F.count("lead_score").alias("n"),
        F.avg("lead_score").alias("mean"),
        F.min("lead_score").alias("min"),
        F.max("lead_score").alias("max"),
    ).select("n", "mean", median.alias("median"), "min", "max")


def score_histogram(scored_rows: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max] with the last bin closed; empty bins kept."""
    spark = scored_rows.sparkSession
    lim = scored_rows.agg(F.min("lead_score").alias("lo"), F.max("lead_score").alias("hi")).first()
    if lim["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = float(lim["lo"]), float(lim["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    # The quotient can round to the wrong side of an edge: compare with the edges themselves.
    near = F.floor((F.col("lead_score") - F.lit(lo)) / F.lit(w))
    near = near - (F.col("lead_score") < F.lit(lo) + near * F.lit(w)).cast("int") + (F.col("lead_score") >= F.lit(lo) + (near + 1) * F.lit(w)).cast("int")
    b = F.least(near, F.lit(bins - 1)).cast("int")
    per = scored_rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(F.broadcast(per), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def tier_distribution(view: DataFrame) -> DataFrame:
    """Count and share per tier, Low to High, empty tiers shown as 0."""
    counts = view.agg(
        F.count(F.lit(1)).alias("__all"), *[F.count_if(F.col("lead_category") == t).alias(f"t{i}") for i, t in enumerate(TIERS)]
    )
    rows = [
        F.struct(
            F.lit(i + 1).alias("tier_order"),
            F.lit(t).alias("lead_category"),
            F.col(f"t{i}").alias("n"),
            _ratio(F.col(f"t{i}") * 100.0, F.col("__all")).alias("share_pct"),
        )
        for i, t in enumerate(TIERS)
    ]
    return counts.select(F.inline(F.array(*rows)))


def dashboard_kpis(view: DataFrame) -> DataFrame:
    """Six headline KPIs, rounded to 2 places; zeros on an empty view."""
    k = view.agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.avg("converted").alias("c"),
        F.avg(F.when(F.col("lead_category") == TIERS[2], 1.0).otherwise(0.0)).alias("h"),
        F.avg("lead_score").alias("s"),
        F.sum("deal_value_usd").alias("d"),
        F.sum(F.col("deal_value_usd") * F.col("lead_score")).alias("p"),
    )
    z = lambda c: F.round(F.coalesce(c, F.lit(0.0)), 2)
    return k.select(
        "total_leads",
        z(F.col("c") * 100).alias("conversion_rate"),
        z(F.col("h") * 100).alias("high_priority_pct"),
        z(F.col("s") * 100).alias("avg_lead_score"),
        z(F.col("d")).alias("total_deal_value"),
        z(F.col("p")).alias("projected_deal_value"),
    )


def run_pairs(leads_labels: DataFrame, scores: DataFrame) -> DataFrame:
    """Per run and lead: the run's newest numeric score (ties to the greater) and label."""
    best = (
        scores.where(present("lead_score"))
        .groupBy("run_id", "lead_id")
        .agg(F.max(F.struct("scored_at", "lead_score")).alias("__w"))
        .select("run_id", "lead_id", F.col("__w.lead_score").alias("score"))
    )
    return best.join(leads_labels, "lead_id").withColumn("predicted", predicted_class("score"))


def evaluate_runs(pairs: DataFrame, run_models: DataFrame) -> DataFrame:
    """Five metrics per run and rank by ROC-AUC descending, ties by run id."""
    m = _counts(pairs, ["run_id"]).select("run_id", *[v.alias(k) for k, v in _metric_columns().items()])
    auc = roc_auc(pairs, ["run_id"]).select("run_id", F.col("auc").alias("roc_auc"))
    rank = Window.orderBy(F.desc_nulls_last("roc_auc"), F.asc("run_id"))
    # One row per run: the ranking window is over a bounded table.
    return (
        m.join(auc, "run_id", "left")
        .join(run_models, "run_id", "left")
        .withColumn("rank", F.row_number().over(rank))
        .select("run_id", "model_name", "n", "accuracy", "precision", "recall", "f1", "roc_auc", "rank")
    )


def leaderboard(preds: DataFrame, model_col: str = "model") -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC-AUC per model, ROC-AUC first."""
    m = _counts(preds, [model_col]).select(model_col, *[v.alias(k) for k, v in _metric_columns().items()])
    auc = roc_auc(preds, [model_col]).select(model_col, F.col("auc").alias("roc_auc"))
    return (
        m.join(auc, model_col, "left")
        .select(
            F.col(model_col).alias("model"),
            "accuracy",
            "precision",
            "recall",
            F.col("f1").alias("f1_score"),
            "roc_auc",
        )
        .orderBy(F.desc_nulls_last("roc_auc"), candidate_rank(), F.asc("model"))
    )
