"""Whom to contact first, and what that reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.features import present
from leadlens.functions.ordered import in_ranges, running_totals
from leadlens.schema import LABEL


def call_lists(view: DataFrame) -> DataFrame:
    """All open leads of every sales rep, the most promising first.

    A lead is open if none of its rows has converted.  Lists are numbered in
    ranges of their order, so a rep with very many leads keeps several tasks busy.
    """
    won = view.where(F.col(LABEL) == 1).select("lead_id").distinct()
    deal = F.when(present("deal_value_usd"), F.col("deal_value_usd"))
    leads = (
        view.where(F.col("sales_rep_id").isNotNull())
        .join(won, "lead_id", "left_anti")
        .groupBy("sales_rep_id", "lead_id")
        .agg(F.max("lead_score").alias("lead_score"), F.max("lead_category").alias("lead_category"), F.max(deal).alias("deal_value_usd"))
    )
    order = F.struct((-F.col("lead_score")).alias("score"), F.col("deal_value_usd").isNull().alias("unknown"), (-F.col("deal_value_usd")).alias("deal"), "lead_id")
    ranged = in_ranges(leads.withColumns({"order": order, "position": F.lit(1)}), "order", ["sales_rep_id"])
    numbered = running_totals(ranged, "order", ["position"], ["sales_rep_id"])
    return numbered.select("sales_rep_id", F.col("cum_position").cast("bigint").alias("position"), "lead_id", "lead_score", "lead_category", "deal_value_usd")


def contact_gains(leads: DataFrame, current: DataFrame) -> DataFrame:
    """Share of conversions and won deal value reached by contacting the best-scored percents of scored leads.

    Leads that tie at the lowest contacted score count in proportion.
    """
    won = F.col(LABEL) == 1
    value = F.when(won & present("deal_value_usd"), F.col("deal_value_usd"))
    per_lead = leads.groupBy("lead_id").agg(F.max(F.when(won, 1).otherwise(0)).alias("label"), F.coalesce(F.max(value), F.lit(0.0)).alias("value"))
    scored = per_lead.join(current.select("lead_id", "lead_score"), "lead_id")
    ties = scored.groupBy("lead_score").agg(F.count(F.lit(1)).alias("leads"), F.sum("label").alias("label"), F.sum("value").alias("value"))
    ranged = in_ranges(ties.withColumn("order", -F.col("lead_score")), "order")
    summed = running_totals(ranged, "order", ["leads", "label", "value"])
    total = ranged.agg(*[F.sum(c).alias(f"all_{c}") for c in ("leads", "label", "value")])
    # One row of totals.
    rows = summed.join(F.broadcast(total)).withColumn("before", F.col("cum_leads") - F.col("leads"))
    # Whole numbers: ceil(percent x N / 100).
    cut = F.transform(F.sequence(F.lit(1), F.lit(100)), lambda p: F.struct(p.alias("percent"), F.floor((p * F.col("all_leads") + 99) / 100).alias("contacted")))
    here = F.filter(cut, lambda c: (c.contacted > F.col("before")) & (c.contacted <= F.col("cum_leads")))
    found = rows.select("*", F.inline(here)).withColumn("part", (F.col("contacted") - F.col("before")) / F.col("leads"))
    reached = {c: F.col(f"cum_{c}") - F.col(c) + F.col("part") * F.col(c) for c in ("label", "value")}
    found = found.withColumns({f"reached_{c}": x.cast("double") for c, x in reached.items()})
    share = {c: F.when(F.col(f"all_{c}") != 0, F.col(f"reached_{c}") / F.col(f"all_{c}")) for c in ("label", "value")}
    return found.select(
        "percent",
        F.col("contacted").cast("bigint").alias("contacted"),
        F.col("lead_score").alias("min_score"),
        F.col("reached_label").alias("conversions"),
        F.col("reached_value").alias("won_value"),
        share["label"].alias("conversion_share"),
        share["value"].alias("value_share"),
        (share["label"] * F.col("all_leads") / F.col("contacted")).alias("lift"),
    )
