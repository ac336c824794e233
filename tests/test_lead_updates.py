"""The stored lead table brought up to date from dropped lines."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlens.operators import batches as ops
from leadlens.plans import batches
from leadlens.schema import FEATURES, LEAD_COLUMNS
from leadlens.sources import tables


def _rows(df):
    return Counter(tuple(repr(r[c]) for c in (*LEAD_COLUMNS, "change")) for r in df.collect())


def _expected(leads, accepted):
    """The updated table by a walk over all lines from the oldest to the newest."""
    updates = {}
    lines = [r for r in accepted.collect() if r["lead_id"] is not None]
    for line in sorted(lines, key=lambda r: (r["received_at"], r["file_name"].encode(), r["line_no"])):
        updates.setdefault(line["lead_id"], {}).update({c: line[c] for c in FEATURES if line[c] is not None})
    out, known = [], set()
    for lead in leads.collect():
        key = lead["lead_id"]
        known.add(key)
        out.append({**lead.asDict(), **updates.get(key, {}), "change": "updated" if key in updates else "unchanged"})
    out += [{"lead_id": key, **cells, "change": "new"} for key, cells in updates.items() if key not in known]
    return Counter(tuple(repr(r.get(c)) for c in (*LEAD_COLUMNS, "change")) for r in out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_newest_cells_win_and_a_second_run_changes_nothing(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    want = _expected(tables.leads(spark, tables_dir), ops.ingest(tables.lead_batches(spark, tables_dir)))
    assert _rows(batches.update_lead_table(spark, tables_dir)) == want
    assert _rows(batches.update_lead_table(spark, tables_dir)) == want


def test_the_first_leads_may_come_from_files(spark, odd, tmp_path):
    lines = tables.lead_batches(spark, odd)
    table = batches.update_stored_leads(spark, str(tmp_path / "leads"), tables.leads(spark, odd).limit(0), lines)
    ids = ops.ingest(lines).where(F.col("lead_id").isNotNull()).select("lead_id").distinct().count()
    assert table.count() == table.where(F.col("change") == "new").count() == ids > 0
