"""Tracker loading from exported CSV files: fixed schema, null tokens, row order."""

import os
import tempfile

from samplefunnel.sources.tables import TRACKER_FIELDS, tracker_load


def test_csv_export_loads_with_null_tokens(spark):
    names = [n for n, _ in TRACKER_FIELDS]
    folder = tempfile.mkdtemp(prefix="tracker-csv-")
    rows = []
    for i, (status, reason) in enumerate([(" NA ", "N/A"), ("Delivered", "  keep  "),
                                          ("#N/A", "None"), ("null", "NAN")], start=1):
        values = {n: "" for n in names}
        values.update(row_ord=str(i), source_file="export_1.csv", request_id=f"R{i}",
                      quantity=str(i * 2), status=status, rto_reason=reason,
                      zone_code="ZN000001")
        rows.append(",".join(f'"{values[n]}"' for n in names))
    with open(os.path.join(folder, "export_1.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(names) + "\n" + "\n".join(rows) + "\n")
    df = tracker_load(spark, folder, fmt="csv")
    assert [f.name for f in df.schema.fields] == names
    got = {r["row_ord"]: (r["status"], r["rto_reason"], r["quantity"]) for r in df.collect()}
    assert got == {1: (None, None, 2), 2: ("Delivered", "  keep  ", 4), 3: (None, None, 6),
                   4: (None, "NAN", 8)}
