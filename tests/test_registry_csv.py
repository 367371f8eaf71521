"""Reading registry files: the same rows whichever columns are asked for, long records as rejects."""

import os

from cadastre.session import new_work_dir
from cadastre.sources.registry_csv import scan_registry_csv


def test_count_select_and_collect_agree(spark, tmp_path):
    os.makedirs(tmp_path / "2025-12")
    # Made-up records: a quoted separator and newline, an empty field, a short and a long record.
    records = ['"01";"a;b\nc"', '"02";""', '"03"', '"04";"x";"y"']
    (tmp_path / "2025-12" / "Cnaes.zip").write_text("\n".join(records) + "\n", encoding="latin-1")
    rows, rejects = scan_registry_csv(spark, f"{tmp_path}/*/*", "Cnaes", new_work_dir(spark, "csv-test") + "/parsed")
    assert rows.count() == 3
    assert sorted(r[0] for r in rows.select("codigo").collect()) == ["01", "02", "03"]
    assert sorted(tuple(r) for r in rows.select("row_no", "descricao").collect()) == [(1, "a;b\nc"), (2, None), (3, None)]
    assert [tuple(r) for r in rejects.select("snapshot", "source_file", "row_no", "reject_reason").collect()] == [
        ("2025-12", "Cnaes.zip", 4, "long_row")
    ]
