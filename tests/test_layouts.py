"""Files for lookups by two columns: no row is lost, and few files hold any one value."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from loanbook.plans import layouts
from loanbook.sources.book import LoanBook


def test_lookups_by_either_column_open_few_files(spark, sf_mid, tmp_path, monkeypatch):
    monkeypatch.setattr(layouts, "MANY_ROWS", 10_000)
    book = LoanBook.read(spark, sf_mid)
    costs = layouts.write_multi_lookup_tables(book, str(tmp_path)).collect()
    assert len(costs) == 6
    for cost in costs:
        files = [pq.read_table(f, columns=[cost["column"]]).column(0).drop_null().to_pylist()
                 for f in (tmp_path / cost["table"]).glob("*.parquet")]
        values = {v for own in files for v in own}
        opened = sum(min(own) <= value <= max(own) for own in files if own for value in values)
        assert (cost["values"], cost["rows"], cost["files"]) == (len(values), sum(map(len, files)), len(files))
        assert abs(cost["files_opened"] - opened / len(values)) < 1e-9
        assert cost["table"] == "loans" or (len(files) >= 16 and opened / len(values) <= len(files) / 2)
    stored = spark.read.parquet(str(tmp_path / "repayments"))
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, book.all_repayments().collect()))


def test_tables_without_values(spark, tmp_path):
    costs = layouts.write_multi_lookup_tables(LoanBook.from_frames(spark), str(tmp_path)).collect()
    assert all((c["values"], c["rows"], c["files_opened"]) == (0, 0, None) for c in costs)
