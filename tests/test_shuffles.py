"""Test that the number of sort partitions scales with input size."""

from solarcast.operators import shuffles
from solarcast.operators.days import to_report_rows, with_features
from solarcast.sources.inputs import Inputs
from solarcast.sources.spreadsheet import write_csv


def test_large_export_is_sorted_with_bounded_partition_size(
    spark, fleet_dir, tmp_path, monkeypatch
):
    report_df = to_report_rows(with_features(Inputs(spark, fleet_dir).view()))
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", report_df.count() // 20)
    write_csv(report_df, str(tmp_path))
    lines_per_file = [
        file.read_text().splitlines()[1:] for file in sorted(tmp_path.glob("*/*.csv"))
    ]
    assert max(map(len, lines_per_file)) < 2 * shuffles.ROWS_PER_TASK
    sort_keys = [
        (int(line.split(";")[0]), line.split(";")[1])
        for lines in lines_per_file
        for line in lines
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == report_df.count()
