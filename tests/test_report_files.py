"""Small reports covering many stations are written in parallel on all cores."""

from loadloom.domain import STATION
from loadloom.sources.exports import read_station_csv, write_station_csv
from tests.comparing import assert_same_table


def test_small_report_writes_partitions_on_all_cores(spark, tmp_path):
    df = spark.range(90).selectExpr(f"string(id % 30) AS {STATION}", "id")
    write_station_csv(df, str(tmp_path), few_rows_each=True)
    task_ids = [file.name.split("-")[1] for file in tmp_path.glob("station=*/*.csv")]
    assert (
        len(task_ids) == 30
        and len(set(task_ids)) == spark.sparkContext.defaultParallelism
    )
    assert_same_table(read_station_csv(spark, str(tmp_path), df.schema), df)
