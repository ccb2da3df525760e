"""Holiday flags. The calendar is an input table; joining it never duplicates rows."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from loadloom.functions.clock import is_weekday
from loadloom.functions.numbers import flag

SHIFTS = (1, 2, 3)
ROW_FLAGS = tuple(
    f"{side}_holiday_{shift}" for side in ("before", "after") for shift in SHIFTS
)

# Maps each flag column to its offset in days from the holiday.
DAY_FLAGS = {
    **{f"before_holiday_day_{shift}": -shift for shift in SHIFTS},
    **{f"after_holiday_day_{shift}": shift for shift in SHIFTS},
}


def with_holidays(
    df: DataFrame, holidays_df: DataFrame, ts_col: str = "ts"
) -> DataFrame:
    """Add ``is_holiday`` and ``is_work``, which is 1 from Monday to Friday except on holidays."""
    dates_df = holidays_df.select("holiday_date").distinct()
    is_holiday = F.col("holiday_date").isNotNull()
    return (
        df.join(dates_df, F.to_date(ts_col) == F.col("holiday_date"), "left")
        .withColumns(
            {
                "is_holiday": flag(is_holiday),
                "is_work": flag(is_weekday(ts_col) & ~is_holiday),
            }
        )
        .drop("holiday_date")
    )


def neighbour_row_flags(window: WindowSpec) -> dict[str, Column]:
    """Return leads and lags of ``is_holiday`` at offsets of one to three rows."""
    return {
        **{
            f"before_holiday_{shift}": F.lead("is_holiday", shift, 0).over(window)
            for shift in SHIFTS
        },
        **{
            f"after_holiday_{shift}": F.lag("is_holiday", shift, 0).over(window)
            for shift in SHIFTS
        },
    }


def with_adjacent_holiday_flags(
    df: DataFrame, holidays_df: DataFrame, ts_col: str = "ts"
) -> DataFrame:
    """Flag the one to three calendar days before and after a holiday."""
    offsets_df = holidays_df.select(
        "holiday_date", F.explode(F.lit(list(DAY_FLAGS.values()))).alias("offset")
    )
    flags_df = offsets_df.groupBy(
        F.date_add("holiday_date", "offset").alias("flagged_date")
    ).agg(
        *(
            F.max(flag(F.col("offset") == offset)).alias(name)
            for name, offset in DAY_FLAGS.items()
        )
    )
    joined_df = df.join(flags_df, F.to_date(ts_col) == F.col("flagged_date"), "left")
    return joined_df.drop("flagged_date").fillna(0, list(DAY_FLAGS))
