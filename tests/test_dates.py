import datetime as dt

import numpy as np

from barmart.functions import dates
from tests.building import make_df, utc_timestamp, collect_sorted_rows


def test_business_day_index_is_consecutive_across_unix_epoch(spark):
    days = [dt.date(1969, 12, 1) + dt.timedelta(offset) for offset in range(70)]
    floor_index = dates.weekday_on_or_before("day")
    ceil_index = dates.weekday_on_or_after("day")
    indexed_df = make_df(spark, "day date", zip(days)).select(
        "day",
        floor_index.alias("number"),
        dates.weekday_date(floor_index).alias("earlier"),
        dates.weekday_date(ceil_index).alias("later"),
    )
    for day, index, on_or_before, on_or_after in collect_sorted_rows(indexed_df):
        assert on_or_before == np.busday_offset(day, 0, roll="backward")
        assert on_or_after == np.busday_offset(day, 0, roll="forward")
        assert index == np.busday_count("1969-12-29", on_or_before)


def test_utc_date_ignores_session_time_zone(spark):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    end_of_day_df = make_df(tokyo_session, "at timestamp", [(utc_timestamp(0.99),)])
    assert collect_sorted_rows(end_of_day_df.select(dates.utc_date("at"))) == [
        (dt.date(2024, 1, 1),)
    ]
